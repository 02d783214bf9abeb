"""Test listing page parsing against the standard library's parser. Malformed pages are synthetic."""

from collections import defaultdict
from html.parser import HTMLParser
from itertools import zip_longest

import pyarrow.parquet as pq
import pytest

from brickwatch.functions.headers import normalize_header
from brickwatch.functions.html_tables import parse_first_table
from brickwatch.plans import documents
from brickwatch.sources import layouts, listings
from tests.support import make_df, sort_rows, values, write_table

LAYOUTS = {"projects": layouts.PROJECTS, "complaints": layouts.COMPLAINTS}

EDGE_CASE_PAGES = [
    {
        "page_no": 1,
        "html": "<table><tr><th>Units<th>Reg No<th>Reg-No<tr><td>5<td>P1<td>P9<td>x",
    },
    {"page_no": 2},
    {
        "page_no": 4,
        "html": "<TABLE><TR><TD>1<TD>2<TR><TR><TD>7<TD> P1 <TR><TD>8<TD>P&#50;",
    },
    {"page_no": 5, "html": "<table><tr><th>Reg No</table><table><tr><td>P3</table>"},
    {"page_no": 6, "html": "<table><tr><th>Reg No<tr><td>P4"},
    {"crawl_id": 2, "page_no": 3},
    {
        "crawl_id": 3,
        "listing": "complaints",
        "html": "<table><td>ID<td>Builder<tr><td>C1",
    },
    {
        "crawl_id": 3,
        "listing": "complaints",
        "page_no": 2,
        "html": "<table><td>Date<tr><td>x",
    },
    {"crawl_id": 4, "listing": "agents", "html": "<table><tr><td>1<td>"},
    {"crawl_id": 5, "listing": "agents", "html": ""},
    {"crawl_id": 5, "page_no": 2, "html": "<table><tr><th>Reg No<tr><td>P5"},
]


class FirstTableParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.rows = [[]]
        self.tables_seen = 0
        self.in_cell = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.tables_seen += tag == "table"
        if tag == "tr":
            self.rows.append([])
            self.in_cell = False
        elif tag in ("td", "th") and self.tables_seen == 1:
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag not in ("td", "th", "tr", "table")

    def handle_data(self, text):
        if self.in_cell:
            self.rows[-1][-1] += text.strip()


def read_pages(data_dir):
    """Return pages sorted by crawl and page number, with parsed ``names`` and ``records``."""
    pages = pq.read_table(f"{data_dir}/listing_pages.parquet").to_pylist()
    for page in pages:
        rows = [row for row in FirstTableParser(page["html"] or "").rows if row]
        layout = LAYOUTS.get(page["listing"])
        page["names"] = ["sl_no", *layout.aliases] if layout else []
        if rows and any(char.isascii() and char.isalpha() for char in "".join(rows[0])):
            page["names"] = [normalize_header(cell) for cell in rows.pop(0)]
        page["records"] = rows
    return sorted(pages, key=lambda page: (page["crawl_id"], page["page_no"]))


def reference_crawl_summaries(data_dir):
    """Yield the expected summary and the included pages for each crawl."""
    pages_by_crawl = defaultdict(list)
    for page in read_pages(data_dir):
        pages_by_crawl[page["crawl_id"]].append(page)
    for crawl_id, pages in pages_by_crawl.items():
        empty_page_nos = [
            p["page_no"] for p in pages if p["html"] is not None and not p["records"]
        ]
        stop_page_no = min(empty_page_nos, default=None)
        end = stop_page_no or pages[-1]["page_no"] + 1
        used = [page for page in pages if page["records"] and page["page_no"] < end]
        n_ignored = sum(bool(page["records"]) for page in pages) - len(used)
        n_records = sum(len(page["records"]) for page in used)
        yield (
            crawl_id,
            stop_page_no,
            len(used),
            n_records,
            n_ignored,
            end - 1 - len(used),
        ), used


@pytest.fixture(scope="module")
def odd_pages_dir(tmp_path_factory):
    pages_dir = tmp_path_factory.mktemp("pages")
    write_table(pages_dir, "listing_pages", EDGE_CASE_PAGES)
    return str(pages_dir)


@pytest.fixture(params=["sample_dir", "odd_pages_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("page", "rows"),
    [
        ("<p>No records</p>", []),
        (
            "<!-- <table><td>old --><table><td> a <b>b</b> <!-- c --> &amp;&nbsp;",
            [["ab&"]],
        ),
        ("<script>'<table><td>no'</script><table><td title='a>b'>1 < 2", [["1 < 2"]]),
        (
            "<table><caption>x</caption><thead><th>a<tbody><td>b</td>stray",
            [["a"], ["b"]],
        ),
        ("<table><tr><td>a<table><tr><td>b</table>c<td>d</table><td>e", [["abc", "d"]]),
    ],
)
def test_parse_first_table_matches_browser_behavior(page, rows):
    assert parse_first_table(page) == rows


def test_table_cells_match_reference(spark, folder):
    assert values(documents.listing_table_cells(spark, folder)) == sort_rows(
        (
            page["page_id"],
            row_no,
            col_no,
            f"col_{col_no}" if name is None else name,
            text,
        )
        for page in read_pages(folder)
        for row_no, record in enumerate(page["records"], start=1)
        for col_no, (name, text) in enumerate(
            zip_longest(page["names"], record), start=1
        )
    )


def test_crawl_summaries_match_reference(spark, folder):
    expected = [summary for summary, _ in reference_crawl_summaries(folder)]
    assert values(documents.listing_crawl_summary(spark, folder)) == expected


def test_max_pages_limits_each_crawl(spark, odd_pages_dir):
    projects_df = documents.ingest_project_listings(spark, odd_pages_dir, max_pages=3)
    assert values(projects_df, "project_id", "approved_units") == [("P1", 5)]


def test_header_false_keeps_first_record_containing_letters(spark):
    pages_df = make_df("listing_pages", [{"html": "<table><td>1<td>P1"}])
    cells_df = listings.extract_html_tables(pages_df, header=False).dropna()
    assert values(cells_df, "column_name", "cell_text") == [
        ("project_id", "P1"),
        ("sl_no", "1"),
    ]


@pytest.mark.parametrize(
    ("page", "rows"),
    [
        (
            "<textarea><table><td>draft</table></textarea><table><td>real</table>",
            [["real"]],
        ),
        ("<table><td>a<TEXTAREA rows=2><b>&amp;</textarea>c<td>d", [["a<b>&c", "d"]]),
        ("<table><td>a</th>b</td>lost<th>c</td>d</th>lost", [["ab", "cd"]]),
    ],
)
def test_textareas_and_unmatched_end_tags_match_browser_behavior(page, rows):
    assert parse_first_table(page) == rows
