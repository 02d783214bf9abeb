"""Extract the cells of a page's first HTML table.

Spark has no HTML reader and ``xpath`` rejects unclosed tags, so this step uses a Python UDF.
"""

import re
import sys
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from brickwatch.functions.text import WHITESPACE

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches one markup token and the text that follows it.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<hidden>script|style|title)(?=[\s/>]).*?(?:</(?P=hidden)\s*>|\Z)
      | textarea(?=[\s/>])[^>]*+>? (?P<raw>.*?) (?:</textarea\s*>|\Z)
      | (?P<tag>/?[a-z][^\s/>]*+) (?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+ >?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )(?P<text>(?:[^<]++|<(?![a-z!?/]))*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_CELL_START_TAGS = frozenset({"td", "th"})
_ROW_BOUNDARY_TAGS = frozenset(
    {
        "tr",
        "/tr",
        "thead",
        "/thead",
        "tbody",
        "/tbody",
        "tfoot",
        "/tfoot",
        "caption",
        "colgroup",
    }
)


def parse_first_table(page: str) -> list[list[str]]:
    """Parse the first table into rows of cell text, skipping rows with no cells.

    As in a browser, end tags are optional, mismatched end tags are ignored, ``textarea`` content
    is plain text, and a nested table is part of its enclosing cell. The text fragments in each
    cell are unescaped, stripped and concatenated.
    """
    rows: list[list[str]] = []
    depth, in_row, cell_end_tag = 0, False, None
    for _, raw, tag, text in _MARKUP_PATTERN.findall(page):
        tag = tag.lower()
        if tag == "table":
            if depth and not cell_end_tag:
                break
            depth += 1
        elif tag == "/table" and depth:
            depth -= 1
            if not depth:
                break
        elif depth == 1:
            if tag in _CELL_START_TAGS:
                if not in_row:
                    rows.append([])
                rows[-1].append("")
                in_row, cell_end_tag = True, f"/{tag}"
            elif tag == cell_end_tag:
                cell_end_tag = None
            elif tag in _ROW_BOUNDARY_TAGS:
                in_row, cell_end_tag = False, None
        if cell_end_tag:
            for fragment in filter(None, (raw, text)):
                rows[-1][-1] += unescape(fragment).strip(WHITESPACE)
    return rows


def _read_first_tables(pages: pa.Array) -> pa.Array:
    # Convert one page at a time, since Python objects use far more memory than Arrow data.
    arrow_type = pa.list_(pa.list_(pa.string()))
    tables = (
        parse_first_table(page.as_py()) if page.is_valid else None for page in pages
    )
    return pa.chunked_array(
        [pa.array([table], arrow_type) for table in tables], arrow_type
    ).combine_chunks()


def extract_first_table(html: Column) -> Column:
    """Apply :func:`parse_first_table` to a column, returning null where ``html`` is null."""
    return arrow_udf(_read_first_tables, "array<array<string>>")(html)
