"""Tests for download ingestion against Python's CSV reader. The malformed files are synthetic."""

import csv
import io

import pyarrow.parquet as pq
import pytest

from brickwatch import tables
from brickwatch.functions.headers import normalize_header
from brickwatch.plans import documents
from brickwatch.sources.layouts import DEEDS
from tests.by_hand import clean_with_reference_sql, resolve_record
from tests.support import sort_rows, values, write_table

HEADER = "Doc No,Extent,Amount\n"

EDGE_CASE_FILES = [
    {"folder_id": 1, "file_name": "registrations.csv", "content": HEADER + "D0,1,900"},
    {
        "folder_id": 1,
        "content": HEADER + 'D1,0,900\n\n"D\n2",1,"1,000",surplus\nD3,1\n,1,900',
    },
    {
        "folder_id": 2,
        "content": '\N{BYTE ORDER MARK}\r\n"AMOUNT",doc-no,doc_no,extent\r\n800,D1,x,1',
    },
    {"folder_id": 3, "content": HEADER + 'D1,1,700\n"D""4\\",1,700\nD"5,1,700\n'},
    {"folder_id": 4, "file_name": "property_registrations.csv"},
    {"folder_id": 4, "content": HEADER + "D6,1,900"},
    {"folder_id": 5, "file_name": "Transactions.csv", "content": HEADER + "D7,1,900"},
    {"folder_id": 6, "content": "Doc. Ref,,Extent,Amount\nD8,,1,900"},
]


def read_files(data_dir):
    """Return the files in delivery order, with parsed ``headers``, ``names`` and ``records``."""
    files = (
        pq.read_table(f"{data_dir}/deed_downloads.parquet")
        .sort_by("file_id")
        .to_pylist()
    )
    for file in files:
        buffer = io.StringIO(
            file["content"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        file["headers"], *file["records"] = [
            row for row in csv.reader(buffer) if row
        ] or [[]]
        file["names"] = [normalize_header(header) for header in file["headers"]]
    return files


def reference_preferred_files(data_dir):
    files = read_files(data_dir)
    preferred_by_folder = {}
    for name in DEEDS.file_names:
        for file in files:
            if file["file_name"] == name:
                preferred_by_folder.setdefault(file["folder_id"], file)
    return sorted(preferred_by_folder.values(), key=lambda file: file["file_id"])


@pytest.fixture(scope="module")
def odd_files_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("files")
    write_table(data_dir, "deed_downloads", EDGE_CASE_FILES)
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "odd_files_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_header_mapping(spark, folder):
    expected = []
    for file in read_files(folder):
        positions = range(1, len(file["names"]) + 1)
        targets = {
            pos: name
            for name, pos in resolve_record(file["names"], positions, DEEDS).items()
        }
        for pos, header, name in zip(
            positions, file["headers"], file["names"], strict=True
        ):
            expected.append((file["file_id"], pos, header, name, targets.get(pos)))
    assert values(documents.download_header_mapping(spark, folder)) == sort_rows(
        expected
    )


def test_downloads_use_same_cleaning_rules_as_filings(spark, folder, tmp_path):
    records = [
        (file["file_id"], resolve_record(file["names"], fields, DEEDS))
        for file in reference_preferred_files(folder)
        for fields in file["records"]
    ]
    df = documents.ingest_deed_downloads(spark, folder)
    assert values(df) == clean_with_reference_sql(
        records, DEEDS, df.columns[:-1], tmp_path
    )


def test_reports_folders_missing_candidate_file_or_id_column(
    spark, odd_files_dir, warehouse
):
    expected = [
        (4, 5, "no_id_column"),
        (5, None, "no_candidate_file"),
        (6, 8, "no_id_column"),
    ]
    assert values(documents.download_problems(spark, odd_files_dir)) == expected
    documents.ingest_deed_downloads(spark, odd_files_dir, warehouse.root)
    assert values(warehouse.read(tables.DOWNLOAD_PROBLEMS)) == expected
