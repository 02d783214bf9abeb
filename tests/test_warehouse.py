"""Test warehouse table overwrites, loads and merges, including recovery from interrupted runs."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from brickwatch.sources import segments
from brickwatch.sources.keyed_tables import KeyedTable, incoming, stored
from brickwatch.tables import LOADED_AT, Table
from tests.support import table, values

STOCK = Table("stock", "item string, amount int, note string", key=("item",))


def make_stock(*rows):
    return table("item string, amount int", *rows)


def make_numbered_stock(item_ids, amount=1):
    return make_stock(*((f"item {item_id:05}", amount) for item_id in item_ids))


def list_parquet_files(warehouse):
    return set(Path(warehouse.path(STOCK)).glob("segment=*/part-*.parquet"))


def get_partition_dirs(files):
    return {file.parent for file in files}


@pytest.fixture
def keyed(warehouse):
    """Return a keyed table with three rows in two segments, with key "b" in its own segment."""
    warehouse.replace(
        STOCK, table(STOCK.columns, *((key, 1, "kept") for key in ("a", "b", None)))
    )
    KeyedTable(warehouse, STOCK, max_segment_bytes=500)
    assert len(get_partition_dirs(list_parquet_files(warehouse))) == 2
    return KeyedTable(warehouse, STOCK)


def test_load_overwrites_table_unless_input_is_empty(warehouse):
    ts = dt.datetime(2026, 1, 1, 12)
    assert warehouse.load(STOCK, make_stock(("old", 1)))
    assert warehouse.load(STOCK, make_stock(("a", 1), ("b", 2)), ts)
    assert not warehouse.load(STOCK, make_stock())
    assert values(warehouse.read_as_stored(STOCK), "item", LOADED_AT) == [
        ("a", ts),
        ("b", ts),
    ]
    assert values(warehouse.read(STOCK)) == [("a", 1, None), ("b", 2, None)]


def test_replace_overwrites_entire_table_in_dynamic_overwrite_mode(
    warehouse, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse.replace(STOCK, make_stock(("old", 1)))
    assert values(warehouse.replace(STOCK, make_stock())) == []
    assert warehouse.read_as_stored(STOCK).columns == ["item", "amount"]


def test_replace_clears_segments_with_no_incoming_rows(warehouse, keyed):
    warehouse.replace(STOCK, make_stock(("c", 3)))
    keyed.merge(make_stock(("a", 4)), update_when=lit(True))
    assert values(warehouse.read_as_stored(STOCK)) == [("a", 4), ("c", 3)]


@pytest.mark.parametrize("kind", ["keyed table", "mart", "plain files"])
def test_failed_replace_preserves_existing_rows(spark, warehouse, kind):
    target = STOCK if kind == "keyed table" else Table("mart")
    if kind == "plain files":
        make_stock(("old", 1)).write.parquet(warehouse.path(target))
    else:
        warehouse.replace(target, make_stock(("old", 1)))
    amount = (
        when(col("id") == 9_999, raise_error("disk full")).otherwise(1).alias("amount")
    )
    failing_df = spark.range(10_000, numPartitions=20).select(
        F.hex("id").alias("item"), amount
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(target, failing_df)
    assert warehouse.exists(target) and values(warehouse.read_as_stored(target)) == [
        ("old", 1)
    ]
    warehouse.replace(target, make_stock(("new", 2)))
    assert values(warehouse.read_as_stored(target)) == [("new", 2)]


def test_replace_rejects_column_type_mismatch(warehouse):
    with pytest.raises(TypeError, match="amount is string"):
        warehouse.replace(STOCK, table("item string, amount string"))


@pytest.mark.usefixtures("like_a_cluster")
def test_merge_upserts_without_rewriting_unaffected_segments(warehouse, keyed):
    old_files = list_parquet_files(warehouse)
    keyed.merge(
        make_stock(("b", 0), (None, 5), ("New", 7)),
        update_when=incoming("amount") > stored("amount"),
        updates={"amount": incoming("amount") + stored("amount")},
    )
    expected = [("New", 7, None), ("a", 1, "kept"), ("b", 1, "kept"), (None, 6, "kept")]
    assert values(keyed.read()) == expected
    assert get_partition_dirs(old_files & list_parquet_files(warehouse)) == {
        max(get_partition_dirs(old_files))
    }


def test_key_range_merge_prunes_segments_and_writes_once(warehouse, monkeypatch):
    warehouse.replace(STOCK, make_numbered_stock(range(30_000)))
    KeyedTable(warehouse, STOCK, max_segment_bytes=20_000)
    keyed = KeyedTable(warehouse, STOCK)
    old_files = sorted(list_parquet_files(warehouse))
    assert len(get_partition_dirs(old_files)) > 10
    # Temporarily corrupt files outside the key range so the merge fails if it reads them.
    backups = {file: file.read_bytes() for file in old_files[1:4] + old_files[-4:]}
    for file in backups:
        file.write_bytes(b"unreadable")
    writes, write = [], segments.overwrite_segments
    monkeypatch.setattr(
        segments, "overwrite_segments", lambda *args: writes.append(write(*args))
    )

    keyed.merge(make_numbered_stock(range(15_000, 15_150), 2), update_when=lit(True))
    assert (
        len(writes) == 1
        and len(get_partition_dirs(list_parquet_files(warehouse) - set(old_files))) <= 2
    )
    for file, content in backups.items():
        file.write_bytes(content)
    assert values(keyed.read().groupBy("amount").count()) == [(1, 29_850), (2, 150)]


def test_segment_count_scales_with_table_size_not_batch_count(warehouse):
    keyed = KeyedTable(warehouse, STOCK, max_segment_bytes=20_000)
    for batch_id in range(6):
        keyed.merge(make_numbered_stock([batch_id]), update_when=lit(True))
    assert len(list_parquet_files(warehouse)) == 1
    keyed.append(make_numbered_stock(range(8_000), 2))
    assert 2 < len(get_partition_dirs(list_parquet_files(warehouse))) < 8
    assert values(keyed.read().groupBy("amount").count()) == [(1, 6), (2, 7_994)]


def test_merge_preserves_other_rows_in_updated_segment(warehouse):
    warehouse.replace(STOCK, make_stock(("a", 1), ("b", 2), (None, 3)).coalesce(1))
    KeyedTable(warehouse, STOCK).merge(make_stock(("a", None)), update_when=lit(True))
    assert values(warehouse.read_as_stored(STOCK)) == [("a", None), ("b", 2), (None, 3)]


def test_new_rows_returns_only_unmatched_keys(keyed):
    assert values(keyed.new_rows(make_stock(("a", 9), ("A", 9), (None, 9)))) == [
        ("A", 9)
    ]


def test_interrupted_merge_is_recovered_exactly_once(warehouse, keyed, monkeypatch):
    def fail_during_commit(df, _n_segments):
        df.write.parquet(
            f"{keyed.path}/.spark-staging-1", partitionBy=segments.SEGMENT_COLUMN
        )
        shutil.rmtree(segments.folder(keyed.path, segments.FIRST_SEGMENT))
        raise InterruptedError

    monkeypatch.setattr(keyed, "_write", fail_during_commit)
    with pytest.raises(InterruptedError):
        keyed.merge(make_stock(("a", 2)), update_when=lit(True))
    assert keyed.read().count() == 1

    reopened = KeyedTable(warehouse, STOCK)
    assert values(reopened.read())[0] == ("a", 2, "kept")
    reopened.merge(make_stock(("a", 3)), update_when=lit(True))
    assert values(KeyedTable(warehouse, STOCK).read(), "amount") == [(1,), (1,), (3,)]


def test_merge_rejects_unknown_columns(warehouse):
    warehouse.replace(STOCK, make_stock(("a", 1)))
    with pytest.raises(ValueError, match="color"):
        KeyedTable(warehouse, STOCK).merge(
            table("item string, color string"), lit(True)
        )
