"""Tests for JDBC loads, using the embedded Derby database bundled with Spark."""

import datetime as dt
import uuid
from unittest.mock import Mock

import pytest
from brickwatch.sources.database import Database
from brickwatch.tables import LOADED_AT, Table
from tests.support import table, values

STOCK = Table("stock")


@pytest.fixture
def database(spark):
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )


def test_load_overwrites_table_unless_input_is_empty(database):
    schema = "item string, amount int"
    loaded_at = dt.datetime(2026, 1, 1, 12)
    rows = [("a", -5), ("b", 500), (None, None)]
    assert database.load(STOCK, table(schema, ("old", 1))) == 1
    assert database.load(STOCK, table(schema, *rows), loaded_at) == 3
    assert database.load(STOCK, table(schema)) == 0
    partitioned_df = database.read(STOCK, split=("amount", 0, 10))
    assert values(partitioned_df) == [(*row, loaded_at) for row in rows]


def test_load_retries_on_row_count_mismatch_and_raises_if_it_persists(
    database, monkeypatch
):
    df = table("item string", ("a",))
    monkeypatch.setattr(database, "count", Mock(side_effect=[2, 1, 2, 2]))
    assert database.load(STOCK, df) == 1
    with pytest.raises(RuntimeError, match="does not hold"):
        database.load(STOCK, table("item string", ("b",)))
    assert values(database.read(STOCK), "item") == [("a",)]
