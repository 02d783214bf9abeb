"""Test joins and deduplication with skewed keys."""

import pytest
from pyspark.sql.functions import col, least, lit, sha1, when

from brickwatch.operators import relational
from brickwatch.operators.relational import with_pushdown_barrier, first_per_key, lookup
from tests.support import physical_plan, table, values

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_lookup_is_null_safe_only_with_match_nulls():
    fact_df = table("key string", ("a",), (None,))
    dim_df = table("key string, label int", ("a", 1), (None, 2))
    assert values(lookup(fact_df, dim_df, ["key"])) == [("a", 1), (None, None)]
    assert values(lookup(fact_df, dim_df, ["key"], match_nulls=True)) == [
        ("a", 1),
        (None, 2),
    ]


def test_lookup_uses_skew_join_against_unmaterialized_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000)
    fact_df = spark.range(90_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = lookup(fact_df, fact_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcast_if_small_respects_size_threshold(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", limit)
    joined_df = spark.range(500).join(
        relational.broadcast_if_small(spark.range(100)), "id"
    )
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    duplicates_df = spark.range(1_000, numPartitions=4).withColumn(
        "key", least("id", lit(2))
    )
    deduplicated_df = first_per_key(duplicates_df, "key", [-col("id")])
    assert values(deduplicated_df) == [(0, 0), (1, 1), (2, 999)]
    assert "partial_min_by" in physical_plan(deduplicated_df)


def test_pushdown_barrier_prevents_filter_from_recomputing_expression(spark):
    df = with_pushdown_barrier(
        spark.range(9), {"digest": sha1(col("id").cast("string"))}
    )
    assert physical_plan(df.filter(col("digest").between("1", "9"))).count("sha1(") == 1
