"""Test that distributed ranking matches the result of an unpartitioned window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, ntile, rank, row_number

from brickwatch.operators import ranking
from brickwatch.operators.ranking import nulls_last
from tests.support import physical_plan, table, values

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_scores(n_rows):
    """Build a skewed DataFrame where about a third of the scores are tied and some are null."""
    rng = random.Random(n_rows)
    rows = [
        (
            key,
            rng.choice(["a", "b", None]),
            rng.choice([0, 0, None, *rng.sample(range(90), 3)]),
        )
        for key in range(n_rows)
    ]
    return table("key int, team string, score int", *rows)


@pytest.mark.parametrize("size", [0, 3, 6, 501])
def test_with_tiles_matches_ntile(size):
    df = make_scores(size)
    measures = {"up": col("score"), "down": -col("score")}
    expected_df = df.withColumns(
        {
            name: ntile(4).over(Window.orderBy(measure.asc_nulls_last(), "key"))
            for name, measure in measures.items()
        }
    )
    tiled_df = ranking.with_tiles(df, measures, ["key"])
    assert values(tiled_df) == values(expected_df)
    assert "SinglePartition" not in physical_plan(tiled_df)


def test_with_tiles_handles_null_keys():
    df = table("key string, score int", (None, 1), ("a", 1), ("b", 0), ("c", None))
    tiled_df = ranking.with_tiles(
        df, {"up": col("score"), "down": -col("score")}, ["key"]
    )
    assert values(tiled_df) == [
        ("a", 1, 2, 1),
        ("b", 0, 1, 3),
        ("c", None, 4, 4),
        (None, 1, 3, 2),
    ]


def test_with_rank_matches_window_rank():
    df = make_scores(300)
    expected_df = df.withColumn(
        "place", rank().over(Window.orderBy(*nulls_last("score")))
    )
    assert values(ranking.with_rank(df, "score", "place")) == values(expected_df)


def test_positions_reset_for_each_group():
    df = make_scores(300)
    order = nulls_last("score", "key")
    w = Window.partitionBy("team")
    expected_df = df.select(
        "*", row_number().over(w.orderBy(*order)), count("*").over(w)
    )
    assert values(ranking.with_position(df, order, ["team"])) == values(expected_df)


def test_running_totals_accumulate_across_partitions():
    df = make_scores(300).fillna(1, ["score"])
    w = Window.partitionBy("team")
    total = F.sum("score")
    expected_df = df.select("*", total.over(w.orderBy(desc("key"))), total.over(w))
    result_df = ranking.with_running_totals(df, ["score"], [desc("key")], ["team"])
    assert values(result_df) == values(expected_df)


def test_positions_are_stable_after_executor_loses_shuffle_output(spark):
    numbered_df = ranking.with_position(make_scores(300), nulls_last("score", "key"))
    rows_before = values(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert values(numbered_df) == values(numbered_df.repartition(3)) == rows_before


def test_top_ranked_avoids_full_sort():
    top_df = ranking.top_ranked(
        make_scores(300).repartition(4), [desc("key")], 2, "place"
    )
    assert values(top_df, "place", "key") == [(1, 299), (2, 298)]
    assert "TakeOrderedAndProject" in physical_plan(top_df)
