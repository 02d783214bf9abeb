"""Test the train/test split, median imputation and feature scaling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from brickwatch.models import dataset
from brickwatch.models.boosting import BoostingSettings, train_boosted_trees
from brickwatch.models.logistic import train_logistic
from tests.support import table, values

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_outcomes(n_on_time, n_delayed, n_active):
    labels = [0] * n_on_time + [1] * n_delayed + [None] * n_active
    rows = [(f"P{i:04}", label, i) for i, label in enumerate(labels)]
    return table("project_id string, is_delayed int, size int", *rows)


def test_stratified_split_holds_out_20_percent_regardless_of_partitioning():
    df = make_outcomes(500, 103, 7)
    split = values(dataset.stratified_split(df))
    assert Counter((label, split_name) for _, label, _, split_name in split) == {
        (0, "train"): 400,
        (0, "test"): 100,
        (1, "train"): 82,
        (1, "test"): 21,
        (None, "active"): 7,
    }
    assert 35 < sum(split_name == "test" for *_, split_name in split[:250]) < 65
    assert (
        values(dataset.stratified_split(df.orderBy(desc("size")).repartition(3)))
        == split
    )
    assert values(dataset.stratified_split(df, seed=1)) != split


def test_class_too_small_to_split_is_assigned_to_train():
    split_df = dataset.stratified_split(make_outcomes(2, 0, 1))
    assert values(split_df, "split_name") == [("active",), ("train",), ("train",)]


def test_imputes_nulls_with_interpolated_median_or_zero():
    df = table(
        "known int, unknown int", *((value, None) for value in (1, 2, 3, 4, None))
    )
    medians = dataset.compute_training_medians(df, df.columns)
    assert medians == {"known": 2.5, "unknown": 0.0}
    assert (2.5, 0.0) in values(dataset.impute_median(df, medians))


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = spark.range(294, numPartitions=6).select(
        (col("id") % 2 * 4.0).alias("varied"), lit(1.0).alias("constant")
    )
    scaling_stats = dataset.compute_scaling_stats(df, df.columns)
    assert scaling_stats["varied"] == pytest.approx((2, 2))
    scaled_rows = values(dataset.standardize(df, scaling_stats).distinct())
    assert scaled_rows == [pytest.approx((-1, 0)), pytest.approx((1, 0))]


def test_training_profile_has_class_sizes_medians_and_post_imputation_scaling_stats():
    rng = np.random.default_rng(0)
    wide = 1e9 + rng.normal(size=400)
    skewed = rng.geometric(0.1, 400).astype(float)
    skewed[::3] = np.nan
    rows = [
        (int(i < 90), wide[i], None if i % 3 == 0 else skewed[i], 0.1, None)
        for i in range(400)
    ]
    train_df = table(
        "is_delayed int, wide double, skewed double, fixed double, blank int", *rows
    )
    profile = dataset.compute_training_profile(
        train_df.repartition(5), train_df.columns[1:]
    )

    medians = {
        "wide": np.median(wide),
        "skewed": np.nanmedian(skewed),
        "fixed": 0.1,
        "blank": 0,
    }
    imputed = np.nan_to_num(skewed, nan=medians["skewed"])
    assert profile.sizes == (310, 90)
    assert profile.medians == pytest.approx(medians, rel=1e-15)
    assert profile.scales["wide"] == pytest.approx((wide.mean(), wide.std()), rel=1e-9)
    assert profile.scales["skewed"] == pytest.approx(
        (imputed.mean(), imputed.std()), rel=1e-12
    )
    assert (profile.scales["fixed"], profile.scales["blank"]) == ((0.1, 0), (0, 0))


def test_training_rejects_single_class_data(tmp_path):
    with pytest.raises(dataset.SingleClassError):
        train_logistic(make_outcomes(5, 0, 0), ["size"])
    with pytest.raises(dataset.SingleClassError):
        train_boosted_trees(make_outcomes(0, 5, 0), str(tmp_path), names=["size"])


def test_boosting_task_count_scales_with_row_count_unless_overridden():
    assert [BoostingSettings().task_count(n) for n in (10**4, 10**6, 10**8)] == [
        2,
        21,
        2_001,
    ]
    assert BoostingSettings(tasks=64).task_count(10**4) == 64
