"""Tests for delay features against hand-calculated values."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import date_sub

from brickwatch.operators import features
from brickwatch.operators.features import FEATURES
from brickwatch.operators.staging import stg_projects
from brickwatch.plans.register import Register
from tests.support import (
    assert_matches_definition,
    complaints,
    projects,
    sales,
    table,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")

SCORECARD_SCHEMA = "builder_key string, complaints_per_100_units int, risk_tier int"
SNAPSHOT_SCHEMA = "locality string, months_of_inventory int, absorption_rate_pct int, oversupply_flag int"


def completed_project(completion_date, **overrides):
    return {
        "project_status": "completed",
        "actual_completion_date": completion_date,
        **overrides,
    }


def test_new_builder_in_unknown_market_gets_default_feature_values():
    projects_df = stg_projects(
        projects({"locality": None}, {"project_status": "lapsed"})
    )
    mart_df = features.delay_features(
        projects_df, table(SCORECARD_SCHEMA), table(SNAPSHOT_SCHEMA, (None, 30, 1, 1))
    )
    assert values(mart_df, "is_delayed", *FEATURES) == [
        (None, 100, 717, 0, 50, 0, 0, 2, 12, 50, 0, 0)
    ]


def test_duplicate_scorecard_keys_fan_out_project_rows():
    projects_df = stg_projects(projects({})).withColumn(
        "approved", date_sub("registration_date", 9)
    )
    scorecard_df = table(SCORECARD_SCHEMA, ("acme", 5, 1), ("acme", 2, 4))
    mart_df = features.delay_features(
        projects_df, scorecard_df, table(SNAPSHOT_SCHEMA), approval_date="approved"
    )
    assert values(mart_df, "feat_builder_risk_tier", "feat_approval_lag_days") == [
        (1, 9),
        (4, 9),
    ]


def test_model_rows_match_mart_deduplicated_by_highest_risk(spark, odd_dir):
    register = Register(spark, odd_dir)
    deduplicated_df = features.deduplicate_projects(register.delay_features)
    assert values(register.model_rows) == values(deduplicated_df)


def test_mart_matches_definition_with_aqe_disabled(spark, odd_dir, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    mart_df = Register(spark, odd_dir).delay_features
    assert_matches_definition(mart_df, "mart_delay_features", odd_dir)


@pytest.mark.parametrize(("count", "true_rate"), [(1, "0.25"), (7, "1.75")])
def test_paired_rate_is_independent_of_complaint_count(count, true_rate):
    projects_df = projects({"approved_units": 150}, {"approved_units": 250})
    density_df = features.compute_complaint_density(
        complaints(*[{}] * count), projects_df
    )
    assert values(density_df, "paired_rate", "true_rate") == [
        (Decimal("0.50"), Decimal(true_rate))
    ]


def test_report_supports_true_rates_and_placeholder_markets():
    report_df = features.delay_features_report(
        projects({}),
        complaints({}, {}, {}),
        sales({"transaction_id": None}),
        "true_rate",
    )
    feature_cols = ("feat_complaints_per_100_units", "feat_locality_inventory_months")
    assert values(report_df, *feature_cols) == [(3, 18)]


def test_builder_history_includes_only_other_projects_completed_before_registration():
    projects_df = projects(
        completed_project("2022-01-11", project_id="first"),
        {"project_id": "same day", "registration_date": "2022-01-11"},
        {"project_id": "next day", "registration_date": "2022-01-12"},
        completed_project(
            "2022-02-01", project_id="registered late", registration_date="2023-01-01"
        ),
    )
    features_df = features.point_in_time_features(stg_projects(projects_df))
    assert values(features_df, "project_id", *FEATURES[2:5]) == [
        ("first", 0, 50, 0),
        ("next day", 10, 100, 1),
        ("registered late", 10, 100, 1),
        ("same day", 0, 50, 0),
    ]
