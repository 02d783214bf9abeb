"""Test builder reliability metrics against hand-calculated values."""

import datetime as dt
from decimal import Decimal

import pytest

from brickwatch.operators import builders
from brickwatch.operators.staging import stg_builders, stg_complaints, stg_projects
from tests.support import complaints, projects, table, values

pytestmark = pytest.mark.usefixtures("spark")

MEASURES = (
    "avg_delay_days",
    "avg_delay_months",
    "on_time_pct",
    "complaints_per_100_units",
)


def delivered_project(days_late, **overrides):
    return {
        "actual_completion_date": dt.date(2022, 1, 1) + dt.timedelta(days_late),
        **overrides,
    }


def scorecard(projects_df, complaints_df):
    return builders.build_builder_scorecard(
        stg_projects(projects_df), stg_complaints(complaints_df)
    )


def test_on_time_pct_includes_open_projects_in_scorecard_but_not_leaderboard():
    projects_df = projects(
        delivered_project(-10), delivered_project(0), delivered_project(41), {}
    )
    complaints_df = complaints(
        {}, {"builder_name": " ACME "}, {}, {"builder_name": "Other"}
    )
    assert values(scorecard(projects_df, complaints_df), *MEASURES) == [
        (Decimal("10.3"), Decimal("0.3"), Decimal("50.0"), Decimal("0.75"))
    ]
    assert values(
        builders.build_builder_leaderboard(projects_df, complaints_df), *MEASURES
    ) == [("10", "0.3", "66.7", Decimal("0.75"))]


def test_delay_is_undefined_for_builder_without_completed_projects():
    projects_df = projects({}, {}, {}, {"builder_name": "Too Small"})
    complaints_df = complaints()
    assert values(scorecard(projects_df, complaints_df), *MEASURES) == [
        (None, None, 0, 0)
    ]
    leaderboard_df = builders.build_builder_leaderboard(projects_df, complaints_df)
    assert values(leaderboard_df, *MEASURES) == [("N/A", "N/A", "N/A", 0)]


def test_null_complaint_rate_ranks_in_worst_quartile():
    projects_df = projects(
        *(
            delivered_project(i, builder_name=name, approved_units=i * 10)
            for i, name in enumerate("abcdef")
            for _ in range(3)
        )
    )
    result = values(
        scorecard(projects_df, complaints()), "builder_key", *builders.QUARTILES[::2]
    )
    assert result == [
        ("a", 1, 4),
        ("b", 1, 1),
        ("c", 2, 1),
        ("d", 2, 2),
        ("e", 3, 2),
        ("f", 4, 3),
    ]


def test_risk_tiers_round_half_up():
    quartiles_df = table(
        "delay_quartile int, complaint_quartile int", (1, 1), (1, 2), (2, 3), (3, 4)
    )
    assert values(builders.builder_risk_tier(quartiles_df), "risk_tier") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_complaints_repeat_per_district_but_count_once_at_builder_grain():
    projects_df = stg_projects(
        projects(*[{"district": "North"}, {"district": "South"}] * 3)
    )
    complaints_df = stg_complaints(complaints({}, {}))
    assert values(
        builders.build_builder_scorecard(projects_df, complaints_df), "total_complaints"
    ) == [(2,), (2,)]
    per_builder_df = builders.build_scorecard_per_builder(projects_df, complaints_df)
    assert values(
        per_builder_df, "district_count", "total_projects", "total_complaints"
    ) == [(2, 6, 2)]


def test_builder_ids_follow_key_order_with_nulls_last():
    projects_df = projects(
        *({"builder_name": name} for name in ("b", None, "B", "a", "b"))
    )
    result = values(
        stg_builders(stg_projects(projects_df)), "builder_id", "builder_name"
    )
    assert result == [(1, "a"), (2, "B"), (3, "b"), (4, None)]
