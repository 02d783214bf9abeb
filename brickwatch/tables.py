"""Warehouse table definitions: names, schemas and primary keys."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Attributes:
        name: Table name. The data is stored at ``<warehouse>/<name>.parquet``.
        columns: Schema as a DDL string. If omitted, readers infer the schema from the files.
        key: Primary key columns. Required for appends and merges.
    """

    name: str
    columns: str | None = None
    key: tuple[str, ...] = ()


LOADED_AT = "_loaded_at"

PROJECTS = Table(
    "registered_projects",
    """
    project_id string, project_name string, builder_name string, district string,
    locality string, project_type string, approved_units int, registration_date date,
    expected_completion_date date, actual_completion_date date, project_status string,
    launch_price_psf decimal(10,2), _loaded_at timestamp_ntz
    """,
    key=("project_id",),
)

COMPLAINTS = Table(
    "builder_complaints",
    """
    complaint_id string, builder_name string, project_name string, complaint_category string,
    complaint_date date, resolution_status string, days_to_resolution int,
    _loaded_at timestamp_ntz
    """,
    key=("complaint_id",),
)

SALES = Table(
    "property_registrations",
    """
    transaction_id string, locality string, district string, registration_date date,
    area_sqft decimal(12,2), total_price_inr decimal(16,2), price_per_sqft decimal(10,2),
    property_type string, _loaded_at timestamp_ntz
    """,
    key=("transaction_id",),
)

# Filings hold raw strings under the source's column names, so no schema is declared.
PROJECT_FILINGS = Table("project_filings")
COMPLAINT_FILINGS = Table("complaint_filings")
DEED_FILINGS = Table("deed_filings")

LISTING_PAGES = Table(
    "listing_pages",
    """
    page_id bigint, crawl_id bigint, listing string, page_no int, url string,
    fetched_at timestamp_ntz, html string
    """,
)

DEED_DOWNLOADS = Table(
    "deed_downloads",
    "file_id bigint, folder_id bigint, file_name string, received_at timestamp_ntz, content string",
)

SCORECARD = Table("mart_builder_scorecard")
PRICE_FAIRNESS = Table("mart_price_fairness")
DELAY_FEATURES = Table("mart_delay_features")

# Supply and demand rows for an unknown locality never match in the join, so the key includes
# the launch count to distinguish them.
SUPPLY_DEMAND = Table(
    "mart_supply_demand",
    key=("locality", "district", "report_quarter", "projects_launched"),
)

MARTS = (SCORECARD, SUPPLY_DEMAND, PRICE_FAIRNESS, DELAY_FEATURES)

DOWNLOAD_PROBLEMS = Table("download_problems")
QUALITY_REPORT = Table("quality_report")

# Quarter is the leading key column, so a batch of recent sales touches only the last segments.
QUARTERLY_DEMAND = Table("quarterly_demand", key=("registration_quarter", "locality"))
COMPLAINT_RATES = Table("complaint_rates", key=("builder_key",))
PRICE_BENCHMARKS = Table("price_benchmarks")
LAUNCH_PRICE_ALERTS = Table("launch_price_alerts")
