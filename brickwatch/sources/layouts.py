"""Source layouts for the three datasets: accepted file names and header aliases."""

from collections.abc import Mapping
from dataclasses import dataclass

from brickwatch import tables
from brickwatch.tables import Table


@dataclass(frozen=True)
class Layout:
    """The layout of a register dataset. Use ``dataclasses.replace`` to add source-specific names.

    Attributes:
        dataset: The dataset name used in reports and in the ``listing`` column of crawled pages.
        table: The target table.
        filings: The table that holds the raw filing lines.
        file_names: Accepted CSV file names, in priority order.
        landing_name: The entry in ``file_names`` used when writing received filings.
        aliases: Normalized header aliases for each target column, in priority order. An exact
            match on the target column name takes precedence over all aliases.
        resends_lines: Whether the source may resend a line with the same line number.
    """

    dataset: str
    table: Table
    filings: Table
    file_names: tuple[str, ...]
    landing_name: str
    aliases: Mapping[str, tuple[str, ...]]
    resends_lines: bool = False

    @property
    def key(self) -> str:
        """The target column that identifies a record."""
        return self.table.key[0]

    def headers_for(self, target: str) -> tuple[str, ...]:
        """Return all headers that map to ``target``, in priority order."""
        return (target, *self.aliases[target])


PROJECTS = Layout(
    "projects",
    tables.PROJECTS,
    tables.PROJECT_FILINGS,
    file_names=("projects.csv",),
    landing_name="projects.csv",
    # Header variants seen in the published project register.
    aliases={
        "project_id": (
            "project_registration_no",
            "reg_no",
            "project_registration_number",
            "registration_no",
        ),
        "project_name": ("name_of_project", "project", "scheme_name"),
        "builder_name": (
            "promoter_name",
            "developer_name",
            "builder",
            "applicant_name",
            "promoter",
        ),
        "district": ("dist",),
        "locality": ("mandal", "area", "location", "village", "mandal_name"),
        "project_type": ("type_of_project", "category"),
        "approved_units": (
            "total_no_of_units",
            "no_of_units",
            "units",
            "total_units",
            "number_of_units",
        ),
        "registration_date": ("date_of_registration", "reg_date", "approved_date"),
        "expected_completion_date": (
            "proposed_date_of_completion",
            "completion_date",
            "proposed_completion",
            "expected_completion",
        ),
        "actual_completion_date": (
            "actual_date_of_completion",
            "actual_completion",
            "completion_actual",
        ),
        "project_status": ("status", "current_status"),
    },
)

COMPLAINTS = Layout(
    "complaints",
    tables.COMPLAINTS,
    tables.COMPLAINT_FILINGS,
    file_names=("complaints.csv",),
    landing_name="complaints.csv",
    # Header variants seen in the published complaint register.
    aliases={
        "complaint_id": ("complaint_no", "case_no", "complaint_number", "id"),
        "builder_name": (
            "respondent_name",
            "opposite_party",
            "promoter_name",
            "builder",
        ),
        "project_name": ("project", "subject"),
        "complaint_category": ("category", "nature_of_complaint"),
        "complaint_date": ("filing_date", "date_of_filing", "date"),
        "resolution_status": ("disposal_status", "status", "case_status", "outcome"),
        "days_to_resolution": ("days_taken", "resolution_days", "time_taken"),
    },
)

DEEDS = Layout(
    "deeds",
    tables.SALES,
    tables.DEED_FILINGS,
    file_names=("property_registrations.csv", "transactions.csv", "registrations.csv"),
    landing_name="transactions.csv",
    # Header variants that registry offices use for sale deeds.
    aliases={
        "transaction_id": (
            "document_no",
            "doc_no",
            "registration_doc_no",
            "document_number",
            "reg_doc_no",
        ),
        "locality": (
            "village_locality",
            "village",
            "area",
            "mandal",
            "sub_registrar_office",
        ),
        "district": ("district_name", "dist"),
        "registration_date": ("date_of_registration", "reg_date", "doc_date"),
        "area_sqft": (
            "extent_sqft",
            "property_area",
            "area_in_sqft",
            "built_up_area",
            "extent",
        ),
        "total_price_inr": (
            "consideration_amount",
            "market_value",
            "consideration_value",
            "amount",
        ),
        "property_type": ("property_nature", "nature", "schedule_type"),
    },
    resends_lines=True,
)

ALL = (PROJECTS, COMPLAINTS, DEEDS)
