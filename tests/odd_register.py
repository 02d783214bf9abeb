"""Generate a small register dataset of edge cases: nulls, ties, duplicates and skewed keys.

All names and malformed values are synthetic test data.
"""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import write_table

BUILDERS = [
    *["Giant Homes"] * 12,
    *(
        "giant homes",
        " GIANT HOMES ",
        "Giant Homes\t",
        "Émile & Fils",
        "ÉMILE & FILS",
        "",
        None,
    ),
    *(f"Builder {letter}" for letter in "ABCDEFGHIJKLMN"),
]
LOCALITIES = [*["Center"] * 4, "center", " Center", "Hill", "Lake ", "వెలుగు", "", None]
DISTRICTS = ["North", "North", "North", "South", "Metro", None]
STATUSES = [
    *["completed"] * 4,
    "ongoing",
    "ongoing",
    "new_launch",
    "lapsed",
    "Completed",
    None,
]
UNIT_PRICES = [None, 0, "499.99", 500, "1000.50", "1000.49", 100_000, "100000.01"]

NAME_TEXTS = [
    *BUILDERS,
    "\xa0o'vel a-b 3rd\t",
    'the "best", \\ homes',
    "two\nlines",
    "  ",
]
DATE_TEXTS = [
    *(
        "02-01-2020",
        "2/1/2020",
        " 2020-1-2\xa0",
        "29/02/2020",
        "2021-11-30",
        "15-8-2023",
    ),
    *(
        "29/02/2021",
        "12/31/2020",
        "2020/01/02",
        "2-1/2020",
        "2.1.2020",
        "2020-01-02 10:00",
    ),
    *("02-01-20", "soon", " ", None),
]
COUNT_TEXTS = [
    "12",
    " 1,200 ",
    "12.5",
    "-12.5",
    "1e2",
    "2147483648",
    "n/a",
    "nan",
    "",
    None,
]
AREA_TEXTS = [*["1,000", "800", "1250.555"] * 4, "8", "0", "-5", "1e10", "nil", None]
AMOUNT_TEXTS = [
    *["61,20,000", "₹ 61.2 L", "45l", "6.12E+06", "+800100.", "\t5000000.005"] * 2,
    *("8001", "0.61 Cr", "45 Lakh", "0", "-4000000", "9" * 22, "Infinity", "L", None),
]
STATUS_TEXTS = [
    "Completed",
    "Incomplete",
    "UNDER work",
    "Registered",
    "Revoked",
    " Stalled",
    None,
]

# Maps (filings table, ID header) to the remaining headers and the raw values to sample for each.
FILINGS = {
    ("project_filings", "project_registration_no"): {
        "name_of_project": NAME_TEXTS,
        "promoter_name": NAME_TEXTS,
        "dist": DISTRICTS,
        "area": ["2 acres", " ", None],
        "mandal": LOCALITIES,
        "type_of_project": [" Residential", "mixed", None],
        "total_no_of_units": COUNT_TEXTS,
        "date_of_registration": DATE_TEXTS[:6] * 3 + DATE_TEXTS,
        "proposed_date_of_completion": DATE_TEXTS,
        "actual_date_of_completion": DATE_TEXTS,
        "current_status": STATUS_TEXTS,
        "remarks": [
            'said "no",\r\nthen left',
            "ends in \\",
            "a\rb",
            '"',
            "#1",
            "x" * 70_000,
            None,
        ],
    },
    ("complaint_filings", "case_no"): {
        "respondent_name": NAME_TEXTS,
        "subject": NAME_TEXTS,
        "nature_of_complaint": ["Late handover", None],
        "date_of_filing": DATE_TEXTS,
        "disposal_status": ["pending", "Pending ", "resolved", None],
        "days_taken": COUNT_TEXTS,
    },
    ("deed_filings", "document_no"): {
        "village_locality": LOCALITIES,
        "district_name": DISTRICTS,
        "doc_date": DATE_TEXTS,
        "extent_sqft": AREA_TEXTS,
        "consideration_amount": AMOUNT_TEXTS,
        "market_value": AMOUNT_TEXTS,
        "price_per_sqft": ["1", None],
        "property_nature": ["Flat ", None],
    },
}


def write_filings(data_dir, name, headers, rows):
    """Write ``(line_no, *fields)`` tuples to Parquet as the filings table ``name``."""
    columns = {
        "line_no": pa.array([row[0] for row in rows], pa.int64()),
        "received_at": pa.array(
            [dt.datetime(2026, 1, 1)] * len(rows), pa.timestamp("us")
        ),
    }
    for index, header in enumerate(headers, start=1):
        columns[header] = pa.array([row[index] for row in rows], pa.string())
    pq.write_table(pa.table(columns), Path(data_dir, f"{name}.parquet"))


def write(data_dir, size=400):
    """Write all tables to ``data_dir``, with about ``size`` projects."""
    rng = random.Random(7)
    choice = rng.choice

    def random_date(first_year):
        date = dt.date(first_year, 1, 1) + dt.timedelta(days=30 * rng.randrange(50))
        return choice([date] * 9 + [None])

    def make_project():
        builder = choice(BUILDERS)
        due_date = random_date(2021)
        # Correlate delay with builder so the delay models have a signal to learn.
        days_late = 30 * (BUILDERS.index(builder) % 7 - 2 + rng.randint(-4, 4))
        completion_date = due_date and due_date + dt.timedelta(days_late)
        return {
            "project_name": choice(["Lake View", None]),
            "builder_name": builder,
            "district": choice(DISTRICTS),
            "locality": choice([*LOCALITIES, "Unsold"]),
            "project_type": choice(["residential", "Mixed", None]),
            "approved_units": choice([0, 1, 8, 40, 333, -20, None]),
            "registration_date": random_date(2019),
            "expected_completion_date": due_date,
            "actual_completion_date": choice(
                [*[completion_date] * 6, random_date(2019), None, None]
            ),
            "project_status": choice(STATUSES),
            "launch_price_psf": choice([None, 0, rng.randrange(3_000, 9_000)]),
        }

    def make_complaint():
        return {
            "builder_name": choice([*BUILDERS[:-6], "No Projects"]),
            "complaint_date": random_date(2020),
            "resolution_status": choice(["pending", "Pending", "resolved", None]),
            "days_to_resolution": choice([None, -3, 0, 2, 2_147_483_647]),
        }

    def make_sale():
        return {
            "locality": choice([*LOCALITIES, "Unbuilt"]),
            "district": choice(DISTRICTS),
            "registration_date": choice(
                [random_date(2019)] * 50 + ["1998-03-31", "2027-01-01"]
            ),
            "total_price_inr": choice([None, 0, "50000.00", "99999999999999.99"]),
            "price_per_sqft": choice(
                [choice(UNIT_PRICES), *[rng.randrange(20_000, 90_000) / 10] * 3]
            ),
        }

    write_table(data_dir, "registered_projects", [make_project() for _ in range(size)])
    write_table(
        data_dir, "builder_complaints", [make_complaint() for _ in range(size // 2)]
    )
    write_table(
        data_dir, "property_registrations", [make_sale() for _ in range(size * 3)]
    )
    write_table(data_dir, "listing_pages", [])
    write_table(data_dir, "deed_downloads", [])
    for (name, id_header), values_by_header in FILINGS.items():
        rows = []
        for line_no in rng.sample(range(10 * size), size):
            random_id = str(rng.randrange(5 * size))
            record_id = choice(
                [*[random_id] * 12, f"\xa0{random_id} ", *["7"] * 5, "nan", " ", None]
            )
            rows.append((line_no, record_id, *map(choice, values_by_header.values())))
        duplicate_rows = rows[: size // 10] if name == "deed_filings" else []
        write_filings(
            data_dir, name, [id_header, *values_by_header], rows + duplicate_rows
        )
    return str(data_dir)
