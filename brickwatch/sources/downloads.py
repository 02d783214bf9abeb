"""Extract records from downloaded CSV files, stored one per row and grouped by delivery folder.

Every file has its own header, so headers are resolved as data rather than as a schema.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from brickwatch.functions.csv_text import (
    split_csv_fields,
    parse_csv_header,
    split_csv_records,
    unquote,
)
from brickwatch.functions.headers import find_header_position, normalize_header_value
from brickwatch.functions.text import label_by_position
from brickwatch.operators.relational import with_pushdown_barrier
from brickwatch.sources.layouts import DEEDS, Layout

# Sort columns that put records in delivery order.
DOWNLOAD_ORDER = ("file_id", "record_no")


def _with_headers(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Add each file's ``headers``, their normalized ``names`` and target column ``positions``."""
    positions = [
        find_header_position(col("names"), layout.headers_for(t))
        for t in layout.aliases
    ]
    return (
        files_df.withColumn("headers", parse_csv_header(col("content")))
        .withColumn("names", transform("headers", normalize_header_value))
        .withColumn("positions", array(*positions))
    )


def map_headers(files_df: DataFrame, layout: Layout = DEEDS) -> DataFrame:
    """Return one row per header field of each file, with the target column it maps to, if any."""
    fields_df = _with_headers(files_df, layout).select(
        "file_id", "positions", posexplode(arrays_zip("headers", "names"))
    )
    col_no = col("pos") + 1
    target_no = array_position("positions", col_no).cast("int")
    return fields_df.select(
        "file_id",
        col_no.alias("col_no"),
        col("col.headers").alias("header_text"),
        col("col.names").alias("normalized_name"),
        label_by_position(target_no, list(layout.aliases)).alias("target_column"),
    )


def _preferred_file_ids(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Return each folder's ``file_id`` with the highest-priority name, or null if none matches."""
    priority = array_position(lit(list(layout.file_names)), col("file_name"))
    candidate = when(priority > 0, struct(priority, "file_id"))
    return files_df.groupBy("folder_id").agg(
        F.min(candidate)["file_id"].alias("file_id")
    )


def select_preferred_files(files_df: DataFrame, layout: Layout = DEEDS) -> DataFrame:
    """Select the highest-priority file in each folder, even if it is empty."""
    return files_df.join(
        _preferred_file_ids(files_df, layout).select("file_id"), "file_id", "left_semi"
    )


def extract_download_records(files_df: DataFrame, layout: Layout = DEEDS) -> DataFrame:
    """Extract raw records from ``files_df`` and map them to the layout's target columns."""
    records_df = _with_headers(files_df, layout).select(
        "file_id",
        "positions",
        posexplode(split_csv_records(col("content"))).alias("record_no", "record"),
    )
    fields_df = records_df.filter(col("record_no") > 0).withColumn(
        "fields", split_csv_fields(col("record"))
    )
    texts = transform(
        "positions", lambda position: unquote(try_element_at("fields", position))
    )
    targets = [
        col("texts")[index].alias(name) for index, name in enumerate(layout.aliases)
    ]
    return with_pushdown_barrier(fields_df, {"texts": texts}).select(
        *DOWNLOAD_ORDER, *targets
    )


def find_delivery_problems(files_df: DataFrame, layout: Layout = DEEDS) -> DataFrame:
    """Return unusable delivery folders, labeled ``no_candidate_file`` or ``no_id_column``."""
    missing_file_df = _preferred_file_ids(files_df, layout).filter(
        col("file_id").isNull()
    )
    names = transform(parse_csv_header(col("content")), normalize_header_value)
    has_id = arrays_overlap(names, lit(list(layout.headers_for(layout.key))))
    missing_id_df = select_preferred_files(files_df, layout).filter(
        ~coalesce(has_id, lit(False))
    )
    return missing_file_df.withColumn("problem", lit("no_candidate_file")).unionByName(
        missing_id_df.select(
            "folder_id", "file_id", lit("no_id_column").alias("problem")
        )
    )
