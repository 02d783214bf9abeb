"""Parse CSV documents stored in a string column, one whole file per row.

``from_csv`` parses a single record with a known schema. These expressions split a whole document
with any number of columns without leaving the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from brickwatch.functions.text import has_content

# An opening quote is recognized only at the start of a field. Possessive quantifiers keep matching
# linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?:\A\ufeff)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)[\r\n]*+"


def split_csv_records(document: Column) -> Column:
    """Split ``document`` into non-blank records, dropping any leading byte order mark."""
    return F.filter(regexp_extract_all(document, lit(_RECORD_PATTERN), 1), has_content)


def split_csv_fields(record: Column) -> Column:
    """Split ``record`` into an array of fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field returned by :func:`split_csv_fields`."""
    inner = regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_csv_header(document: Column) -> Column:
    """Return the unquoted fields of the first non-blank record, or null if there is none."""
    header_pattern = rf"(?U)\A\ufeff?+(?:[^\S\r\n]*+[\r\n])*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
    record = regexp_extract(document, header_pattern, 1)
    return when(has_content(record), transform(split_csv_fields(record), unquote))
