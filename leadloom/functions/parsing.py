"""Strict parsers for raw string columns. Malformed values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted input formats. Spark's casts alone would also accept 'NaN', '1d' or '2025-1'.
INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
TIMEZONE_PATTERN = r"Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
TIMESTAMP_PATTERN = rf"{DATE_PATTERN}([T ]{TIME_PATTERN}({TIMEZONE_PATTERN})?)?"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def _cast_sql(column: str, pattern: str, data_type: str) -> str:
    """Build a regex-validated cast as a SQL string, so catalog views can reuse it."""
    return rf"case when trim({column}) rlike r'\A{pattern}\z' then try_cast(trim({column}) as {data_type}) end"


def int_sql(column: str) -> str:
    return _cast_sql(column, INTEGER_PATTERN, "int")


def number_sql(column: str) -> str:
    cast_expr = _cast_sql(column, NUMBER_PATTERN, "double")
    return f"case when abs({cast_expr}) < double('inf') then {cast_expr} end"


def date_sql(column: str) -> str:
    return _cast_sql(column, DATE_PATTERN, "date")


def parse_int(column: str) -> Column:
    return F.expr(int_sql(column))


def parse_number(column: str) -> Column:
    return F.expr(number_sql(column))


def parse_date(column: str) -> Column:
    return F.expr(date_sql(column))


def parse_moment(text: Column | str) -> Column:
    """Parse an ISO date or timestamp into a UTC `timestamp_ntz`, regardless of the session time zone."""
    text = F.col(text) if isinstance(text, str) else text
    suffix = F.substring(text, -6, 6)
    signed_hhmm = F.replace(suffix, F.lit(":")).try_cast("int")
    offset = F.make_dt_interval(
        hours=(signed_hhmm / 100).cast("int"), mins=signed_hhmm % 100
    )
    has_offset = (suffix.startswith("+") | suffix.startswith("-")) & suffix.contains(
        ":"
    )
    local_ts = F.when(
        text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )
    return F.when(has_offset, local_ts - offset).otherwise(local_ts)
