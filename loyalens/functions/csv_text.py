"""Strict CSV parsing for string columns.

Spark's CSV parser and casts are lenient: they repair malformed quotes, trim whitespace and accept ``2026`` as
a date. These expressions enforce a strict format for each type so that malformed values can be reported.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Matches one RFC 4180 field. Possessive quantifiers keep matching linear on long or malicious input.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into unquoted fields. Return null if the line is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.rlike(r'["\r\n]'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def _get_type_pattern(data_type: DataType) -> str:
    match data_type:
        case LongType():
            return r"-?[0-9]++"
        case DoubleType():
            return r"-?[0-9]++(?:\.[0-9]++)?"
        case DecimalType(precision=precision, scale=scale) if 0 < scale < precision:
            return rf"-?[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{1,{scale}}})?"
        case DateType():
            return _DATE_PATTERN
        case TimestampNTZType():
            return f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?"
    raise ValueError(f"No text format is defined for {data_type.simpleString()}.")


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Return null if it is empty, malformed, out of range or an invalid date."""
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    if isinstance(data_type, IntegerType):
        # Range-check as a long first: ids often overflow int, and an overflowing cast throws internally, which is slow.
        long_value = parse_value(text, LongType())
        return F.when(long_value.between(-(2**31), 2**31 - 1), text.cast(data_type))
    return F.when(
        text.rlike(rf"\A{_get_type_pattern(data_type)}\z"), text.try_cast(data_type)
    )
