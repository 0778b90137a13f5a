"""Strict CSV field parsing and name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattpath.functions.numeric import ColumnOrName, as_column

# Possessive quantifiers keep matching linear in time on very long malformed lines.
_FIELD_PATTERN = r'( *+(?:"[^"]*+")++ *+|[^,]*+),'
_QUOTED_PATTERN = r'(?s)\A"(.*)"\z'
_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_blank(line: ColumnOrName) -> Column:
    """Return true for strings that are empty or contain only spaces."""
    return F.trim(line) == ""


def split_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line on unquoted commas, preserving the quotes around fields."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(as_column(line).contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",")
    )


def field_text(field: Column) -> Column:
    """Strip surrounding quotes and spaces from a field."""
    return F.trim(F.regexp_replace(F.trim(field), _QUOTED_PATTERN, "$1"))


def is_plain_numeric(line: ColumnOrName) -> Column:
    """Return true for lines containing only digits, decimal points, signs and commas.

    Their fields are safe to cast directly. On other text, a cast would also accept ``NaN``,
    ``Inf``, ``0x1p3`` and ``12d``.
    """
    return ~as_column(line).rlike("[^0-9.,+-]")


def field_integer(field: Column, bare: Column) -> Column:
    """Parse a field as a long; null if it has a decimal point, overflows or is not numeric."""
    return _extract_numeric_text(field, _INTEGER_PATTERN, bare).try_cast("long")


def field_decimal(field: Column, bare: Column) -> Column:
    """Parse a field as a double; null unless it is an ASCII decimal with an optional exponent."""
    return _extract_numeric_text(field, _DECIMAL_PATTERN, bare).try_cast("double")


def _extract_numeric_text(field: Column, pattern: str, bare: Column) -> Column:
    extracted = F.regexp_extract(field, rf'\A *+("?+) *+({pattern}) *+\1 *+\z', 2)
    return F.when(bare, field).otherwise(extracted)


def normalize_policy_name(policy: ColumnOrName) -> Column:
    """Trim and lowercase a logged policy name, defaulting to ``unknown`` if null or blank."""
    name = F.lower(F.trim(policy))
    return F.when(name != "", name).otherwise("unknown")
