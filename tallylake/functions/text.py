"""String helpers for parsing numbers, normalizing match keys and splitting CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Matches a comma and the following field. RFC 4180 escapes a quote inside a quoted field by doubling it.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number as a double. Unlike a bare cast, this rejects "NaN", "12d" and padded values."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def email_key(email: Column) -> Column:
    """Trim and lowercase an email address. Return null if the result is empty."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def phone_key(phone: Column) -> Column:
    """Normalize a phone number to its digits. Return null if there are too few for a reliable match."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of unquoted fields. Fields with malformed quoting are left unchanged."""

    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def csv_field_count(line: Column) -> Column:
    """Count the fields in a CSV line. Commas inside quotes are not treated as delimiters."""
    return F.array_size(split_csv_line(line))
