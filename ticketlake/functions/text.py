"""String normalization helpers. Only spaces are trimmed; tabs and other whitespace are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def standard_status(text: Column | str) -> Column:
    """Trim and uppercase a status."""
    return F.upper(F.trim(text))


def standard_email(text: Column | str) -> Column:
    """Trim and lowercase an email address."""
    return F.lower(F.trim(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces. Returns null for null input."""
    return F.trim(text) == ""


def is_missing(text: Column | str) -> Column:
    """Check whether the text is null or blank. Never returns null."""
    return F.isnull(text) | is_blank(text)


def blank_to_null(text: Column | str) -> Column:
    """Trim the text and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if none are true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase sequences of letters. Returns an empty array for null input."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )
