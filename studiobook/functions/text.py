"""Text normalisation for names, emails, phones and free-text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "no value" in the studio's sheets, compared ignoring case.
NULL_TOKENS = ("n/a", "na", "null", "none", "-", "tbd")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def collapse_spaces(col) -> Column:
    """Turn each run of spaces, tabs or line breaks into one space and trim."""
    return F.trim(F.regexp_replace(_c(col), r"[ \t\r\n]+", " "))


def clean_text(col, null_tokens=NULL_TOKENS) -> Column:
    """Collapse white space; blanks and null tokens become null."""
    v = collapse_spaces(col)
    return F.when((v == "") | F.lower(v).isin(*null_tokens), F.lit(None)).otherwise(v)


def normalise_email(col) -> Column:
    """Email as it identifies a person: trimmed and lower-cased."""
    return F.lower(F.trim(_c(col)))


def normalise_name(col) -> Column:
    """Name as it is matched: white space collapsed, trimmed and lower-cased."""
    return F.lower(collapse_spaces(col))


def phone_digits(col) -> Column:
    """Only the digits of a phone number."""
    return F.regexp_replace(_c(col), r"[^0-9]", "")
