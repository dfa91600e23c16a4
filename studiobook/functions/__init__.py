"""Column expressions shared by the jobs; all run inside Spark's JVM."""

from studiobook.functions.dates import month_start, session_date
from studiobook.functions.hashing import seeded_hash
from studiobook.functions.parse import parse_booking_ref, parse_money, parse_sheet_date
from studiobook.functions.text import (
    clean_text, collapse_spaces, normalise_email, normalise_name, phone_digits,
)

__all__ = [
    "clean_text", "collapse_spaces", "month_start", "normalise_email", "normalise_name",
    "parse_booking_ref", "parse_money", "parse_sheet_date", "phone_digits",
    "seeded_hash", "session_date",
]
