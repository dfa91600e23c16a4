"""Parsers for the typed fields of spreadsheet rows; failures become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from studiobook.schemas import MONEY

# Day zero of spreadsheet date serials: serial n is this date plus n days.
SHEET_EPOCH = "1899-12-30"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_booking_ref(col) -> Column:
    """``BK-123``, ``bk-123`` or ``123`` as a bigint; anything else is null."""
    digits = F.regexp_replace(_c(col), r"^(?i)bk-", "")
    return F.when(digits.rlike(r"^[0-9]{1,18}\z"), digits.cast("bigint"))


def parse_sheet_date(col) -> Column:
    """The first date layout that fits, else null.

    Layouts: ``yyyy-MM-dd``; ``yyyy-MM-dd HH:mm:ss`` (its date); ``MM/dd/yyyy``;
    ``dd-Mon-yyyy`` with an English month in any case; a day serial of 4 to 6
    digits.  Impossible calendar dates are null.
    """
    s = _c(col)
    return (
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
               F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
              F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
              F.try_to_date(s, "MM/dd/yyyy"))
        .when(s.rlike(r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z"),
              F.try_to_date(s, "dd-MMM-yyyy"))
        .when(s.rlike(r"^[0-9]{4,6}\z"),
              F.date_add(F.lit(SHEET_EPOCH).cast("date"), s.cast("int")))
    )


def parse_money(col) -> Column:
    """Money such as ``$1,250.00``, ``PHP 1,250`` or ``-20.5`` as decimal(18,2).

    A leading ``$`` or ``PHP`` (any case) with the spaces after it and every
    comma are removed; what is left must be an optional ``-``, digits and
    optionally a point with one or two digits.
    """
    s = F.regexp_replace(F.regexp_replace(_c(col), r"^(\$|[Pp][Hh][Pp]) *", ""), ",", "")
    return F.when(s.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?\z"), s.try_cast(MONEY))
