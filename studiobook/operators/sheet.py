"""From raw spreadsheet rows to typed, validated, de-duplicated staging rows.

Spreadsheet exports arrive as text: every cell is a string, headers vary by
branch, and booking references, dates and totals come in many layouts.  These
operators take such rows step by step to one trusted row per booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studiobook.functions import (
    clean_text, collapse_spaces, parse_booking_ref, parse_money, parse_sheet_date,
)
from studiobook.schemas import SHEET_COLUMNS, SHEET_ROWS
from studiobook.sources.tables import conform

# Columns a batch cannot be loaded without.
REQUIRED_COLUMNS = ("booking_ref", "email", "booking_date", "total")

# Text columns that carry cell values (everything but the lineage columns).
VALUE_COLUMNS = SHEET_COLUMNS[2:]

# Rejection reasons in the order they are listed.
REASONS = ("missing_ref", "missing_email", "bad_email", "missing_date",
           "missing_total", "negative_total")

# One '@' with text before it, a dot somewhere after it, and no spaces.
EMAIL_PATTERN = r"^[^@ ]+@[^@ ]*\.[^@ ]*\z"


def header_key(header: str) -> str:
    """A header as it is matched: trimmed, lower case, spaces and hyphens as ``_``."""
    return header.strip().lower().replace(" ", "_").replace("-", "_")


def map_columns(df: DataFrame, canonical=SHEET_COLUMNS,
                required=REQUIRED_COLUMNS) -> DataFrame:
    """Rename a sheet's own headers to the canonical names.

    Unknown columns are dropped, a missing optional column comes out null and
    a missing required column fails with an error that names it.
    """
    found: dict[str, str] = {}
    for header in df.columns:
        key = header_key(header)
        if key in canonical and key not in found:
            found[key] = header
    missing = [c for c in required if c not in found]
    if missing:
        raise ValueError(f"sheet batch lacks required columns: {', '.join(missing)}")
    cols = [F.col(f"`{found[c]}`").alias(c) if c in found
            else F.lit(None).cast("string").alias(c) for c in canonical]
    return df.select(*cols)


def conform_batch(df: DataFrame, schema=SHEET_ROWS) -> DataFrame:
    """Bring a batch written under an older layout to the current sheet schema."""
    return conform(df, schema)


def clean_sheet_rows(rows: DataFrame) -> DataFrame:
    """Normalise white space, blanks and null tokens; lower-case emails."""
    cols = [F.col("source_file"), F.col("source_row")]
    for c in VALUE_COLUMNS:
        v = clean_text(c)
        cols.append((F.lower(v) if c == "email" else v).alias(c))
    return rows.select(*cols)


def coerce_sheet_types(cleaned: DataFrame) -> DataFrame:
    """Parse booking_ref, booking_date and total; failures become null."""
    return cleaned.select(
        "source_file", "source_row",
        parse_booking_ref("booking_ref").alias("booking_ref"),
        "customer_name", "email", "phone", "package_name", "addons",
        parse_sheet_date("booking_date").alias("booking_date"),
        parse_money("total").alias("total"),
        "status", "remarks")


def validate_rows(typed: DataFrame) -> DataFrame:
    """Append ``reasons`` (every rule the row breaks, in order) and ``valid``."""
    email = F.col("email")
    checks = [
        F.col("booking_ref").isNull(),
        email.isNull(),
        email.isNotNull() & ~email.rlike(EMAIL_PATTERN),
        F.col("booking_date").isNull(),
        F.col("total").isNull(),
        F.col("total") < 0,
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, REASONS)]))
    return (typed.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0))


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the check columns, rejected rows with their reasons)."""
    valid = validated.where("valid").drop("valid", "reasons")
    rejected = validated.where(~F.col("valid")).drop("valid")
    return valid, rejected


def dedupe_latest(valid: DataFrame, key: str = "booking_ref",
                  order=("source_file", "source_row")) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` values.

    An aggregation rather than a window: each task keeps only its own latest
    row per key before the shuffle, so a key repeated in many files costs no
    more than one row per task.
    """
    rest = [c for c in valid.columns if c != key and c not in order]
    latest = F.max(F.struct(*order, *rest)).alias("_latest")
    return (valid.groupBy(key).agg(latest)
            .select(F.col(f"_latest.{order[0]}").alias(order[0]),
                    *[F.col(f"_latest.{c}").alias(c) for c in order[1:]],
                    F.col(key), *[F.col(f"_latest.{c}").alias(c) for c in rest])
            .select(*valid.columns))


def addon_pieces(staged: DataFrame, key: str = "booking_ref") -> DataFrame:
    """One row per non-empty comma-separated piece of each add-on cell."""
    return (staged.where(F.col("addons").isNotNull())
            .select(key, F.explode(F.split("addons", ",")).alias("piece"))
            .select(key, collapse_spaces("piece").alias("piece"))
            .where(F.col("piece") != ""))


def explode_addons(staged: DataFrame, addons: DataFrame,
                   key: str = "booking_ref") -> tuple[DataFrame, DataFrame]:
    """Bridge rows (key, addon_id, quantity) and the unmatched names with counts.

    A piece matches the add-on whose trimmed name is equal ignoring case;
    repeats of one add-on in a cell add to its quantity.
    """
    pieces = addon_pieces(staged, key).withColumn("_name", F.lower("piece"))
    catalogue = addons.select("addon_id", F.lower(F.trim("name")).alias("_name"))
    matched = pieces.join(catalogue, "_name")
    bridge = (matched.groupBy(key, "addon_id")
              .agg(F.count("*").alias("quantity")))
    unmatched = (pieces.join(catalogue, "_name", "left_anti")
                 .groupBy(F.col("piece").alias("addon_name"))
                 .agg(F.count("*").alias("n_pieces")))
    return bridge, unmatched


def batch_counts(validated: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per source file: rows read, rejected, superseded by a later row, loaded."""
    per_file = validated.groupBy("source_file").agg(
        F.count("*").alias("rows_read"),
        F.count_if(~F.col("valid")).alias("rows_rejected"),
        F.count_if("valid").alias("_valid"))
    chosen = loaded.groupBy("source_file").agg(F.count("*").alias("rows_loaded"))
    return (per_file.join(chosen, "source_file", "left")
            .select("source_file", "rows_read", "rows_rejected",
                    (F.col("_valid") - F.coalesce("rows_loaded", F.lit(0)))
                    .alias("rows_superseded"),
                    F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded")))
