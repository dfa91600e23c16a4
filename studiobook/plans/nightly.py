"""The nightly job: sheets and app changes become the next published state.

All tables of a night are written below one fresh version folder, whose manifest
comes last.  A run that fails therefore leaves the last complete state in place,
and the next run starts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studiobook.operators import changes as change_ops
from studiobook.plans import loading, summaries
from studiobook.plans.changes import APPLY_CHANGES_TEMPLATE
from studiobook.plans.common import Tables
from studiobook.schemas import BOOKING_ADDON_LINES, CUSTOMERS, LOADED_BOOKINGS
from studiobook.session import new_work_dir
from studiobook.sources.sinks import write_snapshot
from studiobook.sources.tables import conform
from studiobook.sources.versions import commit_version, latest_version, new_version

# Reference SQL (DuckDB).
_NIGHTLY_PARTS = f"""
loaded AS ({loading.ETL_LOAD_BOOKINGS_SQL}),
dated AS (SELECT *, CAST(booking_date AS TIMESTAMP) AS session_at FROM loaded),
applied AS ({APPLY_CHANGES_TEMPLATE.format(stored="dated", change_filter="TRUE")})
"""

NIGHTLY_REFRESH_SQL = f"""
WITH {_NIGHTLY_PARTS}
SELECT a.booking_id, a.customer_id, a.package_id, CAST(a.session_at AS DATE) AS booking_date, a.total,
       a.status, CASE WHEN a.last_change_id IS NULL THEN l.origin ELSE 'app' END AS origin
FROM applied a LEFT JOIN loaded l USING (booking_id)
"""

TRACE_BOOKING_VALUES_SQL = f"""
WITH {_NIGHTLY_PARTS}, staged AS ({loading.DEDUPE_SHEET_ROWS_SQL}),
c AS (SELECT DISTINCT * FROM booking_changes),
f AS (SELECT booking_id, field FROM applied, (SELECT unnest(
        ['customer_id', 'package_id', 'booking_date', 'total', 'status']) AS field)),
k AS (SELECT f.booking_id, f.field, arg_max(c.change_id, (c.changed_at, c.change_id)) AS change_id
      FROM f JOIN c ON c.booking_id = f.booking_id AND (c.op = 'insert' OR c.op = 'update' AND
        CASE f.field WHEN 'customer_id' THEN c.customer_id IS NOT NULL
                     WHEN 'package_id' THEN c.package_id IS NOT NULL
                     WHEN 'booking_date' THEN c.session_at IS NOT NULL
                     WHEN 'total' THEN c.total IS NOT NULL ELSE c.status IS NOT NULL END)
      GROUP BY ALL)
SELECT f.booking_id, f.field,
       CASE WHEN k.change_id IS NOT NULL THEN 'app' WHEN s.booking_ref IS NOT NULL THEN 'sheet'
            ELSE 'table' END AS source, k.change_id,
       CASE WHEN k.change_id IS NULL THEN s.source_file END AS source_file,
       CASE WHEN k.change_id IS NULL THEN s.source_row END AS source_row
FROM f LEFT JOIN k USING (booking_id, field) LEFT JOIN staged s ON s.booking_ref = f.booking_id
"""


def _with_session(loaded: DataFrame) -> DataFrame:
    """Loaded bookings in the layout that changes apply to."""
    return loaded.withColumn("session_at", F.col("booking_date").cast("timestamp_ntz"))


def apply_to_loaded(loaded: DataFrame, changes: DataFrame) -> DataFrame:
    """Loaded bookings after the app's changes, which win over sheets."""
    applied = change_ops.apply_changes(_with_session(loaded), changes)
    rows = applied.join(loaded.select("booking_id", "origin"), "booking_id", "left")
    return conform(rows.select(
        "booking_id", "customer_id", "package_id", F.to_date("session_at").alias("booking_date"),
        "total", "status", F.when(F.col("last_change_id").isNull(), F.col("origin"))
        .otherwise("app").alias("origin")), LOADED_BOOKINGS)


def load_night(spark: SparkSession, root: str, version: str, state: str | None) -> loading.LoadResult:
    """Load the folder's sheets onto the last complete state, or onto its tables at first."""
    t = Tables(spark, root)
    last = latest_version(spark, state) if state else None
    bookings, customers, lines = t.bookings, t.customers, t.booking_addon_lines
    if last:
        bookings, customers, lines = (
            spark.read.schema(schema).parquet(f"{last}/{name}") for name, schema in (
                ("bookings", LOADED_BOOKINGS), ("load/customers", CUSTOMERS),
                ("load/booking_addon_lines", BOOKING_ADDON_LINES)))
    return loading.load_sheet_batch(t.sheet_rows, bookings, customers, t.packages, t.addons, lines,
                                    f"{version}/load")


def nightly_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Load the sheets, apply the app's changes, and publish all tables of the night as one.

    A version below ``state`` holds the bookings, the load with customers, add-on
    lines and rejected rows, and the monthly artifacts; :func:`read_state` reads the
    newest complete one.  Running it again on the same input publishes the same rows.
    """
    t = Tables(spark, root)
    state = state or new_work_dir(spark, "nightly")
    version = new_version(state)
    load = load_night(spark, root, version, state)
    bookings = write_snapshot(apply_to_loaded(load.bookings, t.booking_changes), f"{version}/bookings")
    dated = _with_session(bookings).where(F.col("session_at").isNotNull())
    summaries.store_artifacts(dated, load.addon_lines, t.addons, version)
    commit_version(spark, version, artifacts=",".join(summaries.ARTIFACTS))
    return bookings


def read_state(spark: SparkSession, state: str, name: str) -> DataFrame:
    """Table ``name`` of the newest complete night, such as bookings or load/customers."""
    version = latest_version(spark, state)
    if version is None:
        raise FileNotFoundError(f"no complete state below {state}")
    return spark.read.parquet(f"{version}/{name}")


def trace_values(loaded: DataFrame, staged: DataFrame, changes: DataFrame) -> DataFrame:
    """What last set each field of each booking: a change, a sheet row, or the table itself.

    The fold of a booking's changes already holds the latest one per field.
    """
    folds = change_ops.folds_after(_with_session(loaded), changes).where(change_ops.is_present())
    names = {"session_at": "booking_date"}
    fields = F.array(*[F.struct(
        F.lit(names.get(f, f)).alias("field"), change_ops.setting_change(f).alias("change_id"))
        for f in change_ops.FIELDS])
    rows = staged.select(F.col("booking_ref").alias("booking_id"), "source_file", "source_row")
    app = F.col("change_id").isNotNull()
    # Sheet rows are joined per booking, before each becomes a row per field.
    return folds.select("booking_id", fields.alias("fields")).join(rows, "booking_id", "left").select(
        "booking_id", F.explode("fields").alias("f"), "source_file", "source_row").select(
        "booking_id", "f.*", "source_file", "source_row").select(
        "booking_id", "field",
        F.when(app, "app").when(F.col("source_file").isNotNull(), "sheet").otherwise("table")
        .alias("source"), "change_id",
        *[F.when(~app, F.col(c)).alias(c) for c in ("source_file", "source_row")])


def trace_booking_values(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the origin of every value in the nightly booking table."""
    folder = out or new_work_dir(spark, "value-trace")
    load = load_night(spark, root, folder, None)
    return write_snapshot(trace_values(load.bookings, load.staged, Tables(spark, root).booking_changes),
                          f"{folder}/trace")
