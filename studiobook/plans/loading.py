"""Loading spreadsheet exports into the booking table.

The steps are separate jobs so each can be inspected, and :func:`load_sheet_batch`
runs them all as one load that stores every intermediate table it promises:
typed staging rows, a quarantine of rejected rows, new customer accounts, the
add-on bridge of sheet bookings, per-file counts and the new booking table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studiobook.functions import normalise_email, normalise_name
from studiobook.functions import session_date
from studiobook.operators import customers as cust_ops
from studiobook.operators import reports, sheet
from studiobook.plans.common import Tables
from studiobook.schemas import CUSTOMERS, LOADED_BOOKINGS, TYPED_SHEET_ROWS
from studiobook.session import new_work_dir
from studiobook.sources import tables
from studiobook.sources.sinks import write_snapshot
from studiobook.sources.tables import by_booking, conform, distinct_bookings
from studiobook.sources.versions import commit_version, latest_version, new_version

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the sheet steps.

_CLEAN = """CASE WHEN {v} = '' OR lower({v}) IN ('n/a','na','null','none','-','tbd')
               THEN NULL ELSE {v} END"""


def _clean_sql(col: str) -> str:
    v = f"trim(regexp_replace({col}, '[ \\t\\r\\n]+', ' ', 'g'), ' ')"
    return _CLEAN.format(v=v)


CLEAN_SHEET_ROWS_SQL = "SELECT source_file, source_row, " + ", ".join(
    (f"lower({_clean_sql(c)}) AS {c}" if c == "email" else f"{_clean_sql(c)} AS {c}")
    for c in sheet.VALUE_COLUMNS) + " FROM sheet_rows"

COERCE_SHEET_TYPES_SQL = f"""
WITH c AS ({CLEAN_SHEET_ROWS_SQL}),
r AS (SELECT *, regexp_replace(booking_ref, '^[Bb][Kk]-', '') AS ref_digits,
             replace(regexp_replace(total, '^(\\$|[Pp][Hh][Pp]) *', ''), ',', '') AS money
      FROM c)
SELECT source_file, source_row,
  CASE WHEN regexp_full_match(ref_digits, '[0-9]{{1,18}}') THEN CAST(ref_digits AS BIGINT) END
    AS booking_ref,
  customer_name, email, phone, package_name, addons,
  CASE
    WHEN regexp_full_match(booking_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      THEN CAST(try_strptime(booking_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(booking_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN CAST(try_strptime(booking_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    WHEN regexp_full_match(booking_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
      THEN CAST(try_strptime(booking_date, '%m/%d/%Y') AS DATE)
    WHEN regexp_full_match(booking_date, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}')
      THEN CAST(try_strptime(booking_date, '%d-%b-%Y') AS DATE)
    WHEN regexp_full_match(booking_date, '[0-9]{{4,6}}')
      THEN CAST(DATE '1899-12-30' + CAST(booking_date AS INTEGER) AS DATE)
  END AS booking_date,
  CASE WHEN regexp_full_match(money, '-?[0-9]+(\\.[0-9]{{1,2}})?')
       THEN TRY_CAST(money AS DECIMAL(18,2)) END AS total,
  status, remarks
FROM r
"""

_REASONS_SQL = """list_filter([
    CASE WHEN booking_ref IS NULL THEN 'missing_ref' END,
    CASE WHEN email IS NULL THEN 'missing_email' END,
    CASE WHEN email IS NOT NULL AND NOT regexp_full_match(email, '[^@ ]+@[^@ ]*\\.[^@ ]*')
         THEN 'bad_email' END,
    CASE WHEN booking_date IS NULL THEN 'missing_date' END,
    CASE WHEN total IS NULL THEN 'missing_total' END,
    CASE WHEN total < 0 THEN 'negative_total' END], lambda x: x IS NOT NULL)"""

VALIDATE_SHEET_ROWS_SQL = f"""
WITH t AS ({COERCE_SHEET_TYPES_SQL}), v AS (SELECT *, {_REASONS_SQL} AS reasons FROM t)
SELECT source_file, source_row, booking_ref, len(reasons) = 0 AS valid, reasons FROM v
"""

DEDUPE_SHEET_ROWS_SQL = f"""
WITH t AS ({COERCE_SHEET_TYPES_SQL}),
v AS (SELECT DISTINCT * FROM t WHERE len({_REASONS_SQL}) = 0),
r AS (SELECT *, row_number() OVER (PARTITION BY booking_ref
                                   ORDER BY source_file DESC, source_row DESC) AS rn FROM v)
SELECT source_file, source_row, booking_ref, customer_name, email, phone, package_name,
       addons, booking_date, total, status, remarks FROM r WHERE rn = 1
"""

ETL_BATCH_COUNTS_SQL = f"""
WITH v AS ({VALIDATE_SHEET_ROWS_SQL}), d AS ({DEDUPE_SHEET_ROWS_SQL}),
f AS (SELECT source_file, count(*) AS rows_read, count(*) FILTER (WHERE NOT valid) AS rej,
             count(*) FILTER (WHERE valid) AS val FROM v GROUP BY ALL),
l AS (SELECT source_file, count(*) AS loaded FROM d GROUP BY ALL)
SELECT f.source_file, f.rows_read, f.rej AS rows_rejected,
       f.val - coalesce(l.loaded, 0) AS rows_superseded, coalesce(l.loaded, 0) AS rows_loaded
FROM f LEFT JOIN l USING (source_file)
"""

EXPLODE_SHEET_ADDONS_SQL = f"""
WITH d AS ({DEDUPE_SHEET_ROWS_SQL}),
p AS (SELECT booking_ref, trim(regexp_replace(unnest(string_split(addons, ',')),
                                               '[ \\t\\r\\n]+', ' ', 'g'), ' ') AS piece
      FROM d WHERE addons IS NOT NULL)
SELECT p.booking_ref, a.addon_id, count(*) AS quantity
FROM p JOIN addons a ON lower(p.piece) = lower(trim(a.name, ' '))
WHERE p.piece <> '' GROUP BY ALL
"""

BUILD_CUSTOMER_DIMENSION_SQL = f"""
WITH d AS ({DEDUPE_SHEET_ROWS_SQL}),
e AS (SELECT lower(trim(email, ' ')) AS email, customer_name, source_file, source_row FROM d),
n AS (SELECT email, arg_max(customer_name, (source_file, source_row))
        FILTER (WHERE customer_name IS NOT NULL) AS sheet_name FROM e GROUP BY ALL),
m AS (SELECT lower(trim(email, ' ')) AS email, min(customer_id) AS cid
      FROM customers WHERE email IS NOT NULL GROUP BY ALL),
a AS (SELECT m.email, m.cid, c.full_name FROM m JOIN customers c ON c.customer_id = m.cid)
SELECT n.email,
  coalesce(a.cid, CAST(('0x' || substr(md5(n.email), 1, 15)) AS BIGINT)) AS customer_id,
  coalesce(n.sheet_name, trim(regexp_replace(a.full_name, '[ \\t\\r\\n]+', ' ', 'g'), ' '))
    AS name,
  a.cid IS NULL AS is_new
FROM n LEFT JOIN a USING (email)
"""

UPDATE_CUSTOMER_TABLE_SQL = f"""
WITH d AS ({DEDUPE_SHEET_ROWS_SQL}), dim AS ({BUILD_CUSTOMER_DIMENSION_SQL}),
p AS (SELECT lower(trim(email, ' ')) AS email, arg_max(phone, (source_file, source_row)) AS phone
      FROM d WHERE phone IS NOT NULL GROUP BY ALL)
SELECT customer_id, full_name, email, phone, package_id, marketing_opt_in FROM customers
UNION ALL
SELECT dim.customer_id, dim.name, dim.email, p.phone, NULL, NULL
FROM dim LEFT JOIN p USING (email) WHERE dim.is_new
"""

RESOLVE_SHEET_KEYS_SQL = f"""
WITH d AS ({DEDUPE_SHEET_ROWS_SQL}),
dim AS ({BUILD_CUSTOMER_DIMENSION_SQL}),
pk AS (SELECT lower(trim(regexp_replace(name, '[ \\t\\r\\n]+', ' ', 'g'), ' ')) AS k,
              arg_min(package_id, (NOT is_active, package_id)) AS package_id
       FROM packages GROUP BY ALL)
SELECT d.booking_ref AS booking_id, dim.customer_id, pk.package_id, d.booking_date, d.total,
       d.status
FROM d LEFT JOIN dim ON dim.email = lower(trim(d.email, ' '))
LEFT JOIN pk ON pk.k = lower(trim(regexp_replace(d.package_name, '[ \\t\\r\\n]+', ' ', 'g'), ' '))
"""

RECONCILE_SHEET_WITH_BOOKINGS_SQL = f"""
WITH s AS ({RESOLVE_SHEET_KEYS_SQL}),
b AS (SELECT DISTINCT booking_id, customer_id, package_id, CAST(session_at AS DATE) AS d,
             total, status FROM bookings),
c AS (SELECT s.booking_id, list_filter([
        CASE WHEN s.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END,
        CASE WHEN s.package_id IS DISTINCT FROM b.package_id THEN 'package_id' END,
        CASE WHEN s.booking_date IS DISTINCT FROM b.d THEN 'booking_date' END,
        CASE WHEN s.total IS DISTINCT FROM b.total THEN 'total' END,
        CASE WHEN lower(trim(s.status, ' ')) IS DISTINCT FROM lower(trim(b.status, ' '))
             THEN 'status' END], lambda x: x IS NOT NULL) AS changed,
        b.total AS table_total, s.total AS sheet_total
      FROM s JOIN b USING (booking_id))
SELECT * FROM c WHERE len(changed) > 0
"""

ETL_LOAD_BOOKINGS_SQL = f"""
WITH s AS ({RESOLVE_SHEET_KEYS_SQL}),
b AS (SELECT DISTINCT booking_id, customer_id, package_id, CAST(session_at AS DATE) AS d,
             total, status FROM bookings)
SELECT booking_id, customer_id, package_id, booking_date, total, status, 'sheet' AS origin
FROM s
UNION ALL
SELECT booking_id, customer_id, package_id, d, total, status, 'table'
FROM b WHERE booking_id NOT IN (SELECT booking_id FROM s)
"""

RECOVER_REJECTED_ROWS_SQL = f"""
WITH t AS ({COERCE_SHEET_TYPES_SQL}), b AS ({ETL_LOAD_BOOKINGS_SQL}), c AS ({UPDATE_CUSTOMER_TABLE_SQL}),
r AS (SELECT DISTINCT * FROM t WHERE {_REASONS_SQL} = ['missing_ref']),
m AS (SELECT r.source_file, r.source_row, count(DISTINCT b.booking_id) AS n, min(b.booking_id) AS id
      FROM r LEFT JOIN c ON lower(trim(c.email, ' ')) = lower(trim(r.email, ' '))
      LEFT JOIN b ON b.customer_id = c.customer_id AND b.booking_date = r.booking_date GROUP BY ALL)
SELECT source_file, source_row, n AS n_candidates,
       CASE n WHEN 0 THEN 'new' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS outcome,
       CASE WHEN n = 1 THEN id END AS booking_id
FROM m
"""

BRANCH_MONTHLY_REVENUE_SQL = f"""
WITH d AS ({DEDUPE_SHEET_ROWS_SQL})
SELECT nullif(regexp_extract(source_file, '^exports/([^/]+)/', 1), '') AS branch,
       CAST(date_trunc('month', booking_date) AS DATE) AS month, count(*) AS n_bookings,
       CAST(sum(total) AS DECIMAL(28,2)) AS revenue
FROM d GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Steps

def typed_rows(rows: DataFrame) -> DataFrame:
    """Raw sheet rows cleaned, typed and checked (``reasons``, ``valid``)."""
    return sheet.validate_rows(sheet.coerce_sheet_types(sheet.clean_sheet_rows(rows)))


def clean_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows with white space, blanks and null tokens normalised."""
    return sheet.clean_sheet_rows(Tables(spark, root).sheet_rows)


def coerce_sheet_types(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sheet rows with typed booking_ref, booking_date and total."""
    return sheet.coerce_sheet_types(clean_sheet_rows(spark, root))


def validate_sheet_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every typed sheet row with its rejection reasons and validity.

    Stores the checked rows once, then the quarantine of rejected rows (all
    columns, reasons and lineage) and the valid rows for de-duplication.
    """
    folder = out or new_work_dir(spark, "sheet-validation")
    checked = write_snapshot(typed_rows(Tables(spark, root).sheet_rows), f"{folder}/checked")
    valid, rejected = sheet.split_valid(checked)
    write_snapshot(rejected, f"{folder}/quarantine")
    write_snapshot(valid, f"{folder}/valid")
    return checked.select("source_file", "source_row", "booking_ref", "valid", "reasons")


def dedupe_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid sheet row per booking reference."""
    valid, _ = sheet.split_valid(typed_rows(Tables(spark, root).sheet_rows))
    return sheet.dedupe_latest(valid)


def etl_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, rejected, superseded and loaded per source file."""
    validated = typed_rows(Tables(spark, root).sheet_rows)
    valid, _ = sheet.split_valid(validated)
    return sheet.batch_counts(validated, sheet.dedupe_latest(valid))


def explode_sheet_addons(spark: SparkSession, root: str,
                         out: str | None = None) -> DataFrame:
    """Bridge rows of the staged bookings' add-on cells; stores unmatched names."""
    folder = out or new_work_dir(spark, "sheet-addons")
    staged = write_snapshot(dedupe_sheet_rows(spark, root), f"{folder}/staged")
    bridge, unmatched = sheet.explode_addons(staged, Tables(spark, root).addons)
    write_snapshot(unmatched, f"{folder}/unmatched_addons")
    return write_snapshot(bridge, f"{folder}/bridge")


def stored_customers(customers: DataFrame, accounts: str | None) -> DataFrame:
    """The newest customer table below ``accounts``; ``customers`` before there is one."""
    version = latest_version(customers.sparkSession, accounts) if accounts else None
    if version is None:
        return conform(customers, CUSTOMERS)
    return customers.sparkSession.read.schema(CUSTOMERS).parquet(f"{version}/customers")


def match_accounts(staged: DataFrame, customers: DataFrame, folder: str,
                   accounts: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the customer dimension, and the customer table with its new people.

    Returns both.  The table is a new snapshot, never written over the one it was
    read from: a new version below ``accounts``, or part of ``folder`` without it.
    People added by an earlier run are accounts like any other, so the same rows
    add nobody again.
    """
    spark = staged.sparkSession
    known = stored_customers(customers, accounts)
    dimension = write_snapshot(cust_ops.build_customer_dimension(staged, known),
                               f"{folder}/dimension")
    cust_ops.check_new_ids(dimension, known)
    version = new_version(accounts) if accounts else folder
    table = write_snapshot(known.unionByName(
        conform(cust_ops.new_accounts(dimension, staged), CUSTOMERS)), f"{version}/customers")
    if accounts:
        commit_version(spark, version)
    return dimension, table


def build_customer_dimension(spark: SparkSession, root: str, out: str | None = None,
                             accounts: str | None = None) -> DataFrame:
    """Sheet people matched to accounts by email; new people become accounts.

    ``accounts`` is the folder of the stored customer table, see :func:`match_accounts`.
    """
    folder = out or new_work_dir(spark, "customer-dimension")
    dimension, _ = match_accounts(dedupe_sheet_rows(spark, root), Tables(spark, root).customers,
                                  folder, accounts)
    return dimension


def update_customer_table(spark: SparkSession, root: str, out: str | None = None,
                          accounts: str | None = None) -> DataFrame:
    """The stored customer table with the people of the folder's sheets added.

    Later jobs and sessions read old and new accounts from the newest version below
    ``accounts``; loading the same sheets again adds nobody.
    """
    folder = out or new_work_dir(spark, "customer-load")
    staged = write_snapshot(dedupe_sheet_rows(spark, root), f"{folder}/staged")
    _, table = match_accounts(staged, Tables(spark, root).customers, folder,
                              accounts or f"{folder}/accounts")
    return table.select("customer_id", "full_name", "email", "phone", "package_id",
                        "marketing_opt_in")


def package_lookup(packages: DataFrame) -> DataFrame:
    """Normalised package name -> package_id; an active package wins a shared name."""
    return (packages.select(normalise_name("name").alias("_pname"), "package_id",
                            "is_active")
            .groupBy("_pname")
            .agg(F.min(F.struct((~F.col("is_active")).alias("inactive"), "package_id"))
                 ["package_id"].alias("package_id")))


def resolve_keys(staged: DataFrame, dimension: DataFrame, packages: DataFrame) -> DataFrame:
    """Sheet bookings with customer and package ids; unmatched ids stay null."""
    return (staged.withColumn("_email", normalise_email("email"))
            .withColumn("_pname", normalise_name("package_name"))
            .join(dimension.select(F.col("email").alias("_email"), "customer_id"),
                  "_email", "left")
            .join(package_lookup(packages), "_pname", "left")
            .select(F.col("booking_ref").alias("booking_id"), "customer_id", "package_id",
                    "booking_date", "total", "status"))


def resolve_sheet_keys(spark: SparkSession, root: str) -> DataFrame:
    """The staged sheet bookings with their natural keys replaced by ids."""
    t = Tables(spark, root)
    staged = dedupe_sheet_rows(spark, root)
    dim = cust_ops.build_customer_dimension(staged, t.customers)
    return resolve_keys(staged, dim, t.packages)


def _lower_trim(col: str):
    return F.lower(F.trim(col))


def reconcile(resolved: DataFrame, bookings: DataFrame) -> DataFrame:
    """Sheet bookings that differ from the booking table, and in which fields."""
    b = distinct_bookings(bookings.select("booking_id", "customer_id", "package_id",
                                          "session_at", "total", "status"))
    b = b.select("booking_id", *[F.col(c).alias(f"_t_{c}") for c in
                                 ("customer_id", "package_id", "total", "status")],
                 session_date("session_at").alias("_t_booking_date"))
    j = resolved.join(b, "booking_id")
    checks = [
        ("customer_id", F.col("customer_id").eqNullSafe(F.col("_t_customer_id"))),
        ("package_id", F.col("package_id").eqNullSafe(F.col("_t_package_id"))),
        ("booking_date", F.col("booking_date").eqNullSafe(F.col("_t_booking_date"))),
        ("total", F.col("total").eqNullSafe(F.col("_t_total"))),
        ("status", _lower_trim("status").eqNullSafe(_lower_trim("_t_status"))),
    ]
    changed = F.array_compact(F.array(*[F.when(~same, F.lit(name)) for name, same in checks]))
    return (j.select("booking_id", changed.alias("changed"),
                     F.col("_t_total").alias("table_total"), F.col("total").alias("sheet_total"))
            .where(F.size("changed") > 0))


def reconcile_sheet_with_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Which sheet bookings disagree with the booking table before a load."""
    return reconcile(resolve_sheet_keys(spark, root), Tables(spark, root).bookings)


def as_loaded_bookings(bookings: DataFrame) -> DataFrame:
    """The booking table in the loaded layout (booking_date, origin 'table')."""
    if "origin" in bookings.columns:
        return conform(bookings, LOADED_BOOKINGS)
    b = distinct_bookings(bookings.select("booking_id", "customer_id", "package_id",
                                          "session_at", "total", "status"))
    return b.select("booking_id", "customer_id", "package_id",
                    session_date("session_at").alias("booking_date"), "total", "status",
                    F.lit("table").alias("origin"))


def upsert_bookings(current: DataFrame, resolved: DataFrame) -> DataFrame:
    """Sheet bookings replace the table's rows with the same booking_id."""
    sheet_rows = resolved.select("booking_id", "customer_id", "package_id", "booking_date",
                                 "total", "status", F.lit("sheet").alias("origin"))
    kept = current.join(resolved.select("booking_id"), "booking_id", "left_anti")
    return conform(kept, LOADED_BOOKINGS).unionByName(conform(sheet_rows, LOADED_BOOKINGS))


@dataclass
class LoadResult:
    """Tables stored by one load, all read back from storage."""

    folder: str
    staging: DataFrame
    staged: DataFrame
    quarantine: DataFrame
    dimension: DataFrame
    customers: DataFrame
    addon_lines: DataFrame
    counts: DataFrame
    bookings: DataFrame


def load_sheet_batch(sheet_rows: DataFrame, bookings: DataFrame, customers: DataFrame,
                     packages: DataFrame, addons: DataFrame, addon_lines: DataFrame,
                     out: str, accounts: str | None = None) -> LoadResult:
    """Load one batch of raw sheet rows onto the current tables; store the results.

    New people join ``customers``, or the newer table stored below ``accounts``.

    ``bookings`` may be the raw booking table or the result of an earlier
    load; loading the same rows again gives the same booking table.
    """
    typed = write_snapshot(typed_rows(sheet_rows), f"{out}/staging")
    valid, rejected = sheet.split_valid(typed)
    quarantine = write_snapshot(rejected, f"{out}/quarantine")
    staged = write_snapshot(sheet.dedupe_latest(valid), f"{out}/staged")
    dimension, all_customers = match_accounts(staged, customers, out, accounts)
    resolved = resolve_keys(staged, dimension, packages)
    bridge, unmatched = sheet.explode_addons(staged, addons)
    write_snapshot(unmatched, f"{out}/unmatched_addons")
    sheet_lines = bridge.select(F.col("booking_ref").alias("booking_id"), "addon_id",
                                F.col("quantity").cast("int").alias("quantity"),
                                F.lit(None).cast("decimal(18,2)").alias("amount"),
                                F.lit(None).cast("timestamp_ntz").alias("added_at"))
    kept_lines = by_booking(addon_lines).join(staged.select(F.col("booking_ref").alias("booking_id")),
                                  "booking_id", "left_anti")
    lines = write_snapshot(conform(kept_lines, addon_lines.schema)
                           .unionByName(conform(sheet_lines, addon_lines.schema)),
                           f"{out}/booking_addon_lines")
    counts = write_snapshot(sheet.batch_counts(typed, staged), f"{out}/batch_counts")
    new_bookings = write_snapshot(upsert_bookings(as_loaded_bookings(bookings), resolved),
                                  f"{out}/bookings")
    return LoadResult(out, typed, staged, quarantine, dimension, all_customers, lines, counts,
                      new_bookings)


def etl_load_bookings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the folder's sheet rows onto its booking table; return the new table."""
    t = Tables(spark, root)
    folder = out or new_work_dir(spark, "etl-load")
    result = load_sheet_batch(t.sheet_rows, t.bookings, t.customers, t.packages, t.addons,
                              t.booking_addon_lines, folder)
    return result.bookings



def with_emails(bookings: DataFrame, emails: DataFrame) -> DataFrame:
    """``bookings`` with the email of their customer; those without one are left out.

    Only few customers, such as walk-ins, can have more bookings than one task should
    hold.  Their emails are sent to all tasks, so their bookings stay where they are.
    """
    known = bookings.where(F.col("customer_id").isNotNull())
    busy = F.col("customer_id").isin([r["customer_id"] for r in known.groupBy("customer_id").count().where(
        F.col("count") > tables.ROWS_PER_TASK).collect()])
    return (known.where(busy).join(F.broadcast(emails.where(busy)), "customer_id").unionByName(
        tables.in_bounded_tasks(known.where(~busy), bookings.count(), "customer_id").join(emails, "customer_id")))


def recover_rows(typed: DataFrame, bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows rejected only for a missing reference, with the bookings they may restate.

    A candidate has the row's date and a customer with the row's email.  Rows are
    matched by one join on date and email, so that no row meets all bookings, and only
    bookings with the date and email of a row are counted.
    """
    match = ["same_email", "booking_date"]
    lost = (typed.where(F.col("reasons") == F.array(F.lit("missing_ref"))).drop("valid", "reasons")
            .withColumn("same_email", normalise_email("email")))
    lost = tables.in_bounded_tasks(lost, lost.count(), *match).distinct()
    emails = customers.select("customer_id", normalise_email("email").alias("same_email"))
    dated = with_emails(bookings.where(F.col("booking_date").isNotNull()).select(
        F.col("booking_id").alias("candidate"), "customer_id", "booking_date"),
        emails.where(F.col("same_email").isNotNull()))
    found = (tables.in_bounded_tasks(dated, bookings.count(), *match).join(lost.select(*match), match, "left_semi")
             .groupBy(*match).agg(F.count_distinct("candidate").alias("n_candidates"),
                                  F.min("candidate").alias("candidate")))
    n = F.coalesce("n_candidates", F.lit(0))
    return (lost.join(found, match, "left")
            .withColumn("n_candidates", n.cast("bigint"))
            .withColumn("outcome", F.when(n == 0, "new").when(n == 1, "matched").otherwise("ambiguous"))
            .withColumn("booking_id", F.when(n == 1, F.col("candidate")))
            .drop("candidate", "same_email"))


def recover_rejected_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Find the bookings of sheet rows that came without a reference.

    Loads the sheets first.  Matched rows are stored with the booking as their
    reference, ready to load; the others stay in a quarantine with their outcome.
    """
    t = Tables(spark, root)
    folder = out or new_work_dir(spark, "row-recovery")
    load = load_sheet_batch(t.sheet_rows, t.bookings, t.customers, t.packages, t.addons,
                            t.booking_addon_lines, f"{folder}/load")
    rows = write_snapshot(recover_rows(load.quarantine, load.bookings, load.customers),
                          f"{folder}/outcomes")
    matched = F.col("outcome") == "matched"
    write_snapshot(conform(rows.where(matched).withColumn("booking_ref", F.col("booking_id")),
                           TYPED_SHEET_ROWS), f"{folder}/recovered")
    write_snapshot(rows.where(~matched), f"{folder}/quarantine")
    return rows.select("source_file", "source_row", "n_candidates", "outcome", "booking_id")


def branch_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Staged sheet bookings and revenue per branch and month, the branch from the export path."""
    return reports.branch_monthly_revenue(dedupe_sheet_rows(spark, root))
