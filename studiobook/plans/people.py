"""Jobs on customer records: merging linked accounts and erasing personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studiobook.functions import normalise_email, phone_digits
from studiobook.operators import customers as cust_ops
from studiobook.plans.common import Tables
from studiobook.plans.loading import COERCE_SHEET_TYPES_SQL, typed_rows
from studiobook.plans.reporting import LINK_CUSTOMER_IDENTITIES_SQL
from studiobook.schemas import MONEY_SUM
from studiobook.session import new_work_dir
from studiobook.sources.sinks import write_snapshot
from studiobook.sources.tables import distinct_bookings

# Reference SQL (DuckDB).
CONSOLIDATE_CUSTOMERS_SQL = f"""
WITH k AS ({LINK_CUSTOMER_IDENTITIES_SQL}),
m AS (SELECT k.person_id, arg_min(full_name, customer_id) FILTER (WHERE full_name IS NOT NULL) AS full_name,
             arg_min(email, customer_id) FILTER (WHERE email IS NOT NULL) AS email,
             arg_min(phone, customer_id) FILTER (WHERE phone IS NOT NULL) AS phone,
             arg_min(package_id, customer_id) FILTER (WHERE package_id IS NOT NULL) AS package_id,
             min(created_at) AS created_at, count(*) AS n_accounts
      FROM customers JOIN k USING (customer_id) GROUP BY ALL),
b AS (SELECT k.person_id, count(*) AS n, sum(total) AS spend
      FROM (SELECT DISTINCT booking_id, customer_id, total FROM bookings) JOIN k USING (customer_id)
      GROUP BY ALL)
SELECT m.*, coalesce(b.n, 0) AS n_bookings, CAST(coalesce(b.spend, 0) AS DECIMAL(28,2)) AS total_spend
FROM m LEFT JOIN b USING (person_id)
"""

ERASED_RECORDS_SQL = f"""
WITH k AS ({LINK_CUSTOMER_IDENTITIES_SQL}), t AS ({COERCE_SHEET_TYPES_SQL}),
p AS (SELECT DISTINCT person_id FROM k WHERE customer_id IN (SELECT customer_id FROM requests)),
a AS (SELECT c.customer_id, lower(trim(c.email, ' ')) AS email,
             regexp_replace(c.phone, '[^0-9]', '', 'g') AS phone
      FROM customers c JOIN k USING (customer_id) JOIN p USING (person_id)),
b AS (SELECT DISTINCT booking_id FROM bookings WHERE customer_id IN (SELECT customer_id FROM a))
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id FROM a
UNION ALL SELECT 'bookings', CAST(booking_id AS VARCHAR) FROM b
UNION ALL SELECT DISTINCT 'sheet_rows', source_file || '#' || source_row FROM t
WHERE lower(trim(t.email, ' ')) IN (SELECT email FROM a WHERE email <> '')
   OR regexp_replace(t.phone, '[^0-9]', '', 'g') IN (SELECT phone FROM a WHERE length(phone) >= 7)
   OR t.booking_ref IN (SELECT booking_id FROM b)
"""


def consolidate_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge linked accounts into one record per person and move their bookings to it.

    Stores the merged customer table, the booking table with its new customer ids
    and the map from old to new ids, and returns each person with their bookings.
    """
    t = Tables(spark, root)
    folder = out or new_work_dir(spark, "consolidated-customers")
    people = write_snapshot(cust_ops.link_customer_identities(t.customers)
                            .select("customer_id", "person_id"), f"{folder}/customer_map")
    merged = write_snapshot(cust_ops.merge_accounts(t.customers, people), f"{folder}/people")
    write_snapshot(merged.withColumnRenamed("person_id", "customer_id").drop("n_accounts"),
                   f"{folder}/customers.parquet")
    moved = write_snapshot(cust_ops.move_bookings(t.bookings, people), f"{folder}/bookings.parquet")
    spend = (distinct_bookings(moved.select("booking_id", "customer_id", "total"))
             .groupBy(F.col("customer_id").alias("person_id"))
             .agg(F.count("*").alias("n_bookings"), F.sum("total").alias("total_spend")))
    return (merged.join(spend, "person_id", "left")
            .select("person_id", "full_name", "email", "phone", "package_id", "created_at", "n_accounts",
                    F.coalesce("n_bookings", F.lit(0)).cast("bigint").alias("n_bookings"),
                    F.coalesce("total_spend", F.lit(0)).cast(MONEY_SUM).alias("total_spend")))


def _cleared(df: DataFrame, covered: DataFrame, keys: list[str], personal: tuple[str, ...]) -> DataFrame:
    """``df`` with the ``personal`` columns emptied in the ``covered`` records; no row is lost."""
    marked = df.join(covered.select(*keys).withColumn("is_covered", F.lit(True)), keys, "left")
    return marked.select(*[F.when(F.col("is_covered").isNull(), F.col(c)).alias(c) if c in personal
                           else F.col(c) for c in df.columns])


def erase_customer_data(t: Tables, requests: DataFrame, out: str) -> DataFrame:
    """Remove the personal data of all accounts of the people in ``requests`` (customer_id).

    Covered are their accounts, their bookings, and the sheet rows that carry their
    email, their phone or the reference of one of their bookings.  The three cleared
    tables are written as new snapshots below ``out``, with the list of covered
    records, which is returned.  Amounts, dates and ids stay.
    """
    people = write_snapshot(cust_ops.link_customer_identities(t.customers), f"{out}/people")
    asked = people.join(requests.select("customer_id"), "customer_id", "left_semi").select("person_id").distinct()
    accounts = write_snapshot(t.customers.join(people.join(asked, "person_id", "left_semi").select("customer_id"),
                                               "customer_id", "left_semi"), f"{out}/accounts")
    bookings = write_snapshot(t.bookings.join(accounts.select("customer_id"), "customer_id", "left_semi")
                              .select("booking_id").distinct(), f"{out}/covered_bookings")

    def keys(email: str, phone: str, booking: str):
        mail, digits = normalise_email(email), phone_digits(phone)
        return F.explode(F.array_compact(F.array(
            F.when(mail != "", F.concat(F.lit("e:"), mail)),
            F.when(F.length(digits) >= cust_ops.MIN_PHONE_DIGITS, F.concat(F.lit("p:"), digits)),
            F.concat(F.lit("b:"), F.col(booking).cast("string"))))).alias("key")

    nothing = F.lit(None).cast("string")
    known = accounts.withColumn("b", nothing).select(keys("email", "phone", "b")).unionByName(
        bookings.withColumn("e", nothing).select(keys("e", "e", "booking_id"))).distinct()
    rows = write_snapshot(
        typed_rows(t.sheet_rows).select("source_file", "source_row", keys("email", "phone", "booking_ref"))
        .join(known, "key", "left_semi").select("source_file", "source_row").distinct(), f"{out}/covered_rows")
    write_snapshot(_cleared(t.customers, accounts, ["customer_id"], ("full_name", "email", "phone")),
                   f"{out}/customers.parquet")
    write_snapshot(_cleared(t.bookings, bookings, ["booking_id"], ("notes",)), f"{out}/bookings.parquet")
    write_snapshot(_cleared(t.sheet_rows, rows, ["source_file", "source_row"],
                            ("customer_name", "email", "phone", "remarks")), f"{out}/sheet_rows.parquet")

    def records(df: DataFrame, table: str, key) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), key.alias("record_id"))

    return write_snapshot(
        records(accounts, "customers", F.col("customer_id").cast("string"))
        .unionByName(records(bookings, "bookings", F.col("booking_id").cast("string")))
        .unionByName(records(rows, "sheet_rows", F.concat_ws("#", "source_file", "source_row"))),
        f"{out}/covered_records")
