"""Merged customer records and erased personal data on the odd tables."""

import os

from pyspark.sql import functions as F

from studiobook.functions.hashing import seeded_hash
from studiobook.operators.customers import link_customer_identities, merge_accounts
from studiobook.plans import people
from studiobook.plans.common import Tables
from tests.compare import assert_same


def test_merging_loses_no_booking_and_joins_everybody(spark, odd_root, tmp_path):
    out = str(tmp_path / "merged")
    merged = people.consolidate_customers(spark, odd_root, out)
    t, stored = Tables(spark, odd_root), Tables(spark, out)
    assert merged.agg(F.sum("n_accounts")).first()[0] == t.customers.count()
    rest = [c for c in t.bookings.columns if c != "customer_id"]
    assert t.bookings.select(*rest).exceptAll(stored.bookings.select(*rest)).isEmpty()
    assert stored.bookings.count() == t.bookings.count()
    assert link_customer_identities(stored.customers).where("group_size > 1").isEmpty()


def test_one_refusal_of_several_accounts_counts(spark):
    rows = [(1, 1, True), (2, 1, None), (3, 3, True), (4, 3, False), (5, 5, None)]
    accounts = spark.createDataFrame(rows, "customer_id long, person_id long, marketing_opt_in boolean")
    full = accounts.drop("person_id").select("*", *[F.lit(None).cast("string").alias(c) for c in (
        "full_name", "email", "phone", "package_id")], F.current_date().alias("created_at"))
    found = {r["person_id"]: r["marketing_opt_in"] for r in merge_accounts(full, accounts).collect()}
    assert found == {1: True, 3: False, 5: None}


def test_erasing_clears_covered_records_and_nothing_else(spark, odd_root, tmp_path):
    t, out = Tables(spark, odd_root), str(tmp_path / "erased")
    requests = t.customers.select("customer_id").where(seeded_hash("erase", "customer_id") % 5 == 0)
    covered = people.erase_customer_data(t, requests, out)
    sql = people.ERASED_RECORDS_SQL.replace("requests)", f"({_request_sql(5)}))")
    assert_same(covered, odd_root, sql)
    cleared = Tables(spark, out)
    for name, key, personal in (
            ("customers", F.col("customer_id").cast("string"), ["full_name", "email", "phone"]),
            ("bookings", F.col("booking_id").cast("string"), ["notes"]),
            ("sheet_rows", F.concat_ws("#", "source_file", "source_row"),
             ["customer_name", "email", "phone", "remarks"])):
        old, new = getattr(t, name), getattr(cleared, name)
        ids = covered.where(F.col("table_name") == name).select(F.col("record_id").alias("id"))
        assert old.drop(*personal).exceptAll(new.drop(*personal)).isEmpty() and old.count() == new.count()
        inside = new.withColumn("id", key).join(ids, "id", "left_semi")
        assert inside.where(" OR ".join(f"{c} IS NOT NULL" for c in personal)).isEmpty()
        kept = new.withColumn("id", key).join(ids, "id", "left_anti")
        assert kept.select(*old.columns).exceptAll(old).isEmpty()
        assert not inside.isEmpty() and os.path.isdir(f"{out}/{name}.parquet")


def _request_sql(mod):
    return ("SELECT customer_id FROM customers WHERE CAST(('0x' || substr(md5('42|erase|' || "
            f"CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT) % {mod} = 0")
