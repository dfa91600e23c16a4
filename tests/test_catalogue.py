"""Ranking a catalogue in one row and in slices gives the same entries."""

from pyspark.sql import functions as F

from studiobook.operators.ordering import best_items


def test_slices_of_a_large_catalogue_change_nothing(spark):
    items = spark.range(50).selectExpr("format_string('P%02d', id) AS package_id", "id % 7 AS n")
    rows = spark.range(20).selectExpr("id AS customer_id", "id % 5 AS wanted")

    def entries(found):
        return F.transform(F.filter(found, lambda p: p["n"] != F.col("customer_id") % 7),
                           lambda p: F.struct((-p["n"]).alias("minus"), p["package_id"].alias("package_id")))

    whole = sorted(best_items(rows, items, entries, F.col("wanted") + 1).collect())
    assert len(whole) == 20 * 3
    assert sorted(best_items(rows, items, entries, F.col("wanted") + 1, slice_rows=8).collect()) == whole
