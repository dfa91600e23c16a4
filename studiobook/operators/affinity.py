"""What is bought together: packages with alike customers, and bundles of add-ons."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studiobook.session import ensure_checkpoint_dir

#: Packages of one customer that are compared with each other in one row.
SLICE_ITEMS = 64


def similar_packages(ratings: DataFrame, k: int = 10, slice_items: int = SLICE_ITEMS) -> DataFrame:
    """The ``k`` packages most alike to each, by the cosine of their customers' ratings.

    ``ratings`` holds one rating per customer_id and package_id.  Only packages that
    share a customer are compared.  A customer's packages are dealt into slices of
    about ``slice_items``, and each pair of slices is a row of its own, so a customer
    of very many packages is spread over all tasks.  Tasks add up their pairs before
    the shuffle.
    """
    sizes = ratings.groupBy("package_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("size"))
    slices = -(-sizes.count() // slice_items)
    dealt = (ratings.groupBy("customer_id", F.pmod(F.xxhash64("package_id"), F.lit(max(1, slices))).alias("s"))
             .agg(F.sort_array(F.collect_list(F.struct("package_id", "rating"))).alias("items")))
    if slices > 1:
        slots = dealt.groupBy("customer_id").agg(F.sort_array(F.collect_list("s")).alias("slots"))
        left = dealt.join(slots, "customer_id").select(
            "customer_id", F.explode(F.filter("slots", lambda x: x >= F.col("s"))).alias("t"),
            F.col("s").alias("s"), F.col("items").alias("one"))
        both = left.join(dealt.select("customer_id", F.col("s").alias("t"), F.col("items").alias("other")),
                         ["customer_id", "t"]).repartition("customer_id", "s", "t")
    else:
        both = dealt.select("customer_id", "s", F.col("s").alias("t"), F.col("items").alias("one"),
                            F.col("items").alias("other"))
    pairs = (both.select("s", "t", F.explode("one").alias("a"), "other")
             .select("s", "t", "a", F.explode("other").alias("b"))
             .where((F.col("s") != F.col("t")) | (F.col("a.package_id") < F.col("b.package_id")))
             .groupBy(F.least("a.package_id", "b.package_id").alias("first"),
                      F.greatest("a.package_id", "b.package_id").alias("second"))
             .agg(F.sum(F.col("a.rating") * F.col("b.rating")).alias("common"),
                  F.count("*").alias("n_common")))

    def size_of(name: str) -> DataFrame:
        return sizes.select(F.col("package_id").alias(name), F.col("size").alias(f"{name}_size"))

    alike = (pairs.join(size_of("first"), "first").join(size_of("second"), "second")
             .withColumn("similarity", F.round(
                 F.col("common") / F.sqrt(F.col("first_size") * F.col("second_size")), 9)))
    ways = alike.select(F.col("first").alias("package_id"), F.col("second").alias("similar_id"),
                        "similarity", "n_common").unionByName(
        alike.select(F.col("second").alias("package_id"), F.col("first").alias("similar_id"),
                     "similarity", "n_common"))
    best = Window.partitionBy("package_id").orderBy(F.desc("similarity"), "similar_id")
    return (ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("package_id", F.col("rank").cast("int").alias("rank"), "similar_id", "similarity",
                    "n_common"))


def frequent_bundles(details: DataFrame, one_in: int = 5000) -> DataFrame:
    """Every set of two or more add-ons that one of ``one_in`` baskets contains.

    A basket is the set of add-ons of a booking in ``details``.  ``lift`` compares a
    bundle's share of the baskets with what independent add-ons would have.  Only
    the single add-ons' shares are sent to all tasks; there are at most ``one_in``
    times the mean basket size of them.
    """
    ensure_checkpoint_dir(details.sparkSession)
    baskets = details.groupBy("booking_id").agg(F.collect_set("addon_id").alias("items")).select("items")
    baskets = baskets.cache()
    n = baskets.count()
    # The share is lowered a little against rounding; the exact bound follows.
    found = FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / one_in).fit(baskets).freqItemsets.where(
        F.col("freq") * one_in >= n)
    found = found.select(F.sort_array("items").alias("items"), "freq").checkpoint()
    baskets.unpersist()
    shares = found.where(F.size("items") == 1).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("items")[0], F.col("freq") / F.lit(n)))).alias("shares"))
    support = F.col("freq") / F.lit(n)
    chance = F.aggregate("items", F.lit(1.0), lambda product, a: product * F.col("shares")[a])
    return (found.where(F.size("items") > 1).crossJoin(F.broadcast(shares))
            .select(F.array_join("items", "+").alias("bundle"), F.size("items").alias("n_addons"),
                    F.col("freq").alias("n_bookings"), support.alias("support"),
                    (support / chance).alias("lift")))
