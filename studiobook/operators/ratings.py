"""Implicit ratings, the seeded train/test split, negatives and rating biases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studiobook.functions.hashing import DEFAULT_SEED, seeded_hash
from studiobook.operators.ordering import best_items
from studiobook.sources.tables import distinct_bookings

# Damping of the item and customer biases (pseudo-counts towards the mean).
PACKAGE_DAMPING = 25
CUSTOMER_DAMPING = 10


def build_ratings(bookings: DataFrame, cap: int = 5) -> DataFrame:
    """One row per customer and booked package; rating = min(bookings, cap)."""
    b = distinct_bookings(bookings.select("booking_id", "customer_id", "package_id"))
    return (b.where(F.col("package_id").isNotNull())
            .groupBy("customer_id", "package_id")
            .agg(F.least(F.count("*"), F.lit(cap)).cast("double").alias("rating")))


def hash_split(df: DataFrame, tag: str, keys: list[str], test_pct: int = 20,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split``: 'test' when h(tag, keys) mod 100 < test_pct, else 'train'.

    The hash depends only on the row's keys, so the split never changes with
    partitioning or with the other rows.
    """
    h = seeded_hash(tag, *keys, seed=seed)
    return df.withColumn("split", F.when(h % 100 < test_pct, "test").otherwise("train"))


def split_ratings(ratings: DataFrame, test_pct: int = 20,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Ratings with ``split`` decided by h('split', customer_id, package_id)."""
    return hash_split(ratings, "split", ["customer_id", "package_id"], test_pct, seed)


def augment_negatives(train: DataFrame, packages: DataFrame, ratio: int = 4,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Training ratings plus zero-rated negatives drawn from unbooked packages.

    Per customer, up to ``ratio`` x positives catalogue packages absent from
    the customer's training rows, those with the smallest h('neg', customer,
    package) first.  Only training rows are consulted.
    """
    catalogue = packages.select("package_id").where("package_id is not null").distinct()
    own = train.groupBy("customer_id").agg(F.collect_set("package_id").alias("_own"),
                                           F.count("*").alias("_n"))

    def drawn(items):
        return F.transform(F.array_except(items["package_id"], "_own"), lambda p: F.struct(
            seeded_hash("neg", F.col("customer_id"), p, seed=seed).alias("h"), p.alias("package_id")))

    negatives = (best_items(own, catalogue, drawn, F.col("_n") * ratio)
                 .select("customer_id", F.col("entry.package_id").alias("package_id"),
                         F.lit(0.0).alias("rating"), F.lit(True).alias("is_negative")))
    positives = train.select("customer_id", "package_id", "rating",
                             F.lit(False).alias("is_negative"))
    return positives.unionByName(negatives)


@dataclass
class RatingBiases:
    """Global mean and damped package and customer biases."""

    mu: float
    n: int
    packages: DataFrame   # package_id, bias, n
    customers: DataFrame  # customer_id, bias, n

    def as_rows(self) -> DataFrame:
        spark = self.packages.sparkSession
        glob = spark.range(1).select(F.lit("global").alias("kind"),
                                     F.lit(None).cast("string").alias("id"),
                                     F.lit(self.mu).cast("double").alias("bias"),
                                     F.lit(self.n).cast("bigint").alias("n"))
        pk = self.packages.select(F.lit("package").alias("kind"),
                                  F.col("package_id").alias("id"), "bias", "n")
        cu = self.customers.select(F.lit("customer").alias("kind"),
                                   F.col("customer_id").cast("string").alias("id"),
                                   "bias", "n")
        return glob.unionByName(pk).unionByName(cu)


def fit_biases(train: DataFrame, package_damping: int = PACKAGE_DAMPING,
               customer_damping: int = CUSTOMER_DAMPING) -> RatingBiases:
    """mu; package bias = sum(r - mu) / (damping + n); then customer bias on the rest."""
    stats = train.agg(F.avg("rating").alias("mu"), F.count("*").alias("n")).first()
    mu = float(stats["mu"]) if stats["mu"] is not None else 0.0
    pkg = (train.groupBy("package_id")
           .agg((F.sum(F.col("rating") - F.lit(mu)) / (F.count("*") + package_damping))
                .alias("bias"), F.count("*").alias("n")))
    cust = (train.join(pkg.select("package_id", F.col("bias").alias("_pb")), "package_id")
            .groupBy("customer_id")
            .agg((F.sum(F.col("rating") - F.lit(mu) - F.col("_pb"))
                  / (F.count("*") + customer_damping)).alias("bias"),
                 F.count("*").alias("n")))
    return RatingBiases(mu, int(stats["n"]), pkg, cust)


def clip(col, low: float = 0.0, high: float = 5.0):
    return F.least(F.greatest(col, F.lit(low)), F.lit(high))


def bias_predictions(biases: RatingBiases, pairs: DataFrame, high: float = 5.0) -> DataFrame:
    """mu + customer bias + package bias, a missing bias counting 0, clipped."""
    return (pairs.join(biases.customers.select("customer_id", F.col("bias").alias("_cb")),
                       "customer_id", "left")
            .join(biases.packages.select("package_id", F.col("bias").alias("_pb")),
                  "package_id", "left")
            .withColumn("prediction", clip(F.lit(biases.mu) + F.coalesce("_cb", F.lit(0.0))
                                           + F.coalesce("_pb", F.lit(0.0)), 0.0, high))
            .drop("_cb", "_pb"))


def rating_diagnostics(split: DataFrame) -> DataFrame:
    """Size, density, histogram, cold-start and overlap counts of a split."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    tr = train.agg(F.count("*").alias("train_rows"),
                   F.count_distinct("customer_id").alias("train_customers"),
                   F.count_distinct("package_id").alias("train_packages"),
                   *[F.count_if(F.col("rating") == i).alias(f"rating_{i}")
                     for i in range(1, 6)])
    te = test.agg(F.count("*").alias("test_rows"),
                  F.count_distinct("customer_id").alias("test_customers"),
                  F.count_distinct("package_id").alias("test_packages"))
    cold_c = (test.select("customer_id").distinct()
              .join(train.select("customer_id"), "customer_id", "left_anti")
              .agg(F.count("*").alias("cold_customers")))
    cold_p = (test.select("package_id").distinct()
              .join(train.select("package_id"), "package_id", "left_anti")
              .agg(F.count("*").alias("cold_packages")))
    overlap = (train.select("customer_id", "package_id")
               .intersect(test.select("customer_id", "package_id"))
               .agg(F.count("*").alias("overlap_pairs")))
    tr = tr.withColumn("density", F.try_divide(
        F.col("train_rows").cast("double"),
        F.col("train_customers").cast("double") * F.col("train_packages")))
    parts = [(tr, ["train_rows", "train_customers", "train_packages", "density"]),
             (te, ["test_rows", "test_customers", "test_packages"]),
             (cold_c, ["cold_customers"]), (cold_p, ["cold_packages"]),
             (overlap, ["overlap_pairs"]), (tr, [f"rating_{i}" for i in range(1, 6)])]
    out = None
    for df, names in parts:
        rows = _metric_rows(df, names)
        out = rows if out is None else out.unionByName(rows)
    return out


def _metric_rows(df: DataFrame, names: list[str]) -> DataFrame:
    """Turn named columns of a one-row aggregate into (metric, value) rows."""
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"),
                                           F.col(n).cast("double").alias("value"))
                                  for n in names]))
    return df.select(stacked.alias("m")).select("m.metric", "m.value")
