"""Renewal prediction: will a customer book again within the horizon?

Features per customer come from their bookings strictly before a cutoff; the
label says whether they booked in [cutoff, cutoff + horizon).  Everything is
one aggregation per customer with conditional aggregates, which keeps a
customer holding a large share of all bookings cheap (map-side partial
aggregates) and needs no per-customer window.  The mean gap between
consecutive bookings telescopes to (last - first) / (n - 1).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studiobook.functions import session_date
from studiobook.operators.metrics import roc_auc_by
from studiobook.operators.ratings import hash_split
from studiobook.schemas import MONEY_SUM
from studiobook.sources.tables import distinct_bookings
from studiobook.sources.versions import commit_version, latest_version, new_version

FEATURES = ("n_bookings", "total_spend", "mean_spend", "recency_days", "tenure_days",
            "mean_gap_days", "gap_missing", "n_packages", "addon_share")


def check_horizon(bookings: DataFrame, cutoff, horizon_days: int) -> None:
    """Fail when the data ends before cutoff + horizon (labels would be wrong)."""
    last = bookings.agg(F.max(session_date("session_at")).alias("d")).first()["d"]
    end = bookings.sparkSession.range(1).select(
        F.date_add(F.lit(cutoff).cast("date"), horizon_days).alias("e")).first()["e"]
    if last is None or last < end:
        raise ValueError(f"bookings end on {last}, before the label horizon ends on {end}")


def renewal_features(bookings: DataFrame, lines: DataFrame, cutoff,
                     horizon_days: int | None = 180) -> DataFrame:
    """Per-customer features before ``cutoff`` and, with a horizon, the label."""
    cut = F.lit(cutoff).cast("date")
    with_addons = lines.select("booking_id").distinct().withColumn("_has_addon", F.lit(True))
    b = (distinct_bookings(bookings.select("booking_id", "customer_id", "package_id",
                                           "session_at", "total"))
         .join(with_addons, "booking_id", "left")
         .withColumn("_d", session_date("session_at")))
    pre = F.col("_d") < cut
    aggs = [F.count_if(pre).alias("n_bookings"),
            F.sum(F.when(pre, F.col("total"))).alias("_spend"),
            F.count(F.when(pre, F.col("total"))).alias("_priced"),
            F.max(F.when(pre, F.col("_d"))).alias("_last"),
            F.min(F.when(pre, F.col("_d"))).alias("_first"),
            F.count_distinct(F.when(pre, F.col("package_id"))).alias("n_packages"),
            F.count_if(pre & F.coalesce("_has_addon", F.lit(False))).alias("_with_addon")]
    if horizon_days is not None:
        end = F.date_add(cut, horizon_days)
        aggs.append(F.max(F.when((F.col("_d") >= cut) & (F.col("_d") < end), 1)
                          .otherwise(0)).alias("label"))
    return _finished(b.groupBy("customer_id").agg(*aggs), cut, horizon_days is not None)


def _finished(per: DataFrame, cut, labelled: bool) -> DataFrame:
    """Feature rows from the sums of each customer with a booking before ``cut``."""
    per = per.where(F.col("n_bookings") > 0)
    n = F.col("n_bookings")
    gap = F.when(n > 1, F.datediff("_last", "_first") / (n - 1))
    cols = [F.col("customer_id"), cut.alias("cutoff"), n,
            F.coalesce(F.col("_spend"), F.lit(0)).cast(MONEY_SUM).alias("total_spend"),
            F.when(F.col("_priced") > 0, F.col("_spend").cast("double") / F.col("_priced"))
            .alias("mean_spend"),
            F.datediff(cut, "_last").cast("int").alias("recency_days"),
            F.datediff(cut, "_first").cast("int").alias("tenure_days"),
            F.coalesce(gap, F.lit(0.0)).cast("double").alias("mean_gap_days"),
            F.when(n > 1, 0).otherwise(1).cast("int").alias("gap_missing"),
            F.col("n_packages"),
            (F.col("_with_addon") / n).cast("double").alias("addon_share")]
    if labelled:
        cols.append(F.col("label").cast("int").alias("label"))
    return per.select(*cols)


def monthly_renewal_features(bookings: DataFrame, lines: DataFrame, cutoffs: list,
                             horizon_days: int = 180) -> DataFrame:
    """Features and labels for many ``cutoffs``, all month starts, from one pass over bookings.

    Bookings are first summed per customer, package and month; only these sums are
    repeated for every cutoff that they count for.
    """
    with_addons = lines.select("booking_id").distinct().withColumn("_has_addon", F.lit(True))
    day = F.col("_d")
    months = (distinct_bookings(bookings.select("booking_id", "customer_id", "package_id",
                                                "session_at", "total"))
              .join(with_addons, "booking_id", "left").withColumn("_d", session_date("session_at"))
              .groupBy("customer_id", "package_id", F.trunc(day, "month").alias("_month"))
              .agg(F.count("*").alias("n"), F.sum("total").alias("spend"), F.count("total").alias("priced"),
                   F.max(day).alias("last"), F.min(day).alias("first"),
                   F.count_if(F.coalesce("_has_addon", F.lit(False))).alias("with_addon")))
    cut = F.col("cutoff")
    end = F.date_add(cut, horizon_days)
    pre = F.col("_month") < cut
    per = (months.withColumn("cutoff", F.explode(F.array(*[F.lit(c).cast("date") for c in cutoffs])))
           .where(F.col("first") < end).groupBy("customer_id", "cutoff")
           .agg(F.coalesce(F.sum(F.when(pre, F.col("n"))), F.lit(0)).alias("n_bookings"),
                F.sum(F.when(pre, F.col("spend"))).alias("_spend"),
                F.sum(F.when(pre, F.col("priced"))).alias("_priced"),
                F.max(F.when(pre, F.col("last"))).alias("_last"),
                F.min(F.when(pre, F.col("first"))).alias("_first"),
                F.count_distinct(F.when(pre, F.col("package_id"))).alias("n_packages"),
                F.sum(F.when(pre, F.col("with_addon"))).alias("_with_addon"),
                F.max(F.when(pre, 0).otherwise(1)).alias("label")))
    return _finished(per, cut, True)


def prepare_renewal(bookings: DataFrame, lines: DataFrame, cutoff,
                    horizon_days: int = 180) -> DataFrame:
    """Features joined to labels; fails when the data ends before the horizon."""
    check_horizon(bookings, cutoff, horizon_days)
    return renewal_features(bookings, lines, cutoff, horizon_days)


def split_renewal(prepared: DataFrame, test_pct: int = 20, seed: int = 42) -> DataFrame:
    """(customer_id, split) decided by h('renewal', customer_id)."""
    return with_split(prepared.select("customer_id"), test_pct, seed)


def with_split(prepared: DataFrame, test_pct: int = 20, seed: int = 42) -> DataFrame:
    """Add ``split``, decided by h('renewal', customer_id), to prepared rows."""
    return hash_split(prepared, "renewal", ["customer_id"], test_pct, seed)


def recency_score(max_days: float = 365.0):
    """A simple renewal score: max(0, 1 - recency_days / max_days)."""
    return F.greatest(F.lit(0.0), 1.0 - F.col("recency_days") / F.lit(max_days))


def renewal_pipeline(features=FEATURES, max_iter: int = 20, max_depth: int = 5,
                     seed: int = 42, weight_col: str | None = None) -> Pipeline:
    """Feature cleaning, assembly and gradient-boosted trees as one pipeline.

    Missing feature values become 0 inside the pipeline, so a stored model
    scores new customers without extra preparation.
    """
    fill = ", ".join(f"CAST(coalesce({f}, 0) AS DOUBLE) AS f_{f}" for f in features)
    prep = SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__")
    assemble = VectorAssembler(inputCols=[f"f_{f}" for f in features],
                               outputCol="features")
    gbt = GBTClassifier(labelCol="_label", featuresCol="features", maxIter=max_iter,
                        maxDepth=max_depth, seed=seed)
    if weight_col:
        gbt.setWeightCol(weight_col)
    return Pipeline(stages=[prep, assemble, gbt])


def class_weights(train: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``weight`` so both classes carry equal total weight."""
    counts = train.groupBy(label_col).count().collect()
    total = sum(r["count"] for r in counts)
    w = {r[label_col]: total / (2.0 * r["count"]) for r in counts}
    expr = F.lit(1.0)
    for lbl, wt in w.items():
        expr = F.when(F.col(label_col) == lbl, F.lit(wt)).otherwise(expr)
    return train.withColumn("weight", expr)


def fit_renewal(train: DataFrame, max_iter: int = 20, max_depth: int = 5, seed: int = 42,
                balance_classes: bool = False) -> PipelineModel:
    """Fit the renewal pipeline on prepared training rows."""
    rows = train.withColumn("_label", F.col("label").cast("double"))
    if balance_classes:
        rows = class_weights(rows)
    pipe = renewal_pipeline(max_iter=max_iter, max_depth=max_depth, seed=seed,
                            weight_col="weight" if balance_classes else None)
    return pipe.fit(rows)


def predict_renewal(model: PipelineModel, features: DataFrame,
                    threshold: float = 0.5) -> DataFrame:
    """Probability of renewal per customer, and whether it reaches ``threshold``."""
    scored = model.transform(features)
    prob = vector_to_array("probability")[1]
    return scored.select("customer_id", *[c for c in ("label",) if c in features.columns],
                         prob.alias("probability"),
                         (prob >= threshold).alias("renews"))


def monitor_renewal(model: PipelineModel, features: DataFrame) -> DataFrame:
    """How well a model tells who renews, per cutoff and split of its ``features``."""
    scored = (with_split(model.transform(features))
              .select("cutoff", "split", "label", vector_to_array("probability")[1].alias("score"))
              .checkpoint())
    sums = scored.groupBy("cutoff", "split").agg(
        F.count("*").alias("n_customers"), F.count_if(F.col("label") == 1).alias("n_renewed"),
        F.avg("score").alias("mean_probability"))
    auc = roc_auc_by(scored, ["cutoff", "split"]).select("cutoff", "split", "auc")
    return sums.join(auc, ["cutoff", "split"]).select(
        "cutoff", "split", "n_customers", "n_renewed", "mean_probability", "auc")


def store_renewal_model(spark, model: PipelineModel, root: str, cutoff: str = "") -> str:
    """Save the fitted pipeline as a new version below ``root``, with its features and cutoff."""
    version = new_version(root)
    model.write().save(f"{version}/model")
    commit_version(spark, version, features=",".join(FEATURES), cutoff=cutoff)
    return version


def latest_renewal_model(spark, root: str) -> PipelineModel:
    """The newest complete renewal model below ``root``."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete renewal model below {root}")
    return PipelineModel.load(f"{version}/model")


def model_cutoff(spark, root: str) -> str | None:
    """The cutoff that the newest renewal model below ``root`` was fitted with."""
    row = spark.read.parquet(f"{latest_version(spark, root)}/manifest").first()
    return row["cutoff"] or None
