"""Renewal jobs: features, split, a recency baseline and the boosted-tree model."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studiobook.functions import session_date
from studiobook.operators import metrics, renewal
from studiobook.plans.common import Tables
from studiobook.session import ensure_checkpoint_dir, new_work_dir
from studiobook.sources.sinks import export_csv, write_snapshot

CUTOFF = "2025-01-01"
SCORING_CUTOFF = "2026-01-01"
HORIZON_DAYS = 180

# Reference SQL (DuckDB).  The mean gap is computed from consecutive bookings
# here, independently of the telescoped form the job uses.
PREPARE_RENEWAL_DATA_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id, package_id, session_at, total FROM bookings),
x AS (SELECT b.*, CAST(session_at AS DATE) AS d,
             booking_id IN (SELECT booking_id FROM booking_addon_lines) AS has_addon FROM b),
pre AS (SELECT *, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d, booking_id) AS gap
        FROM x WHERE d < DATE '2025-01-01'),
f AS (SELECT customer_id, count(*) AS n_bookings,
             CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS total_spend,
             CAST(sum(total) AS DOUBLE) / count(total) AS mean_spend,
             CAST(DATE '2025-01-01' - max(d) AS INTEGER) AS recency_days,
             CAST(DATE '2025-01-01' - min(d) AS INTEGER) AS tenure_days,
             avg(gap) AS gap_avg, count(DISTINCT package_id) AS n_packages,
             count(*) FILTER (WHERE has_addon) / count(*) AS addon_share
      FROM pre GROUP BY ALL),
l AS (SELECT DISTINCT customer_id FROM x
      WHERE d >= DATE '2025-01-01' AND d < DATE '2025-01-01' + 180)
SELECT f.customer_id, DATE '2025-01-01' AS cutoff, n_bookings, total_spend, mean_spend,
       recency_days, tenure_days, CAST(coalesce(gap_avg, 0) AS DOUBLE) AS mean_gap_days,
       CASE WHEN gap_avg IS NULL THEN 1 ELSE 0 END AS gap_missing, n_packages, addon_share,
       CASE WHEN l.customer_id IS NULL THEN 0 ELSE 1 END AS label
FROM f LEFT JOIN l USING (customer_id)
"""

SPLIT_RENEWAL_CUSTOMERS_SQL = f"""
SELECT customer_id,
  CASE WHEN CAST(('0x' || substr(md5('42|renewal|' || CAST(customer_id AS VARCHAR)), 1, 8))
            AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split
FROM ({PREPARE_RENEWAL_DATA_SQL})
"""

_RECENCY_TEST = f"""
p AS ({PREPARE_RENEWAL_DATA_SQL}), s AS ({SPLIT_RENEWAL_CUSTOMERS_SQL}),
t AS (SELECT p.label, greatest(0.0, 1.0 - p.recency_days / 365.0) AS score
      FROM p JOIN s USING (customer_id) WHERE s.split = 'test')
"""

CLASSIFICATION_METRICS_RECENCY_SQL = f"""
WITH {_RECENCY_TEST},
c AS (SELECT count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn,
             count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn FROM t)
SELECT tp, fp, tn, fn,
  CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

ROC_AUC_RECENCY_SQL = f"""
WITH {_RECENCY_TEST},
pos AS (SELECT score FROM t WHERE label = 1), neg AS (SELECT score FROM t WHERE label <> 1),
pairs AS (SELECT sum(CASE WHEN pos.score > neg.score THEN 1.0
                          WHEN pos.score = neg.score THEN 0.5 ELSE 0.0 END) AS wins
          FROM pos CROSS JOIN neg)
SELECT (SELECT count(*) FROM pos) AS n_pos, (SELECT count(*) FROM neg) AS n_neg,
       CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN wins / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
FROM pairs
"""


def prepared(t: Tables, cutoff: str = CUTOFF, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    return renewal.prepare_renewal(t.bookings, t.booking_addon_lines, cutoff, horizon_days)


def prepare_renewal_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the renewal feature table (also as CSV) for the standard cutoff."""
    folder = out or new_work_dir(spark, "renewal-prepared")
    stored = write_snapshot(prepared(Tables(spark, root)), f"{folder}/prepared")
    export_csv(stored, f"{folder}/csv")
    return stored


def split_renewal_customers(spark: SparkSession, root: str) -> DataFrame:
    """Train or test for each prepared customer, by a seeded hash of the id."""
    return renewal.split_renewal(prepared(Tables(spark, root)))


def _with_split(t: Tables) -> DataFrame:
    return renewal.with_split(prepared(t))


def classification_metrics_recency(spark: SparkSession, root: str) -> DataFrame:
    """Threshold metrics of the recency score on the test customers."""
    test = _with_split(Tables(spark, root)).where(F.col("split") == "test")
    return metrics.classification_metrics(test.withColumn("score", renewal.recency_score()))


def roc_auc_recency(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of the recency score on the test customers."""
    test = _with_split(Tables(spark, root)).where(F.col("split") == "test")
    return metrics.roc_auc(test.withColumn("score", renewal.recency_score()))


def fit_and_store(t: Tables, folder: str, cutoff: str = CUTOFF) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training customers, store the pipeline as a new version below
    ``folder/models``, and return it with the test rows."""
    rows = renewal.with_split(prepared(t, cutoff)).checkpoint()
    model = renewal.fit_renewal(rows.where(F.col("split") == "train"))
    renewal.store_renewal_model(t.spark, model, f"{folder}/models", cutoff)
    return model, rows.where(F.col("split") == "test")


def train_renewal_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit and store the renewal model; return test-customer probabilities."""
    folder = out or new_work_dir(spark, "renewal-model")
    model, test = fit_and_store(Tables(spark, root), folder)
    return renewal.predict_renewal(model, test).select("customer_id", "label", "probability")


def evaluate_renewal_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Threshold metrics and AUC of the stored model on the test customers."""
    folder = out or new_work_dir(spark, "renewal-evaluation")
    fit_and_store(Tables(spark, root), folder)
    model = renewal.latest_renewal_model(spark, f"{folder}/models")
    test = _with_split(Tables(spark, root)).where(F.col("split") == "test")
    scored = write_snapshot(renewal.predict_renewal(model, test)
                            .withColumnRenamed("probability", "score"), f"{folder}/scored")
    auc = metrics.roc_auc(scored).first()["auc"]
    cls = metrics.classification_metrics(scored)
    result = write_snapshot(cls.withColumn("auc", F.lit(auc).cast("double")),
                            f"{folder}/results")
    export_csv(result, f"{folder}/csv", single_file=True)
    return result


def monitored_cutoffs(bookings: DataFrame, first: str, horizon_days: int) -> list[dt.date]:
    """``first`` and every later month start whose horizon the sessions reach."""
    last = bookings.agg(F.max(session_date("session_at")).alias("d")).first()["d"]
    cutoffs, month = [], dt.date.fromisoformat(first)
    while last is not None and month + dt.timedelta(days=horizon_days) <= last:
        cutoffs.append(month)
        month = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return cutoffs


def monitor_renewal_model(spark: SparkSession, root: str, models: str,
                          out: str | None = None) -> DataFrame:
    """Score the newest model below ``models`` at every later month start; store the report.

    Nothing is fitted: without a stored model the job fails.
    """
    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    model = renewal.latest_renewal_model(spark, models)
    cutoffs = monitored_cutoffs(t.bookings, CUTOFF, HORIZON_DAYS)
    if not cutoffs:
        raise ValueError(f"no sessions reach {HORIZON_DAYS} days beyond {CUTOFF}")
    features = renewal.monthly_renewal_features(t.bookings, t.booking_addon_lines, cutoffs, HORIZON_DAYS)
    folder = out or new_work_dir(spark, "renewal-monitoring")
    return write_snapshot(renewal.monitor_renewal(model, features), f"{folder}/monitoring")


def retrain_renewal_model(spark: SparkSession, root: str, models: str, cutoff: str = CUTOFF,
                          compared_at: str = "2025-07-01", out: str | None = None) -> DataFrame:
    """Fit a candidate at ``cutoff`` and compare it with the model in use below ``models``.

    Both score the test customers at ``compared_at``, from whom neither has learned.
    The candidate is stored apart; only if its AUC is greater does it become the
    newest version below ``models``, which scoring reads.  The replaced model stays
    in its own version folder, and a failed run leaves it in use.
    """
    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    folder = out or new_work_dir(spark, "renewal-retraining")
    in_use, used_cutoff = renewal.latest_renewal_model(spark, models), renewal.model_cutoff(spark, models)
    candidate, _ = fit_and_store(t, folder, cutoff)
    rows = renewal.with_split(prepared(t, compared_at)).where(F.col("split") == "test").drop("split")
    rows = write_snapshot(rows, f"{folder}/compared")
    found = []
    for name, model, fitted in (("in_use", in_use, used_cutoff), ("candidate", candidate, cutoff)):
        scored = renewal.predict_renewal(model, rows).withColumnRenamed("probability", "score")
        found.append((name, fitted, rows.count(), metrics.roc_auc(scored).first()["auc"]))
    old, new = found[0][3], found[1][3]
    better = old is not None and new is not None and new > old
    report = write_snapshot(spark.createDataFrame(
        [(*row, (row[0] == "candidate") == better) for row in found],
        "model string, cutoff string, n_customers long, auc double, published boolean")
        .withColumn("cutoff", F.col("cutoff").cast("date")), f"{folder}/comparison")
    if better:
        renewal.store_renewal_model(spark, candidate, models, cutoff)
    return report


def predict_renewal(spark: SparkSession, root: str, out: str | None = None,
                    models: str | None = None) -> DataFrame:
    """Renewal probability of every customer from all bookings before the scoring cutoff.

    Scores with the newest model stored below ``models``; without that folder, a
    model is trained and stored first.
    """
    t = Tables(spark, root)
    folder = out or new_work_dir(spark, "renewal-predictions")
    if models is None:
        fit_and_store(t, folder)
        models = f"{folder}/models"
    model = renewal.latest_renewal_model(spark, models)
    features = renewal.renewal_features(t.bookings, t.booking_addon_lines, SCORING_CUTOFF,
                                        horizon_days=None)
    return write_snapshot(renewal.predict_renewal(model, features), f"{folder}/predictions")
