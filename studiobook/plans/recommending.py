"""Recommender jobs: rating data, training, serving and evaluation.

Ratings are implicit: how often a customer booked a package, capped at 5.
The train/test split and the negative sampling use the seeded hash, so every
run and every engine draws the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studiobook.functions import month_start
from studiobook.operators import affinity, details, metrics, popularity, ratings
from studiobook.operators import recommender as rec
from studiobook.operators.ordering import best_items
from studiobook.plans.common import Tables
from studiobook.session import ensure_checkpoint_dir, new_work_dir
from studiobook.sources.sinks import export_csv, write_snapshot, write_table
from studiobook.sources.tables import distinct_bookings

RECOMMEND_MONTH = "2025-12-01"
TOP_K = 10


def _h(tag: str, *keys: str) -> str:
    """The seeded hash in DuckDB SQL."""
    text = " || '|' || ".join(["'42'", f"'{tag}'", *[f"CAST({k} AS VARCHAR)" for k in keys]])
    return f"CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT)"


# Reference SQL (DuckDB).
BUILD_RATING_DATA_SQL = """
SELECT customer_id, package_id, CAST(least(count(*), 5) AS DOUBLE) AS rating
FROM (SELECT DISTINCT booking_id, customer_id, package_id FROM bookings)
WHERE package_id IS NOT NULL GROUP BY ALL
"""

SPLIT_RATING_TRAIN_TEST_SQL = f"""
SELECT customer_id, package_id, rating,
       CASE WHEN {_h('split', 'customer_id', 'package_id')} % 100 < 20 THEN 'test'
            ELSE 'train' END AS split
FROM ({BUILD_RATING_DATA_SQL})
"""

_TRAIN_TEST = f"""
s AS ({SPLIT_RATING_TRAIN_TEST_SQL}),
tr AS (SELECT customer_id, package_id, rating FROM s WHERE split = 'train'),
te AS (SELECT customer_id, package_id, rating FROM s WHERE split = 'test')
"""

AUGMENT_NEGATIVE_RATINGS_SQL = f"""
WITH {_TRAIN_TEST},
n AS (SELECT customer_id, count(*) AS n FROM tr GROUP BY ALL),
c AS (SELECT n.customer_id, p.package_id, n.n
      FROM n CROSS JOIN (SELECT DISTINCT package_id FROM packages) p
      WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.customer_id = n.customer_id
                                          AND tr.package_id = p.package_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id
              ORDER BY {_h('neg', 'customer_id', 'package_id')}, package_id) AS rn FROM c)
SELECT customer_id, package_id, rating, false AS is_negative FROM tr
UNION ALL
SELECT customer_id, package_id, 0.0, true FROM r WHERE rn <= 4 * n
"""

_BIASES = """
g AS (SELECT avg(rating) AS mu, count(*) AS n FROM tr),
pb AS (SELECT package_id, sum(rating - g.mu) / (25 + count(*)) AS bias, count(*) AS n
       FROM tr CROSS JOIN g GROUP BY package_id),
cb AS (SELECT customer_id, sum(rating - g.mu - pb.bias) / (10 + count(*)) AS bias,
              count(*) AS n
       FROM tr JOIN pb USING (package_id) CROSS JOIN g GROUP BY customer_id)
"""

FIT_RATING_BIASES_SQL = f"""
WITH {_TRAIN_TEST}, {_BIASES}
SELECT 'global' AS kind, CAST(NULL AS VARCHAR) AS id, mu AS bias, n FROM g
UNION ALL SELECT 'package', package_id, bias, n FROM pb
UNION ALL SELECT 'customer', CAST(customer_id AS VARCHAR), bias, n FROM cb
"""

RATING_METRICS_BASELINE_SQL = f"""
WITH {_TRAIN_TEST}, {_BIASES},
p AS (SELECT te.rating, least(greatest(g.mu + coalesce(cb.bias, 0) + coalesce(pb.bias, 0), 0), 5)
             AS pred
      FROM te CROSS JOIN g LEFT JOIN cb USING (customer_id) LEFT JOIN pb USING (package_id))
SELECT count(*) AS n, sqrt(avg((pred - rating) * (pred - rating))) AS rmse,
       avg(abs(pred - rating)) AS mae FROM p
"""

RANKING_METRICS_POPULAR_SQL = f"""
WITH {_TRAIN_TEST},
pop AS (SELECT package_id, row_number() OVER (ORDER BY count(*) DESC, package_id) AS prank
        FROM tr GROUP BY package_id),
tc AS (SELECT DISTINCT customer_id FROM te),
cand AS (SELECT tc.customer_id, pop.package_id, pop.prank FROM tc CROSS JOIN pop
         WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.customer_id = tc.customer_id
                                             AND tr.package_id = pop.package_id)),
recs AS (SELECT customer_id, package_id,
                row_number() OVER (PARTITION BY customer_id ORDER BY prank) AS rank FROM cand),
rel AS (SELECT customer_id, count(*) AS nrel FROM te GROUP BY ALL),
h AS (SELECT r.customer_id, count(*) AS hits, min(r.rank) AS first,
             sum(1 / log2(r.rank + 1)) AS dcg
      FROM recs r JOIN te USING (customer_id, package_id) WHERE r.rank <= 10 GROUP BY ALL),
per AS (SELECT rel.customer_id, coalesce(h.hits, 0) / 10 AS precision,
          coalesce(h.hits, 0) / rel.nrel AS recall,
          CASE WHEN coalesce(h.hits, 0) > 0 THEN 1.0 ELSE 0.0 END AS hit,
          coalesce(1.0 / h.first, 0.0) AS rr,
          coalesce(h.dcg, 0) / list_sum(list_transform(range(1, least(rel.nrel, 10) + 1),
                                                       lambda i: 1 / log2(i + 1))) AS ndcg
        FROM rel LEFT JOIN h USING (customer_id))
SELECT * FROM per
UNION ALL
SELECT NULL, avg(precision), avg(recall), avg(hit), avg(rr), avg(ndcg) FROM per
"""

RECOMMENDER_DIAGNOSTICS_SQL = f"""
WITH {_TRAIN_TEST}
SELECT 'train_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM tr
UNION ALL SELECT 'train_customers', count(DISTINCT customer_id) FROM tr
UNION ALL SELECT 'train_packages', count(DISTINCT package_id) FROM tr
UNION ALL SELECT 'density', count(*) / (count(DISTINCT customer_id) * count(DISTINCT package_id))
          FROM tr
UNION ALL SELECT 'test_rows', count(*) FROM te
UNION ALL SELECT 'test_customers', count(DISTINCT customer_id) FROM te
UNION ALL SELECT 'test_packages', count(DISTINCT package_id) FROM te
UNION ALL SELECT 'cold_customers', count(DISTINCT customer_id) FROM te
          WHERE customer_id NOT IN (SELECT customer_id FROM tr)
UNION ALL SELECT 'cold_packages', count(DISTINCT package_id) FROM te
          WHERE package_id NOT IN (SELECT package_id FROM tr)
UNION ALL SELECT 'overlap_pairs', count(*) FROM (SELECT customer_id, package_id FROM tr
                                                 INTERSECT SELECT customer_id, package_id FROM te)
UNION ALL SELECT 'rating_1', count(*) FILTER (WHERE rating = 1) FROM tr
UNION ALL SELECT 'rating_2', count(*) FILTER (WHERE rating = 2) FROM tr
UNION ALL SELECT 'rating_3', count(*) FILTER (WHERE rating = 3) FROM tr
UNION ALL SELECT 'rating_4', count(*) FILTER (WHERE rating = 4) FROM tr
UNION ALL SELECT 'rating_5', count(*) FILTER (WHERE rating = 5) FROM tr
"""

_MONTH_TOP = """
pb AS (SELECT DISTINCT booking_id, package_id, session_at FROM bookings),
mt AS (SELECT package_id, count(*) AS n FROM pb
       WHERE package_id IS NOT NULL
         AND CAST(date_trunc('month', session_at) AS DATE) = DATE '2025-12-01'
       GROUP BY ALL),
top AS (SELECT package_id, n, row_number() OVER (ORDER BY n DESC, package_id) AS rank FROM mt)
"""

RECOMMEND_POPULAR_SQL = f"""
WITH {_TRAIN_TEST}, {_MONTH_TOP}
SELECT c.customer_id, CAST(top.rank AS INTEGER) AS rank, top.package_id,
       CAST(top.n AS DOUBLE) AS score, 'popular' AS source
FROM customers c CROSS JOIN top
WHERE top.rank <= 3 AND c.customer_id NOT IN (SELECT customer_id FROM tr)
"""

RECOMMEND_ADDONS_SQL = f"""
WITH {_MONTH_TOP},
l AS (SELECT DISTINCT * FROM booking_addon_lines),
s AS (SELECT booking_id, addon_id FROM l GROUP BY ALL),
d AS (SELECT s.booking_id, s.addon_id, pb.package_id FROM s
      JOIN pb USING (booking_id) JOIN addons a USING (addon_id)
      WHERE CAST(date_trunc('month', pb.session_at) AS DATE) = DATE '2025-12-01'),
pk AS (SELECT package_id FROM top WHERE rank <= 3),
co AS (SELECT package_id, addon_id, count(*) AS n FROM d
       WHERE package_id IN (SELECT package_id FROM pk) GROUP BY ALL),
ap AS (SELECT addon_id, count(*) AS n FROM d GROUP BY ALL),
cand AS (SELECT package_id, addon_id, 0 AS prio, n FROM co
         UNION ALL SELECT pk.package_id, ap.addon_id, 1, ap.n FROM pk CROSS JOIN ap),
best AS (SELECT package_id, addon_id, arg_min(n, prio) AS n, min(prio) AS prio
         FROM cand GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY prio, n DESC, addon_id)
             AS rank FROM best)
SELECT package_id, CAST(rank AS INTEGER) AS rank, addon_id,
       CASE WHEN prio = 0 THEN 'cooccurrence' ELSE 'popular' END AS source
FROM r WHERE rank <= 2
"""


@dataclass
class RatingData:
    ratings: DataFrame
    split: DataFrame
    train: DataFrame
    test: DataFrame


def rating_data(t: Tables) -> RatingData:
    """Ratings, their split and the train and test rows."""
    r = ratings.build_ratings(t.bookings)
    s = ratings.split_ratings(r)
    cols = ["customer_id", "package_id", "rating"]
    return RatingData(r, s, s.where(F.col("split") == "train").select(*cols),
                      s.where(F.col("split") == "test").select(*cols))


def build_rating_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the ratings and the booking add-on details, each also as CSV."""
    t = Tables(spark, root)
    folder = out or new_work_dir(spark, "rating-data")
    stored = write_snapshot(ratings.build_ratings(t.bookings), f"{folder}/ratings")
    det = write_snapshot(details.booking_addon_details(t.booking_addon_lines, t.bookings,
                                                       t.addons),
                         f"{folder}/booking_addon_details")
    export_csv(stored, f"{folder}/csv/ratings")
    export_csv(det, f"{folder}/csv/booking_addon_details")
    return stored


SIMILAR_PACKAGES_SQL = f"""
WITH r AS (SELECT * FROM ({BUILD_RATING_DATA_SQL}) WHERE package_id IN (SELECT package_id FROM packages)),
z AS (SELECT package_id, sum(rating * rating) AS size FROM r GROUP BY ALL),
p AS (SELECT a.package_id, b.package_id AS similar_id, sum(a.rating * b.rating) AS common, count(*) AS n_common
      FROM r a JOIN r b ON a.customer_id = b.customer_id AND a.package_id <> b.package_id GROUP BY ALL),
s AS (SELECT p.package_id, p.similar_id, round(common / sqrt(x.size * y.size), 9) AS similarity, n_common
      FROM p JOIN z x ON x.package_id = p.package_id JOIN z y ON y.package_id = p.similar_id)
SELECT package_id, CAST(row_number() OVER (PARTITION BY package_id ORDER BY similarity DESC, similar_id)
                        AS INTEGER) AS rank, similar_id, similarity, n_common
FROM s QUALIFY rank <= 10
"""


def similar_packages(spark: SparkSession, root: str, k: int = TOP_K, out: str | None = None) -> DataFrame:
    """Store, for each package, the ``k`` others most alike in who books them."""
    t = Tables(spark, root)
    listed = ratings.build_ratings(t.bookings).join(t.packages.select("package_id"), "package_id", "left_semi")
    folder = out or new_work_dir(spark, "similar-packages")
    return write_snapshot(affinity.similar_packages(listed, k), f"{folder}/similar_packages")


def split_rating_train_test(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the train and test ratings, each also as CSV; return both with ``split``."""
    d = rating_data(Tables(spark, root))
    folder = out or new_work_dir(spark, "rating-split")
    train = write_snapshot(d.train, f"{folder}/train")
    test = write_snapshot(d.test, f"{folder}/test")
    export_csv(train, f"{folder}/csv/train")
    export_csv(test, f"{folder}/csv/test")
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test"))))


def training_rows(t: Tables, ratio: int = 4) -> DataFrame:
    """Training ratings with zero-rated negatives."""
    return ratings.augment_negatives(rating_data(t).train, t.packages, ratio)


def augment_negative_ratings(spark: SparkSession, root: str,
                             out: str | None = None) -> DataFrame:
    """Store the training ratings with negatives, also as CSV."""
    folder = out or new_work_dir(spark, "rating-negatives")
    stored = write_snapshot(training_rows(Tables(spark, root)), f"{folder}/train_with_negatives")
    export_csv(stored, f"{folder}/csv/train_with_negatives")
    return stored


def fit_rating_biases(spark: SparkSession, root: str) -> DataFrame:
    """Global mean and damped package and customer biases of the training ratings."""
    return ratings.fit_biases(rating_data(Tables(spark, root)).train).as_rows()


def rating_metrics_baseline(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and MAE of the bias-only predictor on the test ratings."""
    d = rating_data(Tables(spark, root))
    pred = ratings.bias_predictions(ratings.fit_biases(d.train), d.test)
    return metrics.rating_metrics(pred)


def popularity_recs(train: DataFrame, customers: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-``k`` lists from training popularity, skipping each customer's training packages.

    The packages with their counts are filtered and ranked inside each customer's row.
    """
    return popular_recs(train.groupBy("package_id").agg((-F.count("*")).alias("n")), train, customers, k)


def popular_recs(counts: DataFrame, train: DataFrame, customers: DataFrame, k: int) -> DataFrame:
    """Top-``k`` lists by ``counts`` (package_id and its negative number n), without
    each customer's packages in ``train``."""
    own = train.groupBy("customer_id").agg(F.collect_set("package_id").alias("_own"))
    rows = customers.select("customer_id").distinct().join(own, "customer_id", "left")
    mine = F.coalesce("_own", F.array().cast("array<string>"))

    def ranked(items):
        return F.transform(F.filter(items, lambda p: ~F.array_contains(mine, p["package_id"])),
                           lambda p: F.struct(p["n"].alias("n"), p["package_id"].alias("package_id")))

    return (best_items(rows, counts, ranked, k)
            .select("customer_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("entry.package_id").alias("package_id")))


def ranking_metrics_popular(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Ranking quality of popularity lists on the held-out packages."""
    d = rating_data(Tables(spark, root))
    recs = popularity_recs(d.train, d.test.select("customer_id"), k)
    return metrics.ranking_metrics(recs, d.test, k)


def recommender_diagnostics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store and return size, density, histogram and cold-start counts of the split."""
    d = rating_data(Tables(spark, root))
    folder = out or new_work_dir(spark, "recommender-diagnostics")
    return write_snapshot(ratings.rating_diagnostics(d.split), f"{folder}/diagnostics")


def recommend_popular(spark: SparkSession, root: str, month: str = RECOMMEND_MONTH,
                      k: int = 3) -> DataFrame:
    """The month's top packages for customers without training ratings."""
    t = Tables(spark, root)
    d = rating_data(t)
    return rec.recommend_popular(t.customers, d.train.select("customer_id").distinct(),
                                 popularity.month_package_popularity(t.bookings), t.bookings,
                                 month, k)


def addon_tables(t: Tables):
    d = details.booking_addon_details(t.booking_addon_lines, t.bookings, t.addons)
    pkg = popularity.month_package_popularity(t.bookings)
    return pkg, popularity.month_package_addon_cooccurrence(d, pkg), \
        popularity.month_addon_popularity(d)


def recommend_addons(spark: SparkSession, root: str, month: str = RECOMMEND_MONTH,
                     k: int = 2) -> DataFrame:
    """Add-ons to suggest with each of the month's top three packages."""
    t = Tables(spark, root)
    pkg, cooc, addon_pop = addon_tables(t)
    top = popularity.top_k_by_month(pkg.where(F.col("month") == F.lit(month).cast("date")),
                                    k=3)
    return rec.recommend_addons(top, cooc, addon_pop, month, k)


# ---------------------------------------------------------------------------
# Model training, serving and evaluation

def train_model(t: Tables, rank: int = 10, reg: float = 0.1) -> tuple[rec.RecommenderModel,
                                                                      RatingData]:
    d = rating_data(t)
    train = ratings.augment_negatives(d.train, t.packages).select(
        "customer_id", "package_id", "rating")
    return rec.fit_recommender(train, rank=rank, max_iter=10, reg=reg, seed=42), d


def train_recommender(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit and store the recommender; return clipped predictions for the test rows."""
    t = Tables(spark, root)
    model, d = train_model(t)
    rec.save_recommender(model, out or new_work_dir(spark, "recommender"))
    scored = rec.score_pairs(model, d.test)
    return scored.select("customer_id", "package_id", "rating",
                         F.col("score").alias("prediction"))


def score_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Clipped model scores of the held-out pairs, unseen ids included."""
    t = Tables(spark, root)
    model, d = train_model(t)
    return rec.score_pairs(model, d.test.select("customer_id", "package_id"))


def reload_recommender_scores(spark: SparkSession, root: str,
                              out: str | None = None) -> DataFrame:
    """Scores of the test pairs before saving and after reloading in a new session."""
    t = Tables(spark, root)
    model, d = train_model(t)
    pairs = d.test.select("customer_id", "package_id")
    saved = rec.score_pairs(model, pairs).withColumnRenamed("score", "score_saved")
    folder = out or new_work_dir(spark, "recommender")
    version = rec.save_recommender(model, f"{folder}/model")
    fresh = spark.newSession()
    again = rating_data(Tables(fresh, root)).test.select("customer_id", "package_id")
    rec.score_pairs(rec.load_recommender(fresh, version), again) \
        .write.parquet(f"{folder}/scores_reloaded")
    reloaded = (spark.read.parquet(f"{folder}/scores_reloaded")
                .withColumnRenamed("score", "score_reloaded"))
    return (saved.join(reloaded, ["customer_id", "package_id"])
            .select("customer_id", "package_id", "score_saved", "score_reloaded"))


def recommend_packages(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Top-``k`` unbooked catalogue packages per training customer by model score."""
    t = Tables(spark, root)
    model, d = train_model(t)
    return rec.recommend_packages(model, d.train, t.packages, k)


def recommend_batch(spark: SparkSession, root: str, month: str = RECOMMEND_MONTH,
                    k: int = TOP_K, out: str | None = None,
                    models: str | None = None) -> DataFrame:
    """Ranked packages with suggested add-ons for every customer; stores the table.

    Customers with training ratings get lists from the newest model stored below
    ``models``; the others get the month's popular packages.  Without that folder,
    a model is trained and stored first.
    """
    t = Tables(spark, root)
    folder = out or new_work_dir(spark, "recommendations")
    if models is None:
        models = f"{folder}/model"
        model, d = train_model(t)
        rec.save_recommender(model, models)
    else:
        d = rating_data(t)
    model = rec.latest_recommender(spark, models)
    known = d.train.select("customer_id").distinct()
    modelled = (rec.recommend_packages(model, d.train, t.packages, k)
                .join(t.customers.select("customer_id"), "customer_id", "left_semi"))
    pkg, cooc, addon_pop = addon_tables(t)
    fallback = rec.recommend_popular(t.customers, known, pkg, t.bookings, month, k)
    lists = with_addons(modelled.unionByName(fallback), cooc, addon_pop, month)
    return write_snapshot(lists.select("customer_id", "rank", "package_id", "score", "source",
                                       "addon_ids"), f"{folder}/recommendations")


def with_addons(lists: DataFrame, cooc: DataFrame, addon_pop: DataFrame, month: str) -> DataFrame:
    """``lists`` with the two add-ons to suggest with each package, as ``addon_ids``."""
    picks = lists.select("package_id").distinct()
    addons = (rec.recommend_addons(picks, cooc, addon_pop, month, 2)
              .groupBy("package_id")
              .agg(F.sort_array(F.collect_list(F.struct("rank", "addon_id")))["addon_id"]
                   .alias("addon_ids")))
    return (lists.join(addons, "package_id", "left")
            .withColumn("addon_ids", F.coalesce("addon_ids", F.array().cast("array<string>"))))


def evaluate_recommender(spark: SparkSession, root: str, k: int = TOP_K,
                         out: str | None = None) -> DataFrame:
    """Rating error and ranking quality of the model next to the popularity baseline."""
    t = Tables(spark, root)
    model, d = train_model(t)
    errors = metrics.rating_metrics(rec.score_pairs(model, d.test)
                                    .withColumnRenamed("score", "prediction"))
    model_rank = metrics.ranking_metrics(
        rec.recommend_packages(model, d.train, t.packages, k),
        d.test, k).where(F.col("customer_id").isNull())
    pop_rank = metrics.ranking_metrics(popularity_recs(d.train, d.test.select("customer_id"), k),
                                       d.test, k).where(F.col("customer_id").isNull())
    names = {"precision": f"precision_at_{k}", "recall": f"recall_at_{k}",
             "hit": f"hit_rate_at_{k}", "rr": f"mrr_at_{k}", "ndcg": f"ndcg_at_{k}"}

    def rows(df, model_name, cols):
        arr = F.array(*[F.struct(F.lit(model_name).alias("model"), F.lit(m).alias("metric"),
                                 F.col(c).cast("double").alias("value"))
                        for c, m in cols.items()])
        return df.select(F.explode(arr).alias("r")).select("r.*")

    result = (rows(errors, "recommender", {"n": "n", "rmse": "rmse", "mae": "mae"})
              .unionByName(rows(model_rank, "recommender", names))
              .unionByName(rows(pop_rank, "popularity", names)))
    folder = out or new_work_dir(spark, "recommender-evaluation")
    stored = write_snapshot(result, f"{folder}/results")
    export_csv(stored, f"{folder}/csv", single_file=True)
    return stored


def serve_stored_recommendations(spark: SparkSession, root: str, models: str, k: int = TOP_K,
                                 out: str | None = None) -> DataFrame:
    """Store ranked packages for every customer from the newest model below ``models``.

    Nothing is trained: without a stored model the job fails.  Packages that a
    customer has booked since the model was fitted are left out.
    """
    t = Tables(spark, root)
    model = rec.latest_recommender(spark, models)
    folder = out or new_work_dir(spark, "served-recommendations")
    return write_snapshot(rec.serve_recommendations(model, t.customers, t.bookings, t.packages, k),
                          f"{folder}/recommendations")


BACKTEST_MONTHS = tuple(f"2025-{m:02d}-01" for m in range(7, 13))


def backtest_month(t: Tables, month: str, k: int = TOP_K) -> DataFrame:
    """One row: did customers book in ``month`` what earlier bookings recommend?

    Judged are customers with earlier ratings who booked a catalogue package for the
    first time.  The popular list goes by the packages' earlier bookings.
    """
    start = F.lit(month).cast("date")
    before = t.bookings.where(F.col("session_at") < start.cast("timestamp_ntz"))
    rated = ratings.build_ratings(before).checkpoint()
    train = ratings.augment_negatives(rated, t.packages).select("customer_id", "package_id", "rating")
    model = rec.fit_recommender(train)
    catalogue = t.packages.select("package_id")
    new = (t.bookings.where(month_start("session_at") == start).select("customer_id", "package_id").distinct()
           .join(catalogue, "package_id", "left_semi")
           .join(rated, "customer_id", "left_semi")
           .join(rated, ["customer_id", "package_id"], "left_anti").checkpoint())
    judged = rated.join(new, "customer_id", "left_semi").checkpoint()
    counts = catalogue.join(
        distinct_bookings(before.select("booking_id", "package_id")).groupBy("package_id")
        .agg((-F.count("*")).alias("n")), "package_id", "left").fillna(0, ["n"])
    found = []
    for recs in (rec.recommend_packages(model, judged, t.packages, k), popular_recs(counts, judged, judged, k)):
        found.append(metrics.ranking_metrics(recs, new, k).where(F.col("customer_id").isNull()).select("hit", "ndcg"))
    by_model, popular = found
    return (new.agg(F.count_distinct("customer_id").alias("n_customers")).where("n_customers > 0")
            .crossJoin(by_model.toDF("hit_model", "ndcg_model")).crossJoin(popular.toDF("hit_popular", "ndcg_popular"))
            .select(start.alias("month"), "*"))


def backtest_recommender(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store, also as CSV, how a model fitted before each late month would have recommended."""
    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    folder = out or new_work_dir(spark, "recommender-backtest")
    for month in BACKTEST_MONTHS:
        write_table(backtest_month(t, month), f"{folder}/results", "append")
    results = spark.read.parquet(f"{folder}/results")
    export_csv(results, f"{folder}/csv", single_file=True)
    return results


GRID_RANKS = (5, 10, 20)
GRID_REGS = (0.01, 0.1, 1.0)


def tune_recommender_grid(spark: SparkSession, root: str, k: int = TOP_K,
                          out: str | None = None) -> DataFrame:
    """Held-out RMSE and NDCG for each (rank, reg) setting; stores the best model.

    All settings are fitted in the same passes over the training rows; biases,
    indexes and residuals don't depend on them and are computed once.
    """
    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    d = rating_data(t)
    train, test = d.train.checkpoint(), d.test.checkpoint()
    settings = [(rank, reg) for rank in GRID_RANKS for reg in GRID_REGS]
    models = dict(zip(settings, rec.fit_settings(
        rec.fit_inputs(ratings.augment_negatives(train, t.packages)), settings, max_iter=10, seed=42)))
    # Only customers with test ratings are judged.
    judged = train.join(test, "customer_id", "left_semi").checkpoint()
    results = []
    for (rank, reg), model in models.items():
        err = metrics.rating_metrics(rec.score_pairs(model, test)
                                     .withColumnRenamed("score", "prediction")).first()
        ndcg = metrics.ranking_metrics(rec.recommend_packages(model, judged, t.packages, k),
                                       test, k).where(F.col("customer_id").isNull()).first()["ndcg"]
        results.append((rank, reg, float(err["rmse"]), float(ndcg or 0.0)))
    best = sorted(results, key=lambda r: (-r[3], r[2], r[0], r[1]))[0]
    folder = out or new_work_dir(spark, "recommender-grid")
    rec.save_recommender(models[(best[0], best[1])], f"{folder}/best")
    rows = [(r, g, e, n, (r, g) == (best[0], best[1])) for r, g, e, n in results]
    return spark.createDataFrame(
        rows, "rank int, reg double, rmse double, ndcg_at_10 double, best boolean")
