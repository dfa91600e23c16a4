"""Model quality on made-up data with a planted signal, and stored models."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from studiobook.functions.hashing import seeded_hash_value
from studiobook.operators import ratings, renewal
from studiobook.schemas import BOOKINGS, BOOKING_ADDON_LINES


def _booking(bid, cust, pkg, day):
    at = dt.datetime(2023, 1, 1) + dt.timedelta(days=day)
    return (bid, cust, pkg, at, at, "completed", 1, Decimal("10.00"), None, None, "web",
            None, None)


@pytest.fixture(scope="module")
def planted_recommender_data(spark):
    # Made-up bookings: two customer groups, each booking only its own half of 20 packages.
    rnd = random.Random(7)
    pkgs = [f"PKG-{i:02d}" for i in range(20)]
    rows, bid = [], 1
    for cust in range(1, 201):
        own = pkgs[:10] if cust % 2 else pkgs[10:]
        for pkg in rnd.sample(own, 6):
            for _ in range(rnd.randint(1, 3)):
                rows.append(_booking(bid, cust, pkg, rnd.randint(0, 700)))
                bid += 1
    bookings = spark.createDataFrame(rows, BOOKINGS)
    packages = spark.createDataFrame([(p,) for p in pkgs], "package_id string")
    split = ratings.split_ratings(ratings.build_ratings(bookings))
    cols = ["customer_id", "package_id", "rating"]
    train = split.where("split = 'train'").select(*cols)
    test = split.where("split = 'test'").select(*cols)
    return packages, train, test, pkgs


def test_negatives_never_meet_training_positives(spark, planted_recommender_data):
    packages, train, test, pkgs = planted_recommender_data
    aug = ratings.augment_negatives(train, packages)
    clash = aug.where("is_negative").join(train, ["customer_id", "package_id"])
    assert clash.count() == 0
    per = {r["customer_id"]: r for r in aug.groupBy("customer_id").agg(
        F.count_if("is_negative").alias("neg"), F.count_if(~F.col("is_negative")).alias("pos"))
        .collect()}
    assert all(r["neg"] == min(4 * r["pos"], len(pkgs) - r["pos"]) for r in per.values())


def test_split_does_not_depend_on_partitioning(spark, planted_recommender_data):
    packages, train, test, pkgs = planted_recommender_data
    r = train.unionByName(test)
    a = ratings.split_ratings(r.repartition(1)).collect()
    b = ratings.split_ratings(r.repartition(13)).collect()
    assert sorted(a) == sorted(b)


@pytest.fixture(scope="module")
def planted_renewal_data(spark):
    # Made-up customers who renew exactly when their recency is under 60 days,
    # with 5% of the labels flipped by hash.
    rnd = random.Random(11)
    cutoff = dt.date(2025, 1, 1)
    rows, bid = [], 1
    for cust in range(1, 1001):
        recency = rnd.randint(1, 365)
        last = cutoff - dt.timedelta(days=recency)
        for k in range(rnd.randint(1, 4)):
            d = last - dt.timedelta(days=30 * k)
            rows.append(_booking(bid, cust, "P1", (d - dt.date(2023, 1, 1)).days))
            bid += 1
        renews = recency < 60
        if seeded_hash_value("flip", cust) % 100 < 5:
            renews = not renews
        if renews:
            rows.append(_booking(bid, cust, "P1", (cutoff - dt.date(2023, 1, 1)).days + 30))
            bid += 1
    rows.append(_booking(bid, 1, "P1", (cutoff - dt.date(2023, 1, 1)).days + 200))
    return spark.createDataFrame(rows, BOOKINGS)


def test_prepare_fails_when_data_ends_early(spark, planted_renewal_data):
    lines = spark.createDataFrame([], BOOKING_ADDON_LINES)
    with pytest.raises(ValueError):
        renewal.prepare_renewal(planted_renewal_data, lines, "2025-06-01", 180)
