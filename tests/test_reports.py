"""Reports on hand-made rows, including a customer holding most bookings."""

import datetime as dt
from decimal import Decimal

from studiobook.operators.reports import (
    addon_revenue_share, approx_distinct_customers_by_month, repeat_package_rate, approx_total_quantiles, customer_history,
    search_customers,
)
from studiobook.schemas import ADDONS, BOOKING_ADDON_LINES, BOOKINGS, CUSTOMERS


def booking(bid, cust, at, total, pkg="P1"):
    return (bid, cust, pkg, at, at, "confirmed", 1, total, None, None, "web", None, None)


def test_history_for_a_hot_customer(spark):
    rows = [booking(i, 1, dt.datetime(2024, 1, 1 + i % 20, i % 24), Decimal("1.00"))
            for i in range(1, 400)]
    rows += [booking(1000, 2, dt.datetime(2024, 1, 1), None),
             booking(1001, 2, dt.datetime(2024, 1, 1), Decimal("5.00")),
             booking(1001, 2, dt.datetime(2024, 1, 1), Decimal("5.00")),
             booking(2000, 99, dt.datetime(2024, 1, 1), Decimal("5.00"))]
    customers = spark.createDataFrame(
        [(c, None, None, None, None, None, dt.datetime(2020, 1, 1)) for c in (1, 2, 3)],
        CUSTOMERS)
    out = customer_history(customers, spark.createDataFrame(rows, BOOKINGS).repartition(5))
    got = {(r["customer_id"], r["seq"]): r for r in out.collect()}
    hot = sorted((r for k, r in got.items() if k[0] == 1), key=lambda r: r["seq"])
    assert [r["seq"] for r in hot] == list(range(1, 400))
    order = sorted(hot, key=lambda r: (r["session_at"], r["booking_id"]))
    assert [r["booking_id"] for r in hot] == [r["booking_id"] for r in order]
    assert hot[-1]["running_spend"] == Decimal("399.00")
    assert got[(2, 1)]["running_spend"] == Decimal("0.00")
    assert got[(2, 2)]["running_spend"] == Decimal("5.00")
    assert got[(3, 0)]["booking_id"] is None
    assert all(k[0] != 99 for k in got)


def test_search_pages(spark):
    names = [(i, f"Mar {i:03d}" if i % 2 else None, f"x{i}@mar.test" if i % 3 else None)
             for i in range(1, 120)]
    customers = spark.createDataFrame(
        [(i, n, e, None, None, None, dt.datetime(2020, 1, 1)) for i, n, e in names], CUSTOMERS)
    page = search_customers(customers, "MAR", limit=10, offset=10).collect()
    assert [r["position"] for r in page] == list(range(11, 21))
    everything = search_customers(customers, "mar", limit=1000).collect()
    expected = sorted([(n.lower() if n else None, i) for i, n, e in names if n or e],
                      key=lambda k: (k[0] is None, k[0] or "", k[1]))
    assert [r["customer_id"] for r in everything] == [i for _, i in expected]


def test_approximations_within_bounds(spark, small_root):
    from studiobook.sources.tables import distinct_bookings, read_table
    from pyspark.sql import functions as F
    b = read_table(spark, small_root, "bookings")
    est = {r["month"]: r["n_customers_est"] for r in
           approx_distinct_customers_by_month(b).collect()}
    exact = {r["month"]: r["n"] for r in b.groupBy(F.trunc(F.to_date("session_at"), "month")
                                                   .alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    totals = {}
    for r in distinct_bookings(b).where("package_id is not null and total is not null") \
            .select("package_id", "total").collect():
        totals.setdefault(r["package_id"], []).append(float(r["total"]))
    for r in approx_total_quantiles(b).collect():
        vals = totals[r["package_id"]]
        assert r["n"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            below = sum(x < v for x in vals) / len(vals)
            at_or_below = sum(x <= v for x in vals) / len(vals)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_addon_revenue_share(spark):
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    bookings = spark.createDataFrame([
        booking(1, 1, jan, Decimal("100.00")),
        booking(1, 1, jan, Decimal("100.00")),  # an exact repeat counts once
        booking(2, 1, jan, Decimal("300.00")),
        booking(3, 2, jan, None),
        booking(4, 2, jan, Decimal("50.00"), pkg=None),
        booking(5, 2, feb, Decimal("-20.00")),
    ], BOOKINGS)
    addons = spark.createDataFrame([("A1", "Prints", "print", Decimal("10.00"), True),
                                    ("A2", "Album", "print", None, True)], ADDONS)

    def line(bid, aid, qty, amount, minute=0):
        return (bid, aid, qty, None if amount is None else Decimal(amount),
                dt.datetime(2024, 1, 1, 0, minute))

    lines = spark.createDataFrame([
        line(1, "A1", 1, "20.00"), line(1, "A1", 1, "20.00"),  # repeated line
        line(1, "A1", 2, "30.00", minute=1),                   # same add-on, another line
        line(1, "A2", 1, None),                                 # no price recorded
        line(2, "A2", 1, None),
        line(3, "ADD-00", 1, "99.00"),                          # retired add-on
        line(4, "A1", 1, "5.00"),                               # booking without package
        line(5, "A1", 1, "4.00"),
        line(77, "A1", 1, "8.00"),                              # unknown booking
    ], BOOKING_ADDON_LINES)
    got = {(r["month"], r["package_id"]): r.asDict()
           for r in addon_revenue_share(bookings, lines, addons).collect()}
    assert set(got) == {(dt.date(2024, 1, 1), "P1"), (dt.date(2024, 2, 1), "P1")}
    j = got[(dt.date(2024, 1, 1), "P1")]
    assert (j["n_bookings"], j["n_with_addons"]) == (3, 2)
    assert (j["booking_revenue"], j["addon_revenue"]) == (Decimal("400.00"), Decimal("50.00"))
    assert j["addon_share"] == 0.125
    f = got[(dt.date(2024, 2, 1), "P1")]
    assert (f["addon_revenue"], f["addon_share"]) == (Decimal("4.00"), None)


def test_repeat_package_rate_with_a_hot_customer(spark):
    # Customer 1 books P1 on 300 days in a row, then P2; the last P1 row is repeated.
    rows = [booking(i, 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), None)
            for i in range(300)]
    rows += [booking(299, 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=299), None),
             booking(500, 1, dt.datetime(2025, 6, 1), None, pkg="P2")]
    # Customer 2: two bookings at the same time (booking_id breaks the tie), then no package.
    at = dt.datetime(2024, 3, 1, 10)
    rows += [booking(601, 2, at, None, pkg="P2"), booking(600, 2, at, None, pkg="P1"),
             booking(602, 2, at + dt.timedelta(days=1), None, pkg=None)]
    out = repeat_package_rate(spark.createDataFrame(rows, BOOKINGS).repartition(7))
    got = {r["package_id"]: (r["n_followed"], r["n_kept"], r["keep_rate"])
           for r in out.collect()}
    assert got == {"P1": (301, 299, 299 / 301)}
