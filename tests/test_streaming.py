"""Streams on made-up feeds: late and repeated changes, restarts, re-uploads."""

import datetime as dt
import os
import shutil
import time
from decimal import Decimal

from studiobook.operators.changes import apply_changes
from studiobook.plans.loading import typed_rows
from studiobook.operators import sheet
from studiobook.schemas import BOOKING_CHANGES, BOOKING_STATE, SHEET_ROWS
from studiobook.streaming import changes as change_stream
from studiobook.streaming import daily as daily_stream
from studiobook.streaming import sheets as sheet_stream


def _t(day, hour=0):
    return dt.datetime(2025, 3, day, hour)


# Made-up feed: (change_id, booking_id, op, changed_at, received_at, package, total).
FEED = [
    (1, 10, "insert", _t(1, 9), _t(1, 9), "P1", "10.00"),
    (2, 11, "insert", _t(1, 10), _t(1, 10), "P1", "20.00"),
    (2, 11, "insert", _t(1, 10), _t(1, 10), "P1", "20.00"),
    (3, 10, "update", _t(2, 9), _t(2, 9), None, "15.00"),
    (4, 12, "insert", _t(1, 11), _t(3, 12), "P2", "30.00"),   # more than a day late
    (5, 10, "update", _t(1, 23), _t(2, 20), "P3", None),      # late but on time
    (6, 11, "delete", _t(3, 9), _t(3, 9), None, None),
    (7, 13, "insert", _t(4, 9), _t(4, 9), "P2", None),
]


def feed_frames(spark):
    rows = [(c, b, op, at, rec, 5, p, _t(20), "confirmed", Decimal(t) if t else None, "api")
            for c, b, op, at, rec, p, t in FEED]
    return spark.createDataFrame(rows, BOOKING_CHANGES), rows


def _land(spark, rows, folder):
    spark.createDataFrame(rows, BOOKING_CHANGES).coalesce(1).write.mode("append") \
        .parquet(folder)


def test_change_stream_equals_batch_across_restart(spark, tmp_path):
    changes, rows = feed_frames(spark)
    base = spark.createDataFrame([(10, 1, "P0", _t(9), "confirmed", Decimal("1.00"), None)],
                                 BOOKING_STATE)
    landing, folds, ckpt = (str(tmp_path / x) for x in ("in", "folds", "ckpt"))
    by_arrival = sorted(rows, key=lambda r: r[4])
    _land(spark, by_arrival[:4], landing)
    change_stream.start_change_stream(spark, landing, folds, ckpt).awaitTermination()
    _land(spark, by_arrival[4:], landing)
    _land(spark, by_arrival[:2], landing)  # redelivered
    change_stream.start_change_stream(spark, landing, folds, ckpt).awaitTermination()
    got = change_stream.current_bookings(spark, base, folds)
    assert sorted(got.collect()) == sorted(apply_changes(base, changes).collect())


def test_compacted_state_takes_late_changes(spark, tmp_path):
    """The feed gives the same table when old batches are merged and their folders gone."""
    changes, rows = feed_frames(spark)
    base = spark.createDataFrame([(10, 1, "P0", _t(9), "confirmed", Decimal("1.00"), None)],
                                 BOOKING_STATE)
    landing, folds, ckpt, states = (str(tmp_path / x) for x in ("in", "folds", "ckpt", "states"))
    # Newest changes first: every later batch holds changes older than those applied.
    newest_first = sorted(rows, key=lambda r: r[3], reverse=True)
    for start in range(0, len(rows), 2):
        _land(spark, newest_first[start:start + 2], landing)
        change_stream.start_change_stream(spark, landing, folds, ckpt).awaitTermination()
        held = change_stream.compact_bookings(spark, base, folds, states)
        for batch in range(held + 1):
            shutil.rmtree(f"{folds}/batch_id={batch}", ignore_errors=True)
    assert held == 2 and os.listdir(folds) == ["batch_id=3"]
    assert change_stream.compact_bookings(spark, base, folds, states) == 2
    got = change_stream.current_bookings(spark, base, folds, states)
    assert sorted(got.collect()) == sorted(apply_changes(base, changes).collect())


def test_daily_stream_drops_late_and_counts_once(spark, tmp_path):
    _, rows = feed_frames(spark)
    landing, out, ckpt = (str(tmp_path / x) for x in ("in", "out", "ckpt"))
    by_arrival = sorted(rows, key=lambda r: r[4])
    _land(spark, by_arrival[:3], landing)
    for q in daily_stream.start_daily_streams(spark, landing, out, ckpt):
        q.awaitTermination()
    _land(spark, by_arrival[3:], landing)
    for q in daily_stream.start_daily_streams(spark, landing, out, ckpt):
        q.awaitTermination()
    got = {(r["day"], r["package_id"]): (r["n_inserts"], r["inserted_total"])
           for r in daily_stream.daily_counts(spark, out).collect()}
    assert got == {(dt.date(2025, 3, 1), "P1"): (2, Decimal("30.00")),
                   (dt.date(2025, 3, 4), "P2"): (1, None)}
    assert [r["change_id"] for r in daily_stream.late_changes(spark, out).collect()] == [4]


def test_sheet_stream_ignores_reuploads(spark, tmp_path):
    # Made-up sheet rows from two files; the first file is uploaded twice.
    def row(f, r, ref, total, email="a@b.co"):
        return (f, r, ref, "Ann", email, None, "Pkg", None, "2024-01-05", total, "ok", None)

    first = [row("a.xlsx", 2, "BK-1", "10"), row("a.xlsx", 3, "BK-2", "FREE")]
    second = [row("b.xlsx", 2, "BK-1", "12"), row("b.xlsx", 3, "3", "5", "bad at host")]
    landing, out, ckpt = (str(tmp_path / x) for x in ("in", "out", "ckpt"))
    spark.createDataFrame(first, SHEET_ROWS).write.mode("append").parquet(landing)
    sheet_stream.start_sheet_stream(spark, landing, out, ckpt).awaitTermination()
    for batch in (second, first):
        spark.createDataFrame(batch, SHEET_ROWS).write.mode("append").parquet(landing)
    sheet_stream.start_sheet_stream(spark, landing, out, ckpt).awaitTermination()
    staged = sheet_stream.staging_rows(spark, out).collect()
    valid, _ = sheet.split_valid(typed_rows(spark.createDataFrame(first + second, SHEET_ROWS)))
    assert sorted(staged) == sorted(sheet.dedupe_latest(valid).collect())
    assert sorted((r["source_file"], r["source_row"]) for r in
                  sheet_stream.quarantine_rows(spark, out).collect()) == [
        ("a.xlsx", 3), ("b.xlsx", 3)]
    # The merged copy holds all batches but the newest, whose rows are read again.
    held = sheet_stream.compact_staging(spark, out)
    assert held == max(int(d.split("=")[1]) for d in os.listdir(f"{out}/folds") if "=" in d) - 1
    assert sorted(sheet_stream.staging_rows(spark, out).collect()) == sorted(staged)
    spark.createDataFrame([row("c.xlsx", 2, "BK-1", "99")], SHEET_ROWS).write.mode("append").parquet(landing)
    sheet_stream.start_sheet_stream(spark, landing, out, ckpt).awaitTermination()
    assert {r["booking_ref"]: r["source_file"] for r in sheet_stream.staging_rows(spark, out).collect()} == {
        1: "c.xlsx"}


def test_old_files_and_changes_late_by_exactly_a_day_are_counted(spark, tmp_path):
    """Files restored with a modification time of ten days ago are still read."""
    def change(number, changed, received):
        return (number, number, "insert", changed, received, 5, "P1", _t(20), "confirmed",
                Decimal("1.00"), "api")

    landing, out, ckpt = (str(tmp_path / x) for x in ("in", "out", "ckpt"))
    _land(spark, [change(1, _t(2), _t(2)), change(2, _t(3), _t(3))], landing)
    for q in daily_stream.start_daily_streams(spark, landing, out, ckpt):
        q.awaitTermination()
    before = set(os.listdir(landing))
    _land(spark, [change(3, _t(2), _t(3))], landing)
    old = time.time() - 10 * 86400
    for name in set(os.listdir(landing)) - before:
        os.utime(os.path.join(landing, name), (old, old))
    for q in daily_stream.start_daily_streams(spark, landing, out, ckpt):
        q.awaitTermination()
    counts = {r["day"]: r["n_inserts"] for r in daily_stream.daily_counts(spark, out).collect()}
    assert counts == {dt.date(2025, 3, 2): 2, dt.date(2025, 3, 3): 1}


def test_state_of_the_daily_stream_has_few_parts(spark, tmp_path, monkeypatch):
    """Every part costs each batch a task, so their number must not follow the session's."""
    monkeypatch.setattr(daily_stream, "STATE_PARTITIONS", 2)
    _, rows = feed_frames(spark)
    landing, out, ckpt = (str(tmp_path / x) for x in ("in", "out", "ckpt"))
    _land(spark, rows, landing)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    for q in daily_stream.start_daily_streams(spark, landing, out, ckpt):
        q.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual == "4"
    assert sorted(x for x in os.listdir(f"{ckpt}/daily/state/0") if x.isdigit()) == ["0", "1"]
