"""The nightly state: published as a whole, and unchanged by a rerun."""

import pytest

from studiobook.plans import nightly, summaries
from studiobook.sources.versions import latest_version

TABLES = ("bookings", "load/customers", "load/booking_addon_lines", *summaries.ARTIFACTS)


def test_a_rerun_publishes_the_same_rows(spark, odd_root, tmp_path):
    state = str(tmp_path / "state")
    nightly.nightly_refresh(spark, odd_root, state)
    first = latest_version(spark, state)
    before = {name: nightly.read_state(spark, state, name).collect() for name in TABLES}
    nightly.nightly_refresh(spark, odd_root, state)
    assert latest_version(spark, state) > first
    for name in TABLES:
        assert sorted(map(str, nightly.read_state(spark, state, name).collect())) == \
            sorted(map(str, before[name])), name


def test_a_failed_night_leaves_the_last_state(spark, odd_root, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    nightly.nightly_refresh(spark, odd_root, state)
    first = latest_version(spark, state)

    def broken(*args):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(summaries, "store_artifacts", broken)
    with pytest.raises(RuntimeError):
        nightly.nightly_refresh(spark, odd_root, state)
    assert latest_version(spark, state) == first
    assert not nightly.read_state(spark, state, "bookings").isEmpty()


def test_reading_before_the_first_night_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        nightly.read_state(spark, str(tmp_path / "none"), "bookings")
