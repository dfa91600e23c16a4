"""Scoring jobs that use a model stored earlier."""

import pytest

from pyspark.sql import functions as F

from studiobook.operators import  renewal
from studiobook.plans import campaigns, recommending, renewing
from studiobook.plans.common import Tables


def _no_training(*args, **kwargs):
    raise AssertionError("a stored model was given, so nothing may be trained")


def test_renewal_scores_from_a_stored_model(spark, small_root, tmp_path, monkeypatch):
    first = renewing.predict_renewal(spark, small_root, str(tmp_path / "first"))
    monkeypatch.setattr(renewal, "fit_renewal", _no_training)
    again = renewing.predict_renewal(spark, small_root, str(tmp_path / "again"),
                                     models=str(tmp_path / "first" / "models"))
    assert first.count() > 0 and sorted(first.collect()) == sorted(again.collect())


def test_missing_model_folder_fails(spark, small_root, tmp_path):
    with pytest.raises(FileNotFoundError):
        renewing.predict_renewal(spark, small_root, str(tmp_path / "out"),
                                 models=str(tmp_path / "none"))
    with pytest.raises(FileNotFoundError):
        renewing.monitor_renewal_model(spark, small_root, str(tmp_path / "none"))
    with pytest.raises(FileNotFoundError):
        recommending.serve_stored_recommendations(spark, small_root, str(tmp_path / "none"))
    with pytest.raises(FileNotFoundError):
        campaigns.build_renewal_campaign(Tables(spark, small_root), str(tmp_path / "none"), "", "")


@pytest.fixture(scope="module")
def renewal_models(spark, small_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("renewal"))
    renewing.train_renewal_model(spark, small_root, folder)
    return f"{folder}/models"


def test_features_of_many_cutoffs_equal_those_of_each(spark, small_root):
    t = Tables(spark, small_root)
    cutoffs = renewing.monitored_cutoffs(t.bookings, "2025-01-01", 180)
    assert [str(c) for c in cutoffs] == [f"2025-0{m}-01" for m in range(1, 8)]
    at_once = renewal.monthly_renewal_features(t.bookings, t.booking_addon_lines, cutoffs).cache()
    for cutoff in cutoffs[::3]:
        one = renewal.prepare_renewal(t.bookings, t.booking_addon_lines, str(cutoff))
        same = at_once.where(F.col("cutoff") == F.lit(cutoff))
        assert one.exceptAll(same.select(*one.columns)).isEmpty() and one.count() == same.count()


def test_the_better_model_is_published(spark, small_root, tmp_path, renewal_models):
    def compared(name):
        report = renewing.retrain_renewal_model(spark, small_root, models, cutoff="2024-07-01",
                                                out=str(tmp_path / name))
        return {r["model"]: r for r in report.collect()}

    models = str(tmp_path / "models")
    t = Tables(spark, small_root)
    early = renewal.prepare_renewal(t.bookings, t.booking_addon_lines, "2021-03-01")
    weak = renewal.fit_renewal(early, max_iter=1, max_depth=1)
    renewal.store_renewal_model(spark, weak, models, "2021-03-01")
    first = compared("first")
    assert first["candidate"]["published"] == (first["candidate"]["auc"] > first["in_use"]["auc"])
    assert first["candidate"]["published"] != first["in_use"]["published"]
    assert renewal.model_cutoff(spark, models) == (
        "2024-07-01" if first["candidate"]["published"] else "2021-03-01")
    second = compared("second")
    if first["candidate"]["published"]:  # an equal model doesn't replace the one in use
        assert second["in_use"]["published"] and second["in_use"]["auc"] == first["candidate"]["auc"]
