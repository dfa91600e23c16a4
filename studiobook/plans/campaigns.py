"""The mailing list of people who may be written to, with their chance and an offer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studiobook.functions import normalise_email
from studiobook.operators import recommender, renewal
from studiobook.plans.common import Tables
from studiobook.plans.recommending import RECOMMEND_MONTH, addon_tables, with_addons
from studiobook.plans.renewing import SCORING_CUTOFF
from studiobook.session import ensure_checkpoint_dir
from studiobook.sources.sinks import export_csv, write_snapshot


def build_renewal_campaign(t: Tables, renewal_models: str, recommenders: str, out: str) -> DataFrame:
    """List everybody who agreed to mail, with their chance to return and an offer.

    ``t`` holds merged customer records, one per person, and their bookings.  Both
    models are the newest below their folders; nothing is fitted, and a missing model
    fails the job.  The offer is the package that serving ranks first, with its
    add-ons.  The list is stored below ``out`` and exported as headed CSV.
    """
    spark = t.spark
    ensure_checkpoint_dir(spark)
    model = renewal.latest_renewal_model(spark, renewal_models)
    serving = recommender.latest_recommender(spark, recommenders)
    email = normalise_email("email")
    people = t.customers.where(F.col("marketing_opt_in") & (email != "")).select(
        "customer_id", email.alias("email"))
    chances = renewal.predict_renewal(model, renewal.renewal_features(
        t.bookings, t.booking_addon_lines, SCORING_CUTOFF, horizon_days=None))
    # Both are read twice below; ranking packages for a person is the dearest step.
    listed = people.join(chances, "customer_id").checkpoint()
    offers = recommender.serve_recommendations(serving, listed, t.bookings, t.packages, k=1).select(
        "customer_id", "package_id").checkpoint()
    _, cooc, addon_pop = addon_tables(t)
    offers = with_addons(offers, cooc, addon_pop, RECOMMEND_MONTH)
    stored = write_snapshot(
        listed.join(offers, "customer_id", "left")
        .select(F.col("customer_id").alias("person_id"), "email", "probability", "renews", "package_id",
                "addon_ids"), f"{out}/campaign")
    export_csv(stored.withColumn("addon_ids", F.array_join("addon_ids", "+")), f"{out}/csv")
    return stored
