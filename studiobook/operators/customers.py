"""Customer identity: matching sheet people to accounts, duplicates and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studiobook.functions import collapse_spaces, normalise_email, phone_digits
from studiobook.operators.components import connected_components
from studiobook.sources.tables import distinct_bookings

# Shortest phone number, in digits, that identifies a person.
MIN_PHONE_DIGITS = 7


def email_id(email) -> F.Column:
    """Stable id for a new person: the first 15 hex digits of the email's MD5."""
    return F.conv(F.substring(F.md5(email), 1, 15), 16, 10).cast("bigint")


def build_customer_dimension(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per normalised email of the staged rows, with a customer id.

    An email that an account already holds takes the smallest such account
    id; a new email gets :func:`email_id`.  The name is the latest non-null
    sheet name for that email, else the matched account's name.
    """
    rows = staged.select(normalise_email("email").alias("email"), "customer_name",
                         "source_file", "source_row").where(F.col("email").isNotNull())
    named = F.when(F.col("customer_name").isNotNull(),
                   F.struct("source_file", "source_row", "customer_name"))
    emails = rows.groupBy("email").agg(F.max(named)["customer_name"].alias("_sheet_name"))
    accounts = (customers.select(normalise_email("email").alias("email"), "customer_id",
                                 "full_name")
                .where(F.col("email").isNotNull())
                .groupBy("email")
                .agg(F.min(F.struct("customer_id", "full_name")).alias("_acc")))
    return (emails.join(accounts, "email", "left")
            .select("email",
                    F.coalesce(F.col("_acc.customer_id"), email_id(F.col("email")))
                    .alias("customer_id"),
                    F.coalesce("_sheet_name", collapse_spaces(F.col("_acc.full_name")))
                    .alias("name"),
                    F.col("_acc").isNull().alias("is_new")))


def id_collisions(dimension: DataFrame, customers: DataFrame) -> DataFrame:
    """New ids shared by two emails or already held by an account; must be empty."""
    new = dimension.where("is_new")
    shared = (new.groupBy("customer_id").agg(F.count("*").alias("n"))
              .where("n > 1").select("customer_id"))
    taken = new.select("customer_id").join(customers.select("customer_id"),
                                           "customer_id", "left_semi")
    return shared.unionByName(taken)


def check_new_ids(dimension: DataFrame, customers: DataFrame) -> None:
    """Fail when a new customer id collides with another one."""
    bad = id_collisions(dimension, customers).limit(5).collect()
    if bad:
        ids = ", ".join(str(r["customer_id"]) for r in bad)
        raise ValueError(f"customer id collision for new accounts: {ids}")


def new_accounts(dimension: DataFrame, staged: DataFrame, created_at=None) -> DataFrame:
    """Customer-table rows for the dimension's new people, each with the latest phone
    that their ``staged`` sheet rows give."""
    created = created_at if created_at is not None else F.localtimestamp()
    phones = (staged.where(F.col("phone").isNotNull()).groupBy(normalise_email("email").alias("email"))
              .agg(F.max(F.struct("source_file", "source_row", "phone"))["phone"].alias("phone")))
    return (dimension.where("is_new").join(phones, "email", "left")
            .select("customer_id", F.col("name").alias("full_name"), "email", "phone",
                    F.lit(None).cast("string").alias("package_id"),
                    F.lit(None).cast("boolean").alias("marketing_opt_in"),
                    F.lit(created).cast("timestamp_ntz").alias("created_at")))


def merge_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Accounts sharing an email up to case and spaces, with the oldest id canonical."""
    return (customers.select(normalise_email("email").alias("email"), "customer_id")
            .where(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.min("customer_id").alias("canonical_id"),
                 F.sort_array(F.collect_list("customer_id")).alias("member_ids"),
                 F.count("*").alias("n_accounts"))
            .where(F.col("n_accounts") >= 2))


def identity_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) edges: the normalised email and the phone digits."""
    email = normalise_email("email")
    digits = phone_digits("phone")
    by_email = customers.select("customer_id", F.concat(F.lit("e:"), email).alias("key"))
    by_phone = customers.select(
        "customer_id",
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), digits))
        .alias("key"))
    return (by_email.unionByName(by_phone)
            .where(F.col("key").isNotNull()).distinct())


def link_customer_identities(customers: DataFrame) -> DataFrame:
    """People as connected groups of accounts that share an email or a phone.

    Every account is tied to the smallest account that has the same key, so a key
    shared by a huge number of accounts costs one edge per account, and chains of
    any length are followed.
    """
    keys = identity_keys(customers)
    first = keys.groupBy("key").agg(F.min("customer_id").alias("first_id"))
    people = connected_components(keys.join(first, "key"), "customer_id", "first_id",
                                  "customer_id", "person_id")
    labels = customers.select("customer_id").join(people, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))
    sizes = labels.groupBy("person_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "person_id").select("customer_id", "person_id", "group_size")


def merge_accounts(customers: DataFrame, people: DataFrame) -> DataFrame:
    """One record per person of ``people`` (customer_id, person_id).

    Each field is taken on its own from the oldest account that has it.  A person
    may be written to only if an account agrees and none refuses.
    """
    def oldest(name: str):
        held = F.when(F.col(name).isNotNull(), F.struct("customer_id", name))
        return F.min(held)[name].alias(name)

    return (customers.join(people.select("customer_id", "person_id"), "customer_id")
            .groupBy("person_id")
            .agg(*[oldest(c) for c in ("full_name", "email", "phone", "package_id")],
                 F.bool_and("marketing_opt_in").alias("marketing_opt_in"),
                 F.min("created_at").alias("created_at"), F.count("*").alias("n_accounts")))


def move_bookings(bookings: DataFrame, people: DataFrame) -> DataFrame:
    """The bookings with each customer replaced by their person; unknown ones stay."""
    return (bookings.join(people.select("customer_id", "person_id"), "customer_id", "left")
            .withColumn("customer_id", F.coalesce("person_id", "customer_id"))
            .select(*bookings.columns))


def customer_current_package(customers: DataFrame, bookings: DataFrame,
                             as_of) -> DataFrame:
    """Each customer's package from their latest packaged booking before ``as_of``.

    The latest booking is found with a per-customer maximum over
    (session_at, booking_id), an aggregation that stays cheap for a customer
    holding a large share of all bookings.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    latest = (distinct_bookings(bookings.select("booking_id", "customer_id", "package_id",
                                                "session_at"))
              .where(F.col("package_id").isNotNull() & (F.col("session_at") < cutoff))
              .groupBy("customer_id")
              .agg(F.max(F.struct("session_at", "booking_id", "package_id")).alias("_l")))
    return (customers.select("customer_id").join(latest, "customer_id", "left")
            .select("customer_id", F.col("_l.package_id").alias("package_id"),
                    F.col("_l.session_at").alias("last_package_at")))


def with_current_package(customers: DataFrame, current: DataFrame) -> DataFrame:
    """The customer table with package_id replaced by ``current``'s."""
    cols = [c for c in customers.columns]
    return (customers.drop("package_id")
            .join(current.select("customer_id", "package_id"), "customer_id", "left")
            .select(*cols))
