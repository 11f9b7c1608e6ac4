"""Identity resolution: find accounts with different keys that belong to the same person."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from cupel.frames import materialize, drop_null_rows
from cupel.operators.components import connected_components

MIN_PHONE_DIGITS = 7


def extract_contacts(accounts: DataFrame) -> DataFrame:
    """Return distinct pairs of ``customer_key`` and normalised email address or phone number."""
    email = lower(trim("email_address"))
    phone = regexp_replace("phone", "[^0-9]", "")
    valid_contacts = array(
        when(email.contains("@"), email), when(length(phone) >= MIN_PHONE_DIGITS, phone)
    )
    pairs = accounts.select("customer_key", explode(valid_contacts).alias("contact"))
    return drop_null_rows(pairs, pairs.columns).distinct()


def build_shared_contact_edges(
    accounts: DataFrame, max_keys_per_contact: int = 5
) -> DataFrame:
    """Link each account to the smallest key sharing its contact, forming a star instead of a clique.

    Contacts with more than ``max_keys_per_contact`` keys are treated as placeholders and produce no
    edges. One key over the limit is enough to detect this, so Spark applies that group limit in each
    task before the shuffle. Even a placeholder on a third of the accounts cannot skew a partition.
    """
    contact_window = Window.partitionBy("contact")
    row_number = F.row_number().over(contact_window.orderBy("customer_key"))
    return (
        extract_contacts(accounts)
        .withColumn("turn", row_number)
        .filter(col("turn") <= max_keys_per_contact + 1)
        .select(
            F.min("customer_key").over(contact_window).alias("a"),
            col("customer_key").alias("b"),
            count("*").over(contact_window).alias("sharers"),
        )
        .filter(col("sharers").between(2, max_keys_per_contact))
        .select("a", "b")
    )


def find_duplicate_groups(
    accounts: DataFrame, max_keys_per_contact: int = 5
) -> DataFrame:
    """Group accounts by shared contacts; return the group's smallest key and size per ``customer_key``."""
    members = materialize(
        connected_components(build_shared_contact_edges(accounts, max_keys_per_contact))
    )
    # Materialize first: AQE cannot split a skewed partition in a join with an aggregate.
    groups = materialize(
        members.groupBy("label").agg(
            F.min("node").alias("smallest"), count("*").alias("size")
        )
    )
    linked_accounts = members.join(groups, "label").withColumnRenamed(
        "node", "customer_key"
    )
    keys = drop_null_rows(accounts.select("customer_key"), ["customer_key"]).distinct()
    return keys.join(linked_accounts, "customer_key", "left").select(
        "customer_key",
        coalesce("smallest", "customer_key").alias("group_key"),
        coalesce("size", lit(1)).alias("group_size"),
    )
