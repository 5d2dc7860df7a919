"""Entity resolution: identify accounts that belong to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.fields import lower_ascii
from fleetledger.functions.money import sum_or_zero
from fleetledger.operators.components import connected_components
from fleetledger.operators.skew import lookup
from fleetledger.sources.scratch import materialize


def account_links(users: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) connecting accounts that share an email, phone or licence number.

    Each account is linked to the smallest user id with the same value, so an office phone shared by n accounts
    produces O(n) edges instead of O(n^2).
    """
    normalised = {
        "email": lower_ascii(F.trim("email")),
        "phone": F.regexp_replace("phone", "[^0-9]+", ""),
        "licence_number": lower_ascii(F.trim("licence_number")),
    }
    contacts = (
        users.withColumns(normalised)
        .unpivot("user_id", list(normalised), "kind", "value")
        .filter("value != ''")
    )
    shared_contacts = (
        contacts.groupBy("kind", "value")
        .agg(F.min("user_id").alias("a"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = lookup(contacts, shared_contacts, "kind", "value").filter(
        F.col("a") < F.col("user_id")
    )
    return edges.select("a", F.col("user_id").alias("b"))


def linked_account_groups(users: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return each account with the id, size and total spend of its connected component of linked accounts."""
    components = connected_components(account_links(users)).withColumnRenamed(
        "node", "user_id"
    )
    user_spend = rentals.groupBy("user_id").agg(F.sum("total_amount").alias("spent"))
    accounts = materialize(
        users.select("user_id")
        .join(user_spend, "user_id", "left")
        .join(components, "user_id", "left")
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    group_stats = accounts.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_size"),
        sum_or_zero("spent").alias("group_spent"),
    )
    return lookup(accounts, group_stats, "component").select(
        "user_id", "group_id", "group_size", "group_spent"
    )
