"""Detect accounts that are likely related based on shared IP addresses or phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.joins import find_hot_keys, salted_join
from starmart.storage import checkpoint


def _build_user_edges(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Build a user edge list that preserves connectivity and is linear in the input size.

    Users sharing a review id are linked to its minimum user id, which acts as their representative.
    Users sharing a contact are linked to its minimum user id too, avoiding an all-pairs self-join.
    """
    contact_cols = [
        F.concat(F.lit(f"{name}:"), F.nullif(name, F.lit("")))
        for name in ("ip", "phone_number")
    ]
    log_contacts = logs.select(
        F.col("log_id").alias("review_id"),
        F.explode(F.array(*contact_cols)).alias("contact"),
    ).dropna()
    review_users = reviews.select("review_id", "user_id").dropna()
    hot_review_ids, hot_log_ids = find_hot_keys("review_id", review_users, log_contacts)
    representatives = checkpoint(
        review_users.groupBy("review_id").agg(
            F.min("user_id").alias("a"),
            (F.min("user_id") < F.max("user_id")).alias("is_shared"),
        )
    )
    user_contacts = checkpoint(
        salted_join(log_contacts, representatives, "review_id", hot_log_ids)
        .select(
            "a",
            "contact",
            F.when(F.col("is_shared"), F.col("review_id")).alias("review_id"),
        )
        .distinct()
    )
    (hot_contacts,) = find_hot_keys("contact", user_contacts)
    min_users = user_contacts.groupBy("contact").agg(F.min("a").alias("b"))
    contact_edges = salted_join(
        user_contacts.select("a", "contact"), min_users, "contact", hot_contacts
    )
    shared_ids = user_contacts.select("review_id", "a").dropna().distinct()
    review_edges = salted_join(review_users, shared_ids, "review_id", hot_review_ids)
    return contact_edges.select("a", "b").union(review_edges.select("a", "user_id"))


def find_linked_accounts(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each user with their group's id (its minimum user id) and size.

    A group is a connected component of users who share an IP address or phone number in their
    review logs. Null and empty values are ignored.
    """
    users = reviews.select(F.col("user_id").alias("node")).dropna().distinct()
    user_components = checkpoint(
        users.join(
            connected_components(_build_user_edges(reviews, logs)), "node", "left"
        ).select(
            F.col("node").alias("user_id"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    groups = user_components.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    (hot_components,) = find_hot_keys("component", user_components)
    return salted_join(user_components, groups, "component", hot_components).drop(
        "component"
    )
