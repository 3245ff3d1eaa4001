"""Groups of user accounts that pay from the same devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.components import connected_components
from paysift.session import stored


def device_links(payments: DataFrame, window_seconds: int = 86400) -> DataFrame:
    """Links ``a`` and ``b`` that join the users who pay on one device within ``window_seconds``.

    Time is cut into spans as long as the window. All users of a device in one span are linked,
    so each gets a link to the smallest of them. Payments in two neighbouring spans can be
    close enough too: the last of the one and the first of the other tell. So a busy device is
    summed up before the shuffle, and never compared payment by payment.
    """
    width = window_seconds * 1_000_000
    at = F.unix_micros("transaction_ts")
    used = (payments.where("user_id IS NOT NULL AND device_id IS NOT NULL AND transaction_ts IS NOT NULL")
            .select("device_id", "user_id", at.alias("at"), ((at - F.pmod(at, F.lit(width))) / width).cast("bigint").alias("span")))
    users = stored(used.groupBy("device_id", "span", "user_id").agg(F.min("at").alias("first"), F.max("at").alias("last")), "device-users")
    spans = users.groupBy("device_id", "span").agg(F.min("user_id").alias("least"), F.min("first").alias("first"), F.max("last").alias("last"))
    within = users.select("device_id", "span", "user_id").join(spans.select("device_id", "span", "least"), ["device_id", "span"])
    following = spans.select("device_id", (F.col("span") - 1).alias("span"), F.col("least").alias("next_least"), F.col("first").alias("next_first"))
    across = spans.join(following, ["device_id", "span"]).where(F.col("next_first") - F.col("last") <= width)
    return within.select(F.col("user_id").alias("a"), F.col("least").alias("b")).union(across.select("least", "next_least")).where("a <> b")


def linked_accounts(payments: DataFrame, window_seconds: int = 86400) -> DataFrame:
    """Every user who is linked to another one: ``user_id``, ``group_id`` and ``group_size``.

    A group holds all users that links join, directly or through others, and is named after its
    smallest user. ``payments`` are current versions. Payments without user, device or time link nobody.
    """
    groups = connected_components(device_links(payments, window_seconds)).select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    return groups.join(groups.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("user_id", "group_id", "group_size")
