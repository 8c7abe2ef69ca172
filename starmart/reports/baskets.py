"""Market basket analysis: frequent itemsets and association rules."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import BROADCAST_BYTES, broadcast_if_small
from starmart.operators.validation import all_not_null
from starmart.storage import checkpoint, checkpoint_with_metric

# Upper bound on the bytes that each frequent itemset adds to the suffix item lookup table.
_SUFFIX_ITEM_BYTES = 128


def mine_association_rules(
    purchases: DataFrame, min_baskets: int = 20, support_divisor: int = 1000
) -> DataFrame:
    """Return single-consequent association rules with their support, confidence and lift.

    A basket is the set of distinct products on one invoice. A frequent itemset appears in at least
    ``min_baskets`` baskets and at least ``1 / support_divisor`` of all baskets. Infrequent products
    are filtered out before baskets are aggregated, which bounds basket size even for huge invoices.
    """
    sales = purchases.filter(
        all_not_null("invoice_number", "stock_code") & (F.col("quantity") > 0)
    )
    line_items = sales.select("invoice_number", "stock_code")
    total_baskets = line_items.select("invoice_number").distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets / support_divisor), 1)
    item_counts = (
        line_items.distinct()
        .groupBy("stock_code")
        .count()
        .filter(F.col("count") >= min_count)
    )
    # Order items by ascending frequency so that each itemset has few candidate extensions.
    products = broadcast_if_small(
        item_counts.orderBy("count", "stock_code").withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    baskets = checkpoint(
        line_items.join(products, "stock_code")
        .groupBy("invoice_number")
        .agg(F.sort_array(F.collect_set("item")).alias("rest"))
        .select("rest")
    )
    itemsets = checkpoint(_find_frequent_itemsets(baskets, products, min_count))
    antecedents = itemsets.toDF("antecedent", "antecedent_baskets")
    confidence = F.col("baskets") / F.col("antecedent_baskets")
    return (
        itemsets.filter(F.size("items") > 1)
        .withColumn("stock_code", F.explode("items"))
        .withColumn("antecedent", F.array_remove("items", F.col("stock_code")))
        .join(antecedents, "antecedent")
        .join(products, "stock_code")
        .select(
            "antecedent",
            F.col("stock_code").alias("consequent"),
            "baskets",
            (F.col("baskets") / total_baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("count") / total_baskets)).alias("lift"),
        )
    )


def _find_frequent_itemsets(
    baskets: DataFrame, products: DataFrame, min_count: int
) -> DataFrame:
    """Find, level by level, all itemsets in at least ``min_count`` baskets, with ``items`` sorted.

    Each itemset extends a prefix (``parent``) with a later ``item``. A row of ``projected`` counts
    the ``baskets`` that contain a prefix and share the same suffix (``rest``). Support is counted
    with an aggregation that can spill to disk, so no task has to keep its baskets in memory.
    """
    no_parent = F.lit(-1).cast("bigint").alias("parent")
    projected = baskets.select(no_parent, "rest", F.lit(1).alias("baskets"))
    itemsets = products.select(
        no_parent,
        "item",
        F.col("item").alias("id"),
        F.array("stock_code").alias("items"),
        F.col("count").alias("baskets"),
    )
    levels = [itemsets]
    while True:
        candidates = _expand_candidates(projected)
        extensions, extension_count = checkpoint_with_metric(
            candidates.withColumn("follower", F.explode("rest"))
            .groupBy("parent", "item", "follower")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= min_count)
            .join(itemsets.drop("baskets"), ["parent", "item"])
            .withColumn("new_id", F.monotonically_increasing_id()),
            F.count("*"),
        )
        if not extension_count:
            all_itemsets = reduce(DataFrame.union, levels)
            return all_itemsets.select(F.sort_array("items").alias("items"), "baskets")
        itemsets = extensions.join(
            products.withColumnRenamed("item", "follower"), "follower"
        ).select(
            F.col("id").alias("parent"),
            F.col("follower").alias("item"),
            F.col("new_id").alias("id"),
            F.array_append("items", F.col("stock_code")).alias("items"),
            "baskets",
        )
        levels.append(itemsets)
        projected = checkpoint(
            _prune_candidates(candidates, extensions, extension_count)
        )


def _expand_candidates(projected: DataFrame) -> DataFrame:
    """Explode each suffix into one row per ``item``, with the subsequent items as its ``rest``."""
    return (
        projected.filter(F.size("rest") > 1)
        .select("*", F.posexplode("rest").alias("place", "item"))
        .withColumn("rest", F.slice("rest", F.col("place") + 2, F.size("rest")))
        .drop("place")
    )


def _prune_candidates(
    candidates: DataFrame, extensions: DataFrame, extension_count: int
) -> DataFrame:
    """Build the next level's projected baskets by pruning suffixes to the frequent ``extensions``.

    No other item can appear in a larger frequent itemset. Rows that become identical are merged.
    """
    suffix_items = extensions.groupBy("parent", "item", "id").agg(
        F.collect_list("follower").alias("kept")
    )
    if extension_count * _SUFFIX_ITEM_BYTES <= BROADCAST_BYTES:
        suffix_items = F.broadcast(suffix_items)
    return (
        candidates.filter(F.size("rest") > 1)
        .join(suffix_items, ["parent", "item"])
        .withColumn("rest", F.sort_array(F.array_intersect("kept", "rest")))
        .filter(F.size("rest") > 1)
        .groupBy(F.col("id").alias("parent"), "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )
