"""Extract purchased units and find products that are frequently bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from sessionveil.operators.ordered import first_per_group
from sessionveil.operators.skew import skew_aware_join
from sessionveil.storage import checkpoint


def purchased_units(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per purchased unit, deduplicating redelivered messages.

    ``columns`` may reference the message's columns and the fields of ``purchase``.
    """
    return (
        events.select("*", posexplode("purchases").alias("_position", "purchase"))
        .filter("purchase IS NOT NULL")
        .select("message_id", "_position", *columns)
        .distinct()
        .drop("message_id", "_position")
    )


def frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = 256
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_support`` baskets, with exact counts.

    ``basket_items`` has the non-null columns ``basket`` and ``item``. The result has each pair as
    ``item_a`` < ``item_b``, the number of ``baskets`` they share, each item's own basket count,
    and their ``lift``.

    Generating all pairs in a basket is quadratic, and one crawler's basket can contain the whole
    catalogue. So each item's ``min_support - 1`` largest baskets are excluded from candidate
    generation. A frequent pair is still generated from its smallest shared basket, and the few
    excluded baskets are then checked by lookup for each candidate pair. This is the prefix filter
    of set-overlap joins (Chaudhuri, Ganti and Kaushik, ICDE 2006).
    """
    if min_support < 2:
        raise ValueError("a frequent pair needs at least two baskets")
    basket_items = checkpoint(basket_items.select("basket", "item").distinct())
    total_baskets = basket_items.select("basket").distinct().count()

    support = basket_items.groupBy("item").agg(count("*").alias("support"))
    frequent = support.filter(col("support") >= min_support)
    pruned = skew_aware_join(
        basket_items, frequent, "item", size="support", spread_by="basket"
    )
    sizes = pruned.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    pruned = checkpoint(
        skew_aware_join(pruned, sizes, "basket", size="size", spread_by="item")
    )

    largest = first_per_group(
        pruned, ["item"], [desc("size"), "basket"], min_support - 1
    )
    items = largest.groupBy("item", "support").agg(
        collect_list("basket").alias("held_back")
    )
    joined = skew_aware_join(
        pruned.drop("support"), items, "item", size="support", spread_by="basket"
    )
    prefixes = joined.filter(~array_contains("held_back", col("basket")))

    def alias_items(suffix: str) -> DataFrame:
        return items.toDF(f"item_{suffix}", f"baskets_{suffix}", f"held_back_{suffix}")

    candidates = (
        _count_cooccurrences(prefixes, block_size)
        .join(alias_items("a"), "item_a")
        .join(alias_items("b"), "item_b")
    )
    pair_cols = ["item_a", "item_b", "baskets_a", "baskets_b", "met"]
    # A basket excluded for an item always contains it, so only the other item needs a lookup.
    lookups = candidates.select(
        *pair_cols,
        "held_back_a",
        explode(array_union("held_back_a", "held_back_b")).alias("basket"),
    ).withColumn(
        "item", expr("IF(array_contains(held_back_a, basket), item_b, item_a)")
    )
    return (
        lookups.join(
            pruned.select("basket", "item", "size"), ["basket", "item"], "left"
        )
        .groupBy(*pair_cols)
        .agg((col("met") + count("size")).alias("baskets"))
        .filter(col("baskets") >= min_support)
        .selectExpr(
            "item_a",
            "item_b",
            "baskets",
            "baskets_a",
            "baskets_b",
            f"double(baskets) * {total_baskets} / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def _count_cooccurrences(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count the baskets shared by each item pair. Large baskets are split into blocks."""
    num_blocks = ceil(col("size") / block_size)
    left = basket_items.select(
        "basket",
        pmod(xxhash64("item"), num_blocks).alias("block"),
        col("item").alias("item_a"),
    )
    right = basket_items.select(
        "basket",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        col("item").alias("item_b"),
    )
    return (
        left.join(right, ["basket", "block"])
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("met"))
    )
