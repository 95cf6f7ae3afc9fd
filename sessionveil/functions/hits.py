"""Column expressions derived from a session's ``hits`` array.

The expressions are evaluated per row, with no explode or shuffle. Each references only the nested
fields it needs, so Parquet can prune the rest. Null arrays are treated as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    array_size,
    coalesce,
    flatten,
    get,
    lit,
    struct,
    transform,
    when,
)

from sessionveil.functions.values import whole_number

# Hit types for page views and events.
PAGE = "PAGE"
EVENT = "EVENT"

# Product actions in the purchase funnel, in order.
PURCHASE = "purchase"
FUNNEL = ("view", "add", "checkout", PURCHASE)


def array_size_or_zero(array_col: Column | str) -> Column:
    return coalesce(array_size(array_col), lit(0)).cast("bigint")


def hit_count() -> Column:
    return array_size_or_zero("hits.hit_type")


def count_hits_of_type(hit_type: str) -> Column:
    return hit_count() - array_size_or_zero(array_remove("hits.hit_type", hit_type))


def hit_times() -> Column:
    """Return the numeric hit times, truncated to whole milliseconds."""
    return array_compact(transform("hits.hit_time", whole_number))


def array_sum(array_col: Column | str) -> Column:
    zero = lit(0).cast("bigint")
    return coalesce(aggregate(array_col, zero, lambda acc, x: acc + x), zero)


def total_hit_time() -> Column:
    """Sum the numeric hit times across all hit types."""
    return array_sum(hit_times())


def products() -> Column:
    """Flatten the product arrays of all hits, preserving hit order and then product order."""
    return coalesce(flatten(array_compact("hits.products")), array())


def purchases() -> Column:
    """Return one struct per purchased product, preserving order and duplicates."""
    return transform(
        F.filter(products(), lambda product: product.product_action == PURCHASE),
        lambda product: struct(
            product.product_name.alias("product_name"),
            product.product_sku.alias("sku"),
            product.product_category.alias("category"),
            product.product_price.alias("price"),
        ),
    )


def count_funnel_steps(actions: Column | str) -> Column:
    """Count the funnel steps that ``actions`` completes in funnel order."""
    funnel = lit(list(FUNNEL))
    return aggregate(
        actions,
        lit(0),
        lambda step, action: when(action == get(funnel, step), step + 1).otherwise(
            step
        ),
    )
