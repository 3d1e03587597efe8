"""Exact ordered statistics without a single-partition window.

A window ordered over a whole table runs in one task. Instead, rows are
range-partitioned by the sort key into buckets, each bucket is totalled, the
small table of bucket totals gives every bucket its running offset, and the
per-row running sum is finished with a window inside each bucket. This gives
exact ranks, cumulative distributions and quantiles with work spread over
all buckets. Callers pre-aggregate to one row per distinct value first, so a
value held by a third of all rows is still one row here.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagecast.session import freeze, shuffle_partitions

# A side joined by broadcast must hold at most this many rows; above it the
# join falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join with ``small`` broadcast when its counted size is within ``max_rows``."""
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def running_totals(df: DataFrame, order_cols, weights, group_cols=(), next_of: str | None = None,
                   n_buckets: int | None = None) -> DataFrame:
    """Add prefix sums over the order (group_cols, order_cols).

    The order must be total within a group (unique keys). For every weight
    column ``w`` adds ``_before_<w>``: the sum of ``w`` over earlier rows of the
    same group. With ``next_of`` adds ``_next``: that column's value on the next
    row of the group (NULL on the last row).
    """
    order_cols, weights, group_cols = list(order_cols), list(weights), list(group_cols)
    n = n_buckets or shuffle_partitions(df.sparkSession)
    ranged = freeze(df.repartitionByRange(n, *group_cols, *order_cols)
                    .withColumn("_bucket", F.spark_partition_id()))

    aggs = [F.sum(w).alias(f"_bt_{w}") for w in weights]
    if next_of:
        aggs.append(F.min_by(F.col(next_of), F.struct(*order_cols)).alias("_bfirst"))
    totals = ranged.groupBy("_bucket", *group_cols).agg(*aggs)

    w_group = Window.partitionBy(*group_cols).orderBy("_bucket")
    before = w_group.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *group_cols,
        *[F.coalesce(F.sum(f"_bt_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *([F.lead("_bfirst").over(w_group).alias("_bnext")] if next_of else []),
    )
    # One row per (bucket, group) pair a bucket touches: at most buckets + groups rows.
    out = join_small(ranged, offsets, ["_bucket", *group_cols])

    w_in = Window.partitionBy("_bucket", *group_cols).orderBy(*order_cols)
    w_prev = w_in.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(w_prev), F.lit(0)) for w in weights]
    out = out.withColumns({f"_before_{w}": c for w, c in zip(weights, cols)})
    if next_of:
        out = out.withColumn("_next", F.coalesce(F.lead(next_of).over(w_in), F.col("_bnext")))
        out = out.drop("_bnext")
    return out.drop("_bucket", *[f"_off_{w}" for w in weights])


def value_counts_long(df: DataFrame, columns, group_cols=()) -> DataFrame:
    """(group..., column_name, value, _w): count of each present value per column.

    NULL and NaN are skipped. Map-side partial aggregation collapses repeated
    values before the shuffle.
    """
    stacked = unpivot_values(df, columns, group_cols)
    return (stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))
            .groupBy(*group_cols, "column_name", "value").agg(F.count(F.lit(1)).alias("_w")))


def unpivot_values(df: DataFrame, columns, group_cols=(), value_type: str = "double") -> DataFrame:
    """Long form (group..., column_name, value) of ``columns`` cast to one type."""
    group_cols = list(group_cols)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
             for c in columns]
    return (df.select(*group_cols, F.explode(F.array(*pairs)).alias("_kv"))
            .select(*group_cols, "_kv.column_name", "_kv.value"))


def exact_quantiles(counts: DataFrame, probs, group_cols=("column_name",)) -> DataFrame:
    """Quantiles from a (group..., value, _w) table of value counts.

    Quantile q is the value at 0-based position (n - 1) q of the ascending
    values, linearly interpolated between its two neighbours, as pandas and
    NumPy compute it. Returns (group..., q, quantile, n).
    """
    group_cols = list(group_cols)
    ranked = running_totals(counts, ["value"], ["_w"], group_cols)
    sizes = counts.groupBy(*group_cols).agg(F.sum("_w").alias("n"))
    qs = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q")
    targets = (sizes.select(*group_cols, "n", qs)
               .withColumn("_pos", (F.col("n") - 1) * F.col("q"))
               .withColumn("_lo", F.floor("_pos"))
               .withColumn("_hi", F.ceil("_pos"))
               .withColumn("_frac", F.col("_pos") - F.col("_lo")))
    start, end = F.col("_before__w"), F.col("_before__w") + F.col("_w")
    holds_lo = (start <= F.col("_lo")) & (F.col("_lo") < end)
    holds_hi = (start <= F.col("_hi")) & (F.col("_hi") < end)
    hits = join_small(ranked, targets, group_cols).where(holds_lo | holds_hi)
    picked = hits.groupBy(*group_cols, "q", "n", "_frac").agg(
        F.max(F.when(holds_lo, F.col("value"))).alias("_vlo"),
        F.max(F.when(holds_hi, F.col("value"))).alias("_vhi"))
    return picked.select(
        *group_cols, "q", "n",
        (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("quantile"))


def quantiles_wide(counts: DataFrame, probs, names, group_cols=("column_name",)) -> DataFrame:
    """exact_quantiles pivoted to one column per probability, named by ``names``."""
    group_cols = list(group_cols)
    long = exact_quantiles(counts, probs, group_cols)
    return long.groupBy(*group_cols).agg(*[
        F.max(F.when(F.col("q") == float(p), F.col("quantile"))).alias(name)
        for p, name in zip(probs, names)])


def seeded_rank(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """Add ``_rank`` (0-based): position in a seeded pseudo-random order of ``key``.

    The order depends only on the key values and the seed, never on file
    order or partitioning. Keys must be unique.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))).withColumn("_one", F.lit(1))
    ranked = running_totals(keyed, ["_h", key], ["_one"])
    return ranked.withColumnRenamed("_before__one", "_rank").drop("_h", "_one")


# Places in a hash's order are found by counting this many of its bits at a time, then by sorting few rows.
COUNTED_BITS, SORTED_ROWS = 12, 10_000


def first_share(df: DataFrame, key: str, share: float, seed: int = 42) -> Column:
    """Condition that holds for exactly ceil(``share`` x n) rows, the first in ``seeded_rank``'s order of ``key``.

    Only the keys' hashes are counted, by their leading bits, and then the rows of the one
    bucket in which the last such row lies; no row is moved. Keys must be unique.
    """
    place, name = F.xxhash64(F.lit(seed), F.col(key)), F.coalesce(F.col(key).cast("string"), F.lit(""))
    bits, left = 64, None
    while True:
        bits -= COUNTED_BITS
        sizes = sorted(tuple(row) for row in df.groupBy(F.shiftright(place, bits)).count().collect())
        if left is None:
            left = math.ceil(Fraction(str(share)) * sum(n for _, n in sizes))
        if left == 0:
            return F.lit(False)
        for bucket, n in sizes:
            if left <= n:
                break
            left -= n
        df = df.where(F.shiftright(place, bits) == bucket)
        if n <= SORTED_ROWS:
            last = sorted(tuple(row) for row in df.select(place, name).collect())[left - 1]
            return (place < last[0]) | ((place == last[0]) & (name <= last[1]))
