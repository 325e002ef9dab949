"""Exact order statistics without a single-partition sort.

Ranks, empirical CDFs, exact quantiles, ranking metrics and two-sample tests
all reduce to one primitive: for every distinct value inside a group, the
weighted count of rows strictly below it. ``cumulative_counts`` computes it as

1. a map-side-combined ``groupBy(keys, value)``, which collapses ties and hot
   values to one row each, checkpointed to the shared checkpoint folder;
2. value buckets per group from approximate quantile bounds of the distinct
   values (only when a group has more distinct values than fit comfortably in
   one sorted task);
3. a running sum ordered by value inside each ``(keys, bucket)`` window;
4. each bucket's offset, taken from the small table of bucket totals.

The bounds only balance the work; the counts are exact. The number of key
groups must be bounded by the schema (detectors, splits, columns), never by
the row count: the per-group tables are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
_GROUP = "_grp"


def _with_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(_GROUP, F.lit(0)), [_GROUP]


def _with_bucket(df: DataFrame, value: str, buckets: int) -> DataFrame:
    """Add ``_bucket``, the number of the sorted ``_bounds`` below the value, by binary search.

    Plain comparisons compile to Java code; a filter over the array would be interpreted for every row.
    """
    df = df.withColumn("_bucket", F.lit(0))
    for step in (1 << e for e in reversed(range((buckets - 1).bit_length()))):
        ahead = F.col("_bucket") + F.lit(step)
        df = df.withColumn("_bucket", F.when(F.get("_bounds", ahead - 1) < F.col(value), ahead).otherwise(F.col("_bucket")))
    return df


def cumulative_counts(df: DataFrame, keys: Sequence[str], value: str,
                      weights: Mapping[str, Column], buckets: int = DEFAULT_BUCKETS, neighbours: bool = False) -> DataFrame:
    """Per distinct ``(keys, value)``: each weight summed at the value (``<w>``),
    over smaller values (``below_<w>``) and over the whole group (``total_<w>``).

    NULL values are dropped. Exact for any data size; see the module notes.
    ``buckets`` sets how many sorted windows share one group's distinct
    values: raise it so that distinct values per group / buckets fits one task.
    ``neighbours`` adds the ``previous`` and ``next`` value, NULL at the edges of a bucket.
    """
    orig_keys = list(keys)
    df, keys = _with_keys(df.where(F.col(value).isNotNull()), orig_keys)
    names = list(weights)
    # The input is read once; the aggregated table is checkpointed so the
    # several passes below start from a leaf instead of repeating its plan.
    agg = df.groupBy(*keys, value).agg(*[F.sum(weights[n]).alias(n) for n in names]).checkpoint(eager=True)
    n_buckets = max(1, int(buckets))
    if n_buckets == 1:
        agg = agg.withColumn("_bucket", F.lit(0))
    else:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        bounds = agg.groupBy(*keys).agg(
            F.percentile_approx(value, probs, max(1_000, 20 * n_buckets)).alias("_bounds")).checkpoint(eager=True)
        agg = _with_bucket(agg.join(F.broadcast(bounds), keys), value, n_buckets).drop("_bounds")
    run = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    btot = agg.groupBy(*keys, "_bucket").agg(*[F.sum(n).alias(f"_bt_{n}") for n in names])
    order = Window.partitionBy(*keys, "_bucket").orderBy(value)
    beside = [F.lag(value).over(order).alias("previous"), F.lead(value).over(order).alias("next")] if neighbours else []
    agg = agg.select("*", *[F.sum(n).over(run).alias(f"_run_{n}") for n in names], *beside)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    boff = btot.select(*keys, "_bucket", *[F.coalesce(F.sum(f"_bt_{n}").over(before), F.lit(0))
                                           .alias(f"_off_{n}") for n in names],
                       *[F.sum(f"_bt_{n}").over(Window.partitionBy(*keys)).alias(f"total_{n}") for n in names])
    out = (agg.join(F.broadcast(boff), keys + ["_bucket"])
           .select(*keys, value, *names, *(["previous", "next"] if neighbours else []),
                   *[(F.col(f"_off_{n}") + F.col(f"_run_{n}") - F.col(n)).alias(f"below_{n}") for n in names],
                   *[F.col(f"total_{n}") for n in names]))
    return out if orig_keys else out.drop(_GROUP)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    out: str = "quantile", interpolation: str = "linear") -> DataFrame:
    """Quantiles from order statistics at position ``q*(n-1)`` (0-based).

    ``linear`` interpolates between the two neighbouring order statistics;
    ``lower`` takes the one at ``floor(q*(n-1))``. Returns ``keys, q, <out>``
    for groups with at least one non-NULL value.
    """
    orig_keys = list(keys)
    df, keys = _with_keys(df.select(*orig_keys, value), orig_keys)
    cum = cumulative_counts(df, keys, value, {"c": F.lit(1)})
    grid = F.array(*[F.lit(float(q)) for q in probs])
    n1 = F.col("total_c") - 1
    # Few values hold a wanted position: the others go before the grid is unfolded.
    positions = [side(F.lit(float(q)) * n1) for q in probs for side in (F.floor, F.ceil)]
    cum = cum.where(reduce(or_, [(p >= F.col("below_c")) & (p < F.col("below_c") + F.col("c")) for p in positions]))
    hit = (cum.select(*keys, value, "below_c", "c", "total_c",
                      F.explode(F.transform(grid, lambda q: F.struct(
                          q.alias("q"), F.floor(q * n1).alias("lo"),
                          (F.floor(q * n1) if interpolation == "lower" else F.ceil(q * n1)).alias("hi"),
                          (q * n1).alias("pos")))).alias("g"))
           .where(((F.col("g.lo") >= F.col("below_c")) & (F.col("g.lo") < F.col("below_c") + F.col("c")))
                  | ((F.col("g.hi") >= F.col("below_c")) & (F.col("g.hi") < F.col("below_c") + F.col("c")))))
    in_lo = (F.col("g.lo") >= F.col("below_c")) & (F.col("g.lo") < F.col("below_c") + F.col("c"))
    in_hi = (F.col("g.hi") >= F.col("below_c")) & (F.col("g.hi") < F.col("below_c") + F.col("c"))
    res = (hit.groupBy(*keys, F.col("g.q").alias("q"))
           .agg(F.max(F.when(in_lo, F.col(value))).alias("_vlo"),
                F.max(F.when(in_hi, F.col(value))).alias("_vhi"),
                F.first(F.col("g.pos") - F.col("g.lo")).alias("_frac"))
           .select(*keys, "q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias(out)))
    return res if orig_keys else res.drop(_GROUP)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    return exact_quantiles(df, keys, value, [0.5], out).drop("q")


def fill_with_group_median(df: DataFrame, keys: Sequence[str], value: str, default: float = 0.0,
                           flag: str | None = None) -> DataFrame:
    """Replace NULL ``value`` by the median of its group's non-NULL values (``default`` if none)."""
    orig_keys = list(keys)
    df, keys = _with_keys(df, orig_keys)
    med = exact_median(df, keys, value, "_median")
    out = df.join(F.broadcast(med), keys, "left")
    if not orig_keys:
        out = out.drop(_GROUP)
    if flag:
        out = out.withColumn(flag, F.col(value).isNull())
    return out.withColumn(value, F.coalesce(F.col(value), F.col("_median"), F.lit(default))).drop("_median")


def average_rank01(df: DataFrame, keys: Sequence[str], value: str, out: str = "rank01") -> DataFrame:
    """``(average rank - 1) / (n - 1 + 1e-12)`` within each group, ties sharing their mean rank.

    Joined back to the input rows on ``(keys, value)``; a hot value is one row
    on the right side, and adaptive execution splits the skewed left side.
    """
    cum = cumulative_counts(df.select(*keys, value), keys, value, {"c": F.lit(1)})
    ranks = cum.select(*keys, value, ((F.col("below_c") + (F.col("c") + 1) / 2.0 - 1)
                                      / (F.col("total_c") - 1 + 1e-12)).alias(out))
    return df.join(ranks, list(keys) + [value], "left")
