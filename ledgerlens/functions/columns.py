"""Null-safe arithmetic and row-wise statistics over explicit column lists.

Row statistics are unrolled into plain column expressions instead of
higher-order array functions, so that they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_double() -> Column:
    """A typed NULL of double type."""
    return F.lit(None).cast("double")


def clean(c: Column | str) -> Column:
    """A double column with NaN turned into NULL."""
    col = F.col(c) if isinstance(c, str) else c
    col = col.cast("double")
    return F.when(F.isnan(col), null_double()).otherwise(col)


def all_not_null(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, [c.isNotNull() for c in cols])


def row_sum(cols: Sequence[Column]) -> Column:
    """Sum that is NULL when any term is NULL (SQL '+' semantics)."""
    return reduce(lambda a, b: a + b, cols)


def row_mean(cols: Sequence[Column]) -> Column:
    return row_sum(cols) / F.lit(float(len(cols)))


def row_pop_std(cols: Sequence[Column]) -> Column:
    """Population standard deviation of a fixed list of columns."""
    m = row_mean(cols)
    return F.sqrt(row_sum([(c - m) * (c - m) for c in cols]) / F.lit(float(len(cols))))


def row_max(cols: Sequence[Column]) -> Column:
    """Row maximum that is NULL when any value is NULL (unlike greatest)."""
    return F.when(all_not_null(cols), F.greatest(*cols))


def count_true(conds: Sequence[Column]) -> Column:
    """Number of conditions that hold; a NULL condition counts as false."""
    return row_sum([F.when(c, 1).otherwise(0) for c in conds])


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi], NULL staying NULL."""
    return F.when(c.isNull(), null_double()).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def trimmed(text: Column) -> Column:
    """Text without white space of any kind around it."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))
