"""Per-loan monthly series: long view, gap filling and window statistics.

A loan's panel is its own row, so none of these operators shuffles: every
series statistic is an unrolled column expression over that row's month
columns (whole-stage codegen, no per-row Python, no window over entity rows).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean, row_mean, row_pop_std
from ..functions.panel import panel_columns

EPS = 1e-9
MONTH_SETS: Mapping[str, Sequence[int]] = {
    "w_main": (0, 3, 6, 9, 12),
    "w_alt1": (0, 2, 4, 6, 8, 10, 12),
    "w_alt2": (0, 3, 6, 9),
}


def panel_long(df: DataFrame, id_cols: Sequence[str] = ("id", "split")) -> DataFrame:
    """One row per entity and panel cell that holds a value: ``month, measure, value``."""
    cells = [F.struct(F.lit(m).alias("month"), F.lit(meas).alias("measure"), clean(c).alias("value"))
             for meas, cols in panel_columns(df.schema).items() for m, c in cols]
    return (df.select(*id_cols, F.inline(F.array(*cells)))
            .where(F.col("value").isNotNull()))


def filled_series(df: DataFrame, measure: str) -> list[tuple[int, Column]]:
    """Forward fill, then backward fill, then 0, as ``[(month, column)]``.

    Cell t takes the nearest earlier value; if there is none, the nearest later
    one (the first value of the series); if the series is empty, 0.
    """
    cols = panel_columns(df.schema)[measure]
    xs = [clean(c) for _, c in cols]
    out = []
    for t, (month, _) in enumerate(cols):
        order = xs[t::-1] + xs[t + 1:]
        out.append((month, F.coalesce(*order, F.lit(0.0))))
    return out


def with_filled_panel(df: DataFrame, keep: Sequence[str] = ("id", "split")) -> tuple[DataFrame, dict]:
    """Project the filled series as ``_f_<measure>_<month>`` columns (computed once)."""
    measures = list(panel_columns(df.schema))
    names: dict[str, list[tuple[int, str]]] = {}
    exprs = []
    for meas in measures:
        names[meas] = []
        for month, expr in filled_series(df, meas):
            name = f"_f_{meas}_{month}"
            names[meas].append((month, name))
            exprs.append(expr.alias(name))
    return df.select(*keep, *exprs), names


def panel_fill(df: DataFrame) -> DataFrame:
    """One row per entity and measure with the 14 filled values in month order."""
    filled, names = with_filled_panel(df)
    rows = [F.struct(F.lit(meas).alias("measure"),
                     F.array(*[F.col(n) for _, n in cols]).alias("filled"))
            for meas, cols in names.items()]
    return filled.select("id", "split", F.inline(F.array(*rows)))


def _window_values(cols: Sequence[tuple[int, str]], months: Sequence[int]) -> list[Column]:
    have = dict(cols)
    return [F.col(have[m]) for m in months if m in have]


def trend(a: Sequence[Column]) -> Column:
    return (a[-1] - a[0]) / (F.abs(a[0]) + 1 + EPS)


def rel_vol(a: Sequence[Column]) -> Column:
    return row_pop_std(a) / (F.abs(row_mean(a)) + 1 + EPS)


def pct_changes(a: Sequence[Column], eps: float = EPS) -> list[Column]:
    return [(a[i] - a[i - 1]) / (F.abs(a[i - 1]) + eps) for i in range(1, len(a))]


def window_stat_columns(names: Mapping[str, Sequence[tuple[int, str]]],
                        month_sets: Mapping[str, Sequence[int]] = MONTH_SETS) -> dict[str, Column]:
    """``<measure>_<set>_{trend,vol,dmean,dstd}`` and ``<measure>_global_trend`` columns.

    A month set with fewer than two months in the schema is skipped.
    """
    out: dict[str, Column] = {}
    for meas, cols in names.items():
        for wname, months in month_sets.items():
            a = _window_values(cols, months)
            if len(a) < 2:
                continue
            p = pct_changes(a)
            out[f"{meas}_{wname}_trend"] = trend(a)
            out[f"{meas}_{wname}_vol"] = rel_vol(a)
            out[f"{meas}_{wname}_dmean"] = row_mean(p)
            out[f"{meas}_{wname}_dstd"] = row_pop_std(p)
        allv = [F.col(n) for _, n in cols]
        out[f"{meas}_global_trend"] = trend([allv[0], allv[-1]])
    return out


def _long_windows(df: DataFrame, stats: Sequence[str]) -> DataFrame:
    filled, names = with_filled_panel(df)
    cols = window_stat_columns(names)
    rows = []
    for meas in names:
        for wname in MONTH_SETS:
            if f"{meas}_{wname}_{stats[0]}" not in cols:
                continue
            rows.append(F.struct(F.lit(meas).alias("measure"), F.lit(wname).alias("window"),
                                 *[cols[f"{meas}_{wname}_{s}"].alias(s) for s in stats]))
    return filled.select("id", "split", F.inline(F.array(*rows)))


def window_trend_vol(df: DataFrame) -> DataFrame:
    """Trend and relative volatility per entity, measure and month set."""
    return _long_windows(df, ["trend", "vol"])


def window_pct_change(df: DataFrame) -> DataFrame:
    """Mean and population deviation of relative changes between selected months."""
    return _long_windows(df, ["dmean", "dstd"])


def global_trend(df: DataFrame) -> DataFrame:
    """Relative change from the first to the last month of each filled series."""
    filled, names = with_filled_panel(df)
    rows = [F.struct(F.lit(meas).alias("measure"),
                     trend([F.col(cols[0][1]), F.col(cols[-1][1])]).alias("global_trend"))
            for meas, cols in names.items()]
    return filled.select("id", "split", F.inline(F.array(*rows)))
