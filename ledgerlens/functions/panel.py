"""Recognising the month-by-measure panel columns of a wide entity table.

Panel columns are named ``m<month>_<measure>``; every other column is a
static attribute. Months are ordered numerically, so month 10 follows 9.
"""

from __future__ import annotations

import re
from collections import OrderedDict

from pyspark.sql.types import NumericType, StringType, StructType

PANEL_NAME = re.compile(r"^m(\d+)_(.+)$")

KEY_COLUMN = "id"
LABEL_COLUMN = "target"


def panel_columns(schema: StructType) -> "OrderedDict[str, list[tuple[int, str]]]":
    """measure -> [(month, column name)] in month order, measures in first-seen order."""
    out: OrderedDict[str, list[tuple[int, str]]] = OrderedDict()
    for f in schema.fields:
        m = PANEL_NAME.match(f.name)
        if m:
            out.setdefault(m.group(2), []).append((int(m.group(1)), f.name))
    for k in out:
        out[k].sort()
    return out


def is_panel(name: str) -> bool:
    return PANEL_NAME.match(name) is not None


def static_columns(schema: StructType, exclude=(KEY_COLUMN, LABEL_COLUMN)) -> list[str]:
    return [f.name for f in schema.fields if not is_panel(f.name) and f.name not in exclude]


def numeric_columns(schema: StructType, exclude=(KEY_COLUMN, LABEL_COLUMN)) -> list[str]:
    """Numeric columns in table order, panel columns included."""
    return [f.name for f in schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def static_numeric_columns(schema: StructType) -> list[str]:
    return [c for c in numeric_columns(schema) if not is_panel(c)]


def string_columns(schema: StructType, exclude=(KEY_COLUMN, LABEL_COLUMN)) -> list[str]:
    return [f.name for f in schema.fields
            if isinstance(f.dataType, StringType) and f.name not in exclude]


def measure_series(schema: StructType, measure: str, months=None) -> list[str]:
    """Column names of one measure, in month order (optionally restricted)."""
    cols = dict(panel_columns(schema).get(measure, []))
    if months is None:
        return [cols[m] for m in sorted(cols)]
    return [cols[m] for m in months if m in cols]
