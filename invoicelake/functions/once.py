"""Computing costly columns once per row.

Catalyst pushes a filter below the projection that computes a column the
filter tests, substituting the column's expression.  For cheap expressions
that is a win; for JSON parsing or a Python UDF it means the work runs
twice, once in the filter and once in the projection.  Columns produced by
a generator are not substituted, so emitting the costly columns as the one
row of ``inline(array(struct(...)))`` keeps their evaluation single while
filters on plain input columns still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column], drop: list[str] | None = None) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated once per row; the
    ``drop`` columns (helpers the new columns were built from) are left out."""
    keep = [c for c in df.columns if c not in set(drop or []) and c not in columns]
    packed = F.struct(*[col.alias(name) for name, col in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))
