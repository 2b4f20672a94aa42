"""Collecting Spark results in a form comparable with the model."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rows(df: DataFrame) -> list[dict]:
    """Collect with timestamps as epoch microseconds."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [r.asDict(recursive=True) for r in df.select(*cols).collect()]


def norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else str(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def keyed(items: list[dict], key: list[str], cols: list[str]) -> dict:
    out = {}
    for r in items:
        k = tuple(r[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = tuple(norm(r[c]) for c in cols)
    return out


def assert_same(actual: list[dict], expected: list[dict], key: list[str], cols: list[str]):
    a, e = keyed(actual, key, cols), keyed(expected, key, cols)
    missing = [k for k in e if k not in a]
    extra = [k for k in a if k not in e]
    diff = [(k, a[k], e[k]) for k in e if k in a and a[k] != e[k]]
    assert not missing and not extra and not diff, (
        f"missing {missing[:5]} extra {extra[:5]} diff {diff[:5]} ({len(diff)} rows differ)")


def multiset(items: list[dict], cols: list[str]) -> list:
    return sorted((tuple(norm(r[c]) for c in cols) for r in items), key=repr)


def parse_json(s):
    return json.loads(s)
