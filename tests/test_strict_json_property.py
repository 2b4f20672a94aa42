"""The strict JSON check agrees with a strict reference parser on random
documents and on broken variants of them."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from invoicelake.functions.json import strict_json
from tests.brute import strict_loads

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                    st.floats(allow_nan=False, allow_infinity=False, width=32),
                    st.text(max_size=8))
documents = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=4), st.dictionaries(st.text(max_size=5), inner, max_size=4)), max_leaves=12)
spaces = st.sampled_from(["", " ", "\n", "\t", "\r\n "])


@st.composite
def texts(draw):
    text = draw(spaces) + json.dumps(draw(documents)) + draw(spaces)
    change = draw(st.sampled_from(["none", "truncate", "junk", "second", "close", "comma"]))
    if change == "truncate" and len(text) > 1:
        text = text[: draw(st.integers(0, len(text) - 1))]
    elif change == "junk":
        text += draw(st.sampled_from(["x", "]", "}", "0", '"', "nul"]))
    elif change == "second":
        text += json.dumps(draw(documents))
    elif change == "close":
        text += draw(st.sampled_from(["]", "}", "]]", "}]"]))
    elif change == "comma":
        text += "," + json.dumps(draw(documents))
    return text


@settings(max_examples=2, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts(), min_size=300, max_size=300))
def test_strict_json_agrees_with_strict_parser(spark, samples):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(samples)], "i INT, t STRING")
    ok, _ = strict_json(F.col("t"))
    got = {r["i"]: r["ok"] for r in df.select("i", ok.alias("ok")).collect()}
    for i, t in enumerate(samples):
        assert got[i] == strict_loads(t)[0], repr(t)
