"""Column helpers agree with plain-Python definitions on generated text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from perigee.functions.columns import finite_double, redact_keys, round_away, round_even

_NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
_KEY = re.compile(r'api_key=[^&"\s]*')


def python_number(text):
    if text is None or not _NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


number_text = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["n/a", "", "NaN", "nan", "Infinity", "-inf", " 12 ", "1e400", "12d", "0x10", ".5", "5.", "+3"]),
    st.text(alphabet="0123456789.eE+- ", max_size=8),
)

# Made-up URLs and error texts carrying fake keys.
key_text = st.lists(
    st.sampled_from(["api_key=", "abc", "&", '"', " ", "x=1", "?", "API_KEY=q", "\t", "REDACTED"]), max_size=10
).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_finite_double_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(finite_double("t")).collect()]
    assert got == [python_number(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(key_text, min_size=1, max_size=30))
def test_redaction_matches_python_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = [r[0] for r in df.select(redact_keys("t").alias("t")).collect()]
    assert once == [_KEY.sub("api_key=REDACTED", t) for t in texts]
    twice = [r[0] for r in spark.createDataFrame([(t,) for t in once], "t string").select(redact_keys("t")).collect()]
    assert twice == once
    assert all(re.search(r"api_key=(?!REDACTED)", t) is None for t in once)


def test_rounding_modes(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (1.005,), (0.125,)], "x double")
    away = [r[0] for r in df.select(round_away("x", 0)).collect()]
    even = [r[0] for r in df.select(round_even("x", 2)).collect()]
    assert away[:2] == [3.0, -3.0]
    assert [r[0] for r in df.select(round_away("x", 2)).collect()][2] == 1.0
    assert even[3] == 0.12
