"""Identifier extraction and key typing against a plain-Python statement of the rules."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventrecon.functions.messages import field_value, key_class, typed_key

NA_WORDS = ("", "null", "None", "NA", "nan", "N/A")


def brute_field(message, name):
    """Split on Python whitespace, keep tokens whose text before the first '=' is the name; last wins."""
    if message is None:
        return None
    value = None
    for tok in message.split():
        if "=" in tok and tok.split("=", 1)[0] == name:
            value = tok.split("=", 1)[1]
    return value


def brute_key(raw):
    if raw is None:
        return None
    body = raw[1:] if raw.startswith("+") else raw
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    v = int(body)
    return v if v < 2**63 else None


def _eval(spark, messages, expr):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "i int, message string")
    return [r[1] for r in df.select("i", expr.alias("v")).orderBy("i").collect()]


GOLDEN = [
    ("k=1 k=2", "2"),
    ("k=1 k=", ""),
    ("K=1", None),
    ("k = 1", None),
    ("xk=1", None),
    ("k=a==", "a=="),
    ("a=k=1", None),
    ("k=1 k=3", "3"),
    ("k=1 k=4", "4"),
    ("k=1\x1ck=5", "5"),
    ("  k=6  ", "6"),
    ("k=\"7\",", "\"7\","),
    ("line1\nk=8\tother=1", "8"),
    ("", None),
    (None, None),
]


def test_field_value_golden(spark):
    got = _eval(spark, [m for m, _ in GOLDEN], field_value("message", "k"))
    assert got == [want for _, want in GOLDEN]


# Whitespace characters that separate tokens, plus characters that do not.
_ALPHABET = st.sampled_from(
    list("k=xy1+0 ") + ["\t", "\n", " ", " ", "　", "\x1c", "\x1f", "​", "K", "\"", ","]
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(_ALPHABET, max_size=30), min_size=1, max_size=20))
def test_field_value_matches_python_split(spark, messages):
    assert _eval(spark, messages, field_value("message", "k")) == [brute_field(m, "k") for m in messages]


KEY_CASES = [
    "7", "007", "+7", "0", "-5", "7.0", "7,", "1e3", "\"7\"", "", "null", "None", "NA", "nan", "N/A",
    "9007199254740993", "9223372036854775807", "9223372036854775808", "++7", "+", " 7", None,
]


def test_typed_key_cases(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(KEY_CASES)], "i int, raw string")
    got = [r[0] for r in df.orderBy("i").select(typed_key("raw")).collect()]
    assert got == [brute_key(v) for v in KEY_CASES]
    # Values above 2^53 stay exact.
    assert got[KEY_CASES.index("9007199254740993")] == 9007199254740993


def test_key_class(spark):
    rows = [(None,), ("",), ("null",), ("7.0",), ("0",), ("-1",), ("+12",)]
    df = spark.createDataFrame(rows, "raw string")
    got = [r[0] for r in df.select(key_class("raw")).collect()]
    assert got == ["absent", "na", "na", "not_integer", "non_positive", "not_integer", "valid"]


@pytest.mark.parametrize("name", ["payment_account_id", "user_id", "device_id"])
def test_stale_then_real(spark, name):
    msg = f"install_create_vector_check {name}=stale {name}=5"
    assert _eval(spark, [msg], field_value("message", name)) == ["5"]


def test_extraction_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("k=1",)], "message string").select(typed_key(field_value("message", "k")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None
