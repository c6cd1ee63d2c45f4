"""Property checks of the column expressions against plain-Python versions of their rules."""

from __future__ import annotations

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.functions import hash_below, key_text, keyed_hash, sample_threshold, threshold_label

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

# Arbitrary text, including empty strings, spaces, accents and other scripts.
TEXT = st.one_of(st.none(), st.text(max_size=30))


def python_hash(salt, *keys, seed=42):
    text = "|".join([str(seed), salt] + ["<null>" if k is None else k for k in keys])
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def python_label(code):
    if code is None:
        return "Not Vaccinated"
    text = code.strip(" \t\n\x0b\f\r")
    body = text[1:] if text[:1] in ("+", "-") else text
    if not body or not all("0" <= ch <= "9" for ch in body):
        return "Not Vaccinated"
    value = int(text)
    return "Vaccinated" if 0 < value <= 2**31 - 1 else "Not Vaccinated"


@SETTINGS
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=40))
def test_keyed_hash_matches_python_md5(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.h for r in df.select(keyed_hash("sample", "a", "b").alias("h")).collect()]
    assert got == [python_hash("sample", a, b) for a, b in pairs]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40), st.floats(min_value=0.0, max_value=1.0))
def test_hex_comparison_equals_integer_comparison(spark, keys, fraction):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.keep for r in df.select(hash_below(key_text("sample", "k"), fraction).alias("keep")).collect()]
    assert got == [python_hash("sample", k) < sample_threshold(fraction) for k in keys]


@SETTINGS
@given(
    st.lists(
        st.one_of(
            TEXT,
            st.from_regex(r"\A[ ]?[+-]?[0-9]{1,12}[ ]?\Z"),
            st.sampled_from(["#0042", "0000", "1.5", "2147483647", "2147483648", "-0", "+"]),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_threshold_label_matches_python_rule(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r.v for r in df.select(threshold_label(F.col("code")).alias("v")).collect()]
    assert got == [python_label(c) for c in codes]


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["Ava", "AVA", "Ben", None]), st.one_of(st.none(), st.sampled_from(["F", "M", "f"]))),
        min_size=1,
        max_size=60,
    )
)
def test_keep_first_by_equals_brute_force(spark, rows):
    from cohortkit.operators.relational import keep_first_by

    numbered = [(name, gender, i) for i, (name, gender) in enumerate(rows)]
    df = spark.createDataFrame(numbered, "name string, gender string, id int").repartition(3)
    got = {tuple(r) for r in keep_first_by(df, ["name"], ["gender", "id"]).collect()}
    want = {}
    for name, gender, i in numbered:
        rank = (gender is None, gender or "", i)
        if name not in want or rank < want[name][0]:
            want[name] = (rank, (name, gender, i))
    assert got == {row for _, row in want.values()}
