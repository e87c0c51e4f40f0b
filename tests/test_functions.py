"""Column functions on small rows built here, odd cases included."""

from __future__ import annotations

import math
import random
import struct

from pyspark.sql import functions as F

from fieldline.functions import (
    clean_field,
    composite_key,
    first_max,
    is_valid_email,
    null_if_token,
    parse_number,
    round_half_even,
    split_plain,
    split_quoted,
    strict_json,
    sum_field,
    tokens,
)
from fieldline.functions.jsonlines import conformance_reason
from fieldline.operators.sequences import subsequence_count


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_round_half_even_matches_python(spark):
    random.seed(7)
    values = [0.0625, 1.0005, 4.9965, 4.9975, 0.0005, -0.0005, -0.0625, 0.1875, 2.5e-4, 1e-300,
              123456.0005, 2.0 ** 43 + 0.5, -0.0, 1e20, float("inf"), float("-inf")]
    for _ in range(3000):
        values.append(round(random.uniform(-1000, 1000), 4))
        values.append(random.randint(-10 ** 5, 10 ** 5) / 16)
        values.append(struct.unpack("d", struct.pack("Q", random.getrandbits(63)))[0])
    values = [v for v in values if not math.isnan(v)]
    rows = one_col(spark, values, "double").select("x", round_half_even("x").alias("r")).collect()
    for r in rows:
        assert r.r == round(r.x, 3), (r.x, r.r, round(r.x, 3))
    nan = one_col(spark, [float("nan")], "double").select(round_half_even("x").alias("r")).first().r
    assert math.isnan(nan)


def test_parse_number_accepts_python_float_forms_without_underscores(spark):
    cases = {"1.5": 1.5, "-2": -2.0, ".5": 0.5, "1.": 1.0, "1e1": 10.0, "+3E-2": 0.03, "inf": math.inf,
             "-Infinity": -math.inf, "abc": None, "1d": None, "1_0": None, "0x1p3": None, "1,5": None,
             "1 0": None, "": None, None: None}
    rows = one_col(spark, list(cases)).select("x", parse_number("x").alias("n")).collect()
    for r in rows:
        assert r.n == cases[r.x], r
    nan = one_col(spark, ["NaN", "nan"]).select(parse_number("x").alias("n")).collect()
    assert all(math.isnan(r.n) for r in nan)


def test_null_tokens_and_cleaning(spark):
    raw = ["", "NULL", "None", "na", "NA", " NA", '"na"', "\tO'Neil\t", ' " x " ', "　a ", "N/A"]
    rows = one_col(spark, raw).select("x", null_if_token("x").alias("n"), clean_field("x").alias("c")).collect()
    got = {r.x: (r.n, r.c) for r in rows}
    assert got[""] == (None, None) and got["NULL"] == (None, None) and got["na"][0] is None
    assert got[" NA"] == (" NA", "NA")
    assert got['"na"'] == ('"na"', "na")
    assert got["\tO'Neil\t"][1] == "ONeil"
    assert got[' " x " '][1] == " x "
    assert got["　a "][1] == "a"
    assert got["N/A"][1] == "N/A"


def test_email_pattern(spark):
    cases = {"a+b@example.com": True, "a@example..com": True, "A@EXAMPLE.COM": True, "a@example": False,
             "é@example.com": False, "a@ex_ample.com": False, "a@@b.com": False, "ab.com": False,
             "a@b.com\n": False, None: False}
    rows = one_col(spark, list(cases)).select("x", is_valid_email("x").alias("ok")).collect()
    for r in rows:
        assert r.ok == cases[r.x], r


def test_split_plain_and_quoted(spark):
    lines = ['a,"b, c",d', "", ",", 'x,"unclosed, y', '"q""x",z', 'a,"b"c,d']
    rows = one_col(spark, lines).select("x", split_plain("x").alias("p"), split_quoted("x").alias("q")).collect()
    got = {r.x: (r.p, r.q) for r in rows}
    assert got['a,"b, c",d'] == (["a", '"b', ' c"', "d"], ["a", "b, c", "d"])
    assert got[""] == ([""], [""])
    assert got[","] == (["", ""], ["", ""])
    assert got['x,"unclosed, y'][1] == ["x", "unclosed, y"]
    assert got['"q""x",z'][1] == ['q"x', "z"]
    assert got['a,"b"c,d'][1] == ["a", "bc", "d"]


def test_tokens_use_unicode_whitespace(spark):
    text = 'Hello  good\tday, Day\nday "x"　\x1cend'
    toks = one_col(spark, [text, "", "  \t "]).select(tokens("x").alias("t")).collect()
    assert toks[0].t == ["Hello", "good", "day,", "Day", "day", '"x"', "end"]
    assert toks[1].t == [] and toks[2].t == []


def test_composite_key_writes_nulls_as_none(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), (None, "x"), ("y", None)], "k1 string, k2 string")
    got = [r.k for r in df.select(composite_key("k1", "k2").alias("k")).collect()]
    assert got == ["a-b-c", "a-b-c", "None-x", "y-None"]


def test_strict_json_conformance(spark):
    # Made-up team lines for the test.
    good = '{"team_name": "A", "team_score": 3, "scorers": [{"scorer_first_name": "x", "scorer_last_name": "y", "goals": 1, "goal_assists": 0, "games": 2}], "extra": 1}'
    lines = {
        good: True,
        good + "\r": True,
        good.replace('"A"', '""'): True,
        good.replace('[{', '[ {').replace("}]", "} ]").replace('"scorers": [ {"scorer_first_name": "x", "scorer_last_name": "y", "goals": 1, "goal_assists": 0, "games": 2} ]', '"scorers": []'): True,
        "": False,
        " \t ": False,
        good[:40]: False,
        good.replace('"team_name"', "'team_name'"): False,
        good.replace('"extra": 1', '"team_score": 4'): False,
        good.replace('"goals": 1', '"goals": "1"'): False,
        good.replace('"goals": 1', '"goals": 1.0'): False,
        good.replace('"goals": 1', '"goals": 1e0'): False,
        good.replace('"goals": 1', '"goals": 99999999999999999999'): False,
        good.replace('"team_name": "A"', '"team_name": 5'): False,
        good.replace('"team_name": "A"', '"team_name": null'): False,
        good.replace(', "games": 2', ""): False,
        good + " x": False,
        good + "]": False,
        good + ", 1": False,
        "[1]": False,
    }
    df = spark.createDataFrame([(k,) for k in lines], "value string").withColumn("_j", strict_json("value"))
    rows = df.select("value", conformance_reason("value", "_j").alias("reason")).collect()
    for r in rows:
        assert (r.reason is None) == lines[r.value], (r.value, r.reason)


def test_first_max_takes_earliest_and_sum_field(spark):
    schema = "s array<struct<n:string,goals:bigint,games:bigint>>"
    df = spark.createDataFrame(
        [([("a", 3, 9), ("b", 5, 1), ("c", 5, 7)],), ([],), (None,), ([("a", None, 1), ("b", 2, 1)],)], schema
    )
    rows = df.select(first_max("s", "goals").alias("m"), sum_field("s", "goals").alias("t"),
                     sum_field("s", "goals", empty_as_zero=False).alias("u")).collect()
    assert rows[0].m.n == "b" and rows[0].t == 13
    assert rows[1].m is None and rows[1].t == 0 and rows[1].u is None
    assert rows[2].m is None and rows[2].t is None
    assert rows[3].m.n == "b" and rows[3].t == 2


def brute_subsequences(seq, pattern):
    counts = [0] * (len(pattern) + 1)
    counts[0] = 1
    for ch in seq:
        for j in range(len(pattern), 0, -1):
            if ch == pattern[j - 1]:
                counts[j] += counts[j - 1]
    return counts[-1]


def test_subsequence_count_text(spark):
    cases = [("rabbbit", "rabbit", 3), ("babgbag", "bag", 5), ("aaa", "a", 3), ("a", "ab", 0), ("", "kal", 0)]
    for text, pattern, want in cases:
        got = one_col(spark, [text]).select(subsequence_count("x", pattern).alias("n")).first().n
        assert got == want, (text, pattern, got)
    random.seed(3)
    texts = ["".join(random.choice("kalK á") for _ in range(random.randint(0, 40))) for _ in range(50)]
    rows = one_col(spark, texts).select("x", subsequence_count("x", "kal").alias("n")).collect()
    for r in rows:
        assert r.n == brute_subsequences(r.x, "kal")


def test_staged_rounding_equals_column_rounding(spark):
    from fieldline.functions.numbers import round_half_even_columns

    random.seed(11)
    values = [0.0625, 4.9965, -0.0005, 2.0 ** 43 + 0.5, None, float("inf")]
    values += [round(random.uniform(-500, 500), 4) for _ in range(2000)]
    values += [struct.unpack("d", struct.pack("Q", random.getrandbits(63)))[0] for _ in range(2000)]
    values = [v for v in values if v is None or not math.isnan(v)]
    df = spark.createDataFrame([(v, v) for v in values], "a double, b double")
    rows = round_half_even_columns(df, ["a"]).select("a", "b").collect()
    for r in rows:
        assert r.a == (None if r.b is None else (r.b if math.isinf(r.b) else round(r.b, 3))), r


def test_quoted_fields_of_any_length_and_ending(spark):
    long = "x" * 1_000_000
    cases = {
        f'"{long}",b': [long, "b"],
        '"a ""b"", c",d': ['a "b", c', "d"],
        'a,"open, to the end': ["a", "open, to the end"],
        '"5"\r': ["5\r"],
        '"5"\u2028x,': ["5\u2028x", ""],
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    assert [r[0] for r in df.select(split_quoted("v")).collect()] == list(cases.values())


def test_numbers_with_a_trailing_line_break_are_no_numbers(spark):
    df = spark.createDataFrame([("1.5\n",), ("1.5\r",), ("inf\n",), ("1.5",)], "v string")
    assert [r[0] for r in df.select(parse_number("v")).collect()] == [None, None, None, 1.5]
