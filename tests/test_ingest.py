"""Conversion and validation of dirty raw trend lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from trend_helpers import make_raw
from trendscope.functions.convert import lenient_int
from trendscope.functions.text import equals_ignore_case, fold_case, fold_text
from trendscope.operators import ingest

# Made-up dirty lines for the tests.
DIRTY_LINES = [
    "A,Boston,2020-10-01,10,x,20",
    "A,Boston,2020-10-01,,3.7,null",
    ",Boston,2020-10-01,9,1,5",
    "B,,2020-10-01,9,1,2147483648",
    "C,Boston,2020-10-01",
    "D,Boston,2020-10-01,9,4,1,extra",
    "Trend_Name,Location,Date,Hour,Rank,Tweet_Volume",
    "#Hash,Boston,2020-10-01,-3.7,+7,007",
]


def test_dirty_lines(spark):
    got = [tuple(r) for r in ingest.normalize_trends(make_raw(spark, DIRTY_LINES)).collect()]
    assert got == [
        ("A", "Boston", "2020-10-01", 10, None, 20),
        ("A", "Boston", "2020-10-01", None, 3, None),
        (None, "Boston", "2020-10-01", 9, 1, 5),
        ("B", None, "2020-10-01", 9, 1, None),
        ("C", "Boston", "2020-10-01", None, None, None),
        ("D", "Boston", "2020-10-01", 9, 4, 1),
        ("Trend_Name", "Location", "Date", None, None, None),
        ("#Hash", "Boston", "2020-10-01", -3, 7, 7),
    ]


def test_integer_text(spark):
    cases = {
        "7": 7, "+7": 7, "007": 7, "3.7": 3, "-3.7": -3, "9.0": 9, ".5": None,
        " 7": None, "7 ": None, "1e3": None, "abc": None, "null": None, "1,200": None,
        "2147483648": None, "-2147483648": -2147483648, "": None, "24": 24, "-1": -1,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", lenient_int("t")).collect()}
    assert got == cases


def test_case_fold_pairs(spark):
    pairs = [
        ("Gucci", "GUCCI", True), ("Café", "CAFÉ", True), ("straße", "STRASSE", False),
        ("İstanbul", "istanbul", True), ("ı", "I", True), ("ΟΔΟΣ", "οδοσ", True),
        ("οδος", "οδοσ", True), ("é", "e", False), ("Foo ", "foo", False), ("%", "x", False),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [r[0] for r in df.select(fold_case("a") == fold_case("b")).collect()]
    assert got == [e for _, _, e in pairs]
    assert [fold_text(a) == fold_text(b) for a, b, _ in pairs] == [e for _, _, e in pairs]
    lit = [r[0] for r in df.select(equals_ignore_case("a", "GUCCI")).collect()]
    assert lit[0] is True and not any(lit[1:])


def test_invalid_plus_valid_is_everything(spark):
    typed = ingest.normalize_trends(make_raw(spark, DIRTY_LINES))
    bad = ingest.invalid_rows(typed)
    good = ingest.valid_rows(typed)
    assert bad.count() + good.count() == typed.count()
    assert bad.where(F.col("Trend_Name") == "Trend_Name").count() == 1


def test_quarantine_reasons(spark):
    lines = [
        "Trend_Name,Location,Date,Hour,Rank,Tweet_Volume",
        " ,Boston,2025-03-01,1,1,1",
        "A, ,2025-03-01,1,1,1",
        "A,Boston,2025-02-30,1,1,1",
        "A,Boston,2025-3-05,1,1,1",
        "A,Boston,2025-03-01,24,1,1",
        "A,Boston,2025-03-01,1,0,1",
        "A,Boston,2025-03-01,1,1,-5",
        "A,Boston,2025-03-01,1,1,x",
        "A,Boston,2025-03-01,1,1,",
        "A,Boston,2025-03-01,23,10,0",
    ]
    got = [r["reason"] for r in ingest.quarantine_reason(make_raw(spark, lines)).collect()]
    assert got == [
        "header", "no_name", "no_location", "bad_date", "bad_date", "bad_hour",
        "bad_rank", "bad_volume", "bad_volume", None, None,
    ]


def test_dedupe_and_conflicts(spark):
    lines = [
        "A,P,2025-03-01,1,1,10",
        "A,P,2025-03-01,1,1,10",
        "A,P,2025-03-01,1,1,12",
        "B,P,2025-03-01,1,2,5",
        "B,P,2025-03-01,1,2,5",
        ",,,,,",
        ",,,,,",
    ]
    typed = ingest.normalize_trends(make_raw(spark, lines))
    assert ingest.dedupe_trend_rows(typed).count() == 4
    conflicts = [tuple(r) for r in ingest.listing_conflicts(typed).collect()]
    assert conflicts == [("P", "2025-03-01", 1, 1, 2, 3)]


def test_quoted_fields_follow_rfc4180(spark):
    # Made-up lines: a doubled quote inside a quoted name, and a quoted comma.
    lines = ['"He said ""hi""",Boston,2020-10-01,9,1,5', '"a,b",Boston,2020-10-01,9,2,6', ",Boston,2020-10-01,9,3,7"]
    got = [r[0] for r in ingest.normalize_trends(make_raw(spark, lines)).collect()]
    assert got == ['He said "hi"', "a,b", None]


def test_fold_matches_the_per_character_rule_across_the_bmp(spark):
    import unicodedata

    chars = [chr(c) for c in range(0x10000) if not (0xD800 <= c <= 0xDFFF)]
    df = spark.createDataFrame([("a" + c + "b",) for c in chars], "w string")
    folded = [r[0] for r in df.select(fold_case("w")).collect()]
    mismatched = [c for c, f in zip(chars, folded) if f != fold_text("a" + c + "b")]
    # Characters newer than Python's Unicode tables may differ; every assigned one agrees.
    assert all(unicodedata.category(c) == "Cn" for c in mismatched)
    assert len(mismatched) < 50


def _int_rule(text):
    """The conversion rule written directly: optional sign, digits, optional dot and digits."""
    import re

    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text, flags=re.ASCII):
        return None
    value = int(text.split(".")[0])
    return value if -(2**31) <= value < 2**31 else None


def test_integer_conversion_matches_the_rule_on_random_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    pieces = st.sampled_from(["0", "7", "9", "12", "-", "+", ".", " ", "e", "x", ",", "2147483648", "٣", "\t", ""])
    texts = st.lists(st.lists(pieces, max_size=6).map("".join), min_size=50, max_size=200)

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "t string")
        got = [r[0] for r in df.select(lenient_int("t")).collect()]
        assert got == [_int_rule(v) for v in values]

    check()


def test_quarantine_split_writes_both_sides(spark, scratch_dir):
    import os

    raw = make_raw(spark, DIRTY_LINES + ["E,Boston,2020-10-01,9,1,5"])
    clean, rejected = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "rejected")
    counts = ingest.split_trend_lines(raw, clean, rejected)
    assert counts["accepted"] + counts["rejected"] == len(DIRTY_LINES) + 1
    assert spark.read.parquet(clean).count() == counts["accepted"]
    back = spark.read.option("header", "true").option("escape", '"').csv(rejected)
    assert back.count() == counts["rejected"]
    assert set(r["reason"] for r in back.collect()) <= set(ingest.QUARANTINE_REASONS)
