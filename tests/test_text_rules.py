"""Exact rules for numbers, dates and letter case in trend rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendscope.functions.convert import iso_date, lenient_int
from trendscope.functions.text import equals_ignore_case, fold_case, fold_text


def test_a_trailing_line_break_is_no_number_and_no_date(spark):
    row = spark.range(1).select(
        lenient_int(F.lit("9\n")), lenient_int(F.lit("3.7\n")), lenient_int(F.lit("3.7")),
        iso_date(F.lit("2025-03-05\n")).cast("string"), iso_date(F.lit("2025-03-05")).cast("string"),
    ).first()
    assert tuple(row) == (None, None, 3, None, "2025-03-05")


def test_letters_above_the_basic_plane_keep_their_case(spark):
    capital, small = "\U00010400", "\U00010428"
    row = spark.range(1).select(
        equals_ignore_case(F.lit(capital), small), fold_case(F.lit(f"AÉ{capital}\U0001f600"))
    ).first()
    assert tuple(row) == (False, f"aé{capital}\U0001f600")
    assert fold_text(f"AÉ{capital}") == f"aé{capital}"
