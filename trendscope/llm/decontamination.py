"""Benchmark decontamination by templates.

Numbers, the units after them and names are replaced with typed placeholders. Windows of
such template words from the benchmark are looked up in all documents. Where a document
matches, the values behind the placeholders must correspond one to one, so a question
asked again with other numbers is found, and a chance likeness of form is not. Words added
or left out break a copy into pieces, which are counted together. Items that are too short
or hold too many numbers for templates are looked up word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.llm.storage import materialize

#: Units of measure, time and money that may follow a number.
UNITS = (
    "mm", "cm", "dm", "m", "km", "in", "ft", "yd", "mi", "mg", "g", "kg", "t", "oz", "lb", "lbs", "ml", "cl", "l",
    "s", "sec", "min", "h", "hr", "hrs", "hours", "hour", "minutes", "minute", "seconds", "second", "days", "day",
    "weeks", "week", "months", "month", "years", "year", "mph", "kmh", "percent", "dollars", "dollar", "cents",
    "euros", "euro", "pounds", "pound", "meters", "metres", "miles", "feet", "inches", "degrees",
)

#: Template words in a window, at most.
WINDOW = 8
#: Plain words that the single window of a short item needs. In other windows half must be plain.
MIN_PLAIN = 4
#: Items with fewer template words are only recognised unaltered.
MIN_ITEM_WORDS = 5
#: Share of an item's windows that a document must hold.
MIN_COVERAGE = 0.5
#: Words added or left out between two pieces of one copy, at most.
MAX_SLIP = 8

_MARK = "\x01"
_SENTENCE = "\x02"


def template_words(text: Column) -> Column:
    """The words of a text in lower case, with typed placeholders that keep their values.

    A placeholder starts with a mark and its type (n number, u unit, p name).
    """
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"(^\s*|[.!?:]\W*\s|\n\s*)(?=\p{Lu})", f"$1{_SENTENCE}")
    named = F.regexp_replace(marked, rf"(?<![\p{{L}}{_SENTENCE}])\p{{Lu}}\p{{Ll}}+", f"{_MARK}p$0{_MARK}")
    numbered = F.regexp_replace(named, r"\d+(?:[.,]\d+)*", f" {_MARK}n$0{_MARK} ")
    measured = F.regexp_replace(
        F.lower(numbered), rf"(?<={_MARK} {{1,2}})({'|'.join(UNITS)})(?!\p{{L}})", f"{_MARK}u$1{_MARK}"
    )
    return F.regexp_extract_all(measured, F.lit(rf"{_MARK}[^{_MARK}]+{_MARK}|\p{{L}}+"), F.lit(0))


def _with_form(rows: DataFrame, words: str) -> DataFrame:
    """Adds `form`: the template words without the placeholders' values."""
    return rows.withColumn(
        "form", F.transform(words, lambda w: F.when(F.substring(w, 1, 1) == _MARK, F.substring(w, 1, 2)).otherwise(w))
    )


#: Positions in `form` of the windows in which placeholders do not outweigh plain words.
_STARTS = f"""filter(
    sequence(0, size(form) - width),
    i -> size(filter(slice(form, i + 1, width), w -> left(w, 1) <> '{_MARK}'))
        >= if(size(form) > {WINDOW}, greatest(3, (width + 1) div 2), {MIN_PLAIN})
)"""


def _width(words: Column) -> Column:
    """Words in a window of an item of so many template words.

    One word more or less anywhere breaks at most width - 1 windows and may leave a piece
    too short for any. Windows of a third of the item keep half of the coverage then.
    Items of up to WINDOW words are a single window.
    """
    third = F.floor((words + 3) / 3).cast("int")
    return F.when(words <= WINDOW, words).otherwise(F.least(F.lit(WINDOW), third))


def exact_words(text: Column) -> Column:
    """The words and numbers of a text in lower case."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\d+(?:[.,]\d+)*|\p{L}+"), F.lit(0))


def _window_hash(words: str, at: str) -> str:
    """SQL for the hash of the window of `width` words at position `at`."""
    return f"xxhash64(transform(slice({words}, {at} + 1, width), w -> xxhash64(w)))"


def _hashed(rows: DataFrame, words: str, widths: list[int]) -> DataFrame:
    """doc_id, doc_at and hash of all windows of the given widths.

    Every word is in many windows, so words are hashed once. Hashing their hashes side by
    side gives what `_window_hash` gives for the array of them.
    """
    if not widths:
        return rows.select("doc_id", F.lit(0).alias("doc_at"), F.lit(0).cast("long").alias("hash")).where("false")
    rows = rows.select("doc_id", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    places = "if(size(words) > 0, sequence(0, size(words) - 1), array())"
    window = lambda width: ", ".join(f"get(words, i + {k})" for k in range(width))
    windows = [
        F.expr(f"transform({places}, i -> struct(i as doc_at, xxhash64({window(width)}) as hash))") for width in widths
    ]
    return rows.select("doc_id", F.explode(F.concat(*windows)).alias("w")).select("doc_id", "w.*")


def _held(starts: str) -> str:
    """SQL for the number of windows in the words that the windows at `starts` cover."""
    return f"(size(array_distinct(flatten(transform({starts}, i -> sequence(i, i + width - 1))))) - width + 1)"


def _covered(runs: DataFrame, copy: list[str], items: DataFrame, *more: Column) -> DataFrame:
    """Adds up the pieces of every copy: `coverage` is the share of the item's usable windows held.

    Windows that only a break between two pieces destroys count as held, so it is the
    words of the pieces that are counted.
    """
    return (
        runs.groupBy(*copy)
        .agg(F.flatten(F.collect_list("held")).alias("held"), *more)
        .join(items.select("item", "item_id", "width", "starts"), "item")
        .withColumn("coverage", F.expr(f"{_held('held')} / {_held('starts')}"))
    )


def find_copies(documents: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id and item_id wherever a document holds all words of an item in their order.

    `items` need item_id and exact_words. Their first words are looked up in all documents,
    and the rest is compared where these are found.
    """
    items = materialize(
        items.where(F.size("exact_words") > 0)
        .withColumn("width", F.least(F.lit(WINDOW), F.size("exact_words")))
        .withColumn("hash", F.expr(_window_hash("exact_words", "0"))),
        "exact_items",
    )
    widths = sorted(r["width"] for r in items.select("width").distinct().collect())
    if not widths:
        return documents.select("doc_id").join(items.select("item_id"), F.lit(False))
    split = lambda rows: rows.select("doc_id", exact_words(F.col("text")).alias("doc_words"))
    # One place is enough for an item that lies within its first words.
    place = F.when(F.size("exact_words") > F.col("width"), F.col("doc_at")).otherwise(-1)
    met = _hashed(split(documents), "doc_words", widths).join(items, "hash")
    met = materialize(met.select("doc_id", "item_id", "exact_words", place.alias("doc_at")).distinct(), "exact_matches")
    whole = met.where("doc_at < 0")
    longer = met.where("doc_at >= 0")
    texts = split(documents.join(longer.select("doc_id").distinct(), "doc_id", "left_semi"))
    longer = texts.join(longer, "doc_id").where("slice(doc_words, doc_at + 1, size(exact_words)) = exact_words")
    return whole.select("doc_id", "item_id").unionByName(longer.select("doc_id", "item_id")).distinct()


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units.

    Returns one row per document and item: doc_id, item_id, coverage (share of the
    item's windows found in the document) and altered (some value differs). Unaltered
    copies are found whatever an item's length, even of a single word; items of fewer than
    MIN_ITEM_WORDS words are not found with other values. Null and empty texts match
    nothing. Repeated rows count once. Empty tables give an empty result; further columns
    are ignored.
    """
    words = benchmark.select(
        "item_id", template_words(F.col("text")).alias("item_words"), exact_words(F.col("text")).alias("exact_words")
    ).distinct()
    items = materialize(
        _with_form(words.where(F.size("item_words") >= MIN_ITEM_WORDS), "item_words")
        .withColumn("width", _width(F.size("form")))
        .withColumn("starts", F.expr(_STARTS))
        .withColumn("item", F.xxhash64("item_id", "item_words")),
        "benchmark_items",
    )
    # What stands before a copy can make a name of its first word. Only items that keep enough
    # windows without it are certain to be found by templates.
    later = "filter(starts, i -> i > 0)"
    certain = items.where(f"size({later}) > 0 and {_held(later)} >= {min_coverage} * {_held('starts')}")
    certain = certain.select("item_id", "exact_words")
    copies = find_copies(documents, words.join(certain, ["item_id", "exact_words"], "left_anti"))
    items = items.drop("exact_words").where("size(starts) > 0")
    known = materialize(
        items.select("item", F.explode(F.expr(f"transform(starts, i -> struct(i as item_at, {_window_hash('form', 'i')} as hash))")).alias("w"))
        .select("item", "w.*"),
        "benchmark_windows",
    )
    forms = _with_form(documents.select("doc_id", template_words(F.col("text")).alias("doc_words")), "doc_words")
    widths = sorted(r["width"] for r in items.select("width").distinct().collect())
    met = _hashed(forms, "form", widths).join(known, "hash")
    # A piece of a copy keeps one shift; the pieces of one copy have neighbouring shifts.
    runs = met.groupBy("doc_id", "item", (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("held")
    )
    order = Window.partitionBy("doc_id", "item").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(order) > MAX_SLIP, F.lit(False)).cast("int")
    runs = materialize(runs.withColumn("apart", apart).withColumn("copy", F.sum("apart").over(order)), "template_runs")
    copy = ["doc_id", "item", "copy"]
    likely = _covered(runs, copy, items).where(F.col("coverage") >= min_coverage)
    pieces = materialize(
        runs.join(likely.select(*copy), copy, "left_semi").join(items.drop("form", "starts"), "item"), "template_matches"
    )
    # The values behind the placeholders, side by side.
    slots = F.expr(
        f"""filter(
            zip_with(
                slice(item_words, array_min(held) + 1, array_max(held) - array_min(held) + width),
                slice(doc_words, array_min(held) + shift + 1, array_max(held) - array_min(held) + width),
                (i, d) -> struct(i as item, d as doc)
            ),
            s -> left(s.item, 1) = '{_MARK}' and left(s.doc, 1) = '{_MARK}'
        )"""
    )
    texts = documents.join(pieces.select("doc_id").distinct(), "doc_id", "left_semi")
    aligned = (
        texts.select("doc_id", template_words(F.col("text")).alias("doc_words"))
        .join(pieces, "doc_id")
        .select(*copy, "held", slots.alias("slots"))
    )
    pairs = F.size(F.array_distinct("slots"))
    one_to_one = (pairs == F.size(F.array_distinct("slots.item"))) & (pairs == F.size(F.array_distinct("slots.doc")))
    differs = F.exists("slots", lambda s: s["item"] != s["doc"])
    found = (
        _covered(aligned.where(one_to_one).withColumn("differs", differs), copy, items, F.max("differs").alias("altered"))
        .where(F.col("coverage") >= min_coverage)
        .select("doc_id", "item_id", "coverage", "altered")
    )
    exact = copies.select("doc_id", "item_id", F.lit(1.0).alias("coverage"), F.lit(False).alias("altered"))
    return (
        found.unionByName(exact)
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("coverage"), F.min("altered").alias("altered"))
    )
