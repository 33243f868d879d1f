"""Corpus operators against brute force, exact round trips and odd rows.

All texts, chats, pages and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendscope.llm import (
    chat,
    decontamination,
    pieces,
    quality,
    secrets,
    sharding,
    similarity,
    storage,
    toxicity,
    warc,
    webtext,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(count))


def odd_texts() -> list[str | None]:
    """Near copies, repeats, nulls, blanks, odd separators and one very long text."""
    rng = random.Random(3)
    base = sentence(rng, 120).split()
    texts: list[str | None] = [None, "", " \n\t ", "one", "One two three", "one  two\tthree", "a b c d e", "É\x0bß 日本"]
    for edits in (0, 0, 1, 2, 3, 4, 5, 9):
        words = base[:]
        for at in rng.sample(range(len(words)), edits):
            words[at] = "changed" + str(at)
        texts.append(" ".join(words))
    texts += [sentence(rng, n) for n in (5, 21, 64, 65, 255, 300)]
    texts += ["same line here\n" * 9 + sentence(rng, 30), "x " * 60, sentence(rng, 20_000), "word" * 5000]
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 3 else None, "web", len(t or "")) for i, t in enumerate(odd_texts())]
    rows.append(rows[9])
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Names that operators use themselves must not disturb them.
    return frame.withColumns({c: F.lit("extra") for c in ("score", "features", "words", "component", "hash", "value", "size")})


def test_near_duplicates_equal_brute_force(documents):
    sets = {}
    for i, text in enumerate(odd_texts()):
        words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = similarity.near_duplicates(documents).collect()
    assert len(got) == len(sets) + 1
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(s), component[i]) for i, s in sets.items()
    }


def test_segment_keys_are_stored_in_slices(documents):
    """Each slice has its own keys, and together they are all keys of a text."""
    rows = similarity._key_rows(documents.where("doc_id = 9")).collect()
    texts = [x for x in odd_texts()[9:10] for _ in range(2)]
    (found, _) = similarity.shingle_sets(pa.array(texts))
    assert sorted(r["slice"] for r in rows) == sorted(2 * [*range(similarity.KEY_SLICES)])
    assert all(k % similarity.KEY_SLICES == r["slice"] for r in rows for k in r["keys"])
    keys = Counter(k for r in rows for k in r["keys"])
    assert keys == Counter(2 * np.concatenate(similarity.segment_keys(found)).tolist())


def test_sketches_bound_the_difference_and_segments_meet():
    rng = np.random.default_rng(5)
    for size in (3, 15, 16, 47, 63, 64, 200, 255, 256, 1000, 5000):
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        gone = size // 4
        b = a[gone:]
        assert any(np.isin(x, y).any() for x in similarity.segment_keys(a) for y in similarity.segment_keys(b))
        if len(similarity._sketch(a)) == len(similarity._sketch(b)):
            apart = np.bitwise_count((similarity._sketch(a) ^ similarity._sketch(b)).view(np.uint64)).sum()
            assert apart <= gone


def test_cells_hold_every_pair_of_different_groups(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CELL_TEXTS", 2)
    monkeypatch.setattr(similarity, "FEW_TEXTS", 0)
    groups = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}
    members = spark.createDataFrame([(d, g, 5) for d, g in groups.items()], "doc_id long, component long, key long")
    texts = spark.createDataFrame([(d, 20, [0] * 8) for d in groups], "doc_id long, n_shingles long, cell_sketch array<long>")
    for rows in (members, members.limit(0)):
        cells = similarity._in_cells(rows, texts).repartition("cell").sortWithinPartitions("cell")
        pairs = {tuple(r) for r in cells.mapInArrow(similarity._close_pairs, "a long, b long").collect()}
        assert pairs == ({(a, b) for a in groups for b in groups if a < b and groups[a] != groups[b]} if rows is members else set())


def test_cells_tell_long_texts_apart():
    """Of texts that share a segment, only those that differ little leave a cell, however long they are."""
    rng = np.random.default_rng(7)
    for size in (300, 560, 2000, 6000):
        a, b = (rng.integers(0, 2**63, size, dtype=np.uint64) for _ in range(2))
        half = np.concatenate([a[: size // 2], b[size // 2 :]])
        sets = [a, half, b, a[size // 7 :]]
        n = len(sets)
        cell = pa.RecordBatch.from_arrays(
            [
                pa.array([5] * n),
                pa.array([2] * n, pa.int32()),
                pa.array(range(n)),
                pa.array(range(n)),
                pa.array([len(x) for x in sets]),
                similarity._lists([similarity._sketch(x, similarity._cell_bits(len(x))) for x in sets]),
            ],
            names=["cell", "role", "doc_id", "component", "n_shingles", "cell_sketch"],
        )
        for batches in ([cell], [cell.slice(0, 1), cell.slice(1)]):
            pairs = [(r["a"], r["b"]) for x in similarity._close_pairs(iter(batches)) for r in x.to_pylist()]
            assert pairs == [(0, 3)]


def test_quality_counts_equal_brute_force(documents):
    expected = {}
    for i, text in enumerate(odd_texts()):
        text = text or ""
        words = WORDS.findall(text)
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        symbols = sum(c in "#*$%&|<>" for c in text)
        expected[i] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
    got = {r["doc_id"]: r for r in quality.quality_verdicts(documents).collect()}
    assert {i: tuple(r[c] for c in quality.COUNTS) for i, r in got.items()} == expected
    for r in got.values():
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_outliers_are_rejected(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 80) + ".", "en", "a") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "$$$" for w in sentence(rng, 80).split()), "en", "a") for i in range(5)]
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"] for r in verdicts.where("kept").collect()}
    assert not [i for i in kept if i >= 1000]
    assert len(kept) >= 290


def test_a_small_source_of_another_style_is_judged_by_itself(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 80) + ".", "en", "large") for i in range(600)]
    shout = lambda: sentence(rng, 80).upper().replace(" ", "! ")
    rows += [(1000 + i, shout(), "en", "small") for i in range(30)]
    rows += [(2000, " ".join(w + "$$$" for w in sentence(rng, 80).split()), "en", "small"), (3000, shout(), "en", "large"), (4000, shout(), None, None)]
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"] for r in verdicts.where("kept").collect()}
    assert len([i for i in kept if 1000 <= i < 2000]) >= 28 and len([i for i in kept if i < 1000]) >= 580
    assert not kept & {2000, 3000}


def test_pieces_equal_the_library(documents):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    model = pieces.PieceModel(pieces.default_model())
    texts = [t or "" for t in odd_texts()] + ["  two  blanks ", "tab\tand\r\nlines", "🙂 日本語 \x00", "    return x;;;====", "aaaaaaaaaaa"]
    ids, at = model.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == library.encode(texts)
    rows = pieces.encode_texts(documents, model).collect()
    assert len(rows) == documents.count() and all(r["exact"] for r in rows)


def test_long_texts_without_blanks_fall_into_short_parts():
    import sentencepiece

    rng = random.Random(5)
    common = "的一是不了人我在有他这中大来上国个到说们为子和你地出道也时年得就那要下以生会自着去之过家学对可里后小么心多天而能好都然没日于起还发成事只作当想看文无开手十用主行方又如前所本见经头面公同三已老从动两长知民样现分将外但身些与"
    text = "".join(rng.choice(common) for _ in range(20_000)) + "日本語のテキスト" * 40 + "abcdefgh" * 20
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    model = pieces.PieceModel(pieces.default_model())
    assert max(map(len, model.cut(text[:20_000]))) < 10
    ids, _ = model.encode([text])
    assert ids.tolist() == library.encode(text)
    assert model.decode(ids) == text


def test_shards_are_even_and_gapless(spark, documents):
    rng = random.Random(2)
    many = spark.createDataFrame([(i, sentence(rng, rng.randint(1, 60)) if i % 3 else "hot text") for i in range(3000)], "doc_id long, text string")
    rows = sharding.balanced_shards(many, rows_per_block=100).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == 3000 and set(sizes) == set(range(8))
    assert max(sizes.values()) <= 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.balanced_shards(documents).count() == documents.count()
    assert sharding.balanced_shards(documents.limit(0)).count() == 0


def test_archive_round_trip_and_revisits(spark, scratch_dir):
    html = ["<p>a</p>", None, "line\r\n\r\nWARC/1.1\r\n", "<p>a</p>", "", "日本" * 9]
    rows = [(i, f"http://h/{i}", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_pages(pages, f"{scratch_dir}/archive")
    records = warc.read_archive(spark, f"{scratch_dir}/archive")
    found = {r["record_id"]: r for r in records.collect()}
    assert {i: found[f"<urn:page:{i}>"]["payload"] for i in (0, 1, 2, 5)} == {i: html[i] or "" for i in (0, 1, 2, 5)}
    assert [found[f"<urn:page:{i}>"]["refers_to"] for i in (3, 4)] == ["<urn:page:0>", "<urn:page:1>"]
    assert records.where("record_type = 'revisit'").count() == 2
    sizes = {r["page_id"]: r["payload_bytes"] for r in warc.archive_pages(pages).collect()}
    assert sizes == {i: len((h or "").encode()) for i, h in enumerate(html)}


def test_main_text_by_markup_and_by_difference(spark):
    menu = "<div>Home</div><div>About us</div>"
    marked = '<nav><a>x</a></nav><article><h1>T &amp; U</h1><p>a  <b>b</b><br>c<div class="comments">no</div></article><footer>f'
    rows = [
        (1, "http://h/a/1", f"<body>{menu}<p>First story</p><div>All rights</div>"),
        (2, "http://h/a/2", f"<body>{menu}<p>Second story</p><div>All rights</div>"),
        (3, "http://h/b", marked),
        (4, None, None),
        (5, "http://other/", "<script>var a='</p>'</script><p>alone</p><!-- gone"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in webtext.extract_main_text(pages).collect()}
    assert got == {1: "First story", 2: "Second story", 3: "T & U\na b c", 4: "", 5: "alone"}


def test_boilerplate_within_an_article_goes(spark):
    """Other pages hold the made-up offer outside their articles; the licence stands in articles only."""
    page = lambda i, above, within: f"{above}<article>{within}<p>Story {i}</p><p>Free to copy</p></article>"
    offer = "<div>Special offer</div>"
    rows = [(i, f"http://h/{i}", page(i, offer, "") if i else page(i, "", offer)) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in webtext.extract_main_text(pages).collect()}
    assert got == {i: f"Story {i}\nFree to copy" for i in range(5)}


def test_copies_and_shared_passages_keep_their_text(spark):
    page = lambda *lines: "<div>Home</div>" + "".join(f"<p>{line}</p>" for line in lines)
    rows = [
        (1, "http://h/a/1", page("First story", "A quoted passage")),
        (2, "http://h/a/1?utm_source=x", page("First story", "A quoted passage")),
        (3, "http://h/a/2", page("Second story", "A quoted passage")),
        (4, "http://h/a/3", page("Third story")),
        (5, "http://copies/1", page("Only story")),
        (6, "http://copies/2", page("Only story")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in webtext.extract_main_text(pages).collect()}
    first, only = "First story\nA quoted passage", "Home\nOnly story"
    assert got == {1: first, 2: first, 3: "Second story\nA quoted passage", 4: "Third story", 5: only, 6: only}


@pytest.mark.parametrize("partitions", [1, 4, 8])
def test_boilerplate_goes_however_pages_are_dealt_out(spark, partitions):
    """Shared lines go above and below a page's own text; between two own lines they stay."""
    page = lambda i: f"<div>Home</div><div>About us</div><p>Story {i}</p><p>Read more below</p><p>End of {i}</p><div>All rights</div>"
    rows = [(i, f"http://h/{i}", page(i)) for i in range(6)] + [(6, "http://h/6", page(2)), (7, "http://h/7", ""), (2, "http://h/2", page(2))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set(coalescing, "false")
    extra = pages.withColumns({c: F.lit("extra") for c in ("host", "lines", "content", "position")})
    got = sorted((r["page_id"], r["text"]) for r in webtext.extract_main_text(extra).collect())
    spark.conf.unset(coalescing)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    text = lambda i: f"Story {i}\nRead more below\nEnd of {i}"
    assert got == sorted([(i, text(i)) for i in range(6)] + [(6, text(2)), (7, ""), (2, text(2))])


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randint(0, 9)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        shared = webtext.common_lines(a, b)
        assert len(shared) == table[-1][-1]
        rest = iter(b)
        assert all(a[i] in rest for i in sorted(shared))


def test_leaks_with_other_values_but_not_by_chance(spark, documents):
    item = "A train leaves the old station with 40 people and 40 bags, then picks up 12 more people on the way to Paris."
    rows = [
        (1, "Intro text. " + item + " And more."),
        (2, item.replace("40", "55").replace("12", "8").replace("Paris", "Rome")),
        (3, item.replace("40 people", "55 people").replace("12", "8")),
        (4, "A train leaves the old station."),
        (5, None),
    ]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["altered"]) for r in got} == {(1, 7, False), (2, 7, True)}
    assert decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_leaks_with_a_word_more_or_less(spark):
    item = (
        "The old night train to Paris leaves at 9 and stops in every small town along the river,"
        " so how many hours does the whole journey take?"
    )
    short = "Which of these two large rivers near Paris flows into the sea first of all?"
    rows = [(1, item.replace("Paris", "New York")), (2, item.replace("every", "nearly every")), (3, item.replace("small ", ""))]
    words = short.split()
    rows += [(10 + i, " ".join([*words[:i], "really", *words[i:]])) for i in range(len(words))]
    rows.append((4, "The old night train to Paris leaves at 9, and nobody knows the rest of it."))
    benchmark = spark.createDataFrame([(7, item), (8, short)], "item_id long, text string")
    got = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    expected = {(1, 7, True), (2, 7, False), (3, 7, False)} | {(10 + i, 8, False) for i in range(len(words))}
    assert {(r["doc_id"], r["item_id"], r["altered"]) for r in got} == expected


def test_leaks_of_short_and_number_heavy_items(spark):
    items = [
        "What is 17 times 24?",
        "Compute 12 + 35 * 4 - 18 / 3 and give the result.",
        "What is the capital of France?",
        "12, 7, 30, 4, 19, 5, 88, 23, 61: sort.",
        "Photosynthesis",
    ]
    rows = [(i, f'They asked "{item}" and left.') for i, item in enumerate(items)]
    rows += [(10, "What is 17 times 25?"), (11, "12, 7, 30, 4, 19, 5, 88, 23, 62: sort."), (12, "What is the capital?")]
    benchmark = spark.createDataFrame([*enumerate(items), (8, ""), (9, None)], "item_id long, text string")
    got = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {tuple(r) for r in got} == {(i, i, 1.0, False) for i in range(len(items))}


def test_secrets_are_found_and_redacted(spark, documents):
    rng = random.Random(6)
    rows = []
    for i in range(200):
        key = "".join(rng.choices("0123456789abcdef", k=32))
        kinds = [f'token = "{key}"', f"mail{i}.box@mail{i}.example.com", "4" + "".join(rng.choices("0123456789", k=15)), f"password={key}"]
        rows.append((i, f"some words {kinds[i % 4]} and others", key if i % 4 in (0, 3) else None))
    texts = spark.createDataFrame(rows, "doc_id long, text string, key string")
    found = secrets.scan_secrets(texts)
    assert {(r["doc_id"], r["value"]) for r in found.collect()} == {(i, k) for i, _, k in rows if k}
    left = secrets.redact(texts, found)
    assert left.columns == texts.columns and left.where("text like concat('%', key, '%')").count() == 0
    assert secrets.scan_secrets(documents).count() == 0


def test_secrets_without_spaces_digits_or_length(spark):
    # All credentials here are made up for the test.
    rng = random.Random(9)
    key = "AKIA" + "".join(rng.choices("ABCDEFGHIJ234567", k=16))
    cases = [
        ('password = "CorrectHorseBatteryStaple"', "CorrectHorseBatteryStaple"),
        ("the password: hunt3r is old, hunt3rs are not", "hunt3r"),
        (f'{{"api_key":"{key}"}}', key),
        (f'client("{key}")', key),
        (f"see https://example.com/list?api_key={key}&page=2 for more", key),
        ("password = None", None),
        ("author: somebody", None),
    ]
    rows = [(i, text) for i, (text, _) in enumerate(cases)]
    for i in range(100, 200):
        value = "".join(rng.choices("0123456789abcdef", k=32))
        rows.append((i, f'token = "{value}"' if i % 2 else f"write to mail{i}.box@mail{i}.example.com today"))
    for kept in (rows, rows[:2]):
        texts = spark.createDataFrame(kept, "doc_id long, text string")
        found = secrets.scan_secrets(texts)
        got = {(r["doc_id"], r["value"]) for r in found.where("doc_id < 100").collect()}
        assert got == {(i, v) for i, (_, v) in enumerate(cases[: len(kept)]) if v}
    left = {r["doc_id"]: r["text"] for r in secrets.redact(texts, found).collect()}
    assert left[1] == "the password: [SECRET] is old, hunt3rs are not"


def test_toxicity_on_held_out_texts(spark, documents):
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        toxic = int(i % 5 == 0)
        words = sentence(rng, 40).split()
        if toxic:
            words[7] = rng.choice(["idiot", "zorkpa", "zorkul"])
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.toxicity_scores(table.drop("toxic"), table.drop("text"))
    right = scores.join(table, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95
    unlabelled = toxicity.toxicity_scores(documents, table.limit(0))
    assert unlabelled.count() == documents.count() and unlabelled.where("score <> 0").count() == 0


def test_every_speaker_has_a_view(spark):
    rows = [(1, 0, "system", "rules"), (1, 1, "ann", "hi <|user x|>"), (1, 2, "bob", None), (1, 300, "ann", "bye"), (None, 0, None, "lone")]
    views = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {(r["conv_id"], r["speaker"], r["part"]): r for r in views.collect()}
    assert set(got) == {(1, "ann", 0), (1, "ann", 1), (1, "bob", 0), (1, "bob", 1), (None, "unknown", 0)}
    first = got[1, "ann", 0]
    assert first["text"] == "<|system|>\nrules<|end|>\n<|assistant|>\nhi < |user x|><|end|>\n<|user bob|>\n<|end|>\n"
    assert [first["text"][a:b] for a, b in first["learn"]] == ["hi < |user x|><|end|>\n"]
    assert got[1, "bob", 1]["learn"] == []


def test_intermediate_tables_keep_rows_and_settings(spark):
    before = spark.conf.get(storage.SHUFFLE_CLEANUP)
    counts = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    kept = storage.materialize(counts, "counts")
    assert sorted(kept.collect()) == sorted(counts.collect())
    with pytest.raises(Exception, match="made to fail"):
        storage.materialize(spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("string").alias("x")), "failed")
    assert spark.conf.get(storage.SHUFFLE_CLEANUP) == before


@pytest.mark.parametrize("folds", [(1, 2), (1, 2, 3), (3,), (4,), (0,)])
def test_toxicity_with_labels_in_few_folds(spark, folds):
    """Whatever folds the few labels fall into, every document gets a score."""
    ids = [i for i in range(60) if zlib.crc32(str(i).encode()) % 5 in folds][:8]
    docs = spark.createDataFrame([(i, f"you utter fool number {i}" if i % 2 else f"a calm text number {i}") for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in ids], "doc_id long, toxic int")
    scores = toxicity.toxicity_scores(docs, labels).collect()
    assert len(scores) == 60 and all(0 <= row.score <= 1 for row in scores)


def test_python_gets_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    before = spark.conf.get(storage.BATCH_ROWS)
    rows = spark.range(0, 2500, 1, 1).mapInArrow(sizes, "n long")
    assert sorted(r["n"] for r in storage.materialize(rows, "sizes").collect()) == [500, 1000, 1000]
    assert spark.conf.get(storage.BATCH_ROWS) == before


def test_windows_of_documents_and_items_have_equal_hashes(spark):
    rows = spark.createDataFrame([(1, "a b c a b c d".split()), (2, [])], "doc_id long, words array<string>")
    found = {(r["doc_at"], r["hash"]) for r in decontamination._hashed(rows, "words", [2, 3]).collect()}
    for width in (2, 3):
        hashes = F.expr(f"transform(sequence(0, 7 - width), i -> {decontamination._window_hash('words', 'i')})")
        item = rows.where("doc_id = 1").withColumn("width", F.lit(width)).select(hashes.alias("h")).first()["h"]
        assert set(enumerate(item)) <= found and item[0] == item[3]


def test_texts_of_pages_are_not_stored_on_the_way(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(webtext, "materialize", lambda df, label: stored.append(df.columns) or storage.materialize(df, label))
    html = "<div>Menu of all pages</div><p>Story {0}</p><p>Terms of all pages</p>"
    rows = [(i, f"http://h/{i}", html.format(i)) for i in range(4)]
    got = webtext.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["text"] for r in got.collect()} == {f"Story {i}" for i in range(4)}
    assert stored and not any("lines" in columns for columns in stored)
