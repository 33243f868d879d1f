"""Toxicity scores: gradient-boosted trees over dense text features, calibrated.

The features are densities of abusive terms, second-person words near them, capitals,
punctuation and obfuscated spellings. Part of the abusive terms are listed here; the
rest are learned from labelled texts, as whole words and as word stems, so languages
without a list are covered too. Isotonic regression on texts that the trees have not
seen turns their output into a probability.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.llm.storage import materialize

#: Common English insults.
INSULTS = (
    "clown", "coward", "creep", "disgusting", "dumb", "fool", "freak", "garbage", "idiot", "imbecile", "jerk",
    "loser", "lunatic", "moron", "pathetic", "pig", "psycho", "scum", "shut", "stupid", "trash", "ugly", "vermin",
    "worthless",
)
#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    "you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "euch", "tu", "toi", "te",
    "ton", "ta", "tes", "vous", "votre", "tú", "ti", "tus", "usted", "ustedes", "vosotros",
)
#: Characters that stand for letters in obfuscated spellings.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

FEATURES = (
    "listed_density", "learned_density", "log_hits", "near_second_person", "second_person_density",
    "capitals", "exclamation", "punctuation", "obfuscated_density", "log_words",
)

#: Labelled texts used for fitting, at most. They are drawn by a hash of the id.
MAX_LABELLED = 20_000
#: A learned term occurs in so many toxic texts and in so few others.
MIN_TOXIC_TEXTS = 4
MIN_TOXIC_SHARE = 0.8
STEM_LENGTHS = (4, 5, 6, 7, 8)
#: Words between a term and a second-person word that still count as near.
NEAR = 4
HELD_OUT_FOLDS = 5
#: Texts with this score or more count as toxic.
TOXIC_FROM = 0.5
#: Words whose kind a task remembers before it starts afresh.
MEMORY = 100_000


class TextFeatures:
    """Computes FEATURES for batches of texts, given the learned terms."""

    def __init__(self, terms: list[str]) -> None:
        self.listed = frozenset(INSULTS)
        self.words = frozenset(t for t in terms if not t.endswith("*"))
        self.stems = frozenset(t[:-1] for t in terms if t.endswith("*"))
        self.second = frozenset(SECOND_PERSON)
        self.kinds: dict[str, int] = {}

    def _abusive(self, word: str) -> int:
        listed = word in self.listed
        learned = word in self.words or any(word[:n] in self.stems for n in STEM_LENGTHS if len(word) >= n)
        return listed + 2 * learned

    def _kind(self, token: str) -> int:
        """Bits: 1 listed, 2 learned, 4 second person, 8 obfuscated."""
        word = token.strip(".,;:!?\"'()[]{}<>«»„“”…-_*#%&|")
        kind = self._abusive(word) + 4 * (word in self.second)
        if not kind & 3 and not word.isalpha():
            plain = re.sub(r"[^\w]|_", "", word.translate(LOOKALIKES))
            if plain != word and plain.isalpha() and (found := self._abusive(plain)):
                kind = found + 8
        return kind

    def one(self, text: str) -> list[float]:
        tokens = text.lower().split()
        if len(self.kinds) > MEMORY:
            self.kinds.clear()
        kinds = self.kinds
        marks = []
        for i, token in enumerate(tokens):
            kind = kinds.get(token)
            if kind is None:
                kind = kinds[token] = self._kind(token)
            if kind:
                marks.append((i, kind))
        hits = [i for i, k in marks if k & 3]
        second = [i for i, k in marks if k & 4]
        near = 0
        if hits and second:
            at = np.searchsorted(second, hits)
            before = np.array(second)[np.maximum(at - 1, 0)]
            after = np.array(second)[np.minimum(at, len(second) - 1)]
            gap = np.minimum(np.abs(np.array(hits) - before), np.abs(np.array(hits) - after))
            near = int((gap <= NEAR).sum())
        data = np.frombuffer(text.encode("utf-8"), np.uint8)
        words, chars = max(len(tokens), 1), max(len(data), 1)
        return [
            sum(1 for _, k in marks if k & 1) / words,
            sum(1 for _, k in marks if k & 2) / words,
            float(np.log1p(len(hits))),
            near / words,
            len(second) / words,
            int(((data >= 65) & (data <= 90)).sum()) / chars,
            text.count("!") / chars,
            (text.count(".") + text.count(",") + text.count("?") + text.count(";")) / chars,
            sum(1 for _, k in marks if k & 8) / words,
            float(np.log1p(len(tokens))),
        ]

    def __call__(self, texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(self.one)


def with_features(texts: DataFrame, terms: list[str]) -> DataFrame:
    """`texts` with a vector column `features` in place of `text`."""
    compute = TextFeatures(terms)

    def features(text: pd.Series) -> pd.Series:
        return compute(text)

    made = F.pandas_udf(features, "array<double>")("text")
    return texts.withColumn("features", array_to_vector(made)).drop("text")


def learned_terms(labelled: DataFrame) -> list[str]:
    """Words and stems (ending in *) that occur almost only in toxic texts.

    Equal texts count once, so a text that was copied often does not make its ordinary
    words look toxic. `labelled` needs `text` and `toxic`.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = [
        F.expr(f"transform(filter(words, w -> length(w) >= {n}), w -> concat(substr(w, 1, {n}), '*'))") for n in STEM_LENGTHS
    ]
    terms = (
        labelled.where("text is not null")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select("toxic", words.alias("words"))
        .select("toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term"))
        .where("length(term) > 2")
    )
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts"))
    chosen = counts.where((F.col("toxic") >= MIN_TOXIC_TEXTS) & (F.col("toxic") >= MIN_TOXIC_SHARE * F.col("texts")))
    # The labelled texts are bounded in number, and so are their frequent terms.
    return [r["term"] for r in chosen.orderBy(F.desc("toxic"), "term").collect()]


def _fold() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS


class ToxicityModel:
    """Learned terms, trees and calibration; `score` applies them to documents."""

    def __init__(self, terms: list[str], trees, calibration) -> None:
        self.terms = terms
        self.trees = trees
        self.calibration = calibration

    def score(self, documents: DataFrame) -> DataFrame:
        """`row`, a struct of all columns of `documents`, and its `score` from 0 to 1."""
        rows = documents.select(F.struct(*documents.columns).alias("row"), "text")
        raw = _tree_output(self.trees, with_features(rows, self.terms))
        if self.calibration is None:
            return raw.select("row", F.col("output").alias("score"))
        # Calibration joins neighbouring outputs into steps; the small share of the
        # output itself keeps their order within a step.
        score = 0.999 * F.col("calibrated") + 0.001 * F.col("output")
        return self.calibration.transform(raw).select("row", F.least(F.lit(1.0), F.greatest(F.lit(0.0), score)).alias("score"))

    def keep_clean(self, documents: DataFrame, threshold: float = TOXIC_FROM) -> DataFrame:
        """The documents scored below `threshold`, with all their columns."""
        return self.score(documents).where(F.col("score") < threshold).select("row.*")


def _tree_output(trees, features: DataFrame) -> DataFrame:
    if trees is None:
        return features.withColumn("output", F.lit(0.0))
    return trees.transform(features).withColumn("output", vector_to_array("probability")[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on labelled documents whose id does not fall into the held-out fold.

    At most `max_labelled` of them are used. Terms, trees and calibration are fitted on
    separate folds. Without labels of both kinds in the trees' fold every score is 0.
    """
    drawn = (
        labels.select("doc_id", "toxic")
        .where(F.col("toxic").isNotNull() & (_fold() != 0))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    # The drawn ids are few by construction, so they can go to every task.
    labelled = materialize(
        documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").withColumn("fold", _fold()), "labelled_texts"
    )
    terms = learned_terms(labelled.where("fold in (1, 2)"))
    features = materialize(
        with_features(labelled.select("doc_id", "text", "toxic", "fold"), terms).withColumn(
            "label", F.col("toxic").cast("double")
        ),
        "labelled_features",
    )
    kinds = {(r["fold"], r["toxic"]) for r in features.select("fold", "toxic").distinct().collect()}
    trees = calibration = None
    if {(3, 0), (3, 1)} <= kinds:
        trees = GBTClassifier(maxIter=20, maxDepth=3, seed=7).fit(features.where("fold = 3"))
    if trees is not None and {(4, 0), (4, 1)} <= kinds:
        outputs = _tree_output(trees, features.where("fold = 4")).select("output", "label")
        calibration = IsotonicRegression(featuresCol="output", labelCol="label", predictionCol="calibrated").fit(outputs)
    return ToxicityModel(terms, trees, calibration)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model fitted on `labels`.

    Returns doc_id, held_out (the label played no part in fitting), score and predicted
    (1 from a score of 0.5). Null and empty texts are scored like any other; repeated
    rows each get a score; an empty table gives an empty result; further columns, also
    one named `score`, are ignored.
    """
    scores = fit_toxicity(documents, labels).score(documents.select("doc_id", "text")).select("row.doc_id", "score")
    return scores.select(
        "doc_id",
        (_fold() == 0).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
