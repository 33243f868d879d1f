"""Ranked lexical search of many queries at once, scoring equal documents only once.

A score depends on a document only through how often it holds the query terms (its bag)
and on its length norm. So documents are reduced to bags over the vocabulary of all
queries, equal bags of one norm form a class, and each class is scored once. Grouping
deals classes out by hash and then compares the bags themselves. The best classes of
each query are expanded to their documents at the end.

A query's best documents lie in as many classes at most, taken by score and then by the
smallest document id. So every task keeps only that many classes a query, and of each
class only that many documents are read back.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscope.llm.storage import materialize
from trendscope.llm.words import PUNCTUATION, word_lists

TOP_DOCUMENTS = 50
#: Queries are answered in blocks with about this many terms, which bounds what tasks receive.
BLOCK_TERMS = 50_000
#: Pairs of a term in a class and a query that holds the term, taken at a time.
SCORE_BLOCK = 1 << 20

BAG_SCHEMA = "doc_id long, n long, terms array<int>, counts array<int>"
CLASS = ["class_hash", "m", "terms", "counts"]


def count_terms(text: bytes | None) -> Counter[bytes]:
    """How often a text holds each term; a null text holds none."""
    counts: Counter[bytes] = Counter()
    for terms in word_lists(text, PUNCTUATION):
        counts.update(terms)
    return counts


class Queries:
    """A block of queries: their ids, the joint vocabulary, and which queries hold each term."""

    def __init__(self, terms_of: dict[int | None, set[bytes]]) -> None:
        self.ids = list(terms_of)
        held: dict[bytes, list[int]] = defaultdict(list)
        for number, terms in enumerate(terms_of.values()):
            for term in terms:
                held[term].append(number)
        self.number = {term: i for i, term in enumerate(sorted(held))}
        lists = [held[term] for term in self.number]
        self.first = np.cumsum([0, *map(len, lists)])
        self.holders = np.array([q for queries in lists for q in queries], np.int64)


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries with their terms, in blocks. Rows of one item_id are one query."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [list(count_terms(text.as_py())) for text in batch.column("text")]
            columns = [batch.column("item_id"), pa.array(terms, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "terms"])

    texts = queries.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    terms = materialize(texts.mapInArrow(rows, "item_id long, terms array<binary>"), "query_terms")
    blocks = math.ceil((terms.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK_TERMS)
    for block in range(blocks):
        terms_of: dict[int | None, set[bytes]] = defaultdict(set)
        for row in terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            terms_of[row.item_id].update(map(bytes, row.terms))
        if terms_of:
            yield Queries(terms_of)


def _bags(documents: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Of every document its number of terms, and its bag over the vocabulary."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, terms, counts = [], [], []
            for text in batch.column("text"):
                found = count_terms(text.as_py())
                bag = sorted((number[term], n) for term, n in found.items() if term in number)
                total.append(found.total())
                terms.append([term for term, _ in bag])
                counts.append([n for _, n in bag])
            kind = pa.list_(pa.int32())
            columns = [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(terms, kind), pa.array(counts, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(rows, BAG_SCHEMA)


def _term_weights(bags: DataFrame, documents: int, terms: int) -> np.ndarray:
    """floor(1000 ln((2N + 2) / (2df + 1))) of every term, with df the documents that hold it."""
    held = bags.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    df = np.zeros(terms, np.int64)
    for row in held.toLocalIterator():
        df[row.term] = row.df
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in df], np.int64)


def _best_places(query: np.ndarray, score: np.ndarray, first: np.ndarray, top: int) -> np.ndarray:
    """Indices of each query's best entries: highest score, then smallest first document."""
    order = np.lexsort((first, -score, query))
    query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(query, query) < top]


class Scorer:
    """Scores classes against a block of queries; called once a partition."""

    def __init__(self, queries: Queries, weights: np.ndarray, top: int) -> None:
        self.queries, self.weights, self.top = queries, weights, top

    def scores(self, m: np.ndarray, at: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Blocks of (class, query, score) for all scores above zero. `at` is where each class's terms begin."""
        queries = self.queries
        row = np.repeat(np.arange(len(m)), np.diff(at))
        value = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * m[row]))
        holders = queries.first[terms + 1] - queries.first[terms]
        pairs = np.concatenate([[0], np.cumsum(holders)])
        rows_at_once = max(1, SCORE_BLOCK // len(queries.ids))
        begin = 0
        while begin < len(m):
            # Whole classes with a bounded number of pairs, or else a single class.
            end = int(np.searchsorted(pairs[at], pairs[at[begin]] + SCORE_BLOCK, "right")) - 1
            end = min(max(end, begin + 1), begin + rows_at_once, len(m))
            part = slice(at[begin], at[end])
            n = holders[part]
            holder = queries.holders[np.arange(n.sum()) + np.repeat(queries.first[terms[part]] - np.cumsum(n) + n, n)]
            total = np.zeros((end - begin, len(queries.ids)), np.int64)
            np.add.at(total.reshape(-1), np.repeat(row[part] - begin, n) * len(queries.ids) + holder, np.repeat(value[part], n))
            found, query = np.nonzero(total)
            yield found + begin, query, total[found, query]
            begin = end

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        least = np.ones(len(self.queries.ids), np.int64)
        for batch in batches:
            flat = [batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts")]
            at = batch.column("terms").offsets.to_numpy().astype(np.int64)
            first = batch.column("first").to_numpy()
            for row, query, score in self.scores(batch.column("m").to_numpy(), at - at[0], *flat):
                good = score >= least[query]
                row, query, score = row[good], query[good], score[good]
                best = _best_places(query, score, first[row], self.top)
                if not len(best):
                    continue
                found = pa.Table.from_batches([batch.take(pa.array(row[best]))])
                found = found.append_column("query", pa.array(query[best])).append_column("score", pa.array(score[best]))
                kept = pa.concat_tables([kept, found]) if kept else found
                query, score = kept["query"].to_numpy(), kept["score"].to_numpy()
                best = _best_places(query, score, kept["first"].to_numpy(), self.top)
                kept = kept.take(pa.array(best)).combine_chunks()
                # A full list turns down what scores less than its last entry.
                query, score = query[best], score[best]
                last = np.flatnonzero(np.diff(query, append=-1))
                full = np.diff(last, prepend=-1) == self.top
                least[query[last[full]]] = score[last[full]]
        if kept:
            ids = pa.array([self.queries.ids[q] for q in kept["query"].to_numpy()], pa.int64())
            yield from kept.select([*CLASS, "first", "score"]).append_column("item_id", ids).to_batches()


def _search_block(documents: DataFrame, queries: Queries, top: int) -> DataFrame:
    bags = materialize(_bags(documents, queries.number), "bags")
    size = bags.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    weights = _term_weights(bags, size.documents, len(queries.number))
    # The length norm: 50 for an empty document, 100 for one of average length.
    norm = F.expr(f"50 + cast(50 * n as decimal(20)) * {size.documents} div {max(size.terms or 0, 1)}")
    bags = bags.where("size(terms) > 0 and doc_id is not null").select("doc_id", norm.cast("long").alias("m"), "terms", "counts")
    bags = bags.withColumn("class_hash", F.xxhash64("m", "terms", "counts"))

    classes = bags.groupBy(*CLASS).agg(F.min("doc_id").alias("first"))
    schema = "class_hash long, m long, terms array<int>, counts array<int>, first long, score long, item_id long"
    best = classes.mapInArrow(Scorer(queries, weights, top), schema)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "first"))
    best = materialize(best.withColumn("place", place).where(F.col("place") <= top).drop("place"), "best_classes")

    # A block has few queries, and each has few classes, so their hashes can go to every task.
    members = bags.join(F.broadcast(best.select("class_hash").distinct()), "class_hash", "left_semi")
    place = F.row_number().over(Window.partitionBy(*CLASS).orderBy("doc_id"))
    members = members.withColumn("place", place).where(F.col("place") <= top)
    return members.join(best, CLASS).select("item_id", "doc_id", "score")


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = TOP_DOCUMENTS) -> DataFrame:
    """The `top` documents (doc_id, text) with the highest scores for each query (item_id, text).

    Returns item_id, rank from 1, doc_id and score. Equal scores rank by ascending doc_id,
    and only scores above zero are returned. Terms are runs of ASCII letters and digits
    and of characters outside ASCII; letters A to Z count as lower case. Null texts and
    texts without terms match nothing. Rows that share an item_id are one query with the
    terms of all. Repeated rows of a doc_id are documents of their own and each take a
    rank. Documents without a doc_id count in the statistics but are not returned. Empty
    tables give an empty result; further columns are ignored.
    """
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _query_blocks(queries):
        found = found.unionByName(_search_block(documents, block, top))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
