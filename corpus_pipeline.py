"""From raw documents to token ids, in five stages.

`STAGES` lists the stages in order. Each takes (spark, docs, tables_dir) and works on all
documents that the stage before kept; all but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.llm import decontamination, pieces, secrets, similarity, toxicity
from trendscope.llm.storage import materialize
from trendscope.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return model.keep_clean(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    groups = similarity.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id"), "doc_id", "left_semi")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks, "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return secrets.redact(docs, secrets.scan_secrets(docs)).withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return pieces.encode_texts(docs, pieces.PieceModel(pieces.default_model()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written before the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
