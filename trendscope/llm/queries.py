"""Corpus queries over a folder of tables: `(spark, tables_dir) -> DataFrame`.

Each function reads its whole table and applies one operator of this subpackage with
the parameters meant for production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendscope.llm import (
    chat,
    decontamination,
    pieces,
    quality,
    search,
    secrets,
    sharding,
    simhash,
    similarity,
    toxicity,
    warc,
    webtext,
    whitening,
)
from trendscope.sources.tables import read_table


def quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts, plain limits and robust outlier verdict of every document."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a web archive and described from the records read back."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages"))


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into eight shards of near-equal bytes."""
    return sharding.balanced_shards(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A calibrated toxicity score for every document, learned from `labels`."""
    return toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return webtext.extract_main_text(read_table(spark, tables_dir, "pages"))


def participant_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dialogue rendered once for each of its participants."""
    return chat.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again."""
    return pieces.encode_texts(read_table(spark, tables_dir, "documents"), pieces.PieceModel(pieces.default_model()))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of `benchmark`, also with other values."""
    return decontamination.find_leaks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return secrets.scan_secrets(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return similarity.near_duplicates(read_table(spark, tables_dir, "documents"))


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and its group of close fingerprints."""
    return simhash.similar_fingerprints(read_table(spark, tables_dir, "documents"))


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each item of `benchmark` best."""
    return search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whitening.whiten_embeddings(read_table(spark, tables_dir, "embeddings"))
