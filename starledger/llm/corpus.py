"""Helpers for reading corpus tables, building document keys and sampling documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.sources.raw import resolve_source_path


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a Parquet table stored in ``corpus_dir`` as ``<table>.parquet`` or ``<table>/``."""
    return spark.read.parquet(resolve_source_path(spark, corpus_dir, table))


def document_key() -> Column:
    """Build a composite key from a document's id and text hash.

    Different texts get different keys even if their ids are equal or null, while duplicate rows
    share a key. Keys sort by id, nulls first.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def hash_to_unit_interval(*columns: Column) -> Column:
    """Hash columns to a value in [0, 1) that, unlike a random one, is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def sample_texts(docs: DataFrame, size: int) -> DataFrame:
    """Deterministically sample the ``text`` of up to ``size`` documents, regardless of data layout."""
    fraction = 2 * size / max(docs.count(), 1)
    hashed = docs.select(
        "text", hash_to_unit_interval(F.col("doc_id"), F.col("text")).alias("draw")
    )
    candidates = hashed.filter((F.col("draw") < fraction) & F.col("text").isNotNull())
    return candidates.orderBy("draw").limit(size).select("text")
