"""Five-stage pipeline that turns a raw corpus into a shuffled training mix.

Each stage takes a session, the previous stage's output, and the corpus directory. Every stage
except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from starledger.llm.corpus import read_table
from starledger.llm.decontamination import decontaminate
from starledger.llm.language import filter_by_language, learn_prototypes
from starledger.llm.lines import deduplicate_lines
from starledger.llm.mixing import mix_sources
from starledger.llm.near_duplicates import drop_near_duplicates
from starledger.runtime.scratch import materialize


def identify_languages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages, such as those with no letters."""
    return filter_by_language(docs, learn_prototypes(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty."""
    return deduplicate_lines(docs, drop_emptied=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``corpus_dir``."""
    return decontaminate(docs, read_table(spark, corpus_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source by the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix),
]


def run_pipeline(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages, materializing intermediate results in the shared scratch directory.

    Returns an empty mix if the corpus is empty or a stage filters out every document.
    """
    docs = read_table(spark, corpus_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, corpus_dir))
    return final_stage(spark, docs, corpus_dir)
