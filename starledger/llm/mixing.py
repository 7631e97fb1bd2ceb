"""Mix sources to target weights with Poisson resampling.

A source's sampling rate is its target share of the output divided by its share of the input. Each
document's copy count is drawn from a Poisson distribution with that mean, which handles both
downsampling and upsampling and lets every document be processed independently.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.corpus import read_table, hash_to_unit_interval
from starledger.llm.expressions import let
from starledger.operators.frames import create_literal_df
from starledger.operators.joins import skew_aware_join
from starledger.runtime.scratch import materialize

# Tail probability beyond this many standard deviations is below the resolution of a 53-bit draw.
TAIL_DEVIATIONS = 10


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the size in ``chars``, ``target_share`` and sampling ``rate`` of each ``source``.

    Shares are measured in characters, and the target output size is ``epochs`` times the input.
    ``weights`` need not sum to one, and omitted sources get zero weight. By default, a source's
    weight is its size to the power ``1 / temperature``. Null is treated as a regular source. A
    source with no text gets rate zero, and its weight is redistributed to the others.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights not negative"
        )
    spark, chars = docs.sparkSession, F.col("chars")
    length = F.coalesce(F.length("text"), F.lit(0))
    sources = materialize(docs.groupBy("source").agg(F.sum(length).alias("chars")))
    if weights is None:
        sources = sources.withColumn("weight", F.pow(chars, 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_literal_df(
            spark, weight_rows, "source string, weight double"
        )
        sources = skew_aware_join(sources, weights_df, ["source"], null_safe=True)
    weight = F.when(chars > 0, F.col("weight"))
    total_chars, total_weight = sources.agg(F.sum(chars), F.sum(weight)).first()
    share = F.coalesce(weight / (total_weight or 1.0), F.lit(0.0))
    rate = share * (epochs * (total_chars or 0)) / F.greatest(chars, F.lit(1))
    return sources.select(
        "source", chars, share.alias("target_share"), rate.alias("rate")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are accumulated relative to the lowest plausible count and then normalised, because the
    usual initial term, ``exp(-mean)``, underflows to zero for means above about 750.
    """
    margin = TAIL_DEVIATIONS * (F.sqrt(mean) + 1)
    min_count = F.greatest(F.floor(mean - margin), F.lit(0))
    counts = F.sequence(min_count + 1, F.ceil(mean + margin))

    def make_state(term: Column, total: Column, count: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"), count.alias("count"))

    def accumulate_until(threshold: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            term = acc["term"] * mean / count
            next_state = make_state(term, acc["total"] + term, count)
            return F.when(acc["total"] > threshold, acc).otherwise(next_state)

        return F.aggregate(
            counts, make_state(F.lit(1.0), F.lit(1.0), min_count), add_term
        )

    total_mass = accumulate_until(F.lit(float("inf")))["total"]
    return let(probability * total_mass, accumulate_until)["count"]


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit a Poisson-distributed number of copies of each document, with a zero-based ``copy_no``.

    The count depends only on the seed, the rate and the document's id and text, so duplicate rows
    get equal counts. Null and empty texts are replicated like any other.
    """
    draw = hash_to_unit_interval(F.lit(seed), F.col("doc_id"), F.col("text"))
    packed = docs.select(F.struct("*").alias("row"), "source", draw.alias("draw"))
    joined = skew_aware_join(
        packed, rates.select("source", "rate"), ["source"], "inner", null_safe=True
    )
    num_copies = poisson_quantile(F.col("draw"), F.col("rate")).cast("int")
    copy_indices = F.posexplode(F.array_repeat(F.lit(True), num_copies)).alias(
        "copy_no", "_"
    )
    row = F.col("row").withField("copy_no", F.col("copy_no"))
    return joined.select("row", copy_indices).select(row.alias("row")).select("row.*")


def shuffle_globally(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Globally sort replicated documents by a hashed ``shuffle_key`` in [0, 1).

    The key is uniformly distributed, so equal-width ranges give balanced partitions without a
    sampling pass.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = hash_to_unit_interval(
        F.lit(seed), F.col("doc_id"), F.col("text"), F.col("copy_no")
    )
    return (
        docs.withColumn("shuffle_key", key)
        .repartitionById(
            num_partitions, F.floor(F.col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the shuffled training mix, with all input columns plus ``copy_no`` and ``shuffle_key``.

    Target shares come from ``compute_sampling_rates`` and are met in expectation. An empty corpus
    produces an empty mix.
    """
    rates = compute_sampling_rates(docs, weights, temperature, epochs)
    return shuffle_globally(replicate(docs, rates, seed), seed)


def training_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build a one-epoch training mix, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, corpus_dir, "documents"))
