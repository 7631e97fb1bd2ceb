"""Quality rules, applied as a short-circuit cascade.

Evaluation stops at the first rule that rejects a document, so the rules are profiled on a sample
and ordered by rejection rate per unit of cost. The order never affects which documents are kept.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.corpus import read_table, sample_texts
from starledger.llm.expressions import WORD_PATTERN, let, map_ngrams, split_words
from starledger.operators.frames import union_all
from starledger.runtime.scratch import materialize, scratch_scope

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SAMPLE_SIZE = 1000


class Rule(NamedTuple):
    """A named predicate on non-null text that is true if the document should be rejected."""

    name: str
    rejects: Callable[[Column], Column]


class RuleProfile(NamedTuple):
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float


def count_word_characters(text: Column) -> Column:
    """Count the code points that are part of a word."""
    return F.length(F.replace(text, F.lit(" "))) - _count_matches(text, r"[\x09-\x0D]")


def count_symbols(text: Column) -> Column:
    """Count the symbols typical of menus, tables and spam rather than prose."""
    return _count_matches(text, "[#*$%&|<>]")


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by any trigram that occurs more than once in a text.

    Sorting makes equal trigrams adjacent, which avoids an all-pairs comparison.
    """

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        def get_positions(ngram: Column) -> Column:
            return F.array(*(ngram["at"] + offset for offset in range(REPEAT_WINDOW)))

        repeated_ngrams = F.filter(sorted_ngrams, is_repeated)
        return F.size(
            F.array_distinct(F.flatten(F.transform(repeated_ngrams, get_positions)))
        )

    ngrams = map_ngrams(
        words,
        REPEAT_WINDOW,
        lambda ngram, start: F.struct(ngram.alias("words"), start.alias("at")),
    )
    return let(F.sort_array(ngrams), count_covered_words)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _exceeds_repetition_limit(repeated_count: Column, word_count: Column) -> Column:
    return 100 * repeated_count.cast("long") > MAX_REPEATED_PERCENT * word_count.cast(
        "long"
    )


def _is_repetitive(text: Column) -> Column:
    return let(
        split_words(text),
        lambda words: _exceeds_repetition_limit(
            count_repeated_words(words), F.size(words)
        ),
    )


def _has_odd_word_length(text: Column) -> Column:
    mean_length = F.try_divide(count_word_characters(text), F.size(split_words(text)))
    return let(mean_length, lambda length: ~length.between(2, 15))


BASE_RULES = (
    Rule("too_short", lambda text: F.size(split_words(text)) < MIN_WORDS),
    Rule("repetitive", _is_repetitive),
)
STYLE_RULES = (
    Rule("symbols", lambda text: count_symbols(text) > 0.05 * F.length(text)),
    Rule(
        "capitals", lambda text: _count_matches(text, r"\p{Lu}") > 0.3 * F.length(text)
    ),
    Rule(
        "few_letters",
        lambda text: _count_matches(text, r"[^\p{L}\p{M}\s]") > 0.4 * F.length(text),
    ),
    Rule("word_length", _has_odd_word_length),
    Rule(
        "duplicate_lines",
        lambda text: duplicate_lines(text) > 0.5 * F.size(_non_blank_lines(text)),
    ),
    Rule(
        "broken_encoding",
        lambda text: _count_matches(text, r"[\uFFFD\x00]") > 0.01 * F.length(text),
    ),
)
RULES = BASE_RULES + STYLE_RULES


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> list[RuleProfile]:
    """Profile each rule on up to ``sample_size`` documents. Metrics are zero for an empty sample.

    Each evaluation is timed on the executor to exclude scheduling and scan overhead, which would
    dominate the measured cost on a sample.
    """

    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_rule(sample: DataFrame, rule_id: int, rule: Rule) -> DataFrame:
        rejected = F.when(rule.rejects(F.col("text")), 1).otherwise(0)
        timing = F.struct(
            nano_time().alias("start"),
            rejected.alias("rejected"),
            nano_time().alias("end"),
        )
        return sample.select(F.lit(rule_id).alias("rule"), F.inline(F.array(timing)))

    if not rules:
        return []
    with scratch_scope():
        sample = materialize(sample_texts(docs, sample_size))
        timings = union_all(
            time_rule(sample, rule_id, rule) for rule_id, rule in enumerate(rules)
        )
        means = timings.groupBy("rule").agg(
            F.avg("rejected"), F.avg(F.col("end") - F.col("start"))
        )
        metrics = {rule_id: values for rule_id, *values in means.collect()}
    return [
        RuleProfile(rule, *metrics.get(rule_id, (0.0, 0.0)))
        for rule_id, rule in enumerate(rules)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit of cost, breaking ties by lowest cost."""

    def sort_key(profile: RuleProfile) -> tuple[float, float]:
        return (
            -profile.rejection_rate / max(profile.nanoseconds, 1),
            profile.nanoseconds,
        )

    return [profile.rule for profile in sorted(profiles, key=sort_key)]


def first_rejection(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects a text, or null if all rules pass.

    Later rules are not evaluated. Null text is treated as empty, and a null rule result is a pass.
    """

    def evaluate_rules(bound_text: Column) -> Column:
        outcomes = (F.when(rule.rejects(bound_text), rule.name) for rule in rules)
        return F.coalesce(*outcomes, F.lit(None).cast("string"))

    return let(F.coalesce(text, F.lit("")), evaluate_rules)


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Add ``rejected_by`` and ``kept`` columns by evaluating each row's full text independently.

    Null and empty texts count as too short. If several rules would reject a document, the one
    reported depends on the profiled order. Duplicate rows are preserved and get identical results.
    Other columns pass through, and an empty corpus returns no rows.
    """
    ordered_rules = order_rules(profile_rules(docs, rules, sample_size))
    evaluated_docs = docs.withColumn(
        "rejected_by", first_rejection(F.col("text"), ordered_rules)
    )
    return evaluated_docs.withColumn("kept", F.col("rejected_by").isNull())


def compute_quality_signals(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return each row's quality counts and the same ``kept`` flag as ``apply_rules``.

    ``base_failed`` is derived directly from the counts, so the style rules run only on documents
    that pass the base rules. Null text has counts of zero.
    """
    text, words = F.col("text"), F.col("words")
    counts = {
        "n_words": F.size(words),
        "word_chars": count_word_characters(text),
        "n_symbols": count_symbols(text),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": count_repeated_words(words),
    }
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | _exceeds_repetition_limit(
        F.col("n_repeat_words"), n_words
    )
    ordered_rules = order_rules(profile_rules(docs, STYLE_RULES, sample_size))
    is_kept = F.when(base_failed, False).otherwise(
        first_rejection(text, ordered_rules).isNull()
    )
    return (
        docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
        .withColumn("words", split_words(text))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .select(
            "doc_id", *counts, base_failed.alias("base_failed"), is_kept.alias("kept")
        )
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute the quality signals and ``kept`` flag for every document in the corpus."""
    return compute_quality_signals(read_table(spark, corpus_dir, "documents"))
