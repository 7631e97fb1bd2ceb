"""URL filtering with allow/block list rules, falling back to mined association rules.

FP-growth finds the URL token itemsets associated with unwanted pages. Those with enough
support and confidence become rules, matched through an inverted index from token to rules.
"""

from collections.abc import Iterator, Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.corpus import read_table
from starledger.llm.expressions import lower_ascii
from starledger.operators.frames import create_literal_df, union_all
from starledger.operators.joins import skew_aware_join, anti_join
from starledger.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"
LISTED_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
MINED_SCHEMA = "tokens array<string>, support double, confidence double"


def parse_url(url: Column) -> dict[str, Column]:
    """Extract the ``host`` (ASCII lower-cased), ``path`` and ``query`` from a URL.

    All three are empty if the URL is null or has no ``://``.
    """
    url = F.coalesce(url, F.lit(""))
    host, path, query = (
        F.regexp_extract(url, URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return {"host": lower_ascii(host), "path": path, "query": query}


def tokenise_url(url: Column) -> Column:
    """Return a URL's distinct alphabetic tokens, prefixed by component, e.g. ``host:casino``."""

    def tokenise_part(name: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(
        F.concat(*(tokenise_part(*part) for part in parse_url(url).items()))
    )


def create_listed_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str]] = LISTED_RULES
) -> DataFrame:
    """Create a DataFrame of ``verdict`` and ``rule``, where a rule is a host plus a path prefix."""
    return create_literal_df(spark, rules, "verdict string, rule string")


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_urls: int = 10,
    min_confidence: float = 0.7,
    rule_tokens: int = 8,
) -> DataFrame:
    """Mine the ``tokens`` itemsets that predict ``unwanted``, using every labelled ``url``.

    URLs are deduplicated and count as unwanted if any label says so; null labels are ignored. The
    unwanted URLs matching a rule must number at least ``min_urls`` and make up ``min_support`` of
    all URLs. Rule length is unbounded, and supersets of another rule are dropped.

    FP-growth is exponential in basket size, so it only runs on URLs with up to ``rule_tokens``
    frequent tokens. Rules matching longer URLs are mined level-wise until no candidates remain,
    and counted over all URLs. The result does not depend on ``rule_tokens``.
    """
    urls = materialize(
        labelled_urls.filter(F.col("unwanted").isNotNull())
        .groupBy("url")
        .agg(F.bool_or("unwanted").alias("unwanted"))
        .select(
            _url_key().alias("key"),
            "unwanted",
            tokenise_url(F.col("url")).alias("tokens"),
        )
    )
    url_count = urls.count()
    min_count = max(min_support * url_count, min_urls)
    url_tokens = urls.select("key", "unwanted", F.explode("tokens").alias("token"))
    frequent_tokens = (
        url_tokens.filter("unwanted")
        .groupBy("token")
        .count()
        .filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        skew_aware_join(url_tokens, frequent_tokens, ["token"], "inner")
        .groupBy("key", "unwanted")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tokens"
            )
        )
    )
    is_long = F.size("tokens") > rule_tokens
    rules = _fp_growth(baskets.filter(~is_long), min_count, min_confidence)
    if not (long_baskets := baskets.filter(is_long)).isEmpty():
        fully_counted = anti_join(
            rules, _match_mined_rules(long_baskets, rules.select("tokens")), ["tokens"]
        )
        levelwise_rules = _grow_rules(long_baskets, baskets, min_count, min_confidence)
        rules = union_all([fully_counted, *levelwise_rules])
    support = (F.col("hits") / max(url_count, 1)).alias("support")
    rules = materialize(rules.select("tokens", support, "confidence"))
    subset_matches = _match_mined_rules(
        rules.select(F.col("tokens").alias("key"), "tokens"), rules
    )
    redundant = subset_matches.filter(F.col("key") != F.col("tokens")).select("key")
    return materialize(rules.join(redundant.toDF("tokens"), "tokens", "left_anti"))


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` based on each row's ``url``.

    A listed rule matches its host and all subdomains by path prefix. The longest match takes
    precedence, and block wins ties. If none matches, a URL is blocked when it contains all tokens
    of a mined rule; the highest-confidence rule is reported. All other URLs, including null, are
    allowed. Duplicate rows and other columns are preserved, and either rule set may be empty.
    """
    keyed_pages = pages.select(
        _url_key().alias("key"), "url", F.struct("*").alias("row")
    )
    urls = materialize(keyed_pages.select("key", "url").distinct())
    tokenised = urls.select("key", tokenise_url(F.col("url")).alias("tokens"))
    best_rule = F.array_join(F.max(F.struct("confidence", "tokens"))["tokens"], " ")
    mined_matches = (
        _match_mined_rules(tokenised, mined_rules)
        .groupBy("key")
        .agg(best_rule.alias("mined_rule"))
    )
    decisions = _match_longest_listed_rule(urls, listed_rules).join(
        mined_matches, "key", "full"
    )

    parts = parse_url(F.col("url"))
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    row = (
        F.col("row")
        .withField("host", parts["host"])
        .withField("path", parts["path"])
        .withField("rule", F.col("rule"))
        .withField("mined_rule", F.col("mined_rule"))
        .withField("verdict", F.coalesce("verdict", mined_verdict))
    )
    return (
        skew_aware_join(keyed_pages, decisions, ["key"])
        .select(row.alias("row"))
        .select("row.*")
    )


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Flag each ``url`` as ``unwanted`` if its document was labelled toxic or low quality.

    The join key, ``doc_id``, is the last number in the URL path.
    """
    doc_id = F.regexp_extract(parse_url(F.col("url"))["path"], r"(?<!\d)(\d++)\D*$", 1)
    url_docs = pages.select("url", doc_id.try_cast("long").alias("doc_id"))
    is_unwanted = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return skew_aware_join(
        url_docs,
        labels.select("doc_id", is_unwanted.alias("unwanted")),
        ["doc_id"],
        "inner",
    )


def page_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules and rules mined from the labels."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(label_urls(pages, read_table(spark, corpus_dir, "labels")))
    classified = classify_urls(pages, create_listed_rules(spark), mined_rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def _url_key() -> Column:
    return F.unhex(F.md5(F.coalesce("url", F.lit(""))))


def _fp_growth(
    baskets: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Run FP-growth and return each rule's sorted ``tokens``, unwanted ``hits`` and ``confidence``."""
    if (basket_count := baskets.count()) < max(min_count, 1):
        schema = "tokens array<string>, hits long, confidence double"
        return create_literal_df(baskets.sparkSession, [], schema)
    items = F.when(F.col("unwanted"), F.array_append("tokens", BLOCK)).otherwise(
        F.col("tokens")
    )
    # Subtract an epsilon so float error cannot round up the count FP-growth derives from minSupport.
    fp_growth = FPGrowth(
        minSupport=(min_count - 1e-6) / basket_count, minConfidence=min_confidence
    )
    rules = fp_growth.fit(baskets.select(items.alias("items"))).associationRules
    return materialize(
        rules.filter(F.col("consequent")[0] == BLOCK).select(
            F.sort_array("antecedent").alias("tokens"),
            F.round(F.col("support") * basket_count).cast("long").alias("hits"),
            "confidence",
        )
    )


def _grow_rules(
    long_baskets: DataFrame, baskets: DataFrame, min_count: float, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield the rules matching ``long_baskets`` by increasing length, counted over all ``baskets``.

    Basket tokens are sorted by ascending frequency, and itemsets are extended in that order. An
    itemset is extended only if it is frequent, below ``min_confidence``, and its last token
    reduced the number of matching URLs. The rest are pruned, as no extension can be a minimal rule.
    """
    count_aggs = F.count_if("unwanted").alias("hits"), F.count("*").alias("urls")
    all_baskets, long_baskets = (
        materialize(df.groupBy(F.col("tokens").alias("basket")).agg(*count_aggs))
        for df in (baskets, long_baskets)
    )
    hits = F.col("hits")
    url_count = F.col("urls")
    token = F.col("token")
    is_confident = hits / url_count >= min_confidence
    candidates = long_baskets.select(F.explode("basket").alias("token")).select(
        F.array(token), F.lit(0)
    )
    while not (
        candidates := materialize(candidates.toDF("tokens", "before").distinct())
    ).isEmpty():
        frequent_itemsets = materialize(
            _join_contained_itemsets(all_baskets, candidates)
            .groupBy("tokens", "before")
            .agg(F.sum(hits).alias("hits"), F.sum(url_count).alias("urls"))
            .filter((hits >= min_count) & (url_count != F.col("before")))
        )
        rules = frequent_itemsets.filter(is_confident).select(
            F.sort_array("tokens"), hits, hits / url_count
        )
        yield rules.toDF("tokens", "hits", "confidence")
        low_confidence = frequent_itemsets.filter(~is_confident).select(
            "tokens", url_count.alias("before")
        )
        last_position = F.array_position("basket", F.element_at("tokens", -1)).cast(
            "int"
        )
        next_token = F.explode(F.slice("basket", last_position + 1, F.size("basket")))
        extensions = _join_contained_itemsets(long_baskets, low_confidence).withColumn(
            "token", next_token
        )
        candidates = extensions.select(F.array_append("tokens", token), "before")


def _join_contained_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join each ``basket`` to the ``tokens`` itemsets it contains, keyed on their first token."""
    is_subset = F.size(F.array_except("tokens", "basket")) == 0
    basket_tokens = baskets.withColumn("token", F.explode("basket"))
    index = itemsets.withColumn("token", F.col("tokens")[0])
    return skew_aware_join(basket_tokens, index, ["token"], "inner", where=is_subset)


def _match_mined_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``key`` to the rules whose tokens are a subset of its own."""
    index = rules.withColumn("token", F.explode("tokens"))
    key_tokens = token_sets.select("key", F.explode("tokens").alias("token"))
    match_counts = (
        skew_aware_join(key_tokens, index, ["token"], "inner")
        .groupBy("key", *rules.columns)
        .count()
    )
    return match_counts.filter(F.col("count") == F.size("tokens"))


def _match_longest_listed_rule(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Find each URL's longest matching rule, joining on host suffixes up to the maximum rule depth."""
    domain = F.substring_index("rule", "/", 1)
    prefix = F.substr("rule", F.length(domain) + 1).alias("prefix")
    rules = listed_rules.select(
        "verdict", "rule", lower_ascii(domain).alias("domain"), prefix
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    parts = parse_url(F.col("url"))
    suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    hosts = urls.select("key", parts["host"].alias("host"), parts["path"].alias("path"))
    domains = hosts.withColumn("domain", F.explode(F.array_distinct(suffixes)))
    matches = skew_aware_join(
        domains, rules, ["domain"], "inner", where=F.startswith("path", "prefix")
    )
    longest = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("longest")
    return (
        matches.groupBy("key")
        .agg(longest)
        .select("key", "longest.rule", "longest.verdict")
    )
