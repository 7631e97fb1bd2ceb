"""Fuzzy matching of duplicate customer registrations.

Two registrations match if they have ever shared a contact value and also match on first name, last
name and birth date, which excludes relatives and clients of the same adviser. Each match rule
tolerates one discrepancy:

- ``similar_name``: the name has at most one typo, or first and last name are swapped.
- ``similar_birth_date``: the date has at most one wrong digit, or day and month are swapped.
- ``missing_first_name``, ``missing_last_name``, ``missing_birth_date``: the field is null in one
  registration, and the other candidates have no conflicting values for it.

Values are expanded into blocking keys that only similar values share. Matching is a group-by on
those keys with no pairwise comparison, regardless of how many customers share a contact.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.customers.households import union_contact_history, explode_contacts
from starledger.functions.dates import date_key
from starledger.functions.nulls import all_present, null_as_false
from starledger.functions.text import normalise_alphanumeric
from starledger.operators.components import connected_components, link_by_shared_values
from starledger.operators.joins import skew_aware_join, semi_join
from starledger.operators.skew import measured
from starledger.operators.typos import build_typo_blocking_keys, hash_text
from starledger.plans.dimensions import STATIC_ATTRIBUTES
from starledger.runtime.scratch import materialize
from starledger.sources.raw import read_sources

IDENTITY_COLUMNS = ("first_name", "last_name", "birth_date")
CONTACT_COLUMNS = ("kind", "contact")

# Treat a birth date as null if it is on or before the placeholder or implies an underage joiner.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)
MIN_JOINING_AGE = 16


def link_matching_registrations(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Return edges between matching registrations, labelled with the ``rule`` that matched."""
    candidates = measured(_find_match_candidates(customers, history))
    match_keys = materialize(
        _build_similarity_keys(candidates).unionByName(
            _build_missing_field_keys(candidates)
        )
    )
    edges = link_by_shared_values(match_keys, "customer_id", ["rule", "agreed", "near"])
    return edges.select("child", "parent", "rule").distinct()


def find_duplicate_registrations(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Return all registrations in duplicate clusters, with the lowest id as ``person_id``."""
    edges = materialize(link_matching_registrations(customers, history))
    components = connected_components(edges).toDF("customer_id", "first_id")
    return (
        edges.select(F.explode(F.array("child", "parent")).alias("customer_id"), "rule")
        .groupBy("customer_id")
        .agg(F.array_join(F.sort_array(F.collect_set("rule")), ",").alias("matched_by"))
        .join(components, "customer_id", "left")
        .join(customers, "customer_id")
        .select(
            "customer_id",
            F.coalesce("first_id", "customer_id").alias("person_id"),
            F.col("first_id").isNotNull().alias("is_duplicate"),
            "matched_by",
            *STATIC_ATTRIBUTES,
        )
    )


def duplicate_customer_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate registrations, allowing for typos and changed contact details.

    Joining ``person_id`` to the customer dimension lets reports count each person once.
    """
    customers, history = read_sources(
        spark, source_dir, "customers", "customer_history"
    )
    return find_duplicate_registrations(customers, history)


def _find_match_candidates(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per customer and shared contact, with normalised identity columns."""
    raw_birth_date = F.col("date_of_birth")
    is_underage = null_as_false(
        F.add_months(raw_birth_date, 12 * MIN_JOINING_AGE) > F.col("joined_date")
    )
    birth_date = F.when(
        (raw_birth_date > PLACEHOLDER_BIRTH_DATE) & ~is_underage,
        date_key(raw_birth_date),
    )
    identities = customers.select(
        "customer_id",
        normalise_alphanumeric("first_name").alias("first_name"),
        normalise_alphanumeric("last_name").alias("last_name"),
        birth_date.cast("string").alias("birth_date"),
    )
    contact_details = union_contact_history(customers, history).select(
        "customer_id",
        F.lower(F.trim("email")).alias("email"),
        *(
            normalise_alphanumeric(name).alias(name)
            for name in ("address_line", "postcode", "city")
        ),
    )
    # A postcode or city only counts as a shared contact if the birth date also matches.
    contact = explode_contacts(
        email=[F.col("email")],
        address=[F.col("address_line")],
        postcode=[F.col("postcode"), F.col("birth_date")],
        city=[F.col("city"), F.col("birth_date")],
    )
    with_identity = skew_aware_join(
        contact_details, identities, ["customer_id"], "inner"
    )
    contacts = materialize(
        with_identity.select("customer_id", *IDENTITY_COLUMNS, contact).distinct()
    )
    shared_contacts = (
        contacts.groupBy(*CONTACT_COLUMNS).count().filter(F.col("count") > 1)
    )
    return semi_join(contacts, shared_contacts, CONTACT_COLUMNS)


def _build_similarity_keys(candidates: DataFrame) -> DataFrame:
    first_name, last_name, birth_date = map(F.col, IDENTITY_COLUMNS)
    customer_names = candidates.select("customer_id", first_name, last_name).distinct()
    typo_keys = build_typo_blocking_keys(
        customer_names, "customer_id", F.concat(first_name, last_name)
    )
    typo_keys = typo_keys.groupBy("customer_id").agg(
        F.collect_set("key").alias("typo_keys")
    )
    name_keys = F.array_append(
        "typo_keys", hash_text(F.concat(last_name, first_name))
    ).cast("array<string>")
    # The decade must match exactly, to distinguish a parent from a child with the same name.
    year = birth_date.substr(1, 4)
    month = birth_date.substr(5, 2)
    day = birth_date.substr(7, 2)
    birth_date_keys = F.array(
        *(F.overlay(birth_date, F.lit("?"), position, 1) for position in range(4, 9)),
        F.concat(year, F.least(month, day), F.greatest(month, day)),
    )
    rules = [
        _build_match_rule("similar_name", ["birth_date"], name_keys),
        _build_match_rule(
            "similar_birth_date", ["first_name", "last_name"], birth_date_keys
        ),
    ]
    # Spark's size estimates ignore the fan-out from names to keys and would trigger a broadcast.
    with_typo_keys = skew_aware_join(
        candidates, materialize(typo_keys), ["customer_id"]
    )
    return _apply_rules(with_typo_keys, rules).withColumn("near", F.explode("near"))


def _build_missing_field_keys(candidates: DataFrame) -> DataFrame:
    rules = [
        _build_match_rule(
            f"missing_{field}",
            [other for other in IDENTITY_COLUMNS if other != field],
            F.col(field),
        )
        for field in IDENTITY_COLUMNS
    ]
    match_keys = _apply_rules(candidates, rules)
    is_match = F.bool_or(F.col("near").isNull()) & F.min("near").eqNullSafe(
        F.max("near")
    )
    unambiguous_groups = (
        match_keys.groupBy("rule", "agreed").agg(is_match.alias("fits")).filter("fits")
    )
    return semi_join(match_keys, unambiguous_groups, ["rule", "agreed"]).withColumn(
        "near", F.lit("any")
    )


def _build_match_rule(name: str, exact_fields: list[str], fuzzy_key: Column) -> Column:
    """Build a struct of the rule name, exact key (``agreed``) and fuzzy key (``near``)."""
    exact_key = F.to_json(F.array(*CONTACT_COLUMNS, *exact_fields))
    rule_struct = F.struct(
        F.lit(name).alias("rule"), exact_key.alias("agreed"), fuzzy_key.alias("near")
    )
    return F.when(all_present(*exact_fields), rule_struct)


def _apply_rules(candidates: DataFrame, rules: list[Column]) -> DataFrame:
    return candidates.select("customer_id", F.inline(F.array_compact(F.array(*rules))))
