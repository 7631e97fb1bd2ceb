"""Household grouping based on current or historical shared contact details."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.nulls import all_of
from starledger.functions.text import trim_and_lower_ascii
from starledger.operators.components import connected_components, link_by_shared_values
from starledger.operators.joins import skew_aware_join, semi_join
from starledger.sources.raw import read_sources
from starledger.sources.schemas import CONTACT_COLUMNS


def union_contact_history(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Union current and historical contact details, excluding orphaned history rows."""
    columns = ["customer_id", *CONTACT_COLUMNS]
    historical_contacts = semi_join(history.select(columns), customers, ["customer_id"])
    return customers.select(columns).union(historical_contacts)


def explode_contacts(**parts_by_kind: Sequence[Column]) -> Column:
    """Generate a (``kind``, ``contact``) row for each kind with no null or empty parts."""
    contacts = [
        F.when(
            all_of(part != "" for part in parts),
            F.struct(
                F.lit(kind).alias("kind"), F.to_json(F.array(*parts)).alias("contact")
            ),
        )
        for kind, parts in parts_by_kind.items()
    ]
    return F.inline(F.array_compact(F.array(*contacts)))


def group_households(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Label each customer with the lowest id and the size of their connected component."""
    contact_details = union_contact_history(customers, history).withColumns(
        {name: trim_and_lower_ascii(name) for name in CONTACT_COLUMNS}
    )
    address = [F.col("address_line"), F.col("postcode")]
    contacts = contact_details.select(
        "customer_id", explode_contacts(email=[F.col("email")], address=address)
    )
    edges = link_by_shared_values(contacts, "customer_id", ["kind", "contact"])
    components = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    customer_groups = (
        customers.select("customer_id")
        .join(components, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    return skew_aware_join(customer_groups, group_sizes, ["group_id"]).fillna(
        {"group_size": 1}
    )


def linked_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customers into households, linked transitively by any email or address ever shared.

    Matching ignores only surrounding spaces and ASCII case. Addresses must also match on postcode.
    """
    return group_households(
        *read_sources(spark, source_dir, "customers", "customer_history")
    )
