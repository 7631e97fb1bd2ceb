"""Tests for connected components and duplicate customer detection."""

import random
from datetime import date

from starledger.customers.duplicates import (
    duplicate_customer_matches,
    find_duplicate_registrations,
)
from starledger.operators.components import connected_components
from starledger.operators.frames import create_literal_df
from tests.support import assert_same_rows, query_duckdb, make_raw_df, collect_rows

BIRTH_DATE = date(1980, 3, 7)


def make_customer(
    customer_id,
    first_name,
    last_name,
    birth_date=BIRTH_DATE,
    email=None,
    address=None,
    city=None,
):
    return (customer_id, first_name, last_name, birth_date, email, address, city)


def test_connected_components_match_reference_implementation(any_scale):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 2000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, spoke) for spoke in range(450, 550)),
        *((rng.randrange(200), rng.randrange(200)) for _ in range(110)),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        connected_components(
            create_literal_df(any_scale, edges, "child bigint, parent bigint")
        ),
        [
            (node, min(component))
            for node, component in component_by_node.items()
            if node != min(component)
        ],
    )


def test_duplicate_matching_excludes_relatives_and_namesakes(spark):
    # All people, addresses and typos are made up for the test.
    customers = [
        make_customer(1, "Vesha", "Carvun", address="1 Elm Row"),
        make_customer(2, "Vesha", "Carvn", address="9 New Lane"),
        make_customer(3, "CARVUN ", "Vésha", address="1, elm row"),
        make_customer(4, "Tobin", "Carvun", address="1 Elm Row"),
        make_customer(5, "Vesha", "Carvun", date(1950, 3, 7), address="1 Elm Row"),
        make_customer(6, "Vesha", "Carvun", address="70 Far Hill", city="Osby"),
        make_customer(7, "Vesha", "Carvun", None, address="1 Elm Row"),
        make_customer(10, "Olve", "Rask", email="olve@mail.example"),
        make_customer(11, "Olve", "Rask", date(1980, 7, 3), email=" OLVE@mail.example"),
        make_customer(20, "Luma", "Pell", date(1900, 1, 1), address="5 Oak Way"),
        make_customer(21, "Luma", "Pell", address="5 Oak Way"),
        make_customer(22, "Jor", "Thal", address="8 Ash Close"),
        make_customer(23, None, "Thal", address="8 Ash Close"),
        make_customer(30, None, "", email="adviser@mail.example"),
        make_customer(31, "", None, email="adviser@mail.example"),
        make_customer(32, "Nym", "Ester", email="adviser@mail.example"),
    ]
    history = [
        (1, 2, None, "1 Elm Row"),
        (2, 99, None, "1 Elm Row"),
        (3, None, None, "5 Oak Way"),
    ]
    matches_df = find_duplicate_registrations(
        make_raw_df(spark, "customers", customers),
        make_raw_df(spark, "customer_history", history),
    )
    assert_same_rows(
        matches_df.select("customer_id", "person_id", "is_duplicate", "matched_by"),
        [
            (1, 1, False, "similar_name"),
            (2, 1, True, "similar_name"),
            (3, 1, True, "similar_name"),
            (10, 10, False, "similar_birth_date"),
            (11, 10, True, "similar_birth_date"),
            (20, 20, False, "missing_birth_date"),
            (21, 20, True, "missing_birth_date"),
            (22, 22, False, "missing_first_name"),
            (23, 22, True, "missing_first_name"),
        ],
    )


def test_duplicate_matches_agree_with_pairwise_comparison(spark, medium_dir):
    high_confidence_pairs_sql = """
        SELECT a.customer_id, b.customer_id FROM customers a JOIN customers b USING (date_of_birth)
        WHERE a.customer_id < b.customer_id AND a.postcode = b.postcode AND a.postcode <> ''
          AND levenshtein(a.first_name || a.last_name, b.first_name || b.last_name) <= 1
    """
    pairs = collect_rows(query_duckdb(medium_dir, high_confidence_pairs_sql))
    matches_df = duplicate_customer_matches(spark, medium_dir)
    person_by_customer = dict(
        collect_rows(matches_df.select("customer_id", "person_id"))
    )
    assert pairs and all(
        person_by_customer[left] == person_by_customer[right] for left, right in pairs
    )
    assert len({customer for pair in pairs for customer in pair}) >= 0.75 * len(
        person_by_customer
    )


def test_empty_input_returns_no_duplicates(spark, empty_dir):
    assert duplicate_customer_matches(spark, empty_dir).isEmpty()
