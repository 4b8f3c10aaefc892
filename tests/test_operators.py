"""Test the operators against plain Python on skewed data (one key has at least a third of the rows)."""

import math
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventweir.operators.dedupe import first_per_key, last_per_key
from eventweir.operators.graph import connected_components, page_rank
from eventweir.operators.joins import with_match_flag
from eventweir.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    split_in_order,
    with_previous_row,
)
from eventweir.operators.quantiles import exact_percentile
from eventweir.operators.ranges import covering_ranges
from eventweir.operators.validation import (
    BUSINESS_RULES,
    Rule,
    split_by_validity,
    with_rejection_reasons,
)
from eventweir.schema import STORED_EVENT_SCHEMA
from tests.helpers import at, event, create_df, rows_of, uid

SKEWED_SCHEMA = "key string, time timestamp, number long, amount long"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return skewed rows sorted by key, time and number, with nulls first."""
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 5 + list("abcdefghij")
    timestamps = [None, *(at(micros / 6e7) for micros in range(40))]
    amounts = [None, 0, 1, -1, -500, 10**12, *range(995, 1005)]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), n, rng.choice(amounts))
        for n in range(3000)
    ]
    return sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[:3]]
    )


def group_by_key(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    return {key: list(group) for key, group in groupby(rows, key=lambda row: row[0])}


def test_first_and_last_per_key_return_whole_rows(spark, skewed):
    df = create_df(spark, skewed, SKEWED_SCHEMA).repartition(5)
    groups = group_by_key(skewed).values()
    first_df = first_per_key(df, ["key"], ["time", "number"], n_rows=F.count("*"))
    assert rows_of(first_df) == [(*group[0], len(group)) for group in groups]
    assert rows_of(last_per_key(df, ["key"], ["time", "number"])) == [
        g[-1] for g in groups
    ]


def test_running_aggregates_accumulate_across_blocks(spark, skewed):
    expected = []
    for group in group_by_key(skewed).values():
        total = running_max = None
        for *sort_key, amount in group:
            previous_max = running_max
            if amount is not None:
                total = (total or 0) + amount
                running_max = (
                    amount if running_max is None else max(running_max, amount)
                )
            expected.append((*sort_key, amount, total, previous_max))

    aggregates = {
        "total": RunningAggregate(F.sum, "amount"),
        "highest": RunningAggregate(F.max, "amount", exclusive=True),
    }
    df = create_df(spark, skewed, SKEWED_SCHEMA).repartition(5)
    assert (
        rows_of(with_running_aggregates(df, ["key"], ["time", "number"], aggregates))
        == expected
    )


def test_previous_row_is_found_across_blocks(spark, skewed):
    lagged_df = with_previous_row(
        create_df(spark, skewed, SKEWED_SCHEMA), ["key"], ["time", "number"], ["amount"]
    )
    expected = [
        (row[2], *previous[2:])
        for group in group_by_key(skewed).values()
        for previous, row in zip([(None,) * 4, *group], group)
    ]
    actual_df = lagged_df.select(
        "number", F.col("previous.number").alias("before"), "previous.amount"
    )
    assert rows_of(actual_df) == sorted(expected)


@pytest.mark.parametrize("n_parts", [2, 5])
def test_split_in_order_returns_balanced_key_ranges(spark, n_parts):
    keys = [(key**3,) for key in range(-10, 11)]
    parts = list(
        map(
            rows_of,
            split_in_order(create_df(spark, keys * 2, "key long"), "key", n_parts),
        )
    )
    assert [row for part in parts for row in part] == sorted(keys * 2)
    sizes = [len(part) / 2 for part in parts]
    assert len(parts) == min(n_parts, len(keys))
    assert sizes[0] == math.ceil(len(keys) / n_parts) and set(sizes) <= {
        sizes[0],
        sizes[0] - 1,
    }


def test_covering_ranges_exclude_widest_gaps(spark):
    df = create_df(
        spark, [(n,) for n in (None, -900, 1, 2, 2, 3, 7, 50, 51)], "key long"
    )
    assert covering_ranges(df, "key") == [(-900, -900), (1, 3), (7, 7), (50, 51)]
    assert covering_ranges(df, "key", max_ranges=3) == [(-900, -900), (1, 7), (50, 51)]
    assert covering_ranges(df.limit(0), "key") == []


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_percentiles_are_exact(spark, skewed, percent):
    expected = []
    for key, group in group_by_key(skewed).items():
        amounts = sorted(row[3] for row in group if row[3] is not None)
        expected.append((key, amounts[math.ceil(len(amounts) * percent / 100) - 1]))
    actual_df = exact_percentile(
        create_df(spark, skewed, SKEWED_SCHEMA), ["key"], "amount", percent
    )
    assert rows_of(actual_df) == expected


def test_match_flag_is_null_safe(spark):
    df = create_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_df(spark, [("a",), (None,)], "key string")
    flagged_df = with_match_flag(df, lookup_df, ["key"], "known")
    assert rows_of(flagged_df) == [(None, True), ("a", True), ("b", False)]


def test_connected_components_span_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(200), 200)
    hub_edges = [(500, spoke) for spoke in range(300, 400)]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        *hub_edges,
        (-1, -2),
        (-2, -1),
        (700, 700),
    ]
    components = [chain, [500, *range(300, 400)], [-1, -2], [700], [800]]
    nodes = create_df(
        spark, [(node,) for component in components for node in component], "node long"
    )
    actual_df = connected_components(
        nodes, create_df(spark, edges, "source long, target long")
    )
    assert rows_of(actual_df) == sorted(
        (node, min(component)) for component in components for node in component
    )


def test_page_rank_matches_closed_form_solution(spark):
    rng, size = random.Random(7), 60
    weights = defaultdict(
        int, {(50, 51): 1, (51, 50): 1, (3, 50): 2, (52, 52): 1, (4, 53): 1}
    )
    for _ in range(300):
        weights[rng.randrange(40), rng.choice([0, rng.randrange(45)])] += 1
    transition_matrix = np.zeros((size, size))
    for edge, weight in weights.items():
        transition_matrix[edge] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )

    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranks = page_rank(
        spark.range(size).toDF("node"),
        create_df(spark, edges, "source long, target long, weight long"),
    )
    assert [score for _, score in rows_of(ranks)] == pytest.approx(expected, rel=5e-4)


def test_rejection_reasons_list_all_failed_rules_and_validation_takes_precedence(spark):
    events = [
        event(1, event_type="purchase", price="-1"),
        event(2, event_type="purchase", product_id=None),
        event(3, event_type="Purchase"),
    ]
    validated_df = with_rejection_reasons(create_df(spark, events, STORED_EVENT_SCHEMA))
    assert rows_of(validated_df, "event_id", "rejected_by", "reasons") == [
        (uid(1), None, None),
        (uid(2), "validation", "missing_price,null_product_id"),
        (uid(3), "constraint", "unknown_event_type"),
    ]


def test_rule_evaluating_to_null_passes_and_drops_no_rows(spark):
    events = create_df(
        spark,
        [event(1), event(2, price="-1"), event(3, user_id=None)],
        STORED_EVENT_SCHEMA,
    )
    valid_df, invalid_df = split_by_validity(
        events, [*BUSINESS_RULES, Rule("negative_price", "price < 0")]
    )
    assert rows_of(valid_df, "event_id", "reasons") == [(uid(1), "")]
    assert rows_of(invalid_df, "event_id", "reasons") == [
        (uid(2), "negative_price"),
        (uid(3), "missing_user_id"),
    ]
