"""Captures are filtered by the URL rules in effect at fetch time. All URLs are synthetic."""

import random

from eventweir.llm.url_filter import ACTIONS, apply_url_rules, validity_intervals
from tests.helpers import at, create_df, rows_of
from tests.llm.corpus import with_conflicting_columns

ENTRY_SCHEMA = "pattern string, action string, category string, listed_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "number long, url string, fetched_at timestamp"


def time(minutes: float | None):
    return None if minutes is None else at(minutes)


def create_filter_list_df(spark, *entries: tuple):
    rows = [
        (pattern, action, "spam", time(start), time(end))
        for pattern, action, start, end in entries
    ]
    return create_df(spark, rows, ENTRY_SCHEMA)


def collect_keep_flags(spark, captures: list[tuple], *entries: tuple) -> list[bool]:
    rows = [
        (index, url, time(minutes)) for index, (url, minutes) in enumerate(captures)
    ]
    captures_df = with_conflicting_columns(
        create_df(spark, rows, CAPTURE_SCHEMA),
        "pattern",
        "at",
        "entry",
        "kept",
        "capture",
    )
    result_df = apply_url_rules(
        captures_df.repartition(3), create_filter_list_df(spark, *entries)
    )
    return [
        keep_flag
        for _, keep_flag in rows_of(result_df.select("capture.number", "kept"))
    ]


def test_builds_validity_intervals_from_entries(spark):
    entries_df = create_filter_list_df(
        spark,
        ("https://Bad.example./", "block", None, None),
        ("bad.example", "remove", 10, None),
        ("bad.example", "allow", 20, None),
        ("bad.example", "block", 20, 25),
        ("bad.example", "block", 20, 25),
        ("bad.example", "allow", 30, 99),
        ("bad.example", "block", 40, None),
        ("bad.example", "unknown", 50, None),
        ("bad.example/a//b/", "block", 7, 7),
        (None, "block", 0, None),
        ("/no/host", "block", 0, None),
    )
    assert rows_of(
        validity_intervals(entries_df), "valid_from", "valid_to", "pattern", "action"
    ) == [
        (None, at(10), "bad.example", "block"),
        (at(20), at(25), "bad.example", "block"),
        (at(30), at(40), "bad.example", "allow"),
        (at(40), None, "bad.example", "block"),
    ]


def test_interval_boundaries_rule_precedence_and_url_edge_cases(spark):
    cases = {
        ("http://bad.example/", 9.99): True,
        ("http://bad.example/", 10): False,
        ("http://bad.example/", 20): True,
        ("HTTPS://user:pw@WWW.Bad.Example.:8080?x=1", 15): False,
        ("http://notbad.example/bad.example", 15): True,
        ("http://bad.example.org/?u=@bad.example", 15): True,
        ("http://bad.example/docs/a", 15): True,
        ("http://bad.example/docs2", 15): False,
        ("http://worse.bad.example/docs/a", 15): False,
        ("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 15): False,
        ("http://192.0.2.1/", 15): False,
        ("http://bad.example/", None): True,
        ("http://worse.bad.example/", None): False,
        (None, 15): True,
        ("", None): True,
    }
    entries = [
        ("bad.example", "block", 10, 20),
        ("bad.example/docs", "allow", 0, None),
        ("worse.bad.example", "block", None, None),
        ("192.0.2.1", "block", 0, None),
    ]
    assert (
        collect_keep_flags(spark, list(cases) * 2, *entries) == list(cases.values()) * 2
    )


def test_skewed_host_with_long_history_matches_reference_implementation(spark):
    rng = random.Random(3)
    patterns = ["example", "hot.example", "hot.example/a", "www.hot.example"]
    entries = [
        (
            rng.choice(patterns),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + 9]),
        )
        for start in rng.sample(range(2000), 400)
    ]
    patterns_by_url = {
        "http://www.hot.example/a/1": patterns,
        "http://hot.example/b": patterns[:2],
        "http://cold.example/a": patterns[:1],
    }
    captures = [
        (rng.choice(list(patterns_by_url)), rng.randrange(2000)) for _ in range(1500)
    ]

    def is_allowed(url: str, minute: int) -> bool:
        for pattern in reversed(patterns_by_url[url]):
            history = [
                entry for entry in entries if entry[0] == pattern and entry[2] <= minute
            ]
            _, action, _, end = max(
                history, key=lambda entry: entry[2], default=(0, "remove", 0, 0)
            )
            if action != "remove" and (end is None or minute < end):
                return action == "allow"
        return True

    assert collect_keep_flags(spark, captures, *entries) == [
        is_allowed(*capture) for capture in captures
    ]


def test_empty_tables(spark):
    assert collect_keep_flags(spark, [("http://any.example", 0)]) == [True]
    assert collect_keep_flags(spark, [], ("any.example", "block", 0, None)) == []
