"""Tests for URL filtering, using synthetic hosts and filter lists."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from operator import itemgetter

import pytest

from ledger_metrics.llm.url_filters import (
    ACTIONS,
    build_validity_intervals,
    with_url_verdicts,
)
from ledger_metrics.scaling.scratch import create_small_table
from tests.building import records, collect_tuples
from tests.llm.corpora import with_conflicting_columns

LIST_ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, listed_at timestamp"
)
CAPTURE_SCHEMA = "url string, fetched_at timestamp"


def day_to_timestamp(day_offset: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


LIST_ENTRY_HISTORY = [
    ("spam", "bad.example", "block", day_to_timestamp(10)),
    ("spam", "bad.example", "block", day_to_timestamp(10)),
    ("spam", "*.BAD.example", "remove", day_to_timestamp(20)),
    ("spam", "https://bad.example/", "block", day_to_timestamp(30)),
    ("spam", "bad.example", "remove", day_to_timestamp(30)),
    ("appeals", "bad.example/help", "allow", day_to_timestamp(35)),
    (None, "old.example", "block", None),
    ("spam", None, "block", day_to_timestamp(0)),
    ("spam", "fine.example", None, day_to_timestamp(0)),
]
URL_FILTER_CASES = [
    ("http://bad.example/", day_to_timestamp(10) - timedelta(microseconds=1), False),
    ("http://bad.example/", day_to_timestamp(10), True),
    ("http://bad.example/", day_to_timestamp(10), True),
    ("http://bad.example/", day_to_timestamp(20), False),
    ("http://bad.example/", day_to_timestamp(30), True),
    ("http://bad.example/", None, True),
    ("HTTPS://user:pw@WWW.Bad.Example.:8080/a?b#c", day_to_timestamp(15), True),
    ("bad.example", day_to_timestamp(15), True),
    ("http://notbad.example/bad.example?u=x@bad.example", day_to_timestamp(15), False),
    ("http://bad.example.org/", day_to_timestamp(15), False),
    ("http://bad.example/help/faq", day_to_timestamp(34), True),
    ("http://m.bad.example/help/faq", day_to_timestamp(35), False),
    ("http://bad.example/helper", day_to_timestamp(35), True),
    (
        "http://" + "a." * 5000 + "old.example/" + "b/" * 50_000,
        day_to_timestamp(-9999),
        True,
    ),
    ("http://fine.example/", day_to_timestamp(5), False),
    ("http://[::1]/", day_to_timestamp(15), False),
    ("", day_to_timestamp(15), False),
    (None, None, False),
]


def test_builds_validity_intervals_from_entry_history(spark):
    intervals = records(
        build_validity_intervals(
            create_small_table(spark, LIST_ENTRY_HISTORY, LIST_ENTRY_SCHEMA)
        )
    )
    assert Counter(
        map(itemgetter("pattern", "action", "valid_from", "valid_to"), intervals)
    ) == {
        ("bad.example", "block", day_to_timestamp(10), day_to_timestamp(20)): 1,
        ("bad.example", "block", day_to_timestamp(30), None): 1,
        ("bad.example/help", "allow", day_to_timestamp(35), None): 1,
        ("old.example", "block", None, None): 1,
    }


def test_handles_interval_boundaries_and_edge_case_rows(spark):
    captures = with_conflicting_columns(
        create_small_table(
            spark, URL_FILTER_CASES, f"{CAPTURE_SCHEMA}, expected boolean"
        )
    )
    entries = with_conflicting_columns(
        create_small_table(spark, LIST_ENTRY_HISTORY, LIST_ENTRY_SCHEMA)
    )
    result_df = with_url_verdicts(captures, entries)
    assert set(result_df.columns) == {*captures.columns, "blocked"}
    rows = collect_tuples(result_df, "url", "blocked", "expected")
    assert len(rows) == len(URL_FILTER_CASES) and not [
        row for row in rows if row[1] != row[2]
    ]


def test_verdicts_match_changelog_replay(spark, without_broadcasts):
    rng = random.Random(0)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]

    def sample_host_and_path() -> tuple[str, str]:
        return rng.choices(hosts, [6, 1, 1, 1])[0], rng.choice(paths)

    changelog = [
        (rng.choice("LM"), *sample_host_and_path(), rng.choice(ACTIONS), n % 40)
        for n in range(150)
    ]
    sorted_changelog = sorted(
        changelog, key=lambda entry: (entry[4], ACTIONS.index(entry[3]))
    )
    fetches = [
        (*sample_host_and_path(), rng.randrange(-8, 180) / 4) for _ in range(1500)
    ]
    fetches += [("a.test", "/p", 39)] * 800

    def replay_changelog(host: str, path: str, fetch_day: float) -> tuple:
        latest_actions = {}
        for name, domain, path_prefix, action, listed_day in sorted_changelog:
            matches_url = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{path_prefix}/"
            )
            if matches_url and listed_day <= fetch_day:
                latest_actions[name, domain, path_prefix] = action
        active_entries = [
            (
                -len(domain),
                -len(path_prefix),
                action != "block",
                name,
                domain + path_prefix,
            )
            for (name, domain, path_prefix), action in latest_actions.items()
            if action != "remove"
        ]
        *_, allowed, name, pattern = min(active_entries, default=(True, None, None))
        return (
            f"http://{host}{path}",
            day_to_timestamp(fetch_day),
            not allowed,
            name,
            pattern,
        )

    entries = [
        (name, host + path, action, day_to_timestamp(day))
        for name, host, path, action, day in changelog
    ]
    captures = [
        (f"http://{host}{path}", day_to_timestamp(day)) for host, path, day in fetches
    ]
    result_df = with_url_verdicts(
        create_small_table(spark, captures, CAPTURE_SCHEMA),
        create_small_table(spark, entries, LIST_ENTRY_SCHEMA),
    ).select("url", "fetched_at", "blocked", "entry.list_name", "entry.pattern")
    actual = Counter(tuple(row.values()) for row in records(result_df))
    assert actual == Counter(replay_changelog(*fetch) for fetch in fetches)


@pytest.mark.parametrize(
    ("captures", "entries"), [([], LIST_ENTRY_HISTORY), ([URL_FILTER_CASES[1][:2]], [])]
)
def test_handles_empty_input(spark, captures, entries):
    tables = create_small_table(spark, captures, CAPTURE_SCHEMA), create_small_table(
        spark, entries, LIST_ENTRY_SCHEMA
    )
    assert collect_tuples(with_url_verdicts(*tables), "blocked", "entry") == [
        (False, None)
    ] * len(captures)
