"""Test reports on small inputs against hand-computed results. All usernames and messages are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from hubbub.plans import audits, broadcasting, counting, layers, people
from tests.awkward_tables import write_tables
from tests.helpers import at, make_payload, collect_records, collect_rows


@pytest.fixture
def report(spark, tmp_path):
    return lambda plan, **tables: collect_rows(
        plan(spark, write_tables(tmp_path, tables))
    )


def make_poll(broadcast_id: int, minutes: int, game: str, viewers: int | None) -> tuple:
    return (
        broadcast_id,
        at(minutes),
        f"Room{broadcast_id}",
        game,
        "en",
        viewers,
        at(),
        "",
    )


def test_category_switches(report):
    polls = [
        make_poll(1, 0, "a", 10),
        make_poll(1, 5, "", 99),
        make_poll(1, 10, "b", 16),
        make_poll(1, 15, "a", 15),
    ]
    polls += [
        make_poll(2, 0, "a", 5),
        make_poll(2, 5, "a", 8),
        make_poll(2, 10, "b", 6),
    ]
    assert report(broadcasting.category_switches, broadcast_polls=polls) == [
        ("a", "b", 2, 2.0),
        ("b", "a", 1, -1.0),
    ]


def test_category_watch_time(report):
    polls = [
        make_poll(1, 0, "a", 12),
        make_poll(1, 0, "a", 24),
        make_poll(2, 0, "a", 12),
        make_poll(1, 5, "a", None),
    ]
    assert report(broadcasting.category_watch_time, broadcast_polls=polls) == [
        ("a", date(2025, 3, 1), 0.25, 3.0, 36)
    ]


def test_chat_spike_words(report):
    spike = [
        ("ann", "wow the goal"),
        ("bob", "the goal"),
        ("cy", "goal the wow"),
        ("dee", "zz zz zz"),
        ("dee", "ah"),
    ]
    messages = [
        (at(0), "room", "ann", "quiet"),
        *[(at(1), "room", *message) for message in spike],
    ]
    actual = report(
        counting.chat_spike_words, chat_messages=messages, stop_words=[("the",)]
    )
    assert actual == [
        ("room", at(1), 1, "goal", 3),
        ("room", at(1), 2, "wow", 2),
        ("room", at(1), 3, "ah", 1),
    ]


def test_chatter_turnover(report):
    daily_authors = [["ann", "bob"], ["ann", "cy"], ["bob"]]
    messages = [
        (at(days=day), "room", author, "")
        for day, authors in enumerate(daily_authors)
        for author in authors
    ]
    assert report(people.chatter_turnover, chat_messages=messages) == [
        (date(2025, 3, 1), 2, 2, 0, 0, 0),
        (date(2025, 3, 2), 2, 1, 1, 0, 1),
        (date(2025, 3, 3), 1, 0, 0, 1, 2),
    ]


def test_likely_bots(report):
    messages = []
    for n in range(20):
        texts = {
            "echo": f"text{n % 10}",
            "linker": f"https://example.com/{n}",
            "ann": f"text{n % 11}",
        }
        messages += [
            (at(), f"room{n % 5}", author, text) for author, text in texts.items()
        ]
        messages.append((at(), f"room{n % 4}", "local", "same"))
    assert report(people.likely_bots, chat_messages=messages) == [
        ("echo", 20, 5, 0.5, 0),
        ("linker", 20, 5, 0, 1),
    ]


def test_lateness_tradeoff(report):
    timings = [(2.5, 2.5), (4, 0), (8, 8), (10, 0)]
    records = [
        (n, at(arrived), make_payload(at(sent), "room", "ann", ""))
        for n, (arrived, sent) in enumerate(timings)
    ]
    late_counts = {0: (2, 1), 1: (2, 1), 2: (1, 1), 5: (1, 0)} | dict.fromkeys(
        [10, 30, 60, 360, 1440], (0, 0)
    )
    assert report(audits.lateness_tradeoff, chat_wire=records) == [
        (delay, 4, *counts) for delay, counts in late_counts.items()
    ]


def test_merged_word_totals(report):
    windows = [
        ("room", "hi", 3, at(0), at(5)),
        ("room", "hi", 2, at(0), at(5)),
        ("room", "hi", 1, at(5), at(10)),
    ]
    messages = [(at(9), "room", "ann", "hi"), (at(10), "room", "ann", "hi new")]
    actual = report(
        counting.merged_word_totals, word_archive=windows, chat_messages=messages
    )
    assert actual == [("room", "hi", 4, 1, 5), ("room", "new", 0, 1, 1)]


def test_reply_threads(report):
    chain = [
        (at(10 * n), "room", "AB"[n % 2], f" @{'ba'[n % 2]}, no") for n in range(9)
    ]
    others = [
        (at(1), "room", "c", "@A yes"),
        (at(90, 1), "room", "b", "@a too late"),
        (at(1), "far", "c", "@a"),
    ]
    assert report(people.reply_threads, chat_messages=chain * 2 + others) == [
        ("room", at(0), "A", " @b, no", 10, 3, 8, at(80))
    ]


@pytest.mark.parametrize(
    ("plan", "order"),
    [
        (layers.peak_words_10m, lambda row: (row.channel, row.ts)),
        (layers.peak_top_users, lambda row: (row.channel, -row.msgcount, row.author)),
        (layers.peak_top_words, lambda row: (row.channel, -row.freq, row.word)),
    ],
)
def test_sorted_reports_return_rows_in_expected_order(spark, sample_dir, plan, order):
    actual = collect_records(plan(spark, sample_dir))
    assert len(actual) > 100 and actual == sorted(actual, key=order)
