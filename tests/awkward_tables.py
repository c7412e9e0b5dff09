"""Generate a small set of tables in which nearly every row is an edge case.

All messages, names and malformed payloads are synthetic. Timestamps come from a coarse grid, sometimes
offset by a microsecond, so they often fall on or next to window boundaries and gap thresholds.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hubbub.sources.tables import SCHEMAS, table_path
from tests.helpers import EPOCH, arrow_table, floor_time, make_payload

MIDNIGHT = datetime(2025, 3, 9, tzinfo=UTC)
TICK = timedelta(microseconds=1)

CHANNELS = [
    *["hot"] * 8,
    "Hot",
    "hot ",
    "",
    "*",
    "ｗｗｗ",
    "😂",
    None,
    *[f"room{number}" for number in range(8)],
]
AUTHORS = [
    *["bot"] * 20,
    "Bot",
    "",
    "hot",
    "ｗ",
    "🔥",
    None,
    *[f"fan_{number}" for number in range(40)],
]
STOP_WORDS = ["the", "it's", "été"]
TOKENS = [
    *"the The THE, it's ÉTÉ hello Hello HELLO hello! wow gg ｗｗｗ 😂 null ?uptime ?Uptime ? ??".split(),
    *"@fan_1 @Fan_2, @bot @nobody x@fan_3 @@fan_4 @fan_5@fan_6 @".split(),
    *"https://clips.example/a HTTP://Clips.Example:80/b https://user@shop.example?x https://".split(),
    *[
        "caf\u00e9",
        "cafe\u0301",
        "no\u00a0break",
        "wide\u3000gap",
        "\u200b",
        '"',
        "\\o/",
        "line\u2028end",
    ],
]
SPACES = [" ", " ", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c"]
PASTED_TEXTS = [
    "this is the pasted line",
    "THIS is  the\tpasted line ",
    "exactly twenty chars",
    "just nineteen chars",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"17",
    b'"text"',
    b"{}",
    b'[{"channel": "hot"}]',
    b"\x80\xc3(",
    b'{"channel": "h\xffot"}',
    b'{"channel": "hot", "author": "cut',
    b'{"channel": "hot"} and more',
    b'{"channel": "hot"}{"channel": "hot"}',
    b"{'channel': 'hot'}",
    b'{"timestamp": "2025-03-08T23:00:00", "channel": "hot", "author": "bot", "content": "wow"}',
    b'{"timestamp": "2025-02-30 23:00:00", "channel": "hot", "author": "bot", "content": "wow"}',
    b'{"timestamp": 1741474800, "channel": "hot", "author": "bot", "content": "wow"}',
    b'{"timestamp": "2025-03-08 23:00:00", "Channel": "hot", "author": "bot", "reply": {"channel": "x"}}',
    b'{"timestamp": "2025-03-08 23:00:00", "channel": 5, "author": {"id": [1, true]}, "content": false}',
]


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    windows = [
        floor_time(_random_timestamp(rng), 5) + timedelta(days=rng.choice([0, 0, 2]))
        for _ in range(25)
    ]
    minutes = [floor_time(_random_timestamp(rng), 1) for _ in range(40)]

    def make_archive_rows(items: list) -> list[tuple]:
        starts = rng.choices(windows, k=400)
        return [
            (
                rng.choice(CHANNELS),
                rng.choice(items),
                rng.randint(1, 6),
                start,
                start + timedelta(minutes=5),
            )
            for start in starts
        ]

    def make_serving_rows(items: list) -> list[tuple]:
        rows = [
            (rng.choice(CHANNELS), rng.choice(items), rng.randint(1, 4))
            for _ in range(300)
        ]
        return [row for row in dict.fromkeys(rows) if None not in row]

    minute_counts = [
        (rng.choice(CHANNELS), rng.choice(minutes), rng.choice([None, -1, 0, 1, 2, 4]))
        for _ in range(300)
    ]
    rows_by_table = {
        "chat_messages": generate_edge_case_messages(rng, 1500),
        "chat_wire": _random_records(rng),
        "broadcast_polls": _random_polls(rng),
        "watched_channels": [
            (name,)
            for name in ["HOT", "hot", " room1 ", "\troom2", "", None, "gone", "ＷＷＷ"]
        ],
        "stop_words": [(word,) for word in STOP_WORDS],
        "minute_archive": minute_counts,
        "word_archive": make_archive_rows(TOKENS),
        "user_archive": make_archive_rows(AUTHORS),
        "wordcount_store": make_serving_rows(minutes),
        "wordfreq_store": make_serving_rows(TOKENS),
        "msgperuser_store": make_serving_rows(AUTHORS),
    }
    return write_tables(folder, rows_by_table)


def generate_edge_case_messages(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    while len(rows) < count:
        ts = _random_timestamp(rng)
        channel = rng.choice(CHANNELS)
        author = rng.choice(AUTHORS)
        content = _random_content(rng)
        rows += [
            (rng.choice([*[ts] * 30, None]), channel, author, content)
        ] * rng.choice([*[1] * 15, 2, 5, 9])
        # Occasionally repeat the same content over time, from one author or several.
        for _ in range(rng.choice([*[0] * 10, 3, 8])):
            ts += (
                timedelta(seconds=rng.choice([0, 10, 30, 30, 60, 600, 1800]))
                + rng.choice([0, 0, 0, 1, -1]) * TICK
            )
            rows.append(
                (ts, channel, rng.choice([author, rng.choice(AUTHORS)]), content)
            )
    rows += [(None, None, None, None)] * 2
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.03:
        return EPOCH + timedelta(
            seconds=rng.choice([-86_400, -900, -300, -1, 0, 1, 300])
        )
    step = rng.choice([30, 60, 300, 300])
    seconds = rng.randrange(-6_000, 6_000) // step * step
    return MIDNIGHT + timedelta(seconds=seconds) + rng.choice([*[0] * 8, 1, -1]) * TICK


def _random_content(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(
            [None, "", " \t", "😂" * 500, "w" * 501, *PASTED_TEXTS, *PASTED_TEXTS]
        )
    text = "".join(
        rng.choice(SPACES) + rng.choice(TOKENS) for _ in range(rng.randint(1, 7))
    )
    return rng.choice([text, text[1:], text + " "])


def _random_records(rng: random.Random) -> list[tuple]:
    json_options = [
        {},
        {"separators": (",", ":"), "ensure_ascii": False},
        {"indent": 1, "sort_keys": True},
    ]
    earliest = MIDNIGHT - timedelta(minutes=100)
    latest = MIDNIGHT + timedelta(minutes=110)
    records = [(MIDNIGHT, payload) for payload in MALFORMED_PAYLOADS]
    for message in generate_edge_case_messages(rng, 700):
        lag = timedelta(
            seconds=rng.choice([0, 0.25, 1, 60, 120, 180, 420, 600, 3_600, -30])
        )
        arrived_at = min(max((message[0] or MIDNIGHT) + lag, earliest), latest)
        records.append((arrived_at, make_payload(*message, **rng.choice(json_options))))
    # The latest message contains only a stop word, so it closes user windows but not word windows.
    records.append(
        (latest, make_payload(MIDNIGHT + timedelta(hours=4), "hot", "bot", "The"))
    )
    return [
        (record_id, *record)
        for record_id, record in zip(rng.sample(range(10_000), len(records)), records)
    ]


def _random_polls(rng: random.Random) -> list[tuple]:
    names = [
        "HOT",
        "Hot",
        "hot",
        "ＷＷＷ",
        "",
        "Silent",
        *[f"Room{number}" for number in range(6)],
    ]
    rows = []
    for broadcast_id in range(40):
        name = rng.choice(names)
        game_id = rng.choice(["509658", "509658", "7", "*"])
        base_ts = _random_timestamp(rng)
        started_at = rng.choice(
            [
                None,
                base_ts,
                base_ts - timedelta(minutes=20),
                base_ts + timedelta(days=1),
                EPOCH,
            ]
        )
        for _ in range(rng.randint(1, 25)):
            polled_at = base_ts + timedelta(minutes=5 * rng.randrange(14))
            game_and_language = rng.choice(
                [*[game_id] * 12, "8", "", None]
            ), rng.choice(["en", "en", "EN", "de", "", None])
            viewers = rng.choice([None, -1, 0, 49, 50, 50, 300, 2**31 - 1])
            reported_name = rng.choice([*[name] * 30, "room7"])
            reported_start = rng.choice([started_at, None])
            rows.append(
                (
                    broadcast_id,
                    polled_at,
                    reported_name,
                    *game_and_language,
                    viewers,
                    reported_start,
                    None,
                )
            )
    return rows
