"""Tests for decoding, cleaning and tokenizing messages. All payloads, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from hubbub.functions import text
from hubbub.functions.clock import (
    TEN_MINUTES,
    format_utc,
    is_on_days,
    parse_utc,
    utc_day,
    window_start,
)
from hubbub.functions.stop_words import ENGLISH_STOP_WORDS, english_stop_words
from hubbub.operators.messages import (
    MESSAGE_COLUMNS,
    decode,
    encode,
    filter_watched_channels,
    preprocess,
    validate,
    words,
)
from hubbub.session import configured
from tests.helpers import at, final_plan, make_df, sort_rows, make_payload, collect_rows


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, enumerate(values), f"id int, value {data_type}")
    return [
        result for _, result in collect_rows(df.select("id", column_fn(col("value"))))
    ]


def make_records_df(spark, payloads):
    return make_df(spark, enumerate(payloads), "id int, payload binary")


def test_decode_preserves_number_formatting(spark):
    numbers = [
        "12345678.5",
        "3.14159265358979323846",
        "1e400",
        "-0",
        "1.50",
        "1E-4",
        "9" * 40,
    ]
    cases = {number: number for number in numbers}
    cases['[1.10, {"a\\" 2": 2e3}, "3", true]'] = '[1.10,{"a\\" 2":2e3},"3",true]'
    cases |= {'"say \\":1.0, ok"': 'say ":1.0, ok'} | dict.fromkeys(
        ["01", "1.", "-", "1 2", "{1: 2}", "+1"]
    )
    payloads = [f'{{"extra": 0.10, "content" : {value} }}'.encode() for value in cases]
    assert collect_rows(
        decode(make_records_df(spark, payloads)).select("id", "content")
    ) == list(enumerate(cases.values()))


def test_validate_accepts_only_a_single_complete_json_object(spark):
    valid_payload = make_payload(at(), "room", "ann", "hi")
    expected_reasons = {
        valid_payload: None,
        b" \n" + valid_payload + b"\t ": None,
        make_payload(at(), "", "", None): None,
        None: "no_payload",
        b"": "no_payload",
        b" ": "malformed",
        b"null": "malformed",
        b'""': "malformed",
        valid_payload[:-1]: "malformed",
        valid_payload[:-3]: "malformed",
        b"[" + valid_payload + b"]": "malformed",
        valid_payload + b" trailing": "malformed",
        valid_payload + valid_payload: "malformed",
        valid_payload + b"," + valid_payload: "malformed",
        valid_payload + b',{"seal":"0"}]': "malformed",
        valid_payload.replace(b'"', b"'"): "malformed",
        valid_payload.replace(b"hi", b"h\xffi"): "malformed",
        valid_payload.replace(b'"hi"', b"NaN"): "malformed",
        valid_payload.replace(b"hi", b"hi\\u12"): "malformed",
        valid_payload.replace(b'hi"', b"hi\n"): "malformed",
        b"{}": "bad_timestamp",
        make_payload(at(), None, None, "hi"): "no_channel",
        valid_payload.replace(b"channel", b"Channel"): "no_channel",
        make_payload(at(), "room", None, "hi"): "no_author",
    }
    assert collect_rows(
        validate(make_records_df(spark, expected_reasons)).select("id", "reason")
    ) == list(enumerate(expected_reasons.values()))


def is_json_object(payload: bytes) -> bool:
    try:
        return isinstance(json.loads(payload.decode()), dict)
    except ValueError:
        return False


def test_decode_matches_strict_parser_on_mutated_payloads(spark):
    valid_payload = b'{"timestamp": "2025-03-01 00:00:00", "channel": "room", "x": ["y"], "author": 7, "content": "\\u00e9"}'
    mutations = [
        b"",
        b"\xff",
        *[character.encode() for character in "\"\\{}[],: 0'\n\v\x00\ufeff"],
    ]
    mutated_payloads = [
        valid_payload[:position] + mutation + valid_payload[position + num_replaced :]
        for position in range(len(valid_payload) + 1)
        for mutation in mutations
        for num_replaced in (0, 1)
    ]
    actual = collect_rows(
        decode(make_records_df(spark, mutated_payloads)).select("id", "is_object")
    )
    assert [
        payload
        for payload, (_, accepted) in zip(mutated_payloads, actual)
        if accepted != is_json_object(payload)
    ] == []


def test_non_string_values_decode_to_compact_json(spark):
    payload = (
        b'{"content": [1, {"b": null, "a": "\\u00e9"}], "author": true, "channel": 5, "timestamp": 7, '
        b'"x": {"author": 1}}'
    )
    assert collect_rows(
        decode(make_records_df(spark, [payload])).select(*MESSAGE_COLUMNS)
    ) == [(None, "5", "true", '[1,{"b":null,"a":"é"}]')]


def test_payload_is_parsed_once_regardless_of_filters(spark, small_dir):
    decoded_df = decode(spark.read.parquet(f"{small_dir}/chat_wire.parquet"))
    plan = final_plan(decoded_df.filter("ts IS NOT NULL AND channel <> author"))
    assert (plan.count("from_json"), plan.count("try_cast")) == (1, 1)


def test_encode_decode_round_trip_loses_only_fractional_seconds(spark):
    contents = [None, "", ' "quoted" \\ \n\r\t\x00\u2028 😂 é ', "x" * 200_000]
    encoded_df = encode(
        make_df(
            spark,
            [
                (None,) * 4,
                *[(at(seconds=1.9), "room", "", content) for content in contents],
            ],
        )
    )
    assert all(
        list(json.loads(row[0])) == ["timestamp", "channel", "author", "content"]
        for row in collect_rows(encoded_df)
    )
    assert collect_rows(decode(encoded_df).select(*MESSAGE_COLUMNS)) == sort_rows(
        [(None,) * 4, *[(at(seconds=1), "room", "", content) for content in contents]]
    )


def test_parse_utc_accepts_only_one_timestamp_format(spark):
    bad_formats = [
        "2025-03-01T00:00:00",
        "2025-3-1 00:00:00",
        "2025-03-01",
        "2025-03-01 00:00:00.5",
        "2025-03-01 00:00:00\n",
    ]
    bad_values = [
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 00:00:60",
        "0000-01-01 00:00:00",
        "",
    ]
    assert evaluate(
        spark, parse_utc, ["2025-03-01 00:00:00", *bad_formats, *bad_values]
    ) == [at(), *[None] * 10]


def test_timestamps_ignore_session_time_zone_across_dst_transitions(spark):
    formatted = [
        "2025-03-09 02:30:00",
        "2025-11-02 01:30:00",
        "2025-11-02 04:45:00",
        "1969-12-31 23:59:59",
    ]
    timestamps = [datetime.fromisoformat(ts).replace(tzinfo=UTC) for ts in formatted]
    assert evaluate(spark, parse_utc, formatted) == timestamps
    assert (
        evaluate(
            spark,
            format_utc,
            [ts.replace(microsecond=999_999) for ts in timestamps],
            "timestamp",
        )
        == formatted
    )
    assert evaluate(spark, utc_day, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_windows_and_days_are_half_open(spark):
    timestamps = [at(10), at(10, -0.000001), datetime(1969, 12, 31, 23, 59, tzinfo=UTC)]
    window_starts = evaluate(
        spark, lambda ts: window_start(ts, TEN_MINUTES), timestamps, "timestamp"
    )
    assert window_starts == [at(10), at(0), datetime(1969, 12, 31, 23, 50, tzinfo=UTC)]
    timestamps = [at(seconds=-1), at(), at(days=1), at(days=3, seconds=-1), at(days=3)]
    matches = evaluate(
        spark,
        lambda _: is_on_days("value", [date(2025, 3, 3), date(2025, 3, 1)]),
        timestamps,
        "timestamp",
    )
    assert matches == [False, True, False, True, False]


def test_preprocess_normalizes_only_ascii_whitespace(spark):
    cases = {
        "  Hello\t the\n World ": ("Hello the World", 3),
        "a\x0bb\x0cc\rd": ("a b c d", 4),
        "n\u00a0b\u2003c\u0085d\x1f": ("n\u00a0b\u2003c\u0085d\x1f", 1),
        " \t": ("", 1),
        "": ("", 1),
        None: (None, None),
    }
    messages_df = make_df(spark, [(None, None, None, content) for content in cases])
    for ansi_enabled in ("true", "false"):
        with configured(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert collect_rows(
                preprocess(messages_df).select("content", "word_count")
            ) == sort_rows(cases.values())
    assert collect_rows(preprocess(preprocess(messages_df))) == collect_rows(
        preprocess(messages_df)
    )


@pytest.mark.parametrize("longest_filter", [10, 179])
def test_stop_word_matching_ignores_case_but_not_punctuation(
    spark, monkeypatch, longest_filter
):
    monkeypatch.setattr("hubbub.operators.messages._MAX_FILTERED_WORDS", longest_filter)
    messages_df = preprocess(
        make_df(
            spark,
            [(None, None, None, "The the, Hello hello YOU'RE"), (None, None, None, "")],
        )
    )
    assert collect_rows(
        words(messages_df, english_stop_words(spark)).select("word")
    ) == [("Hello",), ("hello",), ("the,",)]
    assert len(set(ENGLISH_STOP_WORDS)) == len(ENGLISH_STOP_WORDS) == 179


def test_mentions_match_only_at_word_start(spark):
    assert evaluate(
        spark, text.mentions, ["@Ann, hi\t@b_2@c x@d @ @@e \u00a0@f @é"]
    ) == [["Ann", "b_2"]]


def test_link_hosts_are_extracted_only_from_urls_at_word_start(spark):
    content = "HTTP://Clips.Example:80/a\thttps://ann@shop.example?x (https://aside.example) https:// ftp://old.example"
    assert evaluate(spark, text.link_hosts, [content, "no link"]) == [
        ["Clips.Example", "shop.example"],
        None,
    ]


def test_command_must_match_entire_first_word(spark):
    contents = ["?Uptime please", "?so_2", "?", "??", "?what?", "is ?uptime", "", None]
    assert evaluate(spark, lambda content: text.command(content, "?"), contents) == [
        "uptime",
        "so_2",
        *[None] * 6,
    ]


def test_term_lowercases_and_drops_trailing_punctuation_mentions_and_links(spark):
    tokens = [
        "Wow!?",
        "?uptime",
        "a.b.",
        "...",
        "@ann",
        "HTTPS://clips.example/a",
        ":)",
    ]
    assert evaluate(spark, text.term, tokens) == [
        "wow",
        "?uptime",
        "a.b",
        None,
        None,
        None,
        ":)",
    ]


def test_duplicate_watch_list_entries_do_not_duplicate_rows(spark):
    watched_df = make_df(spark, [("Room",), (" room ",), (None,)], "user_name string")
    messages_df = make_df(
        spark,
        [
            (None, channel, None, None)
            for channel in ("room", "room", "Room", "other", None)
        ],
    )
    assert collect_rows(
        filter_watched_channels(messages_df, watched_df).select("channel")
    ) == [("room",), ("room",)]
