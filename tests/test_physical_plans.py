"""Check Spark physical plans for operators that do not scale and scans that read unnecessary data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from hubbub.plans.catalog import all_plans
from hubbub.session import configured

PLANS = all_plans()
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}
UNSCALABLE_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python called row by row": r"BatchEvalPython",
    "a sort of everything in one task": r"Sort .*\n.*Exchange SinglePartition",
}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def steps_of(spark, monkeypatch):
    """Provide a function that runs a plan and returns the physical plans of its result, writes and checkpoints."""
    df_class = type(spark.range(0))
    captured_plans = []

    def capture_plan(action):
        def wrapper(df):
            captured_plans.append(physical_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))

    def run(name: str, data_dir: str) -> str:
        with configured(spark, NO_BROADCAST_SETTINGS):
            captured_plans.append(physical_plan(PLANS[name](spark, data_dir)))
        return "\n\n".join(captured_plans)

    return run


@pytest.mark.parametrize("name", PLANS)
def test_plan_has_no_unscalable_operators_or_forced_broadcasts(
    steps_of, awkward_dir, name
):
    plan_text = steps_of(name, awkward_dir)
    assert [
        issue
        for issue, pattern in UNSCALABLE_PATTERNS.items()
        if re.search(pattern, plan_text)
    ] == []
    assert "BroadcastExchange" not in plan_text


def test_unscalable_operators_are_detected(spark):
    df = spark.sql(
        "SELECT rank() OVER (ORDER BY a.id + b.id) FROM range(9) a, range(9) b"
    )
    issues = [
        issue
        for issue, pattern in UNSCALABLE_PATTERNS.items()
        if re.search(pattern, physical_plan(df))
    ]
    assert issues == ["a cross join", "a sort of everything in one task"]


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("preprocess_messages", "ts channel author content", 0),
        ("decode_messages", "record_id payload", 0),
        ("words_per_minute", "ts channel content", 1),
        ("word_counts", "channel content", 1),
        ("user_counts_5m", "ts channel author", 1),
        ("total_top_users", "channel author", 2),
        ("total_top_words", "channel content", 2),
        ("peak_top_words", "channel word freq", 3),
    ],
)
def test_core_plans_use_one_column_pruned_scan_and_minimal_shuffles(
    steps_of, small_dir, name, columns, shuffles
):
    plan_text = steps_of(name, small_dir)
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert plan_text.count("Exchange ") == shuffles


def test_top_k_applies_partial_limit_before_shuffle(steps_of, small_dir):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        steps_of("total_top_words", small_dir),
    )


def test_producer_pushes_down_channel_and_start_time_filters(steps_of, small_dir):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: (.*), ReadSchema",
            steps_of("producer_publish_job", small_dir),
        )
    )
    assert "In(channel" in pushed_filters and "GreaterThanOrEqual(ts" in pushed_filters
