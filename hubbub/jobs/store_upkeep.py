"""Serving store maintenance: restore, describe and compact its tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from hubbub.operators.joins import union_by_name
from hubbub.session import run_concurrently
from hubbub.sources.store import (
    SPEED_TABLES,
    TABLES,
    FolderStore,
    ServingStore,
    ServingTable,
)


def restore_tables(
    store: ServingStore,
    backups: Mapping[ServingTable, DataFrame],
    *,
    reset: bool = False,
) -> None:
    """Create the serving tables and append the rows from ``backups``. If ``reset`` is set, clear the tables first."""
    store.create(reset=reset)
    run_concurrently(
        store.spark, lambda table: store.append(table, backups[table]), backups
    )


def describe_tables(store: ServingStore) -> DataFrame:
    """Return one row per serving table in the store, with its column names and row count."""
    tables = {
        name: store.read(TABLES[name]) for name in store.table_names() if name in TABLES
    }
    summaries = [
        df.select(
            lit(name).alias("table_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("n_rows"),
        )
        for name, df in tables.items()
    ]
    return union_by_name(
        summaries
        or [
            store.spark.createDataFrame(
                [], "table_name string, column_names string, n_rows bigint"
            )
        ]
    )


def compact_history(
    store: FolderStore, histories: Mapping[ServingTable, DataFrame] | None = None
) -> None:
    """Keep only the current value of each counter, since dashboards do not show earlier values.

    If given, the external tables in ``histories`` are compacted into ``store``; otherwise it is compacted in place.
    """
    if histories is None:
        store.rewrite({table: store.current(table) for table in SPEED_TABLES})
    else:
        store.rewrite(
            {table: table.current(history) for table, history in histories.items()}
        )
