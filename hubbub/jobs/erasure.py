"""Process erasure requests by deleting authors' rows from the archives and the serving store."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, trim

from hubbub.jobs.batch_layer import TOP_USERS, get_peak_users
from hubbub.operators.joins import skew_join
from hubbub.scratch import staging
from hubbub.session import run_concurrently
from hubbub.sources.archive import Archive
from hubbub.sources.store import MSGPERUSER, MSGPERUSER_BATCH, FolderStore


class IncompleteErasureError(RuntimeError):
    """Raised when a rewritten table still contains rows for an author who should have been erased."""


def erase_authors(
    requests: DataFrame,
    archives: Mapping[str, Archive],
    store: FolderStore,
    top_users: int = TOP_USERS,
) -> list[str]:
    """Delete all rows matching an ``author`` in ``requests``, ignoring case and leading or trailing spaces.

    Only the archived days with matching rows are rewritten, and each channel's top users are recomputed. Concurrent
    writes are not allowed. An interrupted run is safe to retry.

    Return the stale paths that remain in storage. The erasure is complete once they are deleted. Tables opened with
    cleanup enabled delete the files they wrote; files from earlier runs must be deleted by their owner. A stream's
    checkpoint still holds counts for erased authors, so restart it with a new checkpoint that takes over the store.
    """
    author_archives = [
        archive for archive in archives.values() if "author" in archive.read().columns
    ]
    with staging(store.spark, "requests") as stage:
        authors = stage(
            requests.select(lower(trim("author")).alias("_person")).distinct()
        )
        select_matches, drop_matches = (
            partial(_join_on_author, people=authors, how=how)
            for how in ("left_semi", "left_anti")
        )
        run_concurrently(
            store.spark,
            lambda archive: archive.remove_rows(select_matches, drop_matches),
            author_archives,
        )
        peak_users = get_peak_users(archives["user_windows"].read(), top_users)
        store.rewrite(
            {
                MSGPERUSER: drop_matches(store.history(MSGPERUSER)),
                MSGPERUSER_BATCH: peak_users,
            }
        )

        tables = [
            *(archive.read() for archive in author_archives),
            store.history(MSGPERUSER),
            store.history(MSGPERUSER_BATCH),
        ]
        if not all(
            run_concurrently(
                store.spark, lambda table: select_matches(table).isEmpty(), tables
            )
        ):
            raise IncompleteErasureError(
                "Rows of requested authors were added during the erasure; stop the writers and repeat it."
            )
    return [
        *(path for archive in author_archives for path in archive.stale_paths()),
        *store.stale_folders(),
    ]


def _join_on_author(rows: DataFrame, people: DataFrame, how: str) -> DataFrame:
    return skew_join(
        rows.withColumn("_person", lower(trim("author"))), people, ["_person"], how
    ).drop("_person")
