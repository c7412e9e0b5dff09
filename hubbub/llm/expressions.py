"""Column expression helpers for Spark's higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    element_at,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    substr,
    transform,
)

_SCAN_BLOCK = 256
_CHUNK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation for every element inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def chunk_text(text: Column) -> Column:
    """Split text into an array of fixed-size chunks for `chunked_substring`."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)


def chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Return the code points from ``start`` (inclusive) to ``end`` (exclusive) of a text split by `chunk_text`.

    Spark's built-in substring always scans from the start, so taking many substrings of a long text is quadratic.
    """
    first_chunk, last_chunk = (
        (offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    joined_chunks = array_join(
        F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
    )
    return substr(joined_chunks, start % _CHUNK_CHARS + 1, end - start)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of the integer array ``values`` using ``combine``. The result includes the initial zero.

    Appending copies the array, so results are accumulated in blocks and the full array is copied only once per block.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        results = aggregate(
            block,
            array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )
        return F.slice(results, 2, _SCAN_BLOCK)

    def scan_array(items: Column) -> Column:
        return aggregate(
            sequence(lit(1), greatest(size(items), lit(1)), lit(_SCAN_BLOCK)),
            array(lit(0)),
            lambda acc, start: concat(
                acc, scan_block(F.slice(items, start, _SCAN_BLOCK), element_at(acc, -1))
            ),
        )

    return let(values, scan_array)
