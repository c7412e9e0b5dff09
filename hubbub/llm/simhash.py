"""SimHash fingerprinting and neighbor search within a Hamming radius, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    conv,
    count,
    exists,
    explode,
    explode_outer,
    expr,
    inline,
    least,
    length,
    lit,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)

from hubbub.llm.corpus import join_results_to_docs, select_keyed_texts
from hubbub.operators.joins import skew_join
from hubbub.scratch import staged

FINGERPRINT_BITS = 128
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"

_HALF_FIELDS = ("high", "low")
_MAX_TERM_WEIGHT = 12
# Each 64-bit sum packs the weight totals for two bit positions, 32 bits apart.
_LANE_BITS = 32
_CELL_SIZE = 512


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, treating null text as empty. See `compute_fingerprints`."""
    return join_results_to_docs(docs, compute_fingerprints(select_keyed_texts(docs)))


def compute_fingerprints(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with a 32-digit hex ``fingerprint``. The other columns must uniquely identify each text.

    Each bit is a weighted majority vote over the hashes of the text's distinct lowercase terms. Terms are weighted by
    length, up to a cap, because short words are common to all texts. A fingerprint therefore depends only on its own
    text. A text without terms gets an all-zero fingerprint.
    """
    key_columns = texts.drop("text").columns
    distinct_terms = array_distinct(
        regexp_extract_all(F.lower("text"), lit(TERM_PATTERN), 0)
    )
    terms = texts.select(
        *key_columns, explode_outer(distinct_terms).alias("_term")
    ).select(
        *key_columns,
        least(zeroifnull(length("_term")), lit(_MAX_TERM_WEIGHT)).alias("_weight"),
        *[xxhash64(lit(half), "_term").alias(f"_{half}") for half in _HALF_FIELDS],
    )
    weight_sums = [
        expr(
            f"sum((shiftrightunsigned(_{half}, {bit}) & {1 << _LANE_BITS | 1}) * _weight)"
        ).alias(f"_{half}{bit}")
        for half in _HALF_FIELDS
        for bit in range(_LANE_BITS)
    ]
    bit_weights = terms.groupBy(*key_columns).agg(
        F.sum("_weight").alias("_total"), *weight_sums
    )

    def set_bit_if_majority(weight: Column, bit: Column) -> Column:
        return call_function(
            "shiftleft", (2 * weight > col("_total")).cast("long"), bit
        )

    def encode_half_as_hex(half: str) -> Column:
        bits = transform(
            array(*[f"_{half}{bit}" for bit in range(_LANE_BITS)]),
            lambda packed, bit: set_bit_if_majority(
                packed % (1 << _LANE_BITS), bit
            ).bitwiseOR(
                set_bit_if_majority(shiftright(packed, _LANE_BITS), bit + _LANE_BITS)
            ),
        )
        return lpad(
            F.hex(
                aggregate(bits, lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(x))
            ),
            16,
            "0",
        )

    return bit_weights.select(
        *key_columns,
        F.lower(concat(*map(encode_half_as_hex, _HALF_FIELDS))).alias("fingerprint"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return (
        1
        - _popcount(_xor_halves(_split_fingerprint(left), _split_fingerprint(right)))
        / FINGERPRINT_BITS
    )


def with_neighbor_counts(
    fingerprints: DataFrame, radius: int = 6, blocks: int = 8
) -> DataFrame:
    """Add neighbor statistics to a materialized table of ``doc_id`` and ``fingerprint``.

    ``class_id`` is the smallest id with the same fingerprint, ``n_near`` is the number of other rows within Hamming
    distance ``radius``, and ``first_near_id`` is the smallest id among those neighbors and the row itself.
    """
    classes = staged(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("size")
        )
    )
    neighbor_stats = (
        find_near_fingerprints(classes, radius, blocks)
        .groupBy("fingerprint")
        .agg(
            F.sum(
                aggregate("near.size", lit(0).cast("long"), lambda acc, x: acc + x)
            ).alias("others"),
            F.min(array_min("near.class_id")).alias("first"),
        )
    )
    counts = classes.join(
        _force_shuffle_join(neighbor_stats), "fingerprint", "left"
    ).select(
        "fingerprint",
        "class_id",
        (col("size") - 1 + zeroifnull("others")).alias("n_near"),
        least("class_id", "first").alias("first_near_id"),
    )
    return skew_join(fingerprints, _force_shuffle_join(counts), ["fingerprint"])


def find_near_fingerprints(
    classes: DataFrame, radius: int = 6, blocks: int = 8, cell_size: int = _CELL_SIZE
) -> DataFrame:
    """Return each ``fingerprint`` with a ``near`` array of the other rows within Hamming distance ``radius``.

    Input fingerprints must be distinct. A fingerprint's neighbors may span several output rows, but each neighbor
    appears in exactly one of them.

    Fingerprints are split into ``blocks`` blocks, and neighbors differ in at most ``radius`` of them. Each combination
    of ``blocks - radius`` blocks keys one hash table, and a pair is emitted only by the first table in which it shares
    a bucket. Large buckets are salted into cells of about ``cell_size`` rows, which are compared in separate tasks.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            "there must be more blocks than the radius, and no more than bits"
        )
    table_masks = array(
        *[
            _key_mask(key_blocks, blocks)
            for key_blocks in combinations(range(blocks), blocks - radius)
        ]
    )
    members = classes.select(
        struct(struct("*").alias("row"), *_split_fingerprint(col("fingerprint"))).alias(
            "member"
        )
    )
    entries = members.select(
        "member", posexplode(table_masks).alias("table", "mask")
    ).select(
        "member",
        "table",
        xxhash64(*_apply_mask(_get_halves(col("member")), col("mask"))).alias("bucket"),
    )
    candidate_buckets = (
        entries.groupBy("table", "bucket").count().filter(col("count") > 1)
    )
    cell_counts = candidate_buckets.select(
        "table", "bucket", ceil(col("count") / cell_size).alias("cells")
    )
    cells = staged(
        skew_join(entries, _force_shuffle_join(cell_counts), ["table", "bucket"])
        .groupBy(
            "table",
            "bucket",
            "cells",
            pmod(xxhash64("member.row.fingerprint"), "cells").alias("cell"),
        )
        .agg(collect_list("member").alias("members"))
    )
    cell_ids = explode(sequence(lit(0), col("cells") - 1))
    query_cells = cells.select(
        "table", "bucket", "cell", cell_ids.alias("other_cell"), "members"
    )
    candidate_cells = cells.withColumnsRenamed(
        {"cell": "other_cell", "members": "others"}
    ).withColumn("cell", cell_ids)

    def find_neighbors(member: Column) -> Column:
        def is_new_neighbor(candidate: Column) -> Column:
            diff_bits = _xor_halves(_get_halves(member), _get_halves(candidate))
            in_earlier_table = exists(
                F.slice(table_masks, 1, col("table")),
                lambda mask: _popcount(_apply_mask(diff_bits, mask)) == 0,
            )
            return _popcount(diff_bits).between(1, radius) & ~in_earlier_table

        neighbors = F.filter("others", is_new_neighbor)["row"]
        return struct(
            member["row"]["fingerprint"].alias("fingerprint"), neighbors.alias("near")
        )

    cell_pairs = query_cells.join(
        _force_shuffle_join(candidate_cells), ["table", "bucket", "cell", "other_cell"]
    )
    return cell_pairs.select(
        inline(
            F.filter(
                transform("members", find_neighbors),
                lambda result: size(result["near"]) > 0,
            )
        )
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join on ``df`` so that neither side is broadcast.

    Spark estimates an exploded table's size from its source files and would otherwise collect it into one process.
    """
    return df.hint("merge")


def _key_mask(key_blocks: Sequence[int], blocks: int) -> Column:
    """Build a bit mask that selects the blocks in ``key_blocks``."""
    mask = sum(
        1 << bit
        for bit in range(FINGERPRINT_BITS)
        if bit * blocks // FINGERPRINT_BITS in key_blocks
    )
    return struct(*_split_fingerprint(lit(f"{mask:032x}")))


def _split_fingerprint(fingerprint: Column) -> list[Column]:
    """Split a hex fingerprint into two 64-bit integers."""
    quarters = [
        conv(substring(fingerprint, start, 8), 16, 10).cast("long")
        for start in range(1, 32, 8)
    ]
    pairs = zip(_HALF_FIELDS, quarters[::2], quarters[1::2])
    return [
        shiftleft(upper, 32).bitwiseOR(lower).alias(half)
        for half, upper, lower in pairs
    ]


def _get_halves(member: Column) -> list[Column]:
    return [member[half] for half in _HALF_FIELDS]


def _apply_mask(halves: Sequence[Column], mask: Column) -> list[Column]:
    return [
        bits.bitwiseAND(mask_bits) for bits, mask_bits in zip(halves, _get_halves(mask))
    ]


def _xor_halves(left: Sequence[Column], right: Sequence[Column]) -> list[Column]:
    return [a.bitwiseXOR(b) for a, b in zip(left, right)]


def _popcount(halves: Sequence[Column]) -> Column:
    return reduce(add, map(bit_count, halves))
