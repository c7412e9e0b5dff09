"""SentencePiece encoding, using a lattice built with joins, and decoding.

Each distinct word in the corpus is segmented once. Its substrings are joined to the piece table, the matches are
grouped into the word's lattice, and a Viterbi fold finds the best path. For a BPE model, the best path is not the one
with the highest total score. It is the one whose merges, sorted by rank and position, are lexicographically smallest,
because that is what greedily merging the best pair produces. With this path weight, the ids match the library's.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    arrow_udf,
    broadcast,
    call_function,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hubbub.llm.batches import Batches, concat_lists, split_batches
from hubbub.llm.corpus import select_keyed_texts
from hubbub.llm.expressions import let
from hubbub.llm.piece_table import PieceTable
from hubbub.scratch import broadcast_if_small, staged, staging

COMMON_WORDS = 2**19
LONGEST_IN_LATTICE = 256

_SHARD_BYTES = 4 * 2**20
_WORDS_PER_TASK = 30_000
# Sentinel that terminates every path's merge list, so that a path with an additional merge sorts first.
_NO_MORE_MERGES = 2**31 - 1


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    common_words: int = COMMON_WORDS,
    decoded: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, without BOS or EOS. A null or empty text yields no ids.

    The ids of up to ``common_words`` frequent words are broadcast. For the rest, documents are hash-partitioned into
    shards of a few megabytes, and each shard is joined with the uncommon words it contains. This split does not affect
    the result. Duplicate rows are encoded once, and every duplicate receives the ids.

    ``decoded`` adds the output of `decode_pieces` for validation, without a second Python process in every task.
    """
    spark = docs.sparkSession
    table = PieceTable.read(model_path)
    texts = select_keyed_texts(docs.select(col("doc_id").cast("long"), "text"))
    texts = texts.withColumn("text", col("text").cast("binary"))
    with staging(spark, "sentence-pieces") as stage:
        words = stage(_count_words(texts, table))
        # Safe to collect: the number of distinct counts is at most about the square root of the total word count.
        histogram = sorted(
            words.groupBy("count").agg(F.count("*"), F.sum(length("word"))).collect(),
            reverse=True,
        )
        cumulative_words = list(accumulate(n_words for _, n_words, _ in histogram))
        count_cutoff = next(
            (
                count
                for (count, *_), n in zip(histogram, cumulative_words)
                if n > common_words
            ),
            0,
        )
        encoded_words = stage(
            _encode_words(words, max(cumulative_words, default=0), table)
        )
        frequent = encoded_words.filter(
            (col("count") > count_cutoff) & (length("word") <= LONGEST_IN_LATTICE)
        )
        common = spark.sparkContext.broadcast(
            frequent.drop("count").toArrow().combine_chunks()
        )

        n_bytes = sum(count * size for count, _, size in histogram)
        n_shards = max(n_bytes // _SHARD_BYTES, spark.sparkContext.defaultParallelism)

        def encode(df: DataFrame) -> DataFrame:
            sharded = df.withColumn("shard", pmod(xxhash64("key"), lit(n_shards)))
            uncommon = _find_uncommon_words(sharded, table, common).join(
                encoded_words, "word"
            )
            return _assembled(
                sharded,
                staged(uncommon.select("shard", "word", "ids")),
                table,
                common,
                decoded,
            )

        encoded_docs = _encode_once_per_key(texts, encode)
    return encoded_docs.select("key.doc_id", *encoded_docs.drop("key").columns)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into ``text``. The round trip is lossless, except that "▁" becomes a space."""
    table = PieceTable.read(model_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"ids": ids})], "ids")
        return pa.concat_arrays([table.texts(batch["ids"]) for batch in batches])

    return encoded.withColumn("text", decode_ids("ids"))


def find_best_merges(
    words: DataFrame, pieces: DataFrame, max_piece_bytes: int
) -> DataFrame:
    """Add the ``merges`` of the best path through each word's lattice. Values of ``word`` must be distinct.

    Single characters are always valid steps and need no merge, so only longer pieces become edges.
    """
    size, start = length("word"), col("start")
    starts = words.withColumn(
        "start", explode(sequence(lit(0), greatest(size - 2, lit(0))))
    )
    ends = sequence(least(start + 2, size), least(start + max_piece_bytes, size))
    substrings = starts.withColumn("end", explode(ends))
    substring = F.substring("word", start + 1, col("end") - start)
    matches = substrings.join(broadcast(pieces), substring == col("piece"), "left")
    # Keep each word's first substring even if unmatched, so that words without edges are not dropped.
    edges = matches.filter(col("piece").isNotNull() | (col("end") <= 2))
    edge = when(col("piece").isNotNull(), struct("end", "start", "merges"))
    lattices = edges.groupBy(*words.columns).agg(
        sort_array(collect_list(edge)).alias("edges")
    )
    best = aggregate(
        "edges", array_repeat(array(lit(_NO_MORE_MERGES)), size + 1), _viterbi_step
    )
    return lattices.select(
        *words.columns,
        array_remove(element_at(best, -1), _NO_MORE_MERGES).alias("merges"),
    )


def _viterbi_step(best: Column, edge: Column) -> Column:
    """Relax one edge. ``best[n]`` is the best path weight over the first ``n`` bytes; edges must be sorted by end."""
    start, end = edge["start"], edge["end"]

    def update_if_better(weight: Column) -> Column:
        updated = transform(
            best, lambda current, n: call_function("if", n < end, current, weight)
        )
        return when(weight < best[end], updated).otherwise(best)

    edge_merges = transform(edge["merges"], lambda merge: merge + start)
    return let(sort_array(flatten(array(best[start], edge_merges))), update_if_better)


def _count_words(texts: DataFrame, table: PieceTable) -> DataFrame:
    def count_words(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            counts = table.words(batch["text"]).values.value_counts()
            yield pa.record_batch(
                {
                    "word": counts.field("values").cast(pa.binary()),
                    "count": counts.field("counts"),
                }
            )

    counts = texts.select("text").mapInArrow(count_words, "word binary, count long")
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def _encode_words(words: DataFrame, n_words: int, table: PieceTable) -> DataFrame:
    """Add each word's ``ids``. Path weights grow with word length, so the rare very long words bypass the lattice."""
    spark = words.sparkSession

    def lookup_piece_ids(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.drop_columns("merges").append_column(
                "ids", table.ids_after(batch["word"], batch["merges"])
            )

    @arrow_udf("array<int>")
    def encode_with_library(word: pa.Array) -> pa.Array:
        return table.ids_directly(word)

    pieces = table.merge_table()
    max_piece_bytes = pc.max(pc.binary_length(pieces["piece"])).as_py()
    is_short = length("word") <= LONGEST_IN_LATTICE
    # Repartition by word up front, so that the far more numerous edges are grouped without a shuffle.
    n_partitions = max(
        n_words // _WORDS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    paths = find_best_merges(
        words.filter(is_short).repartition(n_partitions, "word"),
        spark.createDataFrame(pieces),
        max_piece_bytes,
    )
    short_words = paths.mapInArrow(
        lookup_piece_ids, "word binary, count long, ids array<int>"
    )
    return short_words.unionByName(
        words.filter(~is_short).withColumn("ids", encode_with_library("word"))
    )


def _encode_once_per_key(
    texts: DataFrame, encode: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the output of ``encode`` for every row, deduplicating its input because duplicates would skew one shard.

    Only rows that share a document id can be duplicates, and finding those does not read the text column.
    """
    with_id = texts.withColumn("id", struct("key.doc_id"))
    duplicate_ids = broadcast_if_small(
        staged(with_id.groupBy("id").count().filter(col("count") > 1).select("id"))
    )
    if duplicate_ids.isEmpty():
        return encode(texts)
    unique, duplicates = (
        with_id.join(duplicate_ids, "id", how).drop("id")
        for how in ("left_anti", "left_semi")
    )
    encoded_duplicates = broadcast_if_small(
        staged(encode(staged(duplicates.distinct())))
    )
    return encode(unique).unionByName(
        duplicates.select("key").join(encoded_duplicates, "key")
    )


def _find_uncommon_words(
    texts: DataFrame, table: PieceTable, common: Broadcast
) -> DataFrame:
    """Return the (``shard``, ``word``) pairs for words missing from the ``common`` broadcast table."""

    def list_uncommon(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            words = table.words(batch["text"])
            is_uncommon = pc.invert(pc.is_in(words.values, common.value["word"]))
            shards = batch["shard"].take(
                pc.list_parent_indices(words).filter(is_uncommon)
            )
            pairs = pa.table(
                {
                    "shard": shards,
                    "word": words.values.filter(is_uncommon).cast(pa.binary()),
                }
            )
            yield from pairs.group_by(pairs.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return texts.select("shard", "text").mapInArrow(
        list_uncommon, "shard long, word binary"
    )


def _assembled(
    texts: DataFrame,
    supplies: DataFrame,
    table: PieceTable,
    common: Broadcast,
    decoded: bool,
) -> DataFrame:
    """Replace the words in each shard with their ids. Texts are compressed to about half their size for the shuffle."""

    @arrow_udf("binary")
    def compress_text(text: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        return pa.array((compress(value.as_buffer()) for value in text), pa.binary())

    def encode_shard(shard: pa.Table, uncommon: pa.Table) -> pa.Table:
        lookup = pa.concat_tables(
            [common.value, uncommon.select(["word", "ids"]).cast(common.value.schema)]
        )
        decompressed = pa.array(
            map(zstandard.ZstdDecompressor().decompress, shard["text"].to_pylist()),
            pa.binary(),
        )
        words = table.words(decompressed)
        ids_per_word = (
            lookup["ids"]
            .take(pc.index_in(words.values, lookup["word"]))
            .combine_chunks()
        )
        ids, offsets = concat_lists(ids_per_word, words.offsets.to_numpy())
        ids = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        return pa.table(
            {"key": shard["key"], "ids": ids}
            | ({"text": table.texts(ids)} if decoded else {})
        )

    shards = texts.withColumn("text", compress_text("text")).groupBy("shard")
    schema = f"{texts.select('key').schema.toDDL()}, ids array<int>" + (
        ", text string" if decoded else ""
    )
    return shards.cogroup(supplies.groupBy("shard")).applyInArrow(encode_shard, schema)
