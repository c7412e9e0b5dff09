"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for non-toxic text.

Both models contain every bigram, word and stem in the labelled texts. A bigram backs off to its last word, a word to
its stem, and both to counts shared by the two models.

Most terms are equally likely in both classes, and the sampling noise in their estimates would overwhelm the few
informative terms. Each term's log-ratio is therefore weighted by how far its toxic rate (the fraction of texts
containing it that are toxic) is from the base rate. The toxic rate backs off in the same way, so a rare form of a toxic
stem still contributes.

There are nearly as many distinct bigrams as tokens, so they are counted, scored and looked up in packed batches (see
`parcels`). Counts and models are stored in a `BucketLayout`, so later steps shuffle only their new input.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    get,
    greatest,
    length,
    lit,
    log,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hubbub.llm.batches import (
    Batches,
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
    split_batches,
    find_run_boundaries,
)
from hubbub.llm.corpus import join_results_to_docs, select_keyed_texts, exclude_rejected
from hubbub.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    BucketLayout,
    ShardInputs,
    argsort_shards,
    pack_by_shard,
    coalesce_batches,
    map_packed_batches,
    map_shards,
)
from hubbub.operators.joins import skew_join, union_by_name
from hubbub.scratch import (
    Stage,
    broadcast_if_small,
    new_folder,
    shuffles_sized_for,
    staged,
    staging,
    stored_size,
    working_folder,
)

THRESHOLD = 0.3
MAX_LABELLED = 500_000
DISCOUNT = 0.75
WORD = r"[\p{L}\p{M}\p{N}]+"
# Sentinel token that precedes and terminates every text.
BOUNDARY = ""
# Pseudo-count, in texts, for smoothing a term's toxic rate towards its backoff rate.
PRIOR_TEXTS = 8
# Steepness of the S-curve that weights a term's log-ratio by the distance of its toxic rate from the base rate.
TRUST_POWER = 6

_WIDE_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_IS_WORD_BYTE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
_STEM_LENGTH = 5
_COPY_KEYS = 4
_PENALTY = 1e-4
_COMMON_TERMS = 1_000_000
_STORED_BYTES_PER_SHARD = 4 * 2**20
_STORED_BYTES_PER_PASS = 48 * 2**20
_MOST_PASSES = 6
_COUNTS_HELD = 1_000_000
_STEM, _WORD, _PAIR = range(3)
_MEASURES = ("ordinary", "toxic", "hits", "texts")
_SINGLES = "stem long, word long, hits double, texts double"


@dataclass(frozen=True)
class KneserNey:
    """Both models in one table of packed batches, mapping each ``term`` hash to its weighted log-ratio, ``evidence``.

    A word's evidence is stored as a delta from its stem's, and a bigram's as a delta from its last word's. A text's
    evidence is therefore the sum over its terms, and unseen terms back off implicitly. ``common`` broadcasts the most
    frequent terms to every task.
    """

    terms: DataFrame
    buckets: BucketLayout
    common: Broadcast[pd.Series]

    def margins(self, words: DataFrame, stage: Stage = staged) -> DataFrame:
        """Compute ``margin``, the per-word evidence for toxic over non-toxic text, for each ``key`` and its ``words``.

        Common terms are summed map-side and all others in their shard. The result is materialized with ``stage``.
        """
        common = self.common
        shards = self.buckets.shards
        key_type = words.schema["key"].dataType
        texts = words.select("key", "words")
        sum_remaining = partial(_sum_remaining_terms, shards=shards)
        lookups = texts.mapInArrow(
            lambda batches: _sum_common_terms(batches, common.value, shards),
            PACKED_BATCH_SCHEMA,
        )
        partial_sums = self.buckets.map_shards(
            [self.terms, self.buckets.shuffle(lookups)],
            sum_remaining,
            PACKED_BATCH_SCHEMA,
        )
        sums = map_shards(
            [partial_sums],
            _sum_by_key,
            f"key {key_type.simpleString()}, n long, summed double",
        )
        margin = (F.sum("summed") / F.sum("n")).alias("margin")
        margins = (
            sums.select("key.*", "n", "summed").groupBy(*key_type.names).agg(margin)
        )
        return stage(margins.select(struct(*key_type.names).alias("key"), "margin"))


@dataclass(frozen=True)
class _TermCounts:
    """Packed batches of counts for each ``kind`` of term, and the base rate of toxic texts, ``usual_share``.

    Shards form a ``width`` by ``width`` grid, in which a bigram's history selects the row and its word the column.
    This spreads frequent words over many shards, and each shard needs only the vocabulary of its row and column.
    """

    parcels: DataFrame
    buckets: BucketLayout
    width: int
    usual_share: float

    def of_kind(self, kind: int) -> DataFrame:
        return self.parcels.where(col("kind") == kind)


@dataclass(frozen=True)
class ToxicityModel:
    """The language models and the logistic calibration that converts their margin to a probability."""

    language: KneserNey
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``margin`` and ``score``. A text without words is scored as one `BOUNDARY`."""
        return join_results_to_docs(docs, self._scores(docs))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return exclude_rejected(
            docs, self._scores(docs).where(col("score") >= threshold)
        )

    def _scores(self, docs: DataFrame) -> DataFrame:
        texts = select_keyed_texts(docs)
        pass_filters = _build_pass_filters("key.text_hash", self.language.terms)
        margins = union_by_name(
            [
                self.language.margins(_words(texts.where(pass_filter)))
                for pass_filter in pass_filters
            ]
        )
        score = 1 / (1 + exp(-self.slope * col("margin") - self.intercept))
        return margins.withColumn("score", F.round(score, 12))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    common_terms: int = _COMMON_TERMS,
) -> ToxicityModel:
    """Train on the documents that have a ``doc_id`` and a ``toxic`` label (0 or 1) in ``labels``.

    At most ``max_labelled`` ids are used, sampled by hash. Null labels are ignored, and an id with conflicting labels
    is treated as toxic. With only one class, every text scores about the fraction of toxic labels; with no examples, it
    scores 0. At most ``common_terms`` terms are broadcast, which does not affect the scores.

    The models overfit their training examples, so calibration uses out-of-fold margins from a two-fold split. The fold
    models' prior lies between half of `PRIOR_TEXTS`, which would preserve the scale of the margins, and its full
    value, which would preserve their noise level.
    """
    spark = docs.sparkSession
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    with working_folder(spark, "toxicity") as counts_folder:
        with staging(spark, "toxicity") as stage, working_folder(
            spark, "toxicity"
        ) as temp_folder:
            sampled_labels = broadcast(
                stage(
                    doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
                )
            )
            texts = (
                select_keyed_texts(docs)
                .join(sampled_labels, col("key.doc_id") == col("doc_id"))
                .drop("doc_id")
            )
            labelled = stage(_words(texts.distinct()))
            weights = broadcast(stage(_compute_example_weights(labelled, stage)))
            examples = labelled.drop("toxic").join(weights, "key")

            def score_holdout(
                fold_filter: Column, train_counts: _TermCounts
            ) -> pa.Table:
                with working_folder(spark, "toxicity") as folder:
                    fold_model = _fit_language_models(
                        train_counts, PRIOR_TEXTS / 2**0.5, common_terms, folder
                    )
                    margins = fold_model.margins(
                        examples.where(fold_filter), stage
                    ).join(weights, "key")
                    fold_model.common.destroy()
                    return margins.select("margin", "toxic", "weight").toArrow()

            with shuffles_sized_for(labelled):
                fold_filters = [col("half") == fold for fold in (0, 1)]
                fold_counts = [
                    _counted(examples.where(~fold_filter), temp_folder)
                    for fold_filter in fold_filters
                ]
                holdout_margins = pa.concat_tables(
                    [
                        score_holdout(fold_filter, train_counts)
                        for fold_filter, train_counts in zip(fold_filters, fold_counts)
                    ]
                )
                counts = _sum_partial_counts(
                    fold_counts, _compute_base_rate(examples), counts_folder
                )
        with shuffles_sized_for(counts.parcels):
            language_model = _fit_language_models(
                counts, PRIOR_TEXTS, common_terms, new_folder(spark, "toxicity-model")
            )
    return ToxicityModel(
        language_model,
        *_fit_logistic_regression(
            *(column.to_numpy() for column in holdout_margins.columns)
        ),
    )


def _words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words``, a lowercase string in which each `WORD` is followed by an ASCII separator."""
    lowercased = lower("text")
    is_ascii = octet_length("text") == length("text")
    normalized = when(is_ascii, lowercased).otherwise(
        regexp_replace(lowercased, _WIDE_SEPARATOR, " ")
    )
    return texts.withColumn("words", concat(normalized, lit(" "))).drop("text")


def _build_pass_filters(by: str, table: DataFrame) -> list[Column]:
    """Build filters that split rows into passes on the numeric column ``by``.

    A larger stored ``table`` gets more passes, so that only one pass's shuffle data is on disk at a time.
    """
    num_passes = min(1 + stored_size(table) // _STORED_BYTES_PER_PASS, _MOST_PASSES)
    return [pmod(by, lit(num_passes)) == pass_index for pass_index in range(num_passes)]


def _as_lookup_table(table: DataFrame) -> DataFrame:
    """Hint a broadcast or shuffle hash join on a stored table to avoid sorting the large probe side."""
    hinted = broadcast_if_small(table)
    return table.hint("shuffle_hash") if hinted is table else hinted


def _compute_example_weights(examples: DataFrame, stage: Stage) -> DataFrame:
    """Compute each example's ``weight`` so that duplicates count about once and do not inflate their rare words.

    Duplicates are detected by their smallest word trigram hashes, of which near-duplicates almost always share one.
    The minimum hash also assigns the example's fold (``half``, 0 or 1), so duplicates stay in the same fold.
    """
    words = col("words")
    trigram_hashes = transform(
        words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
    )
    min_hashes = F.slice(
        array_append(sort_array(array_distinct(trigram_hashes)), lit(0).cast("long")),
        1,
        _COPY_KEYS,
    )
    tokenized = examples.withColumn("words", regexp_extract_all("words", lit(WORD), 0))
    signatures = stage(
        tokenized.select(
            "key", "toxic", explode(min_hashes).alias("signature")
        ).distinct()
    )
    duplicate_counts = broadcast(
        signatures.groupBy("signature").count().where(col("count") > 1)
    )
    by_example = signatures.join(duplicate_counts, "signature", "left").groupBy(
        "key", "toxic"
    )
    fold = pmod(F.min("signature"), lit(2))
    return by_example.agg(
        (1 / coalesce(F.max("count"), lit(1))).alias("weight"), fold.alias("half")
    )


def _hash_words(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's text index and dictionary code, and each code's word hash and stem hash.

    The tokens include a trailing `BOUNDARY` for each text.
    """

    def hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
        encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
        ).view(np.int64)

    data, offsets = flatten_strings(words)
    is_word_byte = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    starts, ends = np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
    word_counts = np.diff(np.searchsorted(starts, offsets))
    tokens = to_binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = pa.concat_arrays(
        [tokens.dictionary.cast(pa.string()), pa.array([BOUNDARY])]
    )
    stems = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH).dictionary_encode()
    codes = np.insert(
        tokens.indices.to_numpy(), word_counts.cumsum(), len(vocabulary) - 1
    ).astype(np.int64)
    word_hashes = hash_strings(vocabulary, _WORD)
    stem_hashes = hash_strings(stems.dictionary, _STEM)[stems.indices.to_numpy()]
    return (
        np.repeat(np.arange(len(words)), word_counts + 1),
        codes,
        word_hashes,
        stem_hashes,
    )


def _to_numpy_arrays(rows: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy() for name in names]


def _sum_common_terms(batches: Batches, common: pd.Series, shards: int) -> Batches:
    """Sum the evidence of each text's common terms and pack its remaining terms by shard for lookup.

    Each text produces one row with its bigram count ``n`` and ``summed`` evidence, plus one row for each shard that
    owns any of its remaining terms, listed in ``rest``.
    """
    evidence = np.append(common.to_numpy(), 0.0)
    for batch in split_batches(batches, "words"):
        text_ids, codes, word_hashes, stem_hashes = _hash_words(batch["words"])
        tokens = word_hashes[codes]
        token_counts = np.bincount(text_ids)
        evidence_sums = 0.0
        remaining = []
        for terms, term_indices in [
            (stem_hashes, codes),
            (word_hashes, codes),
            (np.roll(tokens, 1) << 1 ^ tokens, np.arange(len(tokens))),
        ]:
            common_indices = common.index.get_indexer(terms)
            evidence_sums += np.add.reduceat(
                evidence[common_indices][term_indices],
                token_counts.cumsum() - token_counts,
            )
            missing = np.flatnonzero((common_indices < 0)[term_indices])
            remaining.append((terms[term_indices[missing]], text_ids[missing]))
        terms, term_text_ids = map(np.concatenate, zip(*remaining))
        order = argsort_shards(shard_ids := terms % shards)
        terms = terms[order]
        term_text_ids = term_text_ids[order]
        shard_ids = shard_ids[order]
        run_bounds = find_run_boundaries(shard_ids * len(batch) + term_text_ids)
        run_starts = run_bounds[:-1]
        columns = {
            "key": batch["key"].take(
                np.append(np.arange(len(batch)), term_text_ids[run_starts])
            ),
            "n": np.pad(token_counts, (0, len(run_starts))),
            "summed": np.pad(evidence_sums, (0, len(run_starts))),
            "rest": pa.ListArray.from_arrays(
                np.pad(run_bounds, (len(batch), 0)).astype(np.int32), terms
            ),
        }
        yield pack_by_shard(
            pa.record_batch(columns),
            np.append(token_counts % shards, shard_ids[run_starts]),
        )


def _sum_remaining_terms(sides: ShardInputs, shards: int) -> Batches:
    """Look up the ``rest`` terms in a model shard, add their evidence to ``summed`` and reshard by text hash."""
    term_index = pd.Index([], np.int64)
    evidence = np.zeros(1)
    for is_probe_side, batches in sides:
        if not is_probe_side:
            evidence_by_term = _sum_evidence_by_term(pa.concat_batches(list(batches)))
            term_index = evidence_by_term.index
            evidence = np.append(evidence_by_term.to_numpy(), 0.0)
            continue
        for lookups in coalesce_batches(batches):
            term_evidence = evidence[
                term_index.get_indexer(lookups["rest"].flatten().to_numpy())
            ]
            evidence_sums = lookups["summed"].to_numpy() + np.bincount(
                lookups["rest"].value_parent_indices(), term_evidence, len(lookups)
            )
            partial_sums = pa.record_batch(
                {"key": lookups["key"], "n": lookups["n"], "summed": evidence_sums}
            )
            partial_sums = partial_sums.filter(
                (evidence_sums != 0) | (lookups["n"].to_numpy() > 0)
            )
            yield pack_by_shard(
                partial_sums, partial_sums["key"].field("text_hash").to_numpy() % shards
            )


def _sum_by_key(sides: ShardInputs) -> Batches:
    """Partially aggregate ``n`` and ``summed`` by ``key`` within each coalesced batch."""
    for partial_sums in coalesce_batches(
        batch for _, batches in sides for batch in batches
    ):
        table = pa.table(partial_sums).flatten()
        key_type = partial_sums["key"].type
        key_columns = table.column_names[: key_type.num_fields]
        sums = table.group_by(key_columns, use_threads=False).aggregate(
            [("n", "sum"), ("summed", "sum")]
        )
        for chunk in sums.to_batches():
            keys = pa.StructArray.from_arrays(
                chunk.select(key_columns).columns, fields=list(key_type)
            )
            yield pa.record_batch(
                {"key": keys, "n": chunk["n_sum"], "summed": chunk["summed_sum"]}
            )


def _sum_evidence_by_term(entries: pa.RecordBatch | pa.Table) -> pd.Series:
    evidence = pd.Series(*_to_numpy_arrays(entries, "evidence", "term"))
    return (
        evidence
        if evidence.index.is_unique
        else evidence.groupby(level=0, sort=False).sum()
    )


def _counted(examples: DataFrame, folder: str) -> _TermCounts:
    """Count the terms in stored examples (``words``, ``toxic``, ``weight``) and write the counts under ``folder``."""
    num_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = math.ceil(
        math.sqrt(max(stored_size(examples) / _STORED_BYTES_PER_SHARD, num_partitions))
    )
    partial_counts = examples.select("words", "toxic", "weight").mapInArrow(
        partial(_count_terms, width=width), PACKED_BATCH_SCHEMA
    )
    buckets = BucketLayout.for_shards(examples.sparkSession, width**2)
    merged = buckets.map_shards(
        [buckets.shuffle(partial_counts)],
        partial(_merge_counts, width=width),
        f"{PACKED_BATCH_SCHEMA}, kind int",
    )
    return _TermCounts(
        buckets.store(merged, folder), buckets, width, _compute_base_rate(examples)
    )


def _sum_partial_counts(
    partial_counts: list[_TermCounts], usual_share: float, folder: str
) -> _TermCounts:
    """Sum counts from disjoint subsets of the same stored examples without a shuffle, writing under ``folder``."""
    buckets = partial_counts[0].buckets
    width = partial_counts[0].width
    merge = partial(_merge_counts, width=width)
    merged = buckets.map_shards(
        [counts.parcels for counts in partial_counts],
        merge,
        f"{PACKED_BATCH_SCHEMA}, kind int",
    )
    return _TermCounts(buckets.store(merged, folder), buckets, width, usual_share)


def _compute_base_rate(examples: DataFrame) -> float:
    return (
        examples.agg(F.sum(col("weight") * col("toxic")) / F.sum("weight")).first()[0]
        or 0.0
    )


def _factorize_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each term and the index of one occurrence of each distinct term."""
    codes, uniques = pd.factorize(terms)
    unique_indices = np.empty_like(uniques)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def _pack_counts_by_shard(counts: pa.RecordBatch, width: int) -> pa.RecordBatch:
    first, last = _to_numpy_arrays(counts, "first", "last")
    return pack_by_shard(counts, first % width * width + last % width)


def _count_terms(batches: Batches, width: int) -> Batches:
    """Yield packed batches of per-class term counts and weighted document frequencies.

    ``texts`` is the total weight of the texts containing a term, and ``hits`` is the weight of the toxic ones.
    ``first`` and ``last`` hold (history, word) for a bigram, (stem, word) for a word and (stem, stem) for a stem.
    Most words and stems recur in the next batch, so their counts are buffered and merged before being emitted.
    """
    buffers = {_STEM: [], _WORD: []}
    for batch in split_batches(batches, "words"):
        text_ids, codes, word_hashes, stem_hashes = _hash_words(batch["words"])
        labels, histories, tokens = (
            batch["toxic"].to_numpy()[text_ids],
            np.roll(word_hashes[codes], 1),
            word_hashes[codes],
        )
        (stem_codes, unique_stems), (bigram_codes, bigram_indices) = pd.factorize(
            stem_hashes
        ), _factorize_terms(histories << 1 ^ tokens)
        for kind, term_codes, first, last in [
            (_STEM, stem_codes[codes], unique_stems, unique_stems),
            (_WORD, codes, stem_hashes, word_hashes),
            (_PAIR, bigram_codes, histories[bigram_indices], tokens[bigram_indices]),
        ]:
            occurrences = np.sort(text_ids << 32 | term_codes)
            unique_occurrences = occurrences[find_run_boundaries(occurrences)[:-1]]
            text_weights, is_toxic = (
                values[unique_occurrences >> 32]
                for values in _to_numpy_arrays(batch, "weight", "toxic")
            )
            columns = [
                *[np.full(len(last), kind, np.int8), first, last],
                *[
                    np.bincount(
                        term_codes[labels == label], minlength=len(last)
                    ).astype(np.int32)
                    for label in (0, 1)
                ],
                *[
                    np.bincount(unique_occurrences & 0xFFFFFFFF, weights)
                    for weights in (text_weights * is_toxic, text_weights)
                ],
            ]
            counts = pa.record_batch(
                columns, names=["kind", "first", "last", *_MEASURES]
            )
            if kind == _PAIR:
                yield _pack_counts_by_shard(counts, width)
                continue
            buffers[kind].append(counts)
            if sum(map(len, buffers[kind])) > _COUNTS_HELD:
                yield _pack_counts_by_shard(_merged(buffers[kind]), width)
                buffers[kind] = []
    yield from (
        _pack_counts_by_shard(_merged(buffer), width)
        for buffer in buffers.values()
        if buffer
    )


def _merged(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge counts of a single kind into one row per term, sorted for better compression."""
    counts = pa.concat_batches(partial_counts)
    first, last = _to_numpy_arrays(counts, "first", "last")
    codes, unique_indices = _factorize_terms(first << 1 ^ last)
    terms = {
        name: counts[name].take(unique_indices) for name in ("kind", "first", "last")
    }
    sums = {name: np.bincount(codes, counts[name].to_numpy()) for name in _MEASURES}
    return pa.record_batch(terms | sums).take(np.argsort(first[unique_indices]))


def _merge_counts(sides: ShardInputs, width: int) -> Batches:
    """Merge a shard's counts and yield one packed batch per ``kind``."""
    batches = [batch for _, side_batches in sides for batch in side_batches]
    for kind in {batch["kind"][0].as_py() for batch in batches}:
        merged = _merged(
            [batch for batch in batches if batch["kind"][0].as_py() == kind]
        )
        yield _pack_counts_by_shard(merged, width).append_column(
            "kind", pa.array([kind], pa.int32())
        )


def _select_unigram_counts(counts: pa.RecordBatch) -> pa.RecordBatch:
    return counts.select(["first", "last", "hits", "texts"]).rename_columns(
        ["stem", "word", "hits", "texts"]
    )


def _aggregate_word_stats(counts: _TermCounts) -> DataFrame:
    """Return each word's counts together with its aggregated bigram statistics.

    Per class, ``total`` and ``kinds`` are the total and distinct counts of bigrams starting with the word, and
    ``followed`` is its continuation count (the number of distinct histories it follows). ``both`` is the continuation
    count pooled over both classes.
    """
    shards = counts.width**2
    bigrams = counts.of_kind(_PAIR)

    def aggregate_bigrams(rows: pa.RecordBatch, by: str) -> pa.RecordBatch:
        (codes, words), class_counts = pd.factorize(
            rows[by].to_numpy()
        ), _to_numpy_arrays(rows, "ordinary", "toxic")
        measures = [
            *[n > 0 for n in class_counts],
            *(class_counts if by == "first" else [None]),
        ]
        sums = {
            str(i): np.bincount(codes, measure).astype(np.int64)
            for i, measure in enumerate(measures)
        }
        return pack_by_shard(pa.record_batch({"word": words, **sums}), words % shards)

    def build_class_array(non_toxic: np.ndarray, toxic: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.arange(len(toxic) + 1) * 2, np.column_stack([non_toxic, toxic]).ravel()
        )

    def merge_stats(sides: ShardInputs) -> Batches:
        words, *partial_stats = [
            pa.concat_batches(list(batches)) for _, batches in sides
        ]
        word_index = pd.Index(words["last"].to_numpy())
        sums = []
        for batch in partial_stats:
            positions = word_index.get_indexer(batch["word"].to_numpy())
            sums.append(
                [
                    np.bincount(positions, measure, len(words)).astype(np.int64)
                    for measure in batch.columns[1:]
                ]
            )
        (*continuation_counts, pooled_counts), history_stats = sums
        columns = [
            build_class_array(*continuation_counts),
            pooled_counts,
            build_class_array(*history_stats[:2]),
            build_class_array(*history_stats[2:]),
        ]
        yield pa.record_batch(
            [*_select_unigram_counts(words).columns, *columns],
            names=schema.split()[::2],
        )

    schema = f"{_SINGLES}, followed array<long>, both long, kinds array<long>, total array<long>"
    word_counts = map_packed_batches(
        counts.of_kind(_WORD),
        lambda rows: pack_by_shard(rows, rows["last"].to_numpy() % shards),
        PACKED_BATCH_SCHEMA,
    )
    bigram_stats = [
        map_packed_batches(
            bigrams, partial(aggregate_bigrams, by=by), PACKED_BATCH_SCHEMA
        )
        for by in ("last", "first")
    ]
    return map_shards([word_counts, *bigram_stats], merge_stats, schema)


def _fit_language_models(
    counts: _TermCounts, prior_texts: float, common_terms: int, folder: str
) -> KneserNey:
    """Fit both language models from term counts and write their table under ``folder``."""
    spark = counts.parcels.sparkSession
    buckets = counts.buckets
    width = counts.width
    shards = counts.width**2

    def shard_rows(rows: DataFrame, by: str, num_shards: int) -> DataFrame:
        def pack_batches(batches: Batches) -> Batches:
            for batch in coalesce_batches(batches):
                yield pack_by_shard(batch, batch[by].to_numpy() % num_shards)

        return rows.mapInArrow(pack_batches, PACKED_BATCH_SCHEMA)

    def count_by_doc_freq(entries: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(entries["texts"], return_counts=True)), names=["texts", "n"]
        )

    def select_common_terms(entries: pa.RecordBatch) -> pa.RecordBatch:
        return entries.select(["term", "evidence"]).filter(
            pc.greater(entries["texts"], doc_freq_cutoff)
        )

    with staging(spark, "toxicity") as stage:
        with staging(spark, "toxicity") as temp_stage:
            unigrams, vocabulary = _smooth_counts(counts, prior_texts, temp_stage)
            terms = buckets.store(
                buckets.shuffle(shard_rows(unigrams, "term", shards)), folder
            )
            histories = stage(
                shard_rows(vocabulary.select("word", "total", "kinds"), "word", width)
            )
            words = stage(
                shard_rows(vocabulary.select("word", "share", "lower"), "word", width)
            )
        shard_id = col("shard")
        replica_id = col("other")
        replica_ids = explode(sequence(lit(0), lit(width - 1)))
        replicated = [
            histories.withColumn("other", replica_ids).withColumn(
                "shard", shard_id * width + replica_id
            ),
            words.withColumn("other", replica_ids).withColumn(
                "shard", replica_id * width + shard_id
            ),
        ]
        score_shard = partial(
            _score_bigrams,
            usual_share=counts.usual_share,
            prior_texts=prior_texts,
            shards=shards,
        )
        for pass_filter in _build_pass_filters("shard", counts.parcels):
            inputs = [
                *(buckets.shuffle(df.where(pass_filter)) for df in replicated),
                counts.of_kind(_PAIR).where(pass_filter),
            ]
            scored_bigrams = buckets.map_shards(
                inputs, score_shard, PACKED_BATCH_SCHEMA
            )
            terms = terms.union(buckets.store(buckets.shuffle(scored_bigrams), folder))

    histogram = sorted(
        map_packed_batches(terms, count_by_doc_freq, "texts int, n long")
        .groupBy("texts")
        .sum("n")
        .collect()
    )[::-1]
    cumulative_counts = accumulate(n for _, n in histogram)
    doc_freq_cutoff = next(
        (
            doc_freq
            for (doc_freq, _), n in zip(histogram, cumulative_counts)
            if n > common_terms
        ),
        -1,
    )
    common = map_packed_batches(
        terms, select_common_terms, "term long, evidence double"
    ).toArrow()
    return KneserNey(
        terms, buckets, spark.sparkContext.broadcast(_sum_evidence_by_term(common))
    )


def _term_weight(
    deviation: Column | np.ndarray, usual_share: float
) -> Column | np.ndarray:
    """Compute a term's weight from the absolute ``deviation`` of its toxic rate from the base rate."""
    distance = deviation / max(usual_share, 1 - usual_share)
    return distance**TRUST_POWER / (
        distance**TRUST_POWER + (1 - distance) ** TRUST_POWER
    )


def _score_bigrams(
    sides: ShardInputs, usual_share: float, prior_texts: float, shards: int
) -> Batches:
    """Yield packed `KneserNey` entries for a shard's bigrams, using history and word stats from `_smooth_counts`."""
    tables = [pa.concat_batches(list(batches)) for _, batches in sides]
    if len(tables) < 3:
        return
    histories, words, bigrams = tables

    def split_by_class(values: pa.ListArray) -> np.ndarray:
        return values.flatten().to_numpy().reshape(-1, 2).T

    def compute_evidence(
        toxic_rate: np.ndarray, class_probs: np.ndarray | list[np.ndarray]
    ) -> np.ndarray:
        return _term_weight(abs(toxic_rate - usual_share), usual_share) * np.log(
            class_probs[1] / class_probs[0]
        )

    def interpolate(
        count: np.ndarray,
        total: np.ndarray,
        num_distinct: np.ndarray,
        backoff_prob: np.ndarray,
    ) -> np.ndarray:
        divisor = np.maximum(total, 1)
        backoff_weight = np.where(total > 0, num_distinct * DISCOUNT / divisor, 1.0)
        return (
            np.maximum(count - DISCOUNT, 0) / divisor[history_indices]
            + backoff_weight[history_indices] * backoff_prob[word_indices]
        )

    history_hashes, word_hashes, *class_counts, toxic_doc_freqs, doc_freqs = (
        _to_numpy_arrays(bigrams, "first", "last", *_MEASURES)
    )
    history_indices = pd.Index(histories["word"].to_numpy()).get_indexer(history_hashes)
    word_indices = pd.Index(words["word"].to_numpy()).get_indexer(word_hashes)
    word_toxic_rates = words["share"].to_numpy()
    backoff_probs = split_by_class(words["lower"])
    bigram_probs = list(
        map(
            interpolate,
            class_counts,
            split_by_class(histories["total"]),
            split_by_class(histories["kinds"]),
            backoff_probs,
        )
    )
    bigram_evidence = compute_evidence(
        (toxic_doc_freqs + prior_texts * word_toxic_rates[word_indices])
        / (doc_freqs + prior_texts),
        bigram_probs,
    )
    terms = history_hashes << 1 ^ word_hashes
    evidence = (
        bigram_evidence
        - compute_evidence(word_toxic_rates, backoff_probs)[word_indices]
    )
    entries = {
        "term": terms,
        "evidence": evidence,
        "texts": doc_freqs.round().astype(np.int32),
    }
    yield pack_by_shard(pa.record_batch(entries), terms % shards)


def _smooth_counts(
    counts: _TermCounts, prior_texts: float, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Apply interpolated Kneser-Ney smoothing per class; return `KneserNey` stem and word entries, and the vocabulary.

    Each class's bigrams back off to its continuation counts (the number of distinct histories a word follows), factored
    as P(stem) * P(word | stem). Each factor backs off to the continuation counts pooled over both classes, plus one per
    stem for unseen words, so no probability is zero. A stem's evidence is that of an unseen word with that stem.
    """

    def build_class_array(name: str, value_fn: Callable[[int], Column]) -> Column:
        return array(*[value_fn(label) for label in (0, 1)]).alias(name)

    def discounted_prob(count: Column, total: Column | int) -> Column:
        return zeroifnull(try_divide(greatest(count - DISCOUNT, lit(0.0)), lit(total)))

    def backoff_weight(num_distinct: Column | int, total: Column | int) -> Column:
        return coalesce(try_divide(lit(num_distinct) * DISCOUNT, lit(total)), lit(1.0))

    def build_count_aggs(
        class_counts: Column, prefix: str = ""
    ) -> tuple[Column, Column]:
        total = build_class_array(
            f"{prefix}total", lambda label: zeroifnull(F.sum(class_counts[label]))
        )
        return total, build_class_array(
            f"{prefix}kinds", lambda label: count_if(class_counts[label] > 0)
        )

    def smooth_toxic_rate(prior: Column | float) -> Column:
        return (col("hits") + prior_texts * prior) / (col("texts") + prior_texts)

    def compute_evidence(
        toxic_rate: Column, prob_fn: Callable[[int], Column]
    ) -> Column:
        return _term_weight(F.abs(toxic_rate - base_rate), base_rate) * log(
            prob_fn(1) / prob_fn(0)
        )

    def select_entries(rows: DataFrame, term: Column, evidence: Column) -> DataFrame:
        return rows.select(
            term.alias("term"),
            evidence.alias("evidence"),
            F.round("texts").cast("int").alias("texts"),
        )

    base_rate = counts.usual_share
    continuation_counts = col("followed")
    words = stage(_aggregate_word_stats(counts))
    stem_stats = words.groupBy("stem").agg(
        *build_count_aggs(continuation_counts, "stem_"),
        (F.sum("both") + 1).alias("stem_both"),
    )
    stems = map_packed_batches(
        counts.of_kind(_STEM), _select_unigram_counts, _SINGLES
    ).drop("word")
    # The stored size of packed batches is a poor estimate of their unpacked size, so prevent an automatic broadcast.
    stems = stage(
        stems.withColumn("stem_share", smooth_toxic_rate(base_rate)).join(
            stem_stats.hint("merge"), "stem"
        )
    )
    global_stats = stems.agg(
        *build_count_aggs(col("stem_total")), F.sum("stem_both").alias("both")
    ).first()

    def continuation_prob(
        label: int, class_count: Column, pooled_count: Column
    ) -> Column:
        stem_total = col("stem_total")[label]
        class_total = global_stats["total"][label]
        stem_pooled_count = col("stem_both")
        stem_prob = discounted_prob(stem_total, class_total) + backoff_weight(
            global_stats["kinds"][label], class_total
        ) * stem_pooled_count / lit(global_stats["both"])
        return stem_prob * (
            discounted_prob(class_count, stem_total)
            + backoff_weight(col("stem_kinds")[label], stem_total)
            * pooled_count
            / stem_pooled_count
        )

    stem_evidence = compute_evidence(
        col("stem_share"), lambda label: continuation_prob(label, lit(0), lit(1))
    )
    vocabulary = stage(
        skew_join(
            words, _as_lookup_table(stems).drop("hits", "texts"), ["stem"]
        ).select(
            *["word", "texts", "total", "kinds"],
            smooth_toxic_rate(col("stem_share")).alias("share"),
            build_class_array(
                "lower",
                lambda label: continuation_prob(
                    label, continuation_counts[label], col("both")
                ),
            ),
            stem_evidence.alias("of_stem"),
        )
    )
    backoff_probs = col("lower")
    word_evidence = compute_evidence(col("share"), lambda label: backoff_probs[label])
    word_entries = select_entries(
        vocabulary, col("word"), word_evidence - col("of_stem")
    )
    return (
        select_entries(stems, col("stem"), stem_evidence).union(word_entries),
        vocabulary,
    )


def _fit_logistic_regression(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept using Newton's method. Light L2 regularization keeps them finite."""
    if not labels.any():
        return 0.0, -np.inf
    features = np.column_stack([margins, np.ones(len(margins))])
    penalty = _PENALTY * np.eye(2)

    def loss(coefs: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, features @ coefs * (1 - 2 * labels))
            + coefs @ penalty @ coefs / 2
        )

    coefs, improvement = np.zeros(2), np.inf
    while improvement > 1e-9:
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (weights * (probs - labels)) + penalty @ coefs
        step = np.linalg.solve(
            features.T * (weights * probs * (1 - probs)) @ features + penalty, gradient
        )
        while (improvement := loss(coefs) - loss(coefs - step)) < 0:
            step /= 2
        coefs -= step
    slope, intercept = coefs.round(4).tolist()
    return slope, intercept
