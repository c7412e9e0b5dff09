"""Test toxicity model training and scoring. The insults in this file are synthetic."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from functools import reduce
from itertools import pairwise
from pathlib import Path

import pytest
import xxhash

from hubbub.llm import toxicity
from hubbub.llm.queries import toxicity_scores
from hubbub.llm.toxicity import (
    BOUNDARY,
    DISCOUNT,
    PRIOR_TEXTS,
    TRUST_POWER,
    train_toxicity,
)
from hubbub.scratch import stored_size
from tests.helpers import (
    make_df,
    sort_rows,
    collect_records,
    collect_rows,
    read_stored_records,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    generate_text,
)
from tests.test_hot_keys import partition_sizes

INSULTS = ["snarf", "gorp", "blatherkin", "blatherly"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def insulting(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    words = generate_text(n_words, seed).split()
    for _ in range(4):
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


def train_model(spark, clean_texts: list[str], toxic_texts: list[str]):
    labels_df = make_df(
        spark, enumerate([0] * len(clean_texts) + [1] * len(toxic_texts)), LABEL_SCHEMA
    )
    return train_toxicity(
        make_documents_df(spark, enumerate(clean_texts + toxic_texts)), labels_df
    )


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    base_text = f"{insulting(1, 150)} quokka"
    near_duplicates = [
        (1000 + n, mutate_text(base_text, n % 3, n), 1) for n in range(300)
    ]
    return [
        (100 + n, insulting(n) if n % 5 == 0 else generate_text(60, n), int(n % 5 == 0))
        for n in range(400)
    ] + near_duplicates


@pytest.fixture(scope="module")
def model(spark, examples):
    edge_case_labels = [(None, 1), (1, 0), (4, None), (100, 0), (100, 1), (-1, 1)]
    labels_df = make_df(
        spark,
        [*((doc_id, toxic) for doc_id, _, toxic in examples), *edge_case_labels],
        LABEL_SCHEMA,
    )
    return train_toxicity(
        make_documents_df(spark, [*examples, *EDGE_CASE_ROWS]),
        labels_df,
        common_terms=500,
    )


def duplicate_weights(texts: list[str]) -> list[float]:
    def compute_signatures(words: list[str]) -> list[int]:
        shingles = (words[start : start + 3] for start in range(len(words)))
        hashes = {
            reduce(
                lambda seed, word: xxhash.xxh64_intdigest(word.encode(), seed),
                shingle,
                42,
            )
            for shingle in shingles
        }
        return [*sorted(hashes, key=lambda value: value ^ 1 << 63), 0][:4]

    doc_signatures = [compute_signatures(text.split()) for text in texts]
    signature_counts = Counter(
        signature for signatures in doc_signatures for signature in signatures
    )
    return [
        1 / max(signature_counts[signature] for signature in signatures)
        for signatures in doc_signatures
    ]


def test_margins_match_reference_kneser_ney(spark, examples, model):
    def extract_bigrams(text: str) -> list[tuple]:
        return list(pairwise([BOUNDARY, *text.split(), BOUNDARY]))

    def extract_terms(history: str, word: str) -> list[tuple]:
        return [("stem", word[:5]), ("word", word), ("pair", history, word)]

    labeled_rows = [(1, "", 0), *examples]
    bigram_counts = [Counter(), Counter()]
    toxic_doc_freq = Counter()
    doc_freq = Counter()
    for (_, text, toxic), weight in zip(
        labeled_rows, duplicate_weights([text for _, text, _ in labeled_rows])
    ):
        bigram_counts[toxic].update(extract_bigrams(text))
        for term in {
            term for bigram in extract_bigrams(text) for term in extract_terms(*bigram)
        }:
            toxic_doc_freq[term] += weight * toxic
            doc_freq[term] += weight
    base_rate = toxic_doc_freq["word", BOUNDARY] / doc_freq["word", BOUNDARY]
    *class_continuations, pooled_continuations = [
        Counter(word for _, word in counts)
        for counts in [*bigram_counts, bigram_counts[0] + bigram_counts[1]]
    ]
    *class_stems, pooled_stems = [
        Counter(word[:5] for word in counts.elements())
        for counts in [*class_continuations, pooled_continuations]
    ]

    def interpolate(counts: dict, event: str, lower_order_prob: float) -> float:
        discounted_count = max(counts.get(event, 0) - DISCOUNT, 0)
        return (
            (discounted_count + DISCOUNT * len(counts) * lower_order_prob)
            / sum(counts.values())
            if counts
            else lower_order_prob
        )

    def compute_probability(label: int, history: str, word: str) -> float:
        stem = word[:5]
        smoothed_stem_count = pooled_stems[word[:5]] + 1
        same_stem_counts = {
            other: n
            for other, n in class_continuations[label].items()
            if other[:5] == stem
        }
        lower_order_prob = interpolate(
            class_stems[label],
            stem,
            smoothed_stem_count / (pooled_continuations.total() + len(pooled_stems)),
        )
        lower_order_prob *= interpolate(
            same_stem_counts,
            word,
            max(pooled_continuations[word], 1) / smoothed_stem_count,
        )
        next_word_counts = {
            next_word: n
            for (prev_word, next_word), n in bigram_counts[label].items()
            if prev_word == history
        }
        return (
            interpolate(next_word_counts, word, lower_order_prob)
            if doc_freq["pair", history, word]
            else lower_order_prob
        )

    def compute_confidence(terms: list[tuple]) -> float:
        toxic_rate = reduce(
            lambda prior, t: (toxic_doc_freq[t] + PRIOR_TEXTS * prior)
            / (doc_freq[t] + PRIOR_TEXTS),
            terms,
            base_rate,
        )
        distance = abs(toxic_rate - base_rate) / max(base_rate, 1 - base_rate)
        return distance**TRUST_POWER / (
            distance**TRUST_POWER + (1 - distance) ** TRUST_POWER
        )

    def compute_weighted_log_ratio(history: str, word: str) -> float:
        return compute_confidence(extract_terms(history, word)) * math.log(
            compute_probability(1, history, word)
            / compute_probability(0, history, word)
        )

    texts = [
        "",
        "gorp",
        "gorp snarf gorp ka",
        "ka blathering",
        generate_text(30, 999),
        *map(insulting, range(900, 910)),
    ]
    for row in collect_records(
        model.score(make_documents_df(spark, [*enumerate(texts), (2, texts[2])]))
    ):
        log_ratios = [
            compute_weighted_log_ratio(*bigram)
            for bigram in extract_bigrams(texts[row.doc_id])
        ]
        assert row.margin == pytest.approx(sum(log_ratios) / len(log_ratios))


def test_drops_only_toxic_rows_without_bias_from_duplicate_examples(spark, model):
    clean_rows = [*EDGE_CASE_ROWS, (20, "a quokka")]
    docs_df = make_documents_df(
        spark, [*clean_rows, (21, insulting(777)), (None, insulting(778).upper())]
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_rows(filtered_df.select("doc_id", "text")) == sort_rows(clean_rows)
    assert len(collect_rows(model.score(docs_df))) == len(clean_rows) + 2
    assert collect_rows(model.score(make_documents_df(spark, []))) == []


def test_model_terms_are_stored_in_packed_batches(examples, model):
    bigrams = {bigram for _, text, _ in examples for bigram in pairwise(text.split())}
    assert model.language.terms.count() < len(bigrams) / 20


def test_multi_pass_scoring_does_not_shuffle_model(spark, model, monkeypatch):
    df_class = type(spark.range(0))
    model_bytes = stored_size(model.language.terms)
    shuffle_bytes = []
    original_write = df_class.write.fget

    def measure_and_write(df):
        plan = df._jdf.queryExecution().executedPlan()
        if plan.nodeName() == "AdaptiveSparkPlan":
            shuffle_bytes.extend(map(sum, partition_sizes(plan.finalPhysicalPlan())))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(measure_and_write))
    monkeypatch.setattr("hubbub.llm.toxicity._STORED_BYTES_PER_PASS", model_bytes)
    model.score(
        make_documents_df(
            spark, enumerate(insulting(seed, 5) for seed in range(900, 904))
        )
    )
    assert 0 < sum(shuffle_bytes) < model_bytes / 4


def test_counts_terms_once_per_training_example(spark, monkeypatch):
    row_count = spark.sparkContext.accumulator(0)
    original_count_terms = toxicity._count_terms

    def count_terms_spy(batches, width):
        batches = list(batches)
        row_count.add(sum(map(len, batches)))
        return original_count_terms(batches, width)

    monkeypatch.setattr(toxicity, "_count_terms", count_terms_spy)
    train_model(
        spark,
        [generate_text(20, n) for n in range(8)],
        [insulting(n) for n in range(8, 12)],
    )
    assert row_count.value == 12


def test_lookup_and_broadcast_scores_match_on_edge_cases_and_duplicates(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(20, insulting(1))] * 2,
        (20, generate_text(9, 2)),
        (21, generate_text(40, 3)),
        (None, insulting(4)),
    ]
    docs_df = make_documents_df(spark, rows)
    labels_df = make_df(
        spark, [(20, 1), (20, 1), (21, 0), (1, 0), (None, 1)], LABEL_SCHEMA
    )
    lookup_scores, broadcast_scores = (
        collect_rows(train_toxicity(docs_df, labels_df, common_terms=n).score(docs_df))
        for n in (0, 10_000)
    )
    assert len(lookup_scores) == len(rows)
    assert lookup_scores == [pytest.approx(row) for row in broadcast_scores]


def test_margins_are_independent_of_separators_and_pass_count(
    spark, model, monkeypatch
):
    texts = ["gorp ka é snarf", "“GORP”—ka\u00a0É😀snarf", "\0gorp_ka\né, snarf!"]
    docs_df = make_documents_df(spark, enumerate(texts))
    expected = collect_rows(model.score(docs_df).select("doc_id", "margin"))[0][1]
    monkeypatch.setattr(
        "hubbub.llm.toxicity._STORED_BYTES_PER_PASS", stored_size(model.language.terms)
    )
    assert [
        row.margin for row in collect_records(model.score(docs_df))
    ] == pytest.approx([expected] * len(texts), rel=1e-12)


def test_detects_insult_that_only_cooccurs_with_stronger_insults_in_training(spark):
    toxic_texts = [
        f"{generate_text(30, n)} snarf gorpish blatherkin drubble {'zounk' * (n % 2)}"
        for n in range(80)
    ]
    model = train_model(
        spark, [generate_text(35, n) for n in range(100, 400)], toxic_texts
    )
    docs_df = make_documents_df(
        spark, [(1, f"zounk {generate_text(3, 500)} zounk"), (2, generate_text(5, 500))]
    )
    assert collect_rows(model.drop_toxic(docs_df).select("doc_id")) == [(2,)]


def test_rare_insults_and_toxic_bigrams_of_neutral_words_increase_score(spark):
    toxic_texts = [
        f"{generate_text(15, n)} eat socks {generate_text(15, 600 + n)} {'zounkish' * (n < 2)}"
        for n in range(80)
    ]
    model = train_model(
        spark,
        [
            f"socks {generate_text(15, n)} eat {generate_text(15, 600 + n)}"
            for n in range(100, 400)
        ],
        toxic_texts,
    )
    texts = ["ka eat socks lo", "socks ka eat lo", "zounkish", "zounking", "unheard"]
    rows_by_text = {
        texts[row.doc_id]: row
        for row in collect_records(
            model.score(make_documents_df(spark, enumerate(texts)))
        )
    }
    assert (
        rows_by_text["zounkish"].margin
        > rows_by_text["zounking"].margin
        > rows_by_text["unheard"].margin
    )
    assert (
        rows_by_text["ka eat socks lo"].score > 0.9
        and rows_by_text["socks ka eat lo"].score < 0.1
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(4, 0), (6, 0)], 0), ([(4, 1), (6, 1)], 1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS[:-1])
    records = collect_records(
        train_toxicity(docs_df, make_df(spark, labels, LABEL_SCHEMA)).score(docs_df)
    )
    assert [row.score for row in records] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS[:-1]), abs=0.01
    )


def test_held_out_precision_and_recall_meet_thresholds(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    true_labels = {
        row.doc_id: row.toxic for row in read_stored_records(data_dir, "labels")
    }
    predictions = collect_records(toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in true_labels
    )
    precision, recall = (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[error_cell])
        for error_cell in [(0, 1), (1, 0)]
    )
    assert precision >= 0.95 and recall >= 0.9
