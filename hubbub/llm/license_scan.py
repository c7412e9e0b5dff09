"""License notice detection using an exact set-similarity join between text blocks and license templates.

A block matches a template if it contains a given fraction of the template's distinct words. With words ordered by
corpus frequency, a matching block must contain one of the template's few rarest words, its *prefix*. Candidate blocks
are generated only around prefix words, and cheap length and positional filters run before verification. The filters
cause no false negatives, and only candidates are shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_size,
    broadcast,
    ceil,
    col,
    collect_set,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    zeroifnull,
)

from hubbub.llm.corpus import join_results_to_docs, select_keyed_texts
from hubbub.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate

# A word is a run of anything except ASCII control characters, spaces, punctuation and capitals (lowercased beforehand).
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_PREFIX_SCHEMA = (
    "word string, label string, tokens array<string>, needed int, tokens_after int, stride int, width int, "
    "phrase array<string>, place_in_phrase int"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return the license matches for each row. Null and empty texts have no words and no matches.

    The columns are ``doc_id``, ``n_words``, ``labels`` (sorted labels of templates whose containment in some block
    reaches ``threshold``), ``score`` (the highest such containment, or 0) and ``places`` (the ``start`` word offset and
    ``label`` of every exact phrase match, in order). See `compute_block_shape` for how blocks are defined.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    tokenized = select_keyed_texts(docs).select(
        "key", regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words")
    )
    words = tokenized.select("*", posexplode_outer("words").alias("place", "word"))
    word_order = _sort_words_by_frequency(words, templates)

    # Keep each document's first word so that documents without candidates still appear in the output.
    prefix_index = broadcast(
        _build_prefix_index(docs.sparkSession, templates, word_order, threshold)
    )
    probes = words.join(prefix_index, "word", "left").filter(
        col("label").isNotNull() | (zeroifnull("place") == 0)
    )
    is_match = col("containment").isNotNull()
    phrase_match = when(is_match & col("start").isNotNull(), struct("start", "label"))
    findings = (
        _score_candidate_blocks(probes, word_order)
        .groupBy("key")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            sort_array(collect_set(when(is_match, col("label")))).alias("labels"),
            zeroifnull(F.max("containment")).alias("score"),
            sort_array(collect_set(phrase_match)).alias("places"),
        )
    )
    return join_results_to_docs(docs, findings)


def tokenize_template(template: LicenseTemplate) -> list[str]:
    """Split a template into words using the same tokenization as for documents."""
    return re.findall(
        WORD_PATTERN,
        template.text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def compute_block_shape(n_words: int) -> tuple[int, int]:
    """Return the stride and width, in words, of the blocks compared with a template of ``n_words`` words.

    Blocks overlap enough for a notice to fit entirely in one block, even with 25% extra words inserted.
    """
    stride = max(n_words // 2, 1)
    return stride, n_words + n_words // 4 + stride - 1


def _sort_words_by_frequency(
    words: DataFrame, templates: Sequence[LicenseTemplate]
) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency. Other words cannot contribute to an overlap."""
    vocabulary = sorted(
        {word for template in templates for word in tokenize_template(template)}
    )
    if not vocabulary:
        raise ValueError("the templates have no words")
    word_counts = dict(
        words.filter(col("word").isin(vocabulary)).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: word_counts.get(word, 0))


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    word_order: list[str],
    threshold: float,
) -> DataFrame:
    """Build one row per template and prefix word. A block with no prefix word cannot reach the threshold."""
    rows = []
    for template in templates:
        words = tokenize_template(template)
        tokens = sorted(set(words), key=word_order.index)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        stride, width = compute_block_shape(len(words))
        rows += [
            {
                "word": word,
                "label": template.label,
                "tokens": tokens,
                "needed": min_overlap,
                "tokens_after": len(tokens) - rank,
                "stride": stride,
                "width": width,
                "phrase": words if template.phrase else None,
                "place_in_phrase": words.index(word),
            }
            for rank, word in enumerate(tokens[: len(tokens) - min_overlap + 1], 1)
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), _PREFIX_SCHEMA)


def _score_candidate_blocks(probes: DataFrame, word_order: list[str]) -> DataFrame:
    """Score each block around a probe word, setting ``containment`` for matches and ``start`` for exact phrases."""
    position, stride, width, min_overlap = map(
        col, ("place", "stride", "width", "needed")
    )
    first_block = ceil(greatest(position - width + 1, lit(0)) / stride)
    blocks = probes.withColumn(
        "block", explode_outer(sequence(first_block, floor(position / stride)))
    )
    block_words = F.slice("words", (col("block") * stride + 1).cast("int"), width)
    blocks = blocks.withColumn("held", array_intersect(lit(word_order), block_words))

    length_filter = size("held") >= min_overlap
    # If the probe is the rarest word shared by the block and template, only words ranked after it can add to the overlap.
    positional_filter = (
        1 + least("tokens_after", size("held") - array_position("held", col("word")))
        >= min_overlap
    )
    overlap = size(array_intersect("tokens", "held"))
    start = position - col("place_in_phrase")
    is_exact_phrase = when(
        start >= 0, F.slice("words", start + 1, array_size("phrase")) == col("phrase")
    )
    return blocks.select(
        "key",
        "label",
        size("words").alias("n_words"),
        when(
            length_filter & positional_filter & (overlap >= min_overlap),
            overlap / size("tokens"),
        ).alias("containment"),
        when(is_exact_phrase, start.cast("long")).alias("start"),
    )
