from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from hubbub.llm.license_scan import (
    compute_block_shape,
    scan_licenses,
    tokenize_template,
)
from hubbub.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from hubbub.llm.queries import license_findings
from tests.helpers import sort_rows, collect_records, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    write_documents_table,
    generate_text,
    read_stored_texts,
)


def license_scan_reference(doc_id, text, templates, threshold) -> tuple:
    words = tokenize_template(LicenseTemplate("", text or ""))
    scores, phrase_matches = {}, set()
    for template in templates:
        tokens = tokenize_template(template)
        token_set, (stride, width) = set(tokens), compute_block_shape(len(tokens))
        max_overlap = max(
            (
                len(token_set.intersection(words[n : n + width]))
                for n in range(0, len(words), stride)
            ),
            default=0,
        )
        if max_overlap >= math.ceil(Fraction(str(threshold)) * len(token_set)):
            scores[template.label] = max(
                scores.get(template.label, 0), max_overlap / len(token_set)
            )
        if template.phrase:
            phrase_matches |= {
                (n, template.label)
                for n in range(len(words))
                if words[n : n + len(tokens)] == tokens
            }
    return (
        doc_id,
        len(words),
        sorted(scores),
        max(scores.values(), default=0.0),
        sorted(phrase_matches),
    )


def run_license_scan(spark, rows, *scan_args) -> list[tuple]:
    records = collect_records(scan_licenses(make_documents_df(spark, rows), *scan_args))
    return sort_rows(
        (r.doc_id, r.n_words, r.labels, r.score, [tuple(p.values()) for p in r.places])
        for r in records
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_filters_do_not_drop_matching_blocks(spark, threshold):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(40)]
    weights = [1 / (n + 1) for n in range(40)]
    templates = [
        LicenseTemplate(f"t{n}", " ".join(rng.choices(vocabulary, weights, k=n)), n < 5)
        for n in range(1, 25)
    ]
    rows = [
        (n, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(60))))
        for n in range(200)
    ]
    expected = sort_rows(
        license_scan_reference(*row, templates, threshold) for row in rows
    )
    assert run_license_scan(spark, rows, templates, threshold) == expected


def test_matches_brute_force_on_sample_and_edge_case_rows(spark, small_dir):
    rows = [*EDGE_CASE_ROWS, *read_stored_texts(small_dir)]
    assert run_license_scan(spark, rows) == sort_rows(
        license_scan_reference(*row, LICENSE_TEMPLATES, 0.9) for row in rows
    )
    assert run_license_scan(spark, []) == []


def test_counts_phrases_and_labels_reworded_notices(spark, tmp_path):
    rows = [
        (1, "CC-BY-NC, then Under the\nMIT License; cc by nc"),
        (
            2,
            f"{generate_text(30, 1)} Version 2 (Apache License) {generate_text(30, 2)}",
        ),
        (3, f"under the {generate_text(30, 3)} mit license"),
        (4, "under the MİT license"),
    ]
    assert collect_rows(
        license_findings(spark, write_documents_table(spark, rows, tmp_path))
    ) == [
        (1, 11, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (2, 64, 0, None, None, "", "apache-2", 1.0),
        (3, 34, 0, None, None, "", "", 0.0),
        (4, 4, 0, None, None, "", "", 0.0),
    ]
