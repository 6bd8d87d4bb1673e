import random
import re
import textwrap
from bisect import bisect_left
from itertools import accumulate

import pytest

from edgemate.llm import queries, scan_licenses
from edgemate.llm.license_templates import DEFAULT_TEMPLATES, MIT_TEXT, Template
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents,
    ngrams,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
    terms,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def dice(a, b):
    a, b = (set(ngrams(terms(text), 2)) for text in (a, b))
    return 2 * len(a & b) / (len(a) + len(b))


def scan(spark, texts, *options):
    return (
        scan_licenses(make_documents(spark, enumerate(texts)), *options)
        .orderBy("doc_id")
        .collect()
    )


def test_embedded_template_matches_only_its_own_license(spark):
    texts = [
        f"{make_prose(1, 30)}.\n{template.text}\n{make_prose(2, 30)}"
        for template in DEFAULT_TEMPLATES
    ]
    for row, template in zip(scan(spark, texts), DEFAULT_TEMPLATES, strict=True):
        expected = template.license, 1.0, 30, len(terms(template.text))
        assert [tuple(match) for match in row.matches] == [expected]


def test_detects_notice_inside_longer_sentence(spark):
    # These notices are synthetic test data.
    expected = {
        "This project is licensed under the MIT License.": ("MIT", 1.0, 3, 5),
        "Copyright 2020 Acme, all rights reserved": (
            "LicenseRef-All-Rights-Reserved",
            1.0,
            3,
            3,
        ),
        "The photo is released under CC BY-SA 4.0 by its author": (
            "CC-BY-SA-4.0",
            1.0,
            3,
            7,
        ),
    }
    *rows, unrelated = scan(
        spark, [*expected, "The pub is licensed under the local by-laws"]
    )
    assert [list(map(tuple, row.matches)) for row in rows] == [
        [m] for m in expected.values()
    ]
    assert unrelated.license is None


def test_requires_exact_license_name_and_version(spark):
    # These notices are synthetic test data. The last five name licenses that have no template.
    expected = {
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "This work is licensed under the GNU General Public License, version 1": "GPL-1.0",
        "This work is licensed under the GNU General Public License, version 3.0": "GPL-3.0",
        "This work is licensed under the Mozilla Public License, version 1.1": "MPL-1.1",
        "This work is licensed under the Apache License, Version 1.1": "Apache-1.1",
        "// SPDX-License-Identifier: MIT": "MIT",
        "Shared under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 4": None,
        "This work is licensed under the GNU General Public License, version 2.5": None,
        "This work is licensed under the Apache License, Version 1.0": None,
        "This work is licensed under CC BY-NC-SA 3.0": None,
        "SPDX-License-Identifier: BSD-4-Clause": None,
    }
    assert [row.license for row in scan(spark, expected)] == list(expected.values())


def reference_matches(text, templates, threshold):
    """Match every template against every candidate passage, treating each line as a segment."""
    tokens, matches = text.split(), []
    bounds = [0, *accumulate(len(line.split()) for line in text.split("\n"))]
    for name, template_text, required in templates:
        template_bigrams, length, spans = (
            set(ngrams(template_text.split(), 2)),
            len(template_text.split()),
            [],
        )
        for hit in (
            i
            for i, bigram in enumerate(ngrams(tokens, 2))
            if bigram in template_bigrams
        ):
            start, stop = max(bound for bound in bounds if bound <= hit), min(
                hit + length, len(tokens)
            )
            end_idx = bisect_left(bounds, min(start + length, len(tokens)))
            spans += [
                (start, bounds[end_idx - 1]),
                (start, bounds[end_idx]),
                (max(stop - length, 0), stop),
            ]
        candidates = [(0,)]
        for start, stop in spans:
            span_bigrams = set(ngrams(tokens[start:stop], 2))
            shared = 2 * len(span_bigrams & template_bigrams)
            total = len(span_bigrams) + len(template_bigrams)
            if span_bigrams.issuperset(required):
                candidates.append((shared / total, -start, 2 * shared - total, stop))
        if max(candidates)[0] >= threshold:
            score, neg_start, net_overlap, stop = max(candidates)
            matches.append((-net_overlap, -score, -neg_start, name, stop))
    for match in sorted(matches):
        _, score, start, name, stop = match
        if not any(x[2] < stop and start < x[4] and x[:4] < match[:4] for x in matches):
            yield name, -score, start, stop - start


def test_scan_matches_brute_force_reference(spark):
    rng = random.Random(0)

    def make_line(min_words):
        return " ".join(rng.choices("abcde", k=rng.randint(min_words, 8)))

    template_texts = [make_line(3) for _ in range(8)]
    templates = [
        Template(f"t{n}", text, (text[:3],) * (n % 2))
        for n, text in enumerate(template_texts)
    ]
    templates.append(Template("a twin", template_texts[0]))
    texts = [
        "\n".join(make_line(1) for _ in range(rng.randint(1, 4))) for _ in range(400)
    ]
    expected = [list(reference_matches(text, templates, 0.6)) for text in texts]
    assert [
        list(map(tuple, row.matches)) for row in scan(spark, texts, templates, 0.6)
    ] == expected
    assert 100 < sum(map(bool, expected)) < 380


def test_dice_score_ignores_formatting_and_spelling_variants_but_penalizes_edits(spark):
    variant = MIT_TEXT.upper().replace("LICENSE", "LICENCE")
    comment = textwrap.indent(textwrap.fill(variant, 30), "# ")
    edited = re.sub("free of charge|MERCHANTABILITY", "as it suits us", MIT_TEXT)
    comment_row, edited_row, truncated_row = scan(
        spark, [comment, edited, MIT_TEXT[: len(MIT_TEXT) // 2]]
    )
    assert (comment_row.license, comment_row.dice) == ("MIT", 1.0)
    assert (edited_row.license, edited_row.dice) == (
        "MIT",
        pytest.approx(dice(edited, MIT_TEXT)),
    )
    assert truncated_row.license is None


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_filter_has_no_false_negatives(spark, threshold):
    tokens = [f"w{n}" for n in range(100)]
    template = " ".join(tokens[:31])
    texts = [" ".join(tokens[:n]) for n in range(1, 100)]
    rows = scan(
        spark, texts, [Template("own", template), Template("short", "w1")], threshold
    )
    scores = (1.0 if template in text else dice(text, template) for text in texts)
    assert [row.dice for row in rows] == [s if s >= threshold else None for s in scores]


def test_detects_multiple_licenses_at_end_of_long_text(spark):
    text = f"{LONG_TEXT}. All rights reserved. Released under the ISC License. {make_prose(1, 9)}"
    (row,) = scan(spark, [text])
    assert [match.license for match in row.matches] == [
        "ISC",
        "LicenseRef-All-Rights-Reserved",
    ]


def test_query_detects_all_notices_with_few_false_positives(spark, corpus_dir, corpus):
    rows = queries.document_licenses(spark, corpus_dir).collect()
    true_positives = 0
    false_positives = 0
    for row in rows:
        lines = corpus[row.doc_id]["text"].split("\n")
        expected = {NOTICES[line] for line in lines if line in NOTICES}
        assert expected <= {match.license for match in row.matches}
        true_positives += bool(expected)
        false_positives += bool(row.matches and not expected)
    assert len(rows) == len(corpus) and true_positives > 10 * false_positives


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    no_match = [(None, None, [])]
    assert collect_sorted_rows(
        scan_licenses(odd_docs).drop("doc_id")
    ) == no_match * len(make_edge_case_rows())
    assert [tuple(row)[1:] for row in scan(spark, [MIT_TEXT], [])] == no_match
    assert scan_licenses(no_docs).isEmpty()
