"""The license notices in these tests are synthetic and do not license anything."""

from __future__ import annotations

import pytest

from intentcast.llm import license_expressions as terms
from intentcast.llm.jobs import license_report
from intentcast.llm.licenses import scan_licenses
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    letter_words,
    read_sample_rows,
)


@pytest.mark.parametrize(
    "expression, postfix, level",
    [
        ("mit", "mit", terms.PERMISSIVE),
        (
            "mit or gpl-2.0+ and sspl-1.0",
            "mit gpl-2.0+ sspl-1.0 and or",
            terms.PERMISSIVE,
        ),
        (
            "(mit or gpl-2.0+) and sspl-1.0",
            "mit gpl-2.0+ or sspl-1.0 and",
            terms.LIMITED_USE,
        ),
        (
            "isc and gpl-2.0 with gcc-exception-3.1",
            "isc gpl-2.0 gcc-exception-3.1 with and",
            0.4,
        ),
        ("gpl-2.0 with other", "gpl-2.0 other with", terms.COPYLEFT),
        ("cc-by-nc-sa-4.0 */ or mit", "cc-by-nc-sa-4.0", terms.LIMITED_USE),
        ("licenseref-own\nor mit", "licenseref-own", terms.UNKNOWN),
        ("cc0-1.0) and more prose", "cc0-1.0", terms.PUBLIC_DOMAIN),
        pytest.param(
            "(" * 5000 + "mit" + ")" * 5000, "mit", terms.PERMISSIVE, id="deep"
        ),
    ],
)
def test_expressions_are_parsed_by_precedence_and_evaluated(expression, postfix, level):
    assert terms.parse(expression) == postfix.split()
    assert terms.evaluate(postfix.split())[0] == level


@pytest.mark.parametrize(
    "expression", ["", "or mit", "mit and", "(mit", "()", "mit or or isc"]
)
def test_rejects_incomplete_expression(expression):
    with pytest.raises(ValueError):
        terms.parse(expression)


def test_detects_and_scores_notices_and_spdx_tags(spark):
    cases = {
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc"], terms.LIMITED_USE),
        "GNU Lesser General Public License, version 3": (["lgpl"], terms.WEAK_COPYLEFT),
        "MIT\n  license. All rights reserved": (["mit", "reserved"], terms.RESERVED),
        "é // SPDX-License-Identifier: (CC-BY-NC-4.0 OR MIT)": (
            ["cc-by-nc-4.0", "mit"],
            0.1,
        ),
        "SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note": (["gpl-2.0"], 0.4),
        "SPDX-License-Identifier: (MIT OR\nISC License": (
            ["isc", "unknown"],
            terms.UNKNOWN,
        ),
        "We admit licenses by acc by-laws.": ([], 0.0),
    }
    rows = collect_by_id(scan_licenses(make_documents(spark, list(cases))))
    assert {row.text: (row.licenses, row.restriction) for row in rows.values()} == cases


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = corpora.make_df(
        spark, [(None, "an MIT license")] * 2, "doc_id long, text string"
    )
    first, second = scan_licenses(
        corpora.with_conflicting_columns(docs_df, "Findings", "licenses")
    ).collect()
    assert first == second
    assert (first.n_words, first.licenses, first.findings[0].start) == (3, ["mit"], 1)
    corpora.assert_conflicting_columns_preserved(first)


def test_report_baseline_phrase_positions_match_brute_force(
    spark, sample_dir, tmp_path
):
    texts = [
        doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += ["cc by cc_BY cc cc by-sa", "Lesser General Public License"]
    texts += ["all rights reserved " * 9000]
    data_dir = corpora.write_data_dir(
        tmp_path / "data", documents=list(enumerate(texts))
    )
    baseline_phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    rows = collect_by_id(license_report(spark, data_dir))
    for doc_id, text in enumerate(texts):
        words, row = letter_words(text), rows[doc_id]
        labels_by_start = {
            i: label
            for phrase, label in baseline_phrases.items()
            for i, word in enumerate(words)
            if phrase.startswith(word)
            and words[i : i + len(phrase.split())] == phrase.split()
        }
        match_stats = (
            len(labels_by_start),
            min(labels_by_start, default=None),
            max(labels_by_start, default=None),
        )
        assert row[1:6] == (
            len(words),
            *match_stats,
            ",".join(sorted(set(labels_by_start.values()))),
        )
        assert set(labels_by_start.values()) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
