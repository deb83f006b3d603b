from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from intentcast.llm.jobs import quality_report
from intentcast.llm.quality_rules import RULES, QualityRule, evaluate_quality
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_sample_rows,
    spaced_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_counts(text: str | None) -> tuple:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "A ", "b\n", "b\r\n", " \n", "#\t"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(200)
    ]
    rows = collect_by_id(evaluate_quality(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert tuple(
            rows[doc_id][name] for name in COUNT_COLUMNS
        ) == brute_force_counts(text)
    assert not any(rows[doc_id].kept for doc_id in range(4))


def test_each_rule_rejects_only_its_targeted_defect(spark):
    rng = random.Random(1)
    words = generate_text(rng, 80).split()
    lines = [generate_text(rng, 8) for _ in range(12)]
    failing_texts = {
        "length": "far too few words",
        "repeated_passages": " ".join(words + words[:20]),
        "word_length": " ".join(word * 3 if len(word) > 4 else word for word in words),
        "symbols": " ".join(f"#{word}" if len(word) > 4 else word for word in words),
        "wordless_tokens": " ".join(
            f"{word} {1000 + i}" for i, word in enumerate(words)
        ),
        "capitals": " ".join(words).upper(),
        "stutter": " ".join(f"{word} {word}" for word in words[:12]),
        "stop_words": " ".join(f"{word}x" for word in words),
        "repeated_lines": "\n".join(f"{line}\nread more" for line in lines),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    rows = collect_by_id(
        evaluate_quality(
            make_documents(spark, [*failing_texts.values(), "\n".join(lines)])
        )
    )
    assert list(failing_texts) == [rule.name for rule in RULES]
    assert [rows[i].failed_rules for i in range(len(failing_texts))] == [
        [name] for name in failing_texts
    ]
    assert rows[len(failing_texts)].kept


def test_threshold_is_inclusive(spark):
    repeated = "a b c d e x a b c d e".split()
    texts = [
        " ".join(repeated + [f"w{k}" for k in range(n_extra)]) for n_extra in (39, 38)
    ]
    rules = [QualityRule("repeats", "n_repeat_words", per="n_words", high=0.2)]
    rows = collect_by_id(evaluate_quality(make_documents(spark, texts), rules))
    assert (rows[0].kept, rows[1].kept) == (True, False)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = corpora.make_df(spark, [(None, "a b")] * 2, "doc_id long, text string")
    first, second = evaluate_quality(
        corpora.with_conflicting_columns(docs_df, "KEPT", "n_words")
    ).collect()
    assert first == second
    assert (first.doc_id, first.n_words, first.kept) == (None, 2, False)
    assert "KEPT" not in first.asDict()
    corpora.assert_conflicting_columns_preserved(first)


def test_rejects_rule_with_unknown_metric(spark):
    with pytest.raises(ValueError, match="n_verbs"):
        evaluate_quality(
            make_documents(spark, []), [QualityRule("verbs", "n_verbs", low=1)]
        )


def test_filter_plan_tokenizes_once_without_python_udfs_or_shuffles(spark, sample_dir):
    plan = corpora.get_physical_plan(quality_report(spark, sample_dir).filter("kept"))
    assert not re.search("Python|Exchange", plan)
    assert plan.count(r"+, 0)") == 1


def test_sample_report_rejects_low_quality_and_keeps_clean_documents(spark, sample_dir):
    rows = collect_by_id(quality_report(spark, sample_dir))
    for doc in read_sample_rows(sample_dir, "documents"):
        row = rows[doc["doc_id"]]
        assert tuple(row[name] for name in COUNT_COLUMNS) == brute_force_counts(
            doc["text"]
        )
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
    for label in read_sample_rows(sample_dir, "labels"):
        row = rows[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)
