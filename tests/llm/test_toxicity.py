"""These tests use placeholders for offensive words: "grok…" for insults and "zap…" for threats."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import pmod, xxhash64

from intentcast.llm.jobs import read_table
from intentcast.llm.toxicity import fit_chain, score_toxicity
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_df,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, insult int, threat int"


def make_labelled_rows(seed: int, count: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = generate_text(rng, rng.randint(20, 200)).split()
        insult = rng.random() < 0.2
        threat = rng.random() < 0.1
        for stem, has_label in (("Grokk", insult), ("zappz", threat)):
            for _ in range(has_label * (2 + len(words) // 50)):
                words.insert(
                    rng.randint(0, len(words)), stem + rng.choice(["", "s", "ing!"])
                )
        rows.append((doc_id, " ".join(words), int(insult), int(threat)))
    return rows


@pytest.fixture(scope="module")
def chain(spark):
    rows = make_labelled_rows(0, 500)
    rows += [
        *rows[:20],
        (None, "grokk", 0, 0),
        (600, None, 1, 1),
        (601, "grokk", None, None),
    ]
    train_df = corpora.with_conflicting_columns(
        make_df(spark, rows, LABELLED_SCHEMA), "draw", "targets"
    )
    return fit_chain(train_df, train_df, ("insult", "threat"))


def test_predicts_each_category_on_unseen_texts(spark, chain):
    rows = score_toxicity(
        make_df(spark, make_labelled_rows(1, 300), LABELLED_SCHEMA), chain
    ).collect()
    for row in rows:
        assert (row.p_insult > 0.5, row.p_threat > 0.5) == (row.insult, row.threat)
        assert row.toxic == bool(row.insult or row.threat)


def test_sparsely_labelled_category_uses_previous_category_prediction(spark):
    rows = [
        (k, text, insult, insult if k < 60 else None)
        for k, text, insult, _ in make_labelled_rows(2, 500)
    ]
    train_df = make_df(spark, rows, LABELLED_SCHEMA)
    model = fit_chain(train_df, train_df, ("insult", "threat"))
    chain_weights = model.weights[:, len(model.features) : -1]
    assert chain_weights[1, 0] > 2
    assert not np.triu(chain_weights).any()


def test_overfitted_category_gets_low_chain_weight(spark):
    """In-sample predictions of random labels look perfect; out-of-fold ones do not."""
    rng = random.Random(3)
    rows = [(k, generate_text(rng, 100), *[rng.randint(0, 1)] * 2) for k in range(200)]
    train_df = make_df(spark, rows, LABELLED_SCHEMA)
    model = fit_chain(train_df, train_df, ("insult", "threat"))
    probabilities = model.probabilities([text.encode() for _, text, _, _ in rows])
    assert np.mean((probabilities[:, 0] > 0.5) == [row[2] for row in rows]) > 0.9
    assert model.weights[1, len(model.features)] < 1


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, chain):
    toxic_suffix_text = generate_text(random.Random(4), 30_000) + " GROKK" * 900
    docs_df = make_documents(spark, [*EDGE_CASE_TEXTS, toxic_suffix_text])
    conflicting_df = corpora.with_conflicting_columns(
        docs_df.union(docs_df), "Toxic", "p_insult"
    )
    scored_df = score_toxicity(conflicting_df, chain)
    assert scored_df.count() == 2 * docs_df.count()
    rows = collect_by_id(scored_df.distinct())
    assert [row.doc_id for row in rows.values() if row.toxic] == [len(EDGE_CASE_TEXTS)]
    assert [(rows[i].p_insult, rows[i].p_threat) for i in range(3)] == [(0, 0)] * 3
    corpora.assert_conflicting_columns_preserved(rows[0])


@pytest.mark.parametrize("bound", [{"max_rows": 0}, {"max_bytes": 10}])
def test_empty_training_set_yields_no_toxic_predictions(spark, bound):
    labelled_df = make_df(spark, make_labelled_rows(5, 30), LABELLED_SCHEMA)
    scored_df = score_toxicity(
        labelled_df, fit_chain(labelled_df, labelled_df, ("insult", "threat"), **bound)
    )
    assert {(row.p_insult, row.p_threat, row.toxic) for row in scored_df.collect()} == {
        (0, 0, False)
    }


def test_sample_held_out_recall_and_precision(spark, samples):
    docs_df, labels_df = (
        read_table(spark, str(samples / "sf0.1"), n) for n in ("documents", "labels")
    )
    labels_df = labels_df.selectExpr(
        "doc_id", "quality = 0 AS junk", "toxic AS abusive"
    )
    is_held_out = pmod(xxhash64("doc_id"), 4) == 0
    model = fit_chain(docs_df, labels_df.filter(~is_held_out), ("junk", "abusive"))
    held_out_df = docs_df.join(labels_df.filter(is_held_out), "doc_id")
    rows = (
        score_toxicity(held_out_df, model, rejected=["abusive"]).drop("text").collect()
    )
    true_positives = sum(row.abusive and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.abusive for row in rows)
    assert true_positives >= 0.97 * sum(row.toxic for row in rows)
