from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from intentcast.llm.jobs import mixing_plan
from intentcast.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from intentcast.session import session_settings
from tests.llm import corpora
from tests.llm.corpora import (
    LARGE_DATA_CONF,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    read_sample_rows,
    spaced_words,
)

SIZED = "doc_id long, source string, n long"
WEIGHTS = "source string, weight double"


def water_fill(sizes: dict, weights: dict, budget: float, max_epochs: float) -> dict:
    targets = {}
    while unallocated := sizes.keys() - targets:
        remaining = budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            s: remaining * weights[s] / sum(weights[other] for other in unallocated)
            for s in unallocated
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in unallocated
            if shares[s] > max_epochs * sizes[s]
        }
        targets |= capped or shares
    return targets


def assert_meets_targets(rows, targets: dict, max_epochs: int) -> None:
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        copies = {row.copies for row in source_rows}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(copies) <= min(min(copies) + 1, max_epochs)


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = ["", "Z", "a", "src10", "src2", "～", "😀", None]
    docs_df = make_df(spark, [(name,) for name in names[::-1] * 2], "source string")
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == dict(
        zip(names, [3, 1, 2] * 3)
    )


def test_redistributes_excess_within_epoch_caps_regardless_of_partitioning(spark):
    rng = random.Random(0)
    counts = {"tiny": 5, "medium": 130, "hot": 500, None: 150}
    weights = {"tiny": 5.0, "medium": 2.0, "hot": 2.0, None: 0.5}
    rows = [
        (k, s, rng.randint(0, 50)) for k, s in enumerate(Counter(counts).elements())
    ]
    sizes = {source: sum(n for _, s, n in rows if s == source) for source in counts}
    targets = water_fill(sizes, weights, 1.5, 2)
    assert [name for name in counts if targets[name] == 2 * sizes[name]] == [
        "tiny",
        "medium",
    ]

    def run_mix(input_rows: list, seed: int = 0) -> dict:
        weights_df = make_df(spark, list(weights.items()), WEIGHTS)
        options = {"budget": 1.5, "max_epochs": 2, "size": col("n"), "seed": seed}
        return collect_by_id(
            mix_sources(make_df(spark, input_rows, SIZED), weights_df, **options)
        )

    baseline = run_mix(rows)
    assert_meets_targets(baseline.values(), targets, 2)
    assert run_mix(rows, seed=1) != baseline
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert run_mix(rows[::-1]) == baseline


def test_handles_edge_case_rows_and_weights_with_budget_exceeding_all_caps(spark):
    rows = [(i, "odd", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "twice", "a b c")] * 2 + [
        (20, "unlisted", "a"),
        (21, "blank", None),
    ]
    docs_df = make_df(spark, rows, "doc_id long, source string, text string")
    weights = [
        ("odd", 1.0),
        ("twice", 1.0),
        ("twice", None),
        ("blank", 1.0),
        ("absent", 9.0),
    ]
    conflicting_df = corpora.with_conflicting_columns(
        docs_df, "size", "Target", "copies", "weight", "draw"
    )
    mixed_df = mix_sources(
        conflicting_df, make_df(spark, weights, WEIGHTS), budget=10, max_epochs=3
    )
    mixed_rows = mixed_df.collect()
    assert len(mixed_rows) == len(rows)
    for row in mixed_rows:
        assert row.size == len(spaced_words(row.text))
        assert row.taken == row.size * (0 if row.source == "unlisted" else 3)
        assert (row.weight, row.draw) == ("mine", "mine")
        corpora.assert_conflicting_columns_preserved(row)
    epochs = (
        explode_copies(mixed_df).filter("source = 'twice'").select("epoch").collect()
    )
    assert sorted(row.epoch for row in epochs) == [1, 1, 2, 2, 3, 3]


def test_sample_mixing_plan_meets_targets(spark, sample_dir):
    sizes = Counter()
    for doc in read_sample_rows(sample_dir, "documents"):
        sizes[doc["source"]] += len(spaced_words(doc["text"]))
    weights = dict(zip(sorted(sizes), [3, 1, 2] * len(sizes)))
    assert_meets_targets(
        mixing_plan(spark, sample_dir).collect(), water_fill(sizes, weights, 1.5, 2), 2
    )
