"""The corpus in these tests is synthetic; "grokk" is a placeholder for an insult."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from intentcast.llm import jobs
from tests.compare import list_file_mtimes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_data_dir,
)

CLEAN, JUNK, TOXIC, COPIES, LEAKS = (
    range(start, start + 60) for start in range(0, 500, 100)
)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 30)
    texts = {
        doc_id: generate_text(rng, rng.randint(80, 300))
        for doc_id in [*CLEAN, *TOXIC, *LEAKS, None]
    }
    texts |= {doc_id: " | ".join(generate_text(rng, 50).split()) for doc_id in JUNK}
    texts |= dict(zip(JUNK, EDGE_CASE_TEXTS))
    texts |= {doc_id: texts[doc_id].replace(" ", " grokk ", 5) for doc_id in TOXIC}
    texts |= {doc_id: texts[doc_id % 20] + " again" * (doc_id % 3) for doc_id in COPIES}
    texts |= {
        doc_id: f"{texts[doc_id]} {' '.join(benchmark_text.split()[5:15])}"
        for doc_id in LEAKS
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), None)
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in texts
        if doc_id and doc_id % 2
    ]
    data_dir = tmp_path_factory.mktemp("corpus") / "planted [1]"
    return write_data_dir(
        data_dir,
        documents=rows + rows[:3],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )


def test_stages_drop_expected_documents_and_rerun_reuses_outputs(
    spark, planted_dir, work_dir
):
    mixed_rows = corpus_pipeline.run(spark, planted_dir, work_dir=work_dir).collect()
    remaining_ids = {*CLEAN, *JUNK, *TOXIC, *COPIES, *LEAKS, None}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, (JUNK, TOXIC, COPIES, LEAKS)
    ):
        stage_df = spark.read.parquet(f"{work_dir}/{name}/version=1")
        remaining_ids -= set(dropped_ids)
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids

    sizes = {row.doc_id: len(row.text.split()) for row in stage_df.collect()}
    assert stage_df.count() == len(remaining_ids)
    assert max(Counter(row.doc_id for row in mixed_rows).values()) == 2
    assert sum(sizes[row.doc_id] for row in mixed_rows) == pytest.approx(
        1.5 * sum(sizes.values()), 0.03
    )

    mtimes_before = list_file_mtimes(work_dir)
    assert corpus_pipeline.run(spark, planted_dir, work_dir=work_dir).count() == len(
        mixed_rows
    )
    assert list_file_mtimes(work_dir) == mtimes_before


def test_extra_columns_pass_through_every_stage(spark, planted_dir):
    docs_df = jobs.read_table(spark, planted_dir, "documents").filter(
        "doc_id BETWEEN 10 AND 19"
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "toxic", "contaminated", "n_words", "size", "copies"
    )
    for _, stage in corpus_pipeline.STAGES:
        assert set(stage(spark, docs_df, planted_dir).drop("epoch").collect()) <= set(
            docs_df.collect()
        )


@pytest.mark.parametrize(
    "job",
    [
        jobs.url_verdicts,
        jobs.near_duplicate_groups,
        jobs.contamination_report,
        jobs.quality_report,
        jobs.mixing_plan,
        jobs.page_texts,
        jobs.toxicity_scores,
        jobs.language_model_scores,
        jobs.license_report,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert job(spark, write_data_dir(tmp_path / "empty")).collect() == []
