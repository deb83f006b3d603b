"""Build a training mix from raw documents in five sequential stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from intentcast.cli import main
from intentcast.llm import jobs
from intentcast.llm.decontamination import find_contamination
from intentcast.llm.jaccard_join import drop_near_duplicates
from intentcast.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from intentcast.llm.quality_rules import evaluate_quality
from intentcast.llm.shingles import SimilaritySettings
from intentcast.llm.toxicity import score_toxicity
from intentcast.session import resolve_work_folder
from intentcast.sources.folders import VersionedFolder, escape_glob


def _wrap_input_row(docs: DataFrame) -> DataFrame:
    """Select `text` and a `row` struct of all columns, so results cannot overwrite the input."""
    return docs.select(struct("*").alias("row"), "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty documents."""
    return evaluate_quality(_wrap_input_row(docs)).filter("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in `sf_dir`."""
    chain = jobs.train_toxicity_chain(spark, sf_dir)
    scored = score_toxicity(_wrap_input_row(docs), chain, rejected=["toxic"])
    return scored.filter("NOT toxic").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, SimilaritySettings(shingle_words=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    flagged = find_contamination(
        _wrap_input_row(docs), jobs.read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, assigning an `epoch` to each copy."""
    wrapped = docs.select(struct("*").alias("row"), "doc_id", "text", "source")
    copies = explode_copies(
        mix_sources(
            wrapped, assign_cyclic_weights(wrapped, jobs.WEIGHT_CYCLE), **jobs.MIX
        )
    )
    row_with_epoch = col("row").withField("epoch", col("epoch"))
    return copies.select(row_with_epoch.alias("row")).select("row.*")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, *, work_dir: str | None = None) -> DataFrame:
    """Run all stages on a data folder's `documents` table and return the training mix.

    Each stage is checkpointed as Parquet in the work folder and read back by the next. Rerunning
    with the same `work_dir` reuses completed stages. Null ids, sources and other fields pass
    through, as do extra columns not named `epoch`. Duplicate rows are deduplicated, and empty
    input produces an empty mix.
    """
    work_path = resolve_work_folder(spark, work_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = VersionedFolder(spark, f"{work_path}/{name}")
        if not folder.finished():
            version = folder.begin()
            stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/{version}")
            folder.finish(version, "full", "")
        docs = spark.read.parquet(escape_glob(f"{folder.path}/{folder.newest()[0]}"))
    return docs


if __name__ == "__main__":
    main(offered={"run": run})
