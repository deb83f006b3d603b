"""End-to-end pipeline from CSV ingestion to the shortlist."""

from __future__ import annotations

from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from intentcast.config import (
    PAIR_KEYS,
    PAIR_BOOSTING,
    PAIR_CUTOFF,
    SCORING_CUTOFF,
    SHORTLIST_SIZE,
    WINDOW_DAYS,
    BoostingSettings,
    fingerprint,
)
from intentcast.features.store import FeatureStore
from intentcast.functions.measures import get_action_windows
from intentcast.plans import loading
from intentcast.plans.prediction import predict_pairs
from intentcast.session import run_concurrently, resolve_work_folder
from intentcast.sources.folders import escape_glob
from intentcast.sources.ledger import LoadLedger
from intentcast.sources.outputs import SnapshotTable, cluster_by_date
from intentcast.sources.shop import LoadedTables, has_table, read_table, with_event_date

# Sentinel file name for a stored table's baseline rows; it sorts before any real file name.
_BASELINE_FILE_NAME = ""


def files_to_shortlist(
    spark: SparkSession,
    data_dir: str,
    *,
    action_files: str | None = None,
    user_files: str | None = None,
    product_files: str | None = None,
    comment_files: str | None = None,
    train_cutoff: date = PAIR_CUTOFF,
    score_cutoff: date = SCORING_CUTOFF,
    k: int = SHORTLIST_SIZE,
    boosting: BoostingSettings = PAIR_BOOSTING,
    work_dir: str | None = None,
) -> DataFrame:
    """Merge input files into the shop tables, fit the pair model and write the shortlist.

    Each source is a glob of CSV files, falling back to the data folder's raw lines table if it
    exists. The merged tables and quarantined rows are stored in the work folder, and the selected
    ids are written to its `shortlist` subfolder as CSV. Reruns load incrementally and rebuild
    features only when the data has changed.

    Returns the scored candidates from `predict_pairs`, plus one column from each merged table.
    """
    work = resolve_work_folder(spark, work_dir)

    def merge_table(name: str, loader, files: str | None, raw_table: str) -> None:
        if name in ("actions", "users") and work != data_dir.rstrip("/"):
            _copy_baseline_table(spark, data_dir, work, name)
        if files or has_table(spark, data_dir, raw_table):
            loader(spark, data_dir, files=files, work_dir=work)
        elif not has_table(spark, work, name):
            baseline = read_table(spark, data_dir, name).selectExpr(
                "*", "'history' AS origin"
            )
            getattr(LoadedTables(spark, work), name).write(baseline)

    merge_specs = [
        ("actions", loading.load_action_files, action_files, "action_lines"),
        ("users", loading.load_user_file, user_files, "user_lines"),
        ("products", loading.load_product_file, product_files, "product_lines"),
        ("sku_comments", loading.load_comment_file, comment_files, "comment_lines"),
    ]
    run_concurrently(spark, [partial(merge_table, *spec) for spec in merge_specs])

    input_fingerprint = fingerprint(
        [
            _fingerprint_table(read_table(spark, work, name))
            for name in LoadedTables.NAMES
        ]
    )
    run_dir = f"{work}/runs/{input_fingerprint}"
    cutoffs = {"train_cutoff": train_cutoff, "score_cutoff": score_cutoff}
    scores = predict_pairs(
        spark, work, **cutoffs, k=k, boosting=boosting, work_dir=run_dir
    )
    shortlist = scores.filter("picked").select(*PAIR_KEYS).repartition(1)
    SnapshotTable(spark, f"{work}/shortlist", file_format="csv").write(shortlist)

    n_events_expr = " + ".join(
        f"cnt_{suffix}" for suffix in get_action_windows([WINDOW_DAYS])
    )
    return (
        FeatureStore(spark, work, run_dir)
        .pair_scoring(score_cutoff)
        .join(scores, list(PAIR_KEYS))
        .join(
            read_table(spark, work, "users").select("user_id", "user_lv_cd"),
            "user_id",
            "left",
        )
        .selectExpr(
            *PAIR_KEYS,
            f"{n_events_expr} AS n_events",
            "coalesce(user_lv_cd, 0) AS user_lv_cd",
            *("product_brand", "bad_rate", "prob", "picked"),
        )
    )


def _copy_baseline_table(
    spark: SparkSession, data_dir: str, work: str, name: str
) -> None:
    """Copy the data folder's actions or users into the stored table, unless already up to date."""
    if not has_table(spark, data_dir, name):
        return
    baseline = read_table(spark, data_dir, name)
    ledger = LoadLedger(spark, work, name)
    source_fingerprint = _fingerprint_table(baseline)
    if ledger.fingerprints.get(_BASELINE_FILE_NAME) != source_fingerprint:
        baseline = baseline.selectExpr(
            f"'{_BASELINE_FILE_NAME}' AS file_name", "0L AS line_no", "*"
        )
        if name == "actions":
            baseline = cluster_by_date(with_event_date(baseline), "event_date")
        getattr(LoadedTables(spark, work), name).write_files(
            baseline, [_BASELINE_FILE_NAME]
        )
        ledger.record({_BASELINE_FILE_NAME: source_fingerprint})


def _fingerprint_table(df: DataFrame) -> str:
    """Fingerprint the paths, sizes and modification times of a DataFrame's input files."""
    reader = df.sparkSession.read.format("binaryFile")
    files = reader.load([escape_glob(unquote(path)) for path in df.inputFiles()])
    file_hash_expr = "xxhash64(path, length, modificationTime)"
    return fingerprint(
        files.selectExpr("count(1)", f"bit_xor({file_hash_expr})").first()
    )
