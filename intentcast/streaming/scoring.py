"""Streaming jobs that incrementally update model scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from intentcast.config import (
    PAIR_KEYS,
    SAVED_CUTOFFS,
    SCORING_CUTOFF,
    USER_BOOSTING,
    USER_CUTOFF,
    BoostingSettings,
)
from intentcast.features.store import FeatureStore
from intentcast.features.user_table import aggregate_user_counts, build_user_features
from intentcast.functions.sql import to_select_exprs
from intentcast.models.blending import SUM_DECIMALS, prob_columns, pivot_scores
from intentcast.models.training import Trainer
from intentcast.session import resolve_work_folder
from intentcast.sources.shop import read_table
from intentcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_stream,
    read_stream,
)


def stream_score_blend(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = SAVED_CUTOFFS,
    pace: TriggerConfig = AVAILABLE_NOW,
    work_dir: str | None = None,
) -> DataFrame:
    """Sum each pair's scores as they arrive and flag the pairs that every model has scored.

    The state holds the maximum score per model and pair, so redelivered scores have no effect.
    """
    prob_cols = prob_columns(cutoffs)
    n_models = " + ".join(
        f"CAST({prob_col} IS NOT NULL AS INT)" for prob_col in prob_cols
    )
    sum_prob = " + ".join(f"coalesce({prob_col}, 0D)" for prob_col in prob_cols)
    blend_exprs = {
        "n_models": n_models,
        "sum_prob": f"round({sum_prob}, {SUM_DECIMALS})",
        "is_complete": f"{n_models} = {len(prob_cols)}",
    }
    path = f"{resolve_work_folder(spark, work_dir)}/score_blend"
    scores = pivot_scores(
        read_stream(spark, data_dir, "model_scores", pace, path), cutoffs
    )
    blended_scores = scores.selectExpr(*PAIR_KEYS, *to_select_exprs(blend_exprs))
    return upsert_stream(blended_scores, path, PAIR_KEYS, pace)


def stream_user_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    train_cutoff: date = USER_CUTOFF,
    score_cutoff: date = SCORING_CUTOFF,
    boosting: BoostingSettings = USER_BOOSTING,
    pace: TriggerConfig = AVAILABLE_NOW,
    work_dir: str | None = None,
) -> DataFrame:
    """Rescore users as their events arrive, so that the shortlist is ready at the cutoff.

    The user model is trained and saved on the first run. All runs score with the saved model.
    """
    trainer = Trainer.of_users(FeatureStore(spark, data_dir, work_dir), boosting)
    trainer.require_known_labels(train_cutoff, score_cutoff)
    model = trainer.saved(train_cutoff)

    def rescore_users(batch_df: DataFrame) -> DataFrame:
        features = build_user_features(
            batch_df, read_table(spark, data_dir, "users"), score_cutoff
        )
        return model.score(features, carry=["inter_num"])

    path = f"{trainer.folder}/{train_cutoff}/live_scores/{score_cutoff}"
    user_counts = aggregate_user_counts(
        read_stream(spark, data_dir, "actions", pace, path), score_cutoff
    )
    return upsert_stream(user_counts, path, ["user_id"], pace, rescore_users)
