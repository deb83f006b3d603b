"""Metrics for evaluating predictions and scores against actual orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit, try_divide

from intentcast.config import PAIR_KEYS
from intentcast.functions.sql import aggregate, create_literal_table, safe_divide
from intentcast.operators.ranking import with_positions, with_running_totals
from intentcast.operators.sampling import half_samples
from intentcast.session import materialize

MIN_PROBABILITY = 1e-15
F11_COUNTS = ("n_pred", "n_actual", "hits")

# Aggregates over the result of `with_hits`.
PREDICTION_AGGREGATES = {"n_pred": "count(1)", "hits": "sum(hits)"}


def log_loss(prob: str = "prob", label: str = "label") -> str:
    """Return a SQL expression for the per-row log-loss, using the natural logarithm."""
    return f"-ln(greatest(IF({label} = 1, {prob}, 1 - ({prob})), {MIN_PROBABILITY}))"


def row_count(df: DataFrame) -> Column:
    """Return the row count of `df` as a scalar subquery."""
    return df.groupBy().count().scalar()


def with_hits(
    predictions: DataFrame, actual: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `hits`, the number of actual pairs for the row's user. Products need not match."""
    hit_counts = aggregate(actual, ["user_id", *group_cols], {"hits": "count(1)"})
    return predictions.join(hit_counts, ["user_id", *group_cols], "left").fillna(
        {"hits": 0}
    )


def with_f11(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F11 = 6PR / (P + 5R) from `n_pred`, `n_actual` and `hits`.

    Null counts and ratios with a zero denominator default to 0.
    """
    return (
        counts.selectExpr(
            *keys, *(f"coalesce({name}, 0L) AS {name}" for name in F11_COUNTS)
        )
        .withColumn("prec", expr(safe_divide("hits", "n_pred")))
        .withColumn("recall", expr(safe_divide("hits", "n_actual")))
        .withColumn("f11", expr(safe_divide("6 * prec * recall", "prec + 5 * recall")))
    )


def compute_f11_per_setting(
    predictions: DataFrame, actual: DataFrame, setting_col: str, values: Sequence[int]
) -> DataFrame:
    """Compute F11 against the same orders for each value of the predictions' `setting_col`."""
    pred_counts = aggregate(
        with_hits(predictions, actual), [setting_col], PREDICTION_AGGREGATES
    )
    settings = create_literal_table(
        actual.sparkSession, ({setting_col: value} for value in values)
    )
    counts = settings.join(pred_counts, setting_col, "left").withColumn(
        "n_actual", row_count(actual)
    )
    return with_f11(counts, [setting_col])


def compute_f11_per_cutoff(
    predictions: DataFrame, actual: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute F11 for each cutoff. Both DataFrames must have a `cutoff` column."""
    pred_counts = aggregate(
        with_hits(predictions, actual, ["cutoff"]), ["cutoff"], PREDICTION_AGGREGATES
    )
    counts = (
        create_literal_table(
            actual.sparkSession, ({"cutoff": cutoff} for cutoff in cutoffs)
        )
        .join(pred_counts, "cutoff", "left")
        .join(aggregate(actual, ["cutoff"], {"n_actual": "count(1)"}), "cutoff", "left")
    )
    return with_f11(counts, ["cutoff"])


def compute_resampled_f11(
    predicted_users: DataFrame, actual: DataFrame, n_samples: int = 10, seed: int = 0
) -> DataFrame:
    """Compute F11 on random half-samples of the actual pairs, plus `full_hits` on the full set."""
    hit_flags = materialize(
        predicted_users.selectExpr("user_id", "1 AS hit").distinct()
    )
    flagged = materialize(actual.select(*PAIR_KEYS).join(hit_flags, "user_id", "left"))
    sampled = half_samples(flagged, PAIR_KEYS, n_samples, seed)
    counts = aggregate(
        sampled, ["sample_no"], {"n_actual": "count(1)", "hits": "count(hit)"}
    )
    sample_ids = create_literal_table(
        actual.sparkSession, ({"sample_no": n} for n in range(n_samples))
    )
    totals = {
        "n_pred": row_count(hit_flags),
        "full_hits": row_count(flagged.filter("hit = 1")),
    }
    counts = sample_ids.join(counts, "sample_no", "left").withColumns(totals)
    return with_f11(counts, ["sample_no", "full_hits"])


def compute_loss_and_auc(labelled: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute log-loss and exact ROC AUC of `prob` against `label` per group; ties count as 0.5."""
    label_counts = aggregate(
        labelled, [*group_cols, "prob"], {"pos": "sum(label)", "neg": "sum(1 - label)"}
    )
    loss_expr = f"sum(pos * {log_loss(label='1')} + neg * {log_loss(label='0')})"
    return aggregate(
        with_running_totals(label_counts, group_cols, ["prob"], {"neg": "neg"}),
        group_cols,
        {
            "n_pairs": "sum(pos + neg)",
            "n_positive": "sum(pos)",
            "log_loss": f"{loss_expr} / sum(pos + neg)",
            "auc": "try_divide(sum(pos * (neg_before + neg / 2)), 1D * sum(pos) * sum(neg))",
        },
    )


def compute_calibration(labelled: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compare predicted and actual order rates per group and score decile, highest scores first."""
    ranked = with_positions(labelled, group_cols, [desc("prob"), *PAIR_KEYS])
    deciles = aggregate(
        ranked.selectExpr(
            "*", "CAST(10 * position DIV group_size + 1 AS INT) AS decile"
        ),
        [*group_cols, "decile"],
        {
            "n_pairs": "count(1)",
            "n_positive": "sum(label)",
            "mean_prob": "avg(prob)",
            "order_rate": "avg(label)",
        },
    )
    window = Window.partitionBy(*group_cols)
    cumulative_recall = try_divide(
        F.sum("n_positive").over(window.orderBy("decile")),
        F.sum("n_positive").over(window),
    )
    return deciles.withColumn("captured", coalesce(cumulative_recall, lit(0.0)))
