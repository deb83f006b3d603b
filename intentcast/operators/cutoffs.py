"""Aggregate for multiple cutoffs in a single pass over the data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from intentcast.functions.sql import Columns, aggregate, literal, explode_rows


def aggregate_per_cutoff(
    df: DataFrame,
    keys: Sequence[str],
    cutoffs: Sequence[date],
    build_measures: Callable[[date], Columns],
) -> DataFrame:
    """Return one row per key and `cutoff` with the aggregates from `build_measures(cutoff)`.

    All cutoffs are computed in one wide aggregation and then unpivoted, so the input is read and
    shuffled once and no rows are replicated before the shuffle.
    """
    agg_exprs: Columns = {}
    unpivot_rows = []
    for index, cutoff in enumerate(cutoffs):
        measures = build_measures(cutoff)
        agg_exprs |= {
            f"{name}_{index}": expression for name, expression in measures.items()
        }
        unpivot_rows.append(
            {"cutoff": literal(cutoff)} | {name: f"{name}_{index}" for name in measures}
        )
    return aggregate(df, keys, agg_exprs).selectExpr(*keys, explode_rows(unpivot_rows))
