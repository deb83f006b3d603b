"""Test the distributed operators against simple single-node reference implementations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from intentcast.config import PAIR_KEYS
from intentcast.operators.ranking import with_positions, with_running_totals, with_ranks
from intentcast.operators.sampling import half_samples, with_holdout
from intentcast.operators.selection import mark_picked, build_shortlist, top_k
from intentcast.operators.skew import (
    BROADCAST_ROWS,
    broadcast_if_small,
    find_hot_keys,
    salted_lookup_join,
)
from intentcast.session import session_settings
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Generate skewed data: product 0 has about a third of the rows, and half the scores are 0."""
    rng = np.random.default_rng(3)
    n_rows = 3000
    return pd.DataFrame(
        {
            "user_id": rng.permutation(n_rows),
            "sku_id": np.where(
                rng.random(n_rows) < 1 / 3, 0, rng.integers(1, 40, n_rows)
            ),
            "score": rng.integers(0, 2, n_rows) * rng.integers(1, 30, n_rows) / 4,
            "other": rng.random(n_rows),
        }
    )


@pytest.fixture(scope="module")
def df(spark, table):
    return spark.createDataFrame(table).repartition(5).cache()


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return list(pdf.itertuples(index=False))


def test_find_hot_keys_returns_keys_exceeding_partition_size(df):
    assert find_hot_keys(df, PAIR_KEYS, min_rows=10) == {"user_id": [], "sku_id": [0]}
    assert find_hot_keys(df, PAIR_KEYS, min_rows=2000) == {"user_id": [], "sku_id": []}


def test_running_totals_accumulate_across_range_partitions(df, table):
    sorted_pdf = table.sort_values("other", ascending=False)
    scores = sorted_pdf.groupby("sku_id").score
    expected = sorted_pdf.assign(
        before=scores.cumsum() - sorted_pdf.score, total=scores.transform("sum")
    )
    result_df = with_running_totals(df, ["sku_id"], [desc("other")], {"sum": "score"})
    assert_rows(
        result_df.select(*table.columns, "sum_before", "sum_total"), rows(expected)
    )


def test_positions_break_ties_by_secondary_sort_columns(df, table):
    sorted_pdf = table.sort_values(["score", "user_id"])
    scores = sorted_pdf.groupby("sku_id").score
    expected = sorted_pdf.assign(
        position=scores.cumcount(), size=scores.transform("size")
    )
    result_df = with_positions(df, ["sku_id"], ["score", "user_id"])
    assert_rows(
        result_df.select(*table.columns, "position", "group_size"), rows(expected)
    )


@pytest.mark.parametrize(
    ("hot", "broadcast_rows"), [([], "0"), ([0, 7], "0"), ([0], "10000")]
)
def test_ranks_are_independent_of_hot_key_splitting(
    spark, df, table, hot, broadcast_rows
):
    ranks = table.groupby("sku_id")[["score", "other"]].rank(
        method="min", ascending=False
    )
    expected = table.assign(ranks=ranks.astype(int).to_numpy().tolist())
    with session_settings(spark, {BROADCAST_ROWS[0]: broadcast_rows}):
        assert_rows(
            with_ranks(df, "ranks", ["sku_id"], ["score", "other"], hot), rows(expected)
        )


def test_salted_join_distributes_hot_key_without_changing_result(spark, df, table):
    prices_df = spark.range(30).selectExpr("id AS sku_id", "id * 10 AS price")
    expected = [
        (*row, row.sku_id * 10 if row.sku_id < 30 else None) for row in rows(table)
    ]
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = salted_lookup_join(
            df, prices_df, ["sku_id"], hot=[0], spread="user_id"
        )
        assert_rows(joined_df.select(*table.columns, "price"), expected)
        partition_sizes = (
            joined_df.groupBy(spark_partition_id()).count().toPandas()["count"]
        )
    assert partition_sizes.max() < len(table) / 4


def test_broadcast_hint_is_applied_only_within_row_limit(spark, df):
    assert broadcast_if_small(df) is not df
    with session_settings(spark, {BROADCAST_ROWS[0]: "2999"}):
        assert broadcast_if_small(df) is df


def test_top_k_per_group_breaks_ties_by_lowest_ids(df, table):
    sorted_pdf = table.sort_values(["score", *PAIR_KEYS], ascending=[False, True, True])
    assert_rows(
        top_k(df, "score", 60, per=["sku_id"]),
        rows(sorted_pdf.groupby("sku_id").head(60)),
    )


def test_shortlist_takes_top_k_then_best_per_user_with_ties(spark):
    scores_df = spark.createDataFrame(
        [(1, 1, 0.9), (1, 2, 0.9), (1, 3, 0.8), (2, 9, 0.5), (3, 1, 0.5), (4, 1, 0.1)],
        "user_id long, sku_id long, prob double",
    )
    flagged_df = mark_picked(
        scores_df, build_shortlist(scores_df, "prob", 4), PAIR_KEYS
    )
    assert_rows(flagged_df.where("picked").select(*PAIR_KEYS), [(1, 1), (1, 2), (2, 9)])
    assert flagged_df.where("NOT picked").count() == 3


def test_holdout_is_unbiased_and_independent_of_partitioning(df, table):
    holdout_df = with_holdout(df, PAIR_KEYS, 0.2, seed=0).where("holdout")
    user_ids = holdout_df.toPandas().user_id
    half_size = len(table) / 2
    for count in ((user_ids < half_size).sum(), (user_ids >= half_size).sum()):
        assert abs(count - half_size / 5) <= 2 * math.sqrt(half_size)
    assert_rows(
        with_holdout(df.coalesce(1), PAIR_KEYS, 0.2, seed=0).where("holdout"),
        holdout_df.collect(),
    )
    assert (
        not with_holdout(df, PAIR_KEYS, 0.2, seed=1)
        .where("holdout")
        .exceptAll(holdout_df)
        .isEmpty()
    )


def test_half_samples_are_exact_size_distinct_and_reproducible(df):
    odd_sized_df = df.where("user_id > 0").select(*PAIR_KEYS)
    sampled_pdf = half_samples(odd_sized_df, PAIR_KEYS, samples=3, seed=0).toPandas()
    samples = sampled_pdf.groupby("sample_no").user_id.agg(set)
    assert [len(sample) for sample in samples] == [1500] * 3
    assert 650 < len(samples[0] & samples[1]) < 850
    assert_rows(
        half_samples(odd_sized_df.repartition(2), PAIR_KEYS, samples=3, seed=0),
        rows(sampled_pdf),
    )
