"""Check that the optimized time bucketing and partitioning of events are lossless."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from intentcast.features import store
from intentcast.features.pair_activity import aggregate_activity_by_type
from intentcast.functions.periods import Period, midnight
from intentcast.operators.skew import TASK_ROWS
from intentcast.session import session_settings

CUTOFF = date(2016, 3, 30)


@pytest.mark.parametrize("days", [1, 7, 48, 49])
def test_moment_buckets_midnight_separately_from_rest_of_day(spark, days):
    period = Period.before(CUTOFF, days)
    offsets_df = spark.range(days).selectExpr(
        "id", "explode(array(0, 1, 86399999999)) AS micros"
    )
    time_expr = f"timestampadd(MICROSECOND, id * 86400000000 + micros, {midnight(period.start)})"
    events_df = offsets_df.selectExpr("*", f"{time_expr} AS action_time")
    rows = events_df.selectExpr("id", "micros", period.moment).collect()
    assert [bucket for _, _, bucket in rows] == [
        2 * day + (micros > 0) for day, micros, _ in rows
    ]


def test_only_hot_user_is_split_across_partitions(spark):
    actions_df = spark.range(1000).selectExpr(
        "IF(id < 800, 0, 1 + id % 10) AS user_id",
        "id % 400 AS sku_id",
        "TIMESTAMP_NTZ '2016-03-29 10:00:00' AS action_time",
        *("1 AS action_type", "8 AS cate", "1L AS brand"),
    )
    with session_settings(spark, {TASK_ROWS[0]: "100"}):
        activity_df = aggregate_activity_by_type(actions_df, [CUTOFF], [7], 7)
    result_pdf = activity_df.selectExpr(
        "user_id", "cnt[0] AS n", "spark_partition_id() AS task"
    ).toPandas()
    assert (len(result_pdf), result_pdf.n.sum()) == (600, 1000)
    assert (result_pdf.groupby("user_id").task.nunique() > 1).tolist() == [True] + [
        False
    ] * 10
