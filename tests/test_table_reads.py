"""Model tables avoid redundant input scans without changing their results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from intentcast.config import (
    LABEL_DAYS,
    PAIR_KEYS,
    PAIR_CUTOFF,
    SCORING_CUTOFF,
    USER_CUTOFF,
    PairSettings,
    UserSettings,
)
from intentcast.features.events import filter_events_and_future_orders
from intentcast.features.pair_table import (
    build_pair_table,
    filter_history_by_key,
    aggregate_history,
)
from intentcast.features.store import FeatureStore
from intentcast.functions.periods import Period
from intentcast.operators.skew import find_hot_keys, count_rows_per_id
from intentcast.sources.shop import ShopTables, read_plain
from tests.compare import assert_rows
from tests.shops import edge_case_shop, make_event, write_shop


class TableScanCounter:
    """Counts full scans of a table."""

    def __init__(self, spark: SparkSession) -> None:
        self._read = spark.sparkContext.accumulator(0)
        self._rows = 0

    def over(self, df: DataFrame) -> DataFrame:
        rows_read, self._rows = self._read, df.count()
        return df.filter(
            udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()()
        )

    @property
    def count(self) -> float:
        return self._read.value / self._rows


@pytest.fixture
def log_passes(spark, monkeypatch) -> TableScanCounter:
    scan_counter = TableScanCounter(spark)

    def read_with_scan_counter(spark, data_dir, name, schema=None):
        df = read_plain(spark, data_dir, name, schema)
        return scan_counter.over(df) if name == "actions" else df

    monkeypatch.setattr("intentcast.sources.shop.read_plain", read_with_scan_counter)
    return scan_counter


def test_row_counts_include_null_and_duplicate_ids_per_column(spark):
    df = spark.sql("FROM VALUES (1, 1), (1, 1), (1, NULL) AS pairs(id, name) SELECT *")
    counts_df = count_rows_per_id(df, df.columns)
    assert_rows(counts_df, [(1, "id", 3), (1, "name", 2), (None, "name", 1)])
    assert find_hot_keys(df, df.columns, min_rows=0, sizes=counts_df) == {
        "id": [1],
        "name": [1],
    }
    assert count_rows_per_id(df.limit(0), df.columns).isEmpty()


@pytest.mark.parametrize("label_days", [0, LABEL_DAYS])
def test_history_user_size_matches_event_count_per_user(spark, tmp_path, label_days):
    between_windows = make_event(70, None, "2016-03-25", 1)
    future_order = make_event(71, 100, "2016-04-11", 4)
    rows = [
        *edge_case_shop()["actions"],
        between_windows,
        between_windows,
        future_order,
    ]
    actions_df = ShopTables.read(spark, write_shop(tmp_path, actions=rows)).actions
    cutoffs = [date(2016, 3, 20), PAIR_CUTOFF]
    history_df = aggregate_history(
        actions_df, cutoffs, PairSettings(), labelled=label_days > 0
    )
    events_df = filter_events_and_future_orders(
        actions_df, Period(date(2016, 3, 13), PAIR_CUTOFF), label_days
    )
    counts_df = history_df.filter("user_size > 0").select("id", "user_size")
    assert_rows(counts_df, events_df.groupBy("user_id").count().collect())
    assert (
        filter_history_by_key(history_df, "user_id", cutoffs)
        .filter("user_id IN (70, 71)")
        .isEmpty()
    )


def test_shared_history_respects_custom_settings(spark, awkward_dir):
    overrides = {
        "drop_repeats": True,
        "label_days": 2,
        "history_start": date(2016, 4, 5),
    }
    store = FeatureStore(
        spark, awkward_dir, None, PairSettings(**overrides), UserSettings(**overrides)
    )
    expected = store.user_training(USER_CUTOFF).collect()
    assert_rows(
        store.user_training(USER_CUTOFF, store.history([USER_CUTOFF])), expected
    )


def test_shared_history_rejects_mismatched_window_days(spark, empty_dir):
    store = FeatureStore(spark, empty_dir, pairs=PairSettings(window_days=31))
    with pytest.raises(ValueError, match="window_days"):
        store.history([SCORING_CUTOFF])


def test_users_and_products_aggregate_separately_with_equal_null_and_duplicate_ids(
    spark, tmp_path
):
    actions = [
        *[make_event(1, 1, "2016-04-10 08:00", kind=1)] * 2,
        make_event(1, 1, "2016-03-01 08:00", kind=4),
        *[make_event(1, None, "2016-04-10 08:00", kind=1, cate=None)] * 2,
        *[make_event(None, 1, "2016-04-10 08:00", kind=1)] * 3,
        make_event(None, None, "2016-04-10 08:00", kind=4),
        make_event(2, None, "2016-04-10 08:00", kind=4),
    ]
    shop = ShopTables.read(spark, write_shop(tmp_path, actions=actions))
    columns = "user_ratio_order_browse", "product_ratio_order_browse", "product_events"
    pairs_df = build_pair_table(shop, [PAIR_CUTOFF]).select(*PAIR_KEYS, *columns)
    assert_rows(pairs_df, [(1, 1, 1 / 4, 1 / 5, 5)])
