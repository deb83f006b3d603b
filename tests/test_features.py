"""Test the feature tables against a hand-computed example and check their invariants."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from math import exp

import pytest

from intentcast.config import PAIR_KEYS, PAIR_CUTOFF, PairSettings, UserSettings
from intentcast.features.events import get_order_labels
from intentcast.features.pair_table import PAIR_LAYOUT, build_pair_table
from intentcast.features.user_table import (
    USER_LAYOUT,
    aggregate_user_counts,
    build_user_features,
    build_user_table,
)
from intentcast.functions.sql import aggregate, create_literal_table
from intentcast.models import metrics
from intentcast.plans.profiles import one_hot_vocabularies, product_profile
from intentcast.plans.quality import input_quality_report
from intentcast.sources.shop import ShopTables
from tests.compare import assert_rows
from tests.shops import make_event, write_shop, write_table

# The cutoff is 2016-04-11.
EXAMPLE_EVENTS = [
    make_event(1, 10, "2016-04-10 23:59:59", kind=1),
    make_event(1, 10, "2016-04-10 23:59:59", kind=1),
    make_event(1, 10, "2016-04-10 00:00:00", kind=2),
    make_event(1, 11, "2016-04-08 12:00:00", kind=1),
    make_event(1, 20, "2016-04-10 08:00:00", kind=1, cate=5),
    make_event(2, 10, "2016-04-04 00:00:00", kind=6),
    make_event(2, 10, "2016-04-09 09:00:00", kind=4),
    make_event(2, 11, "2016-04-03 23:59:59", kind=5),
    make_event(3, 11, "2016-04-10 10:00:00", kind=3),
    make_event(1, 10, "2016-04-11 00:00:00", kind=4),
    make_event(1, 20, "2016-04-12 10:00:00", kind=4, cate=5),
    make_event(4, 11, "2016-04-15 23:59:59", kind=4),
    make_event(3, 11, "2016-04-16 00:00:00", kind=4),
]
REVIEWS = [
    (date(2016, 4, 1), 10, 1, 1, 0.5),
    (date(2016, 4, 10), 10, 2, 1, None),
    (date(2016, 4, 11), 10, 3, 1, 0.9),
]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> ShopTables:
    data_dir = write_shop(
        tmp_path_factory.mktemp("example"), actions=EXAMPLE_EVENTS, sku_comments=REVIEWS
    )
    return ShopTables.read(spark, data_dir)


def test_pair_features_match_hand_computed_values(example):
    pairs_df = build_pair_table(example, [PAIR_CUTOFF], labelled=True)
    assert pairs_df.columns == ["cutoff", *PAIR_KEYS, *PAIR_LAYOUT.features, "label"]
    result_pdf = pairs_df.toPandas().set_index(list(PAIR_KEYS)).sort_index()
    assert list(result_pdf.index) == [(1, 10), (1, 11), (2, 10), (3, 11)]
    expected = {
        "decay_browse": [2, exp(-2), 0, 0],
        "decay_cart": [exp(-1), 0, 0, 0],
        "decay_click": [0, 0, exp(-7), 0],
        "cnt_cart_1d": [1, 0, 0, 0],
        "cnt_click_6d": [0, 0, 0, 0],
        "cnt_click_7d": [0, 0, 1, 0],
        "rank_in_user_browse_7d": [1, 3, 1, 1],
        "rank_in_user_browse_1d": [1, 0, 0, 1],
        "rank_in_item_browse_7d": [1, 1, 2, 2],
        "rank_in_item_browse_1d": [1, 0, 0, 1],
        "user_ratio_order_browse": [0, 0, 1, 0],
        "user_logratio_order_browse": [-1.61, -1.61, 0.69, 0],
        "product_ratio_order_browse": [0.5, 0, 0.5, 0],
        "product_events": [5, 2, 5, 2],
        "product_trend": [1.9, 0.1, 1.9, 0.1],
        "bad_rate": [0.5, 0, 0.5, 0],
        "comment_num_2": [1, 0, 1, 0],
        "age_m1": [0, 0, 0, 0],
        "label": [1, 0, 0, 0],
    }
    for column, values in expected.items():
        assert result_pdf[column].tolist() == pytest.approx(values), column


def test_settings_enable_deduplication_and_latest_reviews(example):
    settings = PairSettings(drop_repeats=True, latest_comments=True)
    row = (
        build_pair_table(example, [PAIR_CUTOFF], settings)
        .where("user_id = 1 AND sku_id = 10")
        .first()
    )
    assert (row.cnt_browse_1d, row.product_events, row.bad_rate) == (1, 4, 0.9)
    users_df = build_user_table(
        example.actions, example.users, PAIR_CUTOFF, UserSettings(drop_repeats=True)
    )
    assert_rows(users_df.select("user_id", "inter_num"), [(1, 4), (2, 2), (3, 1)])


def test_target_category_is_configurable(example):
    pairs_df = build_pair_table(
        example, [PAIR_CUTOFF], PairSettings(category=5), labelled=True
    )
    assert_rows(
        pairs_df.select(*PAIR_KEYS, "cate", "rank_in_user_browse_7d", "label"),
        [(1, 20, 5, 2, 1)],
    )


@pytest.mark.parametrize(
    ("users", "expected"),
    [([1, 2], (1.0, 2 / 3, 12 / 13)), ([1], (2.0, 2 / 3, 1.5)), ([3], (0.0, 0.0, 0.0))],
)
def test_f11_counts_every_order_of_a_predicted_user(spark, example, users, expected):
    labels_df = get_order_labels(example.actions, PAIR_CUTOFF)
    predictions_df = metrics.with_hits(
        create_literal_table(spark, ({"user_id": u} for u in users)), labels_df
    )
    counts_df = aggregate(predictions_df, [], metrics.PREDICTION_AGGREGATES)
    result_df = metrics.with_f11(
        counts_df.withColumn("n_actual", metrics.row_count(labels_df)), []
    )
    assert_rows(result_df.select("prec", "recall", "f11"), [expected])


def test_features_are_identical_regardless_of_future_data_and_row_order(
    spark, awkward_dir
):
    shop = ShopTables.read(spark, awkward_dir)
    pre_cutoff_shop = replace(
        shop,
        actions=shop.actions.where(f"action_time < '{PAIR_CUTOFF}'").repartition(7),
        comments=shop.comments.where(f"dt < '{PAIR_CUTOFF}'"),
    )
    pair_results, user_results = [], []
    for source in (shop, pre_cutoff_shop):
        pair_results.append(sorted(build_pair_table(source, [PAIR_CUTOFF]).collect()))
        user_results.append(
            sorted(
                build_user_table(source.actions, source.users, PAIR_CUTOFF).collect()
            )
        )
    assert pair_results[0] == pair_results[1]
    assert user_results[0] == user_results[1]

    from_counts_df = build_user_features(
        aggregate_user_counts(shop.actions, PAIR_CUTOFF), shop.users, PAIR_CUTOFF
    )
    assert from_counts_df.columns == ["user_id", *USER_LAYOUT.features]
    assert sorted(from_counts_df.collect()) == user_results[0]


def test_saved_vocabularies_keep_schema_stable_on_new_data(spark, tmp_path, work_dir):
    initial_dir = write_shop(
        tmp_path / "first", products=[(1, 4, 1, None, 8, 1), (2, -1, 1, None, 8, 1)]
    )
    new_dir = write_shop(tmp_path / "later", products=[(3, 4, 2, 2, 8, 1)])
    one_hot_vocabularies(spark, initial_dir, work_dir=work_dir)
    encoded_df = product_profile(spark, new_dir, saved_codes=True, work_dir=work_dir)
    assert encoded_df.columns == ["sku_id", "cate", "brand", "a1_m1", "a1_4", "a2_1"]
    assert_rows(encoded_df, [(3, 8, 1, 0, 1, 0)])


def test_quality_report_raises_on_schema_mismatch(spark, tmp_path):
    data_dir = write_shop(tmp_path)
    write_table(tmp_path / "users.parquet", "model_scores", [])
    with pytest.raises(
        ValueError, match="users .* age should be string but is missing"
    ):
        input_quality_report(spark, data_dir)


def test_window_must_cover_trailing_days():
    with pytest.raises(ValueError, match="window_days"):
        PairSettings(window_days=3)
