"""Data quality reports on the input tables, for review before building features."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count

from intentcast.config import (
    ACTION_TYPES,
    HISTORY_START,
    PAIR_KEYS,
    SCORING_CUTOFF,
    WINDOW_DAYS,
)
from intentcast.features.events import filter_user_events
from intentcast.functions.encoding import PRODUCT_CODES, UNKNOWN, age_band
from intentcast.functions.measures import HAS_CATEGORY_AND_BRAND, IS_ORDER, is_action
from intentcast.functions.periods import EVENT_DATE, Period, explode_cutoffs
from intentcast.functions.sql import (
    Columns,
    aggregate,
    count_where,
    is_in,
    literal,
    explode_rows,
)
from intentcast.operators.skew import broadcast_if_small
from intentcast.session import materialize
from intentcast.sources import schemas
from intentcast.sources.shop import (
    LoadedTables,
    ShopTables,
    read_table,
    read_stored_schema,
)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that a feature build would drop, double-count or fail to join.

    Returns one row per table and check, even if no rows fail. Raises if a declared column is
    missing or has the wrong type. The event log is pre-aggregated by key before each join to
    avoid skew from hot keys such as crawlers and best sellers.
    """
    for name in LoadedTables.NAMES:
        schemas.validate_schema(name, read_stored_schema(spark, data_dir, name))
    shop = ShopTables.read(spark, data_dir)
    users = shop.users.selectExpr("user_id", "user_reg_tm", "true AS known")
    catalog = shop.products.selectExpr("sku_id", "true AS known")
    user_events = shop.actions.selectExpr("user_id", f"{EVENT_DATE} AS day")
    late_count = count_where(f"log_date > {EVENT_DATE}")

    reports = [
        _build_check_report(
            "actions",
            _count_by_keys(shop.actions, *schemas.EVENT.names, late=late_count),
            {
                "null_user": _row_count_if_any_null(["user_id"]),
                "null_cate_or_brand": _row_count_if_any_null(["cate", "brand"]),
                "unknown_type": _row_count_if(
                    f"NOT {is_in('action_type', ACTION_TYPES.values())}"
                ),
                "repeated": "n - 1",
                "late": "late",
            },
        ),
        _build_check_report(
            "actions",
            _count_by_keys(user_events, "user_id", "day").join(
                users, "user_id", "left"
            ),
            {
                "unknown_user": _row_count_if("user_id IS NOT NULL AND known IS NULL"),
                "before_registration": _row_count_if("day < user_reg_tm"),
            },
        ),
        _build_check_report(
            "actions",
            _count_by_keys(shop.actions, "sku_id").join(catalog, "sku_id", "left"),
            {"unknown_sku": _row_count_if_any_null(["known"])},
        ),
        _build_check_report(
            "users",
            shop.users.selectExpr("*", "1L AS n"),
            {
                "unknown_age": _row_count_if(f"{age_band()} = {UNKNOWN}"),
                "null_registration": _row_count_if_any_null(["user_reg_tm"]),
            },
        ),
        _build_check_report(
            "products",
            shop.products.selectExpr("*", "1L AS n"),
            {"null_attribute": _row_count_if_any_null(PRODUCT_CODES)},
        ),
        _build_check_report(
            "sku_comments",
            _count_by_keys(shop.comments, *schemas.COMMENTS.names).join(
                catalog, "sku_id", "left"
            ),
            {
                "repeated": "n - 1",
                "null_value": _row_count_if_any_null(schemas.COMMENTS.names),
                "unknown_sku": _row_count_if_any_null(["known"]),
            },
        ),
    ]
    return reduce(DataFrame.union, reports)


def _count_by_keys(df: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
    return aggregate(df, keys, {"n": "count(1)", **extra_aggs})


def _row_count_if(condition: str) -> str:
    return f"IF({condition}, n, 0)"


def _row_count_if_any_null(columns: Iterable[str]) -> str:
    return _row_count_if(" OR ".join(f"{name} IS NULL" for name in columns))


def _build_check_report(
    table_name: str, counts_df: DataFrame, checks: Columns
) -> DataFrame:
    """Return one report row per check. Each check counts the failures in a group of `n` rows."""
    sums = {
        name: f"coalesce(sum({expr}), 0)"
        for name, expr in ({"total": "n"} | checks).items()
    }
    report_rows = (
        {
            "table_name": literal(table_name),
            "check_name": literal(check),
            "bad_rows": check,
            "total_rows": "total",
        }
        for check in checks
    )
    return aggregate(counts_df, [], sums).selectExpr(explode_rows(report_rows))


def sku_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products that are logged with more than one category or brand.

    Returns one row per conflicting (product, category, brand) combination, with its event count,
    first and last event times, and whether it matches the product catalog.
    """
    keys = ["sku_id", "cate", "brand"]
    variants = aggregate(
        read_table(spark, data_dir, "actions").filter(HAS_CATEGORY_AND_BRAND),
        keys,
        {
            "n_events": "count(1)",
            "first_time": "min(action_time)",
            "last_time": "max(action_time)",
        },
    )
    conflicts = (
        variants.withColumn("variants", count("*").over(Window.partitionBy("sku_id")))
        .filter("variants > 1")
        .drop("variants")
    )
    catalog = read_table(spark, data_dir, "products").selectExpr(
        *keys, "true AS in_catalog"
    )
    return conflicts.join(catalog, keys, "left").fillna({"in_catalog": False})


def late_arrival_impact(
    spark: SparkSession, data_dir: str, *, days: int = WINDOW_DAYS
) -> DataFrame:
    """Report the share of late-arriving events in each cutoff's window, by action type.

    A backfilled training table includes these events, but a live run at that cutoff would not.
    """
    events = read_table(spark, data_dir, "actions").selectExpr(
        "*", f"{EVENT_DATE} AS day"
    )
    daily_counts = _count_by_keys(events, "day", "log_date", "action_type")
    late_count = f"sum({_row_count_if('log_date >= cutoff')})"
    return aggregate(
        daily_counts.selectExpr("*", f"{explode_cutoffs('day', days)} AS cutoff"),
        ["cutoff", "action_type"],
        {
            "n_events": "sum(n)",
            "n_too_late": late_count,
            "late_share": f"{late_count} / sum(n)",
        },
    )


def abnormal_users(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    end: date = SCORING_CUTOFF,
    min_events: int = 100,
) -> DataFrame:
    """Report highly active users with no orders, which are often crawlers.

    The distinct product count is expensive, so it is computed only for the flagged users.
    """
    events = filter_user_events(
        read_table(spark, data_dir, "actions"), Period(start, end)
    )
    daily_df = aggregate(
        events.selectExpr("*", f"{EVENT_DATE} AS day"),
        ["user_id", "day"],
        {
            "n": "count(1)",
            "carts": count_where(is_action("cart")),
            "orders": count_where(IS_ORDER),
        },
    )
    aggs = {
        "n_events": "sum(n)",
        "n_carts": "sum(carts)",
        "n_orders": "sum(orders)",
        "active_days": "count(1)",
        "peak_day_events": "max(n)",
    }
    flagged = materialize(
        aggregate(daily_df, ["user_id"], aggs).filter(
            f"n_events >= {min_events} AND n_orders = 0"
        )
    )
    flagged_events = events.join(
        broadcast_if_small(flagged.select("user_id")), "user_id", "left_semi"
    )
    sku_counts = aggregate(
        flagged_events.select(*PAIR_KEYS).distinct(),
        ["user_id"],
        {"n_skus": "count(1)"},
    )
    users = read_table(spark, data_dir, "users").selectExpr("user_id", "true AS known")
    report = flagged.join(sku_counts, "user_id").join(users, "user_id", "left")
    return report.selectExpr(
        "user_id",
        "n_events",
        "n_carts",
        "n_skus",
        "active_days",
        "peak_day_events",
        "known IS NOT NULL AS has_profile",
    )
