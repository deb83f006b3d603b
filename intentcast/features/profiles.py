"""User and product attributes from sources other than the event log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from intentcast.functions.encoding import (
    COMMENT_CODES,
    PRODUCT_CODES,
    USER_CODES,
    Vocabulary,
    age_band,
    one_hot,
    tenure_band,
)
from intentcast.functions.sql import (
    Columns,
    aggregate,
    literal,
    to_select_exprs,
    explode_rows,
)
from intentcast.operators.cutoffs import aggregate_per_cutoff

REVIEW_FIELDS = ("comment_num", "has_bad", "bad_rate")


def get_user_codes(users: DataFrame) -> DataFrame:
    """Return each user's age band, sex and membership level."""
    return users.selectExpr("user_id", f"{age_band()} AS age", "sex", "user_lv_cd")


def get_registered_user_codes(users: DataFrame, cutoff: date) -> DataFrame:
    """Return the profile codes and tenure band of users registered on or before the cutoff."""
    return users.filter(f"user_reg_tm <= {literal(cutoff)}").selectExpr(
        "user_id",
        f"{age_band()} AS age",
        "sex",
        "user_lv_cd",
        f"{tenure_band(cutoff)} AS reg_time",
    )


def get_review_fields(comments: DataFrame) -> list[str]:
    """Return the non-key column names of the review snapshots, which must be ASCII identifiers."""
    fields = [name for name in comments.columns if name not in ("dt", "sku_id")]
    if invalid_names := [
        name for name in fields if not (name.isascii() and name.isidentifier())
    ]:
        raise ValueError(
            f"review columns need plain names to become features: {invalid_names}"
        )
    return fields


def _latest_review_aggregates(
    fields: Sequence[str], condition: str = "true"
) -> Columns:
    """Return SQL aggregates for the latest snapshot date and each field's latest non-null value."""
    return {"last_dt": f"max(IF({condition}, dt, NULL))"} | {
        field: f"max_by({field}, IF({field} IS NOT NULL AND {condition}, dt, NULL))"
        for field in fields
    }


def get_latest_reviews(
    comments: DataFrame, fields: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Return each product's latest review values across all snapshots. Supports streaming input."""
    return aggregate(comments, ["sku_id"], _latest_review_aggregates(fields))


def get_reviews_as_of(
    comments: DataFrame, cutoffs: Sequence[date], fields: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Return each product's latest review values from snapshots dated before each cutoff."""
    snapshots = comments.filter(f"dt < {literal(max(cutoffs))}")
    reviews = aggregate_per_cutoff(
        snapshots,
        ["sku_id"],
        cutoffs,
        lambda cutoff: _latest_review_aggregates(fields, f"dt < {literal(cutoff)}"),
    )
    return reviews.filter("last_dt IS NOT NULL")


def encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the vocabulary's fields with one-hot columns, placed after the other columns."""
    passthrough_columns = [name for name in df.columns if name not in vocabulary]
    return df.selectExpr(*passthrough_columns, *to_select_exprs(one_hot(vocabulary)))


def get_observed_codes(
    users: DataFrame, products: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return the observed codes of each categorical field, with their one-hot column names."""

    def unpivot_codes(df: DataFrame, fields: Vocabulary) -> DataFrame:
        return df.selectExpr(
            explode_rows({"field": literal(f), "code": f} for f in fields)
        )

    observed_codes = (
        unpivot_codes(get_user_codes(users), USER_CODES)
        .union(unpivot_codes(products, PRODUCT_CODES))
        .union(unpivot_codes(get_latest_reviews(comments), COMMENT_CODES))
        .filter("code IS NOT NULL")
    )
    return aggregate(observed_codes, ["field", "code"], {"n_rows": "count(1)"}).select(
        "field",
        "code",
        (row_number().over(Window.partitionBy("field").orderBy("code")) - 1).alias(
            "slot"
        ),
        expr(
            "concat(field, '_', replace(CAST(code AS STRING), '-', 'm')) AS column_name"
        ),
        "n_rows",
    )
