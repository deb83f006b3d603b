"""Jobs that build one-hot encoded user, product and review features.

By default, each expected code of a field gets a 0/1 column. With `saved_codes`, the vocabulary
that `one_hot_vocabularies` saved in the same work directory is used instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from intentcast.config import ENSEMBLE_SIZE, PAIR_CUTOFF, USER_CUTOFF
from intentcast.features.profiles import (
    REVIEW_FIELDS,
    encode,
    get_latest_reviews,
    get_observed_codes,
    get_registered_user_codes,
    get_reviews_as_of,
    get_user_codes,
)
from intentcast.features.vocabularies import load_vocabulary, get_vocabulary_table
from intentcast.functions.encoding import (
    COMMENT_CODES,
    PRODUCT_CODES,
    TENURE_CODES,
    USER_CODES,
    Vocabulary,
)
from intentcast.functions.periods import daily_cutoffs
from intentcast.session import resolve_work_folder
from intentcast.sources.outputs import SnapshotTable
from intentcast.sources.shop import read_table


def user_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    saved_codes: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Write each user's one-hot encoded age band, sex and membership level."""
    codes = get_user_codes(read_table(spark, data_dir, "users"))
    vocabulary = (
        _load_vocabulary(spark, work_dir, USER_CODES) if saved_codes else USER_CODES
    )
    return _write_snapshot(encode(codes, vocabulary), work_dir, "user_profile")


def user_profile_asof(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = USER_CUTOFF,
    work_dir: str | None = None,
) -> DataFrame:
    """Write the profiles of users registered as of `cutoff`, including account tenure."""
    codes = get_registered_user_codes(read_table(spark, data_dir, "users"), cutoff)
    encoded = encode(codes, {**USER_CODES, **TENURE_CODES})
    return _write_snapshot(encoded, work_dir, f"user_profile_asof/{cutoff}")


def product_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    saved_codes: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Write each product's category, brand and three one-hot encoded attributes."""
    vocabulary = (
        _load_vocabulary(spark, work_dir, PRODUCT_CODES)
        if saved_codes
        else PRODUCT_CODES
    )
    encoded = encode(read_table(spark, data_dir, "products"), vocabulary)
    return _write_snapshot(encoded, work_dir, "product_profile")


def comment_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    saved_codes: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Write each product's review features, using the latest non-null value of each field."""
    reviews = get_latest_reviews(read_table(spark, data_dir, "sku_comments")).drop(
        "last_dt"
    )
    vocabulary = (
        _load_vocabulary(spark, work_dir, COMMENT_CODES)
        if saved_codes
        else COMMENT_CODES
    )
    return _write_snapshot(encode(reviews, vocabulary), work_dir, "comment_profile")


def comment_profile_asof(
    spark: SparkSession,
    data_dir: str,
    *,
    newest_cutoff: date = PAIR_CUTOFF,
    n_cutoffs: int = ENSEMBLE_SIZE,
) -> DataFrame:
    """Return product review features per daily cutoff, using only earlier data to avoid leakage."""
    comments = read_table(spark, data_dir, "sku_comments")
    reviews = get_reviews_as_of(comments, daily_cutoffs(newest_cutoff, n_cutoffs))
    return encode(reviews.select("cutoff", "sku_id", *REVIEW_FIELDS), COMMENT_CODES)


def one_hot_vocabularies(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write each categorical field's observed codes and counts, including unexpected codes."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("users", "products", "sku_comments")
    )
    return get_vocabulary_table(spark, resolve_work_folder(spark, work_dir)).replace(
        get_observed_codes(*tables)
    )


def _load_vocabulary(
    spark: SparkSession, work_dir: str | None, fields: Vocabulary
) -> Vocabulary:
    return load_vocabulary(spark, resolve_work_folder(spark, work_dir), fields)


def _write_snapshot(df: DataFrame, work_dir: str | None, name: str) -> DataFrame:
    spark = df.sparkSession
    return SnapshotTable(
        spark, f"{resolve_work_folder(spark, work_dir)}/{name}"
    ).replace(df)
