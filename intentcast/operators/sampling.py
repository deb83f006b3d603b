"""Deterministic sampling by hashing a seed and row keys, reproducible across retries and reruns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from intentcast.operators.ranking import with_positions

_HASH_BUCKETS = 1_000_000


def sample_condition(keys: Sequence[str], fraction: float, seed: int) -> str:
    """Return a SQL predicate that selects each row with probability `fraction`."""
    return f"pmod(xxhash64({seed}, {', '.join(keys)}), {_HASH_BUCKETS}) < {round(fraction * _HASH_BUCKETS)}"


def with_holdout(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Add a `holdout` flag that is true for each row with probability `fraction`."""
    return df.selectExpr("*", f"{sample_condition(keys, fraction, seed)} AS holdout")


def half_samples(
    df: DataFrame, keys: Sequence[str], samples: int, seed: int
) -> DataFrame:
    """Draw independent samples of exactly half the rows (rounded up), identified by `sample_no`."""
    replicated = df.selectExpr("*", f"explode(sequence(0, {samples - 1})) AS sample_no")
    hashed = replicated.selectExpr(
        "*", f"xxhash64({seed}, sample_no, {', '.join(keys)}) AS lot"
    )
    ranked = with_positions(hashed, ["sample_no"], ["lot", *keys])
    return ranked.filter("2 * position < group_size").select("sample_no", *df.columns)
