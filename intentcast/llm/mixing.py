"""Mix sources to target weights using capped water-filling and seeded resampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from intentcast.llm.frames import with_lookup_columns, join_lookup
from intentcast.llm.words import WORD_PATTERN
from intentcast.session import materialize, shuffle_partitions


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `weights` round-robin, in code point order, nulls last."""
    order = col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(order)
    sources = materialize(sources.withColumn("part", spark_partition_id()))
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = (
        sources.groupBy("part").count().select("part", partition_offset.alias("before"))
    )
    source_index = (
        col("before") + row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    )
    weight = lit([float(value) for value in weights])[
        (source_index % len(weights)).cast("int")
    ]
    return sources.join(offsets, "part").select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document (`doc_id`, `source`) go into a training mix.

    Allocates `budget` times the total `size` (default: the word count of `text`) across sources in
    proportion to `weights` (`source`, `weight`). Each source is capped at `max_epochs` times its
    own size, and the excess is redistributed by weight. A target of 1.4 epochs includes every
    document of the source once, then samples whole documents in a seeded order to get as close as
    possible to the remaining 0.4.

    Adds `source_size`, `target`, `size`, `copies` and `taken` (size times copies), overwriting
    existing columns with those names. The result is independent of row order and partitioning.

    Null is treated as a separate source. Sources without a positive weight get no copies, and
    duplicate weight entries are summed. Null or negative sizes count as 0. Rows with the same
    `doc_id`, including null, all count and are sampled together. If the budget exceeds the combined
    caps, every weighted source is allocated its cap. Empty input gives empty output.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    # Wrap the join key in a struct to make the joins null-safe.
    source_key = struct(col("source").cast("string").alias("name"))
    sample_hash = xxhash64(lit(seed), "doc_id")
    bucket_bits = (16 * shuffle_partitions(docs.sparkSession)).bit_length()
    bucket = shiftright(sample_hash, 64 - bucket_bits)
    hashed_docs = docs.select(source_key, bucket, sample_hash, size).toDF(
        "source", "lot", "draw", "size"
    )
    hashed_docs = materialize(hashed_docs)
    buckets = materialize(
        hashed_docs.groupBy("source", "lot").agg(F.sum("size").alias("size"))
    )

    weights = weights.groupBy(source_key.alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights, "source", "left")
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    targets = _allocate_budget(
        materialize(sources.withColumn("weight", weight)), budget, max_epochs
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumn(
        "rest", col("target") - full_epochs * col("source_size")
    )

    plan = targets.join(
        _find_sampling_thresholds(hashed_docs, buckets, targets), "source", "left"
    )
    sampling_rule = struct(full_epochs.alias("epochs"), "last_draw")
    plan = materialize(
        plan.select("source", "source_size", "target", sampling_rule.alias("copies"))
    )
    extra_copy = when(sample_hash <= col("copies.last_draw"), 1).otherwise(0)
    mixed_docs = with_lookup_columns(
        docs.withColumn("size", size), source_key, plan, sample_hash
    )
    mixed_docs = mixed_docs.withColumn("copies", col("copies.epochs") + extra_copy)
    return mixed_docs.withColumn("taken", col("size") * col("copies"))


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a 1-based `epoch`."""
    sampled_docs = mixed_docs.filter("copies > 0")
    return sampled_docs.withColumn("epoch", explode(sequence(lit(1), "copies")))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's `target`, raising the size per unit weight until no more sources are capped."""
    cap = col("source_size") * float(max_epochs)
    size_per_weight, n_capped = 0.0, None
    while True:
        is_capped = col("weight") * size_per_weight >= cap
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("total"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)).alias("full_size"),
            # Sum as decimals so the result does not depend on row order.
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))).alias(
                "open_weight"
            ),
        ).first()
        if stats.n_full == n_capped or not stats.open_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * size_per_weight)
            )
        remaining_budget = budget * stats.total - max_epochs * stats.full_size
        size_per_weight = max(
            size_per_weight, remaining_budget / float(stats.open_weight)
        )
        n_capped = stats.n_full


def _find_sampling_thresholds(
    hashed_docs: DataFrame, buckets: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find each source's hash threshold at which the cumulative document size is closest to `rest`.

    A bucket (`lot`) is a range of sampling hashes (`draw`). Bucket totals identify the bucket that
    contains the threshold. Only that bucket is sorted, so no task has to hold an entire source.
    """

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")

    buckets = buckets.join(targets.select("source", "rest"), "source")
    buckets = buckets.withColumn("rest", col("rest") - sum_preceding_sizes("lot"))
    bucket_key = struct("source", "lot").alias("place")
    boundary_buckets = materialize(
        buckets.filter("rest > 0 AND rest <= size").select(bucket_key, "rest")
    )
    boundary_docs = join_lookup(
        hashed_docs.select("*", bucket_key), boundary_buckets, "place", "draw", "inner"
    )
    candidates = boundary_docs.groupBy("source", "draw", "rest").agg(
        F.sum("size").alias("size")
    )
    candidates = candidates.withColumn(
        "wanted", sum_preceding_sizes("draw") + col("size") / 2 <= col("rest")
    )
    threshold = coalesce(F.max(when(col("wanted"), col("draw"))), F.min("draw") - 1)
    return candidates.groupBy("source").agg(threshold.alias("last_draw"))
