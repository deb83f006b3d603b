"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over byte n-gram counts.

A byte is encoded as eight binary decisions. Each decision, identified by its bit prefix, has a tree
whose nodes are the preceding bytes, most recent first. A node's weighted probability is the mean of
its own Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities,
which mixes all prunings of the tree. With the counts fixed, the probability of the next bit is

    weight * KT estimate + (1 - weight) * child probability,

where `weight` is the fraction of the node's weighted probability contributed by its KT estimate.

An n-gram is packed into an integer: the context bytes, starting with the oldest as the least
significant, then the target byte. A node is also an integer: from the most significant end, a
sentinel 1 bit, the bit prefix, then the context bytes, most recent first. A node's parent is
therefore `node >> 8`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, shiftright, xxhash64

from intentcast.llm.words import byte_windows
from intentcast.session import shuffle_partitions

DEPTHS = range(2, 7)
# This byte never occurs in UTF-8. It pads the initial context and marks the end of the text.
_BOUNDARY = b"\xff"


def extract_ngrams(text: bytes, depth: int) -> np.ndarray:
    """Return a packed n-gram for each byte of the text and for the end-of-text marker."""
    padded = b"".join([_BOUNDARY * depth, text, _BOUNDARY, bytes(7 - depth)])
    return (byte_windows(padded) & np.uint64(256 ** (depth + 1) - 1)).view(np.int64)


def compute_ngram_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add `log10p`, the log10 probability of each n-gram's last byte given its context.

    Each input row has the n-gram's `key` and its training `count`. N-grams are sharded by their two
    most recent context bytes, so each task processes complete subtrees of at most
    256 ** (depth - 1) n-grams each, regardless of corpus size. Only the top two levels, at most
    65,535 nodes, are weighted on the driver.
    """
    shard_key = shiftright("key", 8 * (depth - 2)) % 256**2
    shard = pmod(xxhash64(shard_key), 8 * shuffle_partitions(ngrams.sparkSession))
    shards = ngrams.withColumn("shard", shard).groupBy("shard")

    def summarize_shard(table: pa.Table) -> pa.Table:
        subtrees = [subtree for _, _, subtree in _iter_subtrees(table, depth)]
        nodes, counts, log_weighted = (
            np.concatenate(part) for part in list(zip(*subtrees))[:3]
        )
        return pa.table(
            [nodes >> 8, *counts.T, log_weighted], ["node", "zeros", "ones", "below"]
        )

    schema = "node long, zeros double, ones double, below double"
    stats = (
        shards.applyInArrow(summarize_shard, schema)
        .groupBy("node")
        .sum("zeros", "ones", "below")
    )
    stats = np.array(sorted(stats.collect())).reshape(-1, 4)
    nodes = stats[:, 0].astype(np.int64)
    root_state = _weight_levels(nodes, stats[:, 1:3], stats[:, 3], levels=2)
    own_part = np.zeros((256**2, 2))
    child_part = np.zeros(256**2)
    own_part[nodes], child_part[nodes] = root_state.own_part, root_state.child_part
    broadcast_coeffs = ngrams.sparkSession.sparkContext.broadcast(
        (own_part, child_part)
    )

    def score_shard(table: pa.Table) -> pa.Table:
        own, child = broadcast_coeffs.value
        log10p = np.zeros(len(table))
        row_idx = np.arange(len(table))
        for bits, parents, subtree in _iter_subtrees(table, depth):
            log10p += np.log10(
                own[parents, bits] + child[parents] * subtree.own_part[row_idx, bits]
            )
        return table.drop_columns("shard").append_column("log10p", pa.array(log10p))

    return shards.applyInArrow(
        score_shard, f"{ngrams.schema.toNullable().toDDL()}, log10p double"
    )


class _WeightingState(NamedTuple):
    """Node statistics at the highest level processed, plus mixing coefficients for each input row.

    At that level, each bit value has probability `own_part + child_part * p`, where `p` is its
    probability below the starting level.
    """

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_part: np.ndarray
    child_part: np.ndarray


def _iter_subtrees(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, _WeightingState]]:
    """Yield the target bits, depth-1 nodes and weighted subtrees for each of the 8 bit positions."""
    keys = ngrams["key"].to_numpy()
    counts = ngrams["count"].to_numpy()
    byte_with_sentinel = 256 + (keys >> 8 * depth)
    context = keys % 256**depth
    for shift in range(8):
        bits = byte_with_sentinel >> shift & 1
        leaves = byte_with_sentinel >> (shift + 1) << 8 * depth | context
        bit_counts = np.column_stack([counts * (1 - bits), counts * bits])
        yield bits, leaves >> 8 * (depth - 1), _weight_levels(
            leaves, bit_counts, None, levels=depth - 1
        )


def _weight_levels(
    nodes: np.ndarray, counts: np.ndarray, log_probs: np.ndarray | None, levels: int
) -> _WeightingState:
    """Compute weighted probabilities bottom-up for the given number of tree levels.

    `log_probs` is the log of the product of the children's probabilities, or None for leaves.
    """
    node_idx = np.arange(len(nodes))
    own_part = np.zeros((len(nodes), 2))
    child_part = np.ones(len(nodes))
    for level in range(levels):
        nodes, inverse = np.unique(nodes >> 8 * bool(level), return_inverse=True)
        node_idx = inverse[node_idx]
        counts = np.column_stack([np.bincount(inverse, column) for column in counts.T])
        log_kt = _log_kt_estimate(counts)
        if log_probs is None:
            log_probs, weight = log_kt, np.ones(len(nodes))
        else:
            log_total = np.logaddexp(log_kt, np.bincount(inverse, log_probs))
            log_probs = log_total - math.log(2)
            weight = np.exp(log_kt - log_total)
        estimate = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)
        child_weight = (1 - weight)[node_idx]
        own_part = (weight[:, None] * estimate)[node_idx] + child_weight[
            :, None
        ] * own_part
        child_part = child_weight * child_part
    return _WeightingState(nodes, counts, log_probs, own_part, child_part)


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the log KT probability of any sequence with the given counts of zeros and ones."""
    zeros, ones = counts.T
    log_beta = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    return log_beta - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]
