"""Language-model scoring with a byte-level context-tree model and a word unigram baseline.

Both models map a key (a byte n-gram or a word) to its log probability, using counts over the whole
corpus. The most frequent keys are broadcast and summed map-side. The remaining keys are too rare to
cause skew, so they are joined instead; no key is ever dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from intentcast.llm.context_tree import (
    DEPTHS,
    compute_ngram_probabilities,
    extract_ngrams,
)
from intentcast.llm.frames import CheckpointWorkspace
from intentcast.llm.tasks import iter_chunks, map_rows, to_utf8
from intentcast.llm.words import NON_SPACE, Words
from intentcast.session import materialize

# N-gram keys are non-negative and word keys are negative hashes. This key marks the end of a text.
_END_TOKEN = -1
# A counting task flushes its buffer once it exceeds this many entries.
_MAX_BUFFERED_COUNTS = 800_000
_COUNT_COLUMNS = ["key", "count", "seen"]
_SUM_COLUMNS = ("n_known", "base_score", "score")
_PARTIAL_SCORE_SCHEMA = (
    "row long, doc_id long, learned boolean, n_bytes long, n_tokens long, "
    "n_known long, base_score double, score double, rare_keys array<long>"
)


def score_texts(
    docs: DataFrame,
    train_filter: Column,
    *,
    depth: int = 4,
    smoothing: float = 0.1,
    broadcast_keys: int = 2_000_000,
) -> DataFrame:
    """Train on the documents (`doc_id`, `text`) matching `train_filter`, then score all documents.

    A-Z are lowercased. Returns one row per input row, with `doc_id`, `learned` and:

    - `score`: the log10 probability of the text's UTF-8 bytes and end marker under context-tree
      weighting with `depth` bytes of context; `n_bytes`; `bits_per_byte`, including the end marker.
    - `base_score`: the unigram log10 probability of its `n_tokens` tokens (its words plus an end
      token) with additive `smoothing`; `n_known`: the number of its tokens seen in training;
      `train_tokens`: the total training token count. Words are identified by 63-bit hashes.

    At most `broadcast_keys` keys are broadcast. This affects performance but not the result.

    A null text is treated as empty, so only its end marker is scored. A null `train_filter` is
    treated as false; with no training data, every byte costs 8 bits. Every row is counted and
    scored in full, regardless of its id and without deduplication. Other columns are ignored, and
    empty input produces empty output.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth must be from {DEPTHS[0]} to {DEPTHS[-1]}")
    is_train = coalesce(train_filter, lit(False)).alias("learned")
    docs = docs.select(
        to_utf8("text").alias("text"), col("doc_id").cast("long"), is_train
    )
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        schema = "key long, count long, seen long"
        counts = docs.select("text", "learned").mapInArrow(
            partial(_count_keys, depth), schema
        )
        counts = counts.groupBy("key").sum("count", "seen").toDF(*_COUNT_COLUMNS)
        counts = workspace.store(counts)

        words = counts.where("key < 0")
        train_tokens, vocab_size = words.agg(
            F.sum("count"), count_if(words["count"] > 0)
        ).first()
        normalizer = (train_tokens or 0) + smoothing * (vocab_size + 1)
        words = words.withColumn(
            "log10p", log10((col("count") + smoothing) / normalizer)
        )
        model = workspace.store(
            compute_ngram_probabilities(counts.where("key >= 0"), depth).unionByName(
                words
            )
        )

        is_common = col("seen") >= _find_frequency_threshold(model, broadcast_keys)
        common = (
            model.where(is_common).select("key", "log10p", col("count") > 0).toArrow()
        )
        common = [column.to_numpy() for column in common.sort_by("key").columns]
        common = docs.sparkSession.sparkContext.broadcast(common)
        indexed_docs = docs.select(
            "text", monotonically_increasing_id(), "doc_id", "learned"
        )
        scores = workspace.store(
            map_rows(
                indexed_docs,
                partial(_score_common_keys, common, depth),
                _PARTIAL_SCORE_SCHEMA,
            )
        )
        scores = _add_rare_key_scores(scores, model.where(~is_common))
        return materialize(
            scores.select(
                *("doc_id", "learned", "n_tokens", "n_known"),
                lit(train_tokens).cast("long").alias("train_tokens"),
                *("base_score", "score", "n_bytes"),
                (-col("score") * math.log2(10) / (col("n_bytes") + 1)).alias(
                    "bits_per_byte"
                ),
            )
        )


def _find_frequency_threshold(model: DataFrame, max_keys: int) -> int:
    """Return the smallest power-of-two frequency reached by at most `max_keys` keys."""
    cumulative_keys = 0
    for n_bits, n_keys in sorted(
        model.groupBy(length(F.bin("seen"))).count().collect()
    )[::-1]:
        cumulative_keys += n_keys
        if cumulative_keys > max_keys:
            return 2**n_bits
    return 1


def _add_rare_key_scores(scores: DataFrame, rare_model: DataFrame) -> DataFrame:
    occurrences = scores.select("row", explode("rare_keys").alias("key")).join(
        rare_model, "key"
    )
    rare_scores = occurrences.groupBy("row").agg(
        expr("count_if(key < 0 AND count > 0) AS rare_n_known"),
        expr("sum(IF(key < 0, log10p, 0)) AS rare_base_score"),
        expr("sum(IF(key < 0, 0, log10p)) AS rare_score"),
    )
    sums = {name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in _SUM_COLUMNS}
    return scores.drop("rare_keys").join(rare_scores, "row", "left").withColumns(sums)


def _extract_ngram_keys(
    texts: list[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram keys of all texts and each text's offset into them."""
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return (
        np.concatenate([extract_ngrams(text.lower(), depth) for text in texts]),
        offsets,
    )


def _extract_token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token keys of all texts and each text's offset into them."""
    words = Words(texts, NON_SPACE)
    keys = (words.hashes() | np.uint64(1 << 63)).view(np.int64)
    return np.insert(keys, words.offsets[1:], _END_TOKEN), words.offsets + range(
        len(texts) + 1
    )


def _count_keys(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial key counts over training rows (`count`) and all rows (`seen`)."""
    buffer = []
    for batch in batches:
        for is_train in (True, False):
            flags = batch["learned"].to_pylist()
            texts = (
                text.as_py()
                for text, flag in zip(batch["text"], flags)
                if flag == is_train
            )
            for chunk in iter_chunks(texts):
                for keys, _ in (
                    _extract_token_keys(chunk),
                    _extract_ngram_keys(chunk, depth),
                ):
                    keys, counts = np.unique(keys, return_counts=True)
                    buffer.append((keys, counts * is_train, counts))
                if sum(len(keys) for keys, *_ in buffer[1:]) > _MAX_BUFFERED_COUNTS / 2:
                    buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) > _MAX_BUFFERED_COUNTS:
                    yield from pa.table(list(buffer.pop(0)), _COUNT_COLUMNS).to_batches(
                        1 << 16
                    )
    if buffer:
        yield from pa.table(list(_merge_counts(buffer)), _COUNT_COLUMNS).to_batches(
            1 << 16
        )


def _merge_counts(tables: list[tuple]) -> tuple:
    """Merge sorted count tables, summing the counts by key."""
    keys, *counts = (np.concatenate(column) for column in zip(*tables))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[run_starts], *(
        np.add.reduceat(column[order], run_starts) for column in counts
    )


def _score_common_keys(
    common: Broadcast, depth: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Compute each text's partial scores from the broadcast keys, and list its rare keys."""
    common_keys, log10p, is_known = common.value

    def lookup_and_sum(
        keys: np.ndarray, offsets: np.ndarray, *columns: np.ndarray
    ) -> tuple:
        """Return each text's rare keys and the sum of each column over its common keys."""
        codes, unique_keys = pd.factorize(keys, size_hint=len(keys) // 8)
        indices = np.searchsorted(common_keys, unique_keys)
        is_found = indices < len(common_keys)
        is_found[is_found] = common_keys[indices[is_found]] == unique_keys[is_found]
        missing = np.flatnonzero(~is_found[codes])
        sums = []
        for column in columns:
            values = np.zeros(len(unique_keys), np.result_type(column, np.int64))
            values[is_found] = column[indices[is_found]]
            sums.append(np.add.reduceat(values[codes], offsets[:-1]).tolist())
        return np.split(keys[missing], np.searchsorted(missing, offsets[1:-1])), *sums

    for chunk in iter_chunks(rows, lambda row: len(row[0])):
        texts, *passthrough_columns = zip(*chunk)
        tokens, offsets = _extract_token_keys(texts)
        rare_tokens, base_scores, n_known = lookup_and_sum(
            tokens, offsets, log10p, is_known
        )
        rare_ngrams, scores = lookup_and_sum(*_extract_ngram_keys(texts, depth), log10p)
        sizes = map(len, texts), np.diff(offsets).tolist()
        rare_keys = map(np.concatenate, zip(rare_tokens, rare_ngrams))
        yield from zip(
            *passthrough_columns, *sizes, n_known, base_scores, scores, rare_keys
        )
