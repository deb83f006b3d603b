"""Benchmark decontamination using Wu-Manber search for word n-grams of the benchmark items.

The search runs over words encoded as token IDs from the benchmark vocabulary. A shift table maps
the last two tokens at the cursor to how far it can advance without skipping the end of a match.
When the shift is zero, the n-grams ending in those tokens are compared with the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from intentcast.llm.frames import with_struct_fields
from intentcast.llm.tasks import make_text_udf, to_utf8
from intentcast.llm.words import LETTERS, Words, distinct, concat_ranges, mix64
from intentcast.operators.skew import unique_column_name
from intentcast.session import materialize

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCH_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"
# The search is vectorized over many cursors, each of which scans this many words.
_LANE_WORDS = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = 8 << 20,
    text: str = "text",
) -> DataFrame:
    """Find every benchmark n-gram of `window` words in each document.

    `benchmark` has `item_id` and `text`; a shorter item is treated as a single n-gram. Words are
    runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Adds:

    - `n_words`: the word count; `n_hit`: the number of words covered by a match;
    - `spans`: the matched words as sorted, disjoint, zero-based ranges [start, end);
    - `item_ids`: the matched item IDs, as sorted strings; `contaminated`: whether any item matched.

    The benchmark is split into blocks of about `block_bytes`, with one pass over the documents per
    block, so only one block is collected or broadcast at a time.

    Null and empty texts never match, on either side. Duplicate item IDs are listed once; an item
    with a null ID still matches but is not listed. Each document is searched independently and in
    full, so duplicate rows get identical results and empty input yields empty output. Other columns
    are preserved, unless replaced by a result column of the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    temp_col = unique_column_name("_found", docs)
    all_matches = col(temp_col)
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        index_bc = docs.sparkSession.sparkContext.broadcast(
            _build_search_index(items, window)
        )
        matches = make_text_udf(partial(_search_texts, index_bc), _MATCH_SCHEMA)(text)
        if block_idx:
            docs = materialize(docs)
            for field in ("spans", "item_ids"):
                matches = matches.withField(
                    field, concat(matches[field], all_matches[field])
                )
            matches = matches.withField("spans", _merge_spans(matches["spans"]))
        docs = docs.withColumn(temp_col, matches)

    n_hit = aggregate(
        all_matches["spans"], lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )
    result = struct(
        all_matches["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        all_matches["spans"].alias("spans"),
        sort_array(array_distinct(all_matches["item_ids"])).alias("item_ids"),
        (size(all_matches["spans"]) > 0).alias("contaminated"),
    )
    return with_struct_fields(docs, result).drop(temp_col)


def _iter_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list]:
    items = benchmark.select(
        col("item_id").cast("string"), to_utf8("text").alias("text")
    ).distinct()
    items = materialize(items)
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    n_blocks = total_bytes // block_bytes + 1
    for block in range(n_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block
        ).collect()


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.start <= last.end, merged).otherwise(array_append(acc, span))

    return aggregate(sort_array(spans), array().cast(_SPANS_TYPE), merge_span)


def _build_search_index(
    items: Sequence[tuple[str | None, bytes]], window: int
) -> SimpleNamespace:
    """Build the vocabulary of `items` and one search table per n-gram length.

    Each length gets its own table because the shortest pattern in a table caps all its shifts.
    """
    words = Words([bytes(text) for _, text in items], LETTERS)
    encoded = pc.dictionary_encode(words.strings())
    tokens = encoded.indices.to_numpy()
    counts = words.counts()
    lengths = np.minimum(counts, window)
    tables = []
    for length in distinct(lengths[lengths > 0]).tolist():
        item_indices = np.flatnonzero(lengths == length)
        n_windows = counts[item_indices] - length + 1
        ends = concat_ranges(words.offsets[item_indices] + length - 1, n_windows)
        tables.append(
            _build_search_table(
                tokens, ends, np.repeat(item_indices, n_windows), length
            )
        )
    ids = [item_id for item_id, _ in items]
    return SimpleNamespace(
        vocabulary=encoded.dictionary, symbols=tokens, tables=tables, ids=ids
    )


def _build_search_table(
    tokens: np.ndarray, ends: np.ndarray, items: np.ndarray, length: int
):
    """Build the shift table and suffix buckets for the `length`-word n-grams ending at `ends`."""
    block_size = min(2, length)
    n_slots = 1 << min(24, (64 * len(ends)).bit_length())
    shifts = np.full(n_slots, min(length - block_size + 1, 255), np.uint8)
    for shift in reversed(range(int(shifts[0]))):
        shifts[_hash(tokens, ends - shift, block_size) % n_slots] = shift
    # Sorting by this key makes each suffix bucket contiguous and ordered by prefix hash.
    keys = _bucket_key(tokens, ends, length, block_size)
    order = np.argsort(keys)
    ends = ends[order].astype(np.int32)
    items = items[order].astype(np.int32)
    return SimpleNamespace(
        length=length,
        block=block_size,
        shifts=shifts,
        keys=keys[order],
        ends=ends,
        items=items,
    )


def _hash(tokens: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """Hash the `count` tokens up to and including each position in `ends`."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(count):
        hashes = mix64(hashes + (tokens[ends - offset] + 2).astype(np.uint64))
    return hashes


def _bucket_key(
    tokens: np.ndarray, ends: np.ndarray, length: int, block_size: int
) -> np.ndarray:
    return (
        _hash(tokens, ends, block_size) << 32
        | _hash(tokens, ends - block_size, length - block_size) >> 32
    )


def _find_candidate_ends(tokens: np.ndarray, table: SimpleNamespace) -> np.ndarray:
    """Return the positions that the shift table cannot rule out as the end of a match."""
    cursors = np.arange(table.length - 1, len(tokens), _LANE_WORDS)
    limits = np.minimum(cursors + _LANE_WORDS, len(tokens))
    candidates = [cursors[:0]]
    while len(cursors):
        shifts = table.shifts[_hash(tokens, cursors, table.block) % len(table.shifts)]
        candidates.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        active = cursors < limits
        cursors, limits = cursors[active], limits[active]
    return np.concatenate(candidates)


def _find_matches(
    tokens: np.ndarray,
    doc_indices: np.ndarray,
    patterns: np.ndarray,
    table: SimpleNamespace,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and benchmark item indices of each distinct matched n-gram."""
    candidates = _find_candidate_ends(tokens, table)
    candidates = candidates[
        doc_indices[candidates] == doc_indices[candidates - table.length + 1]
    ]
    keys = _bucket_key(tokens, candidates, table.length, table.block)
    lows, highs = (
        np.searchsorted(table.keys, keys, side) for side in ("left", "right")
    )
    has_key = lows < highs
    ends_by_ngram = defaultdict(list)
    for end, low, high in zip(
        *(values[has_key].tolist() for values in (candidates, lows, highs))
    ):
        ends_by_ngram[
            low, high, tokens[end - table.length + 1 : end + 1].tobytes()
        ].append(end)
    offsets = np.arange(table.length)
    for (low, high, _), ends in ends_by_ngram.items():
        is_match = (
            patterns[table.ends[low:high, None] - offsets] == tokens[ends[0] - offsets]
        ).all(1)
        if is_match.any():
            yield np.array(ends), table.items[low:high][is_match]


def _search_texts(prepared: Broadcast, texts: list[bytes]) -> Iterator[tuple]:
    index = prepared.value
    words = Words(texts, LETTERS)
    doc_indices = words.owners()
    tokens = pc.index_in(words.strings(), index.vocabulary)
    tokens = pc.fill_null(tokens, pa.scalar(-1, pa.int32())).to_numpy()

    # Difference array: +1 where a match starts, -1 just past its end.
    deltas = np.zeros(len(tokens) + 1, np.int32)
    items_by_doc = defaultdict(set)
    for table in index.tables:
        for ends, matched_items in _find_matches(
            tokens, doc_indices, index.symbols, table
        ):
            deltas[ends - table.length + 1] += 1
            deltas[ends + 1] -= 1
            for matched_doc in set(doc_indices[ends].tolist()):
                items_by_doc[matched_doc].update(matched_items.tolist())

    is_hit = np.cumsum(deltas) > 0
    for doc_idx, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        spans = []
        if doc_idx in items_by_doc:
            boundaries = np.flatnonzero(
                np.diff(is_hit[start:end], prepend=False, append=False)
            )
            spans = list(map(tuple, boundaries.reshape(-1, 2).tolist()))
        ids = {index.ids[item] for item in items_by_doc.get(doc_idx, ())} - {None}
        yield end - start, spans, list(ids)
