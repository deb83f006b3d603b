"""Executor-side logic for the Jaccard join: segment signatures and exact set comparison."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, pairwise

import numpy as np
from pyspark import Broadcast

from intentcast.llm.tasks import iter_chunks
from intentcast.llm.words import NON_SPACE, Words, distinct, mix64

_SEGMENT_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size and minimum Jaccard similarity (`percent`) for two texts to match.

    A shingle is `shingle_words` consecutive words, or all the words of a shorter text. Words are
    split on ASCII whitespace, and ASCII letters are lowercased.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a UTF-8 text."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def bands(self, size: int) -> range:
        """Return the power-of-two size bands covering a set and any smaller set it could match."""
        min_match_size = -(-size * self.percent // 100)
        return range(min_match_size.bit_length(), size.bit_length() + 1)

    def steps(self, size: int, band: int) -> int:
        """Return one plus the maximum symmetric difference size of a similar pair, given that the
        smaller set is in `band` and one of the two sets has `size` shingles."""
        return min(size, 2**band - 1) * (100 - self.percent) // self.percent + 1

    def segments(self, band: int) -> int:
        """Return a band's number of hash space segments, enough for its largest set to skip some."""
        min_segments = self.steps(2**band, band)
        return min_segments + min_segments // 8 + 2


def describe_sets(
    similarity: SimilaritySettings, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Map (text, ...) to one (..., size, band, is own band, steps, segment signatures) per band."""
    for (_, *passthrough), shingles in _hash_shingles(similarity, rows):
        size = len(shingles)
        bands = similarity.bands(size)
        for band in bands:
            signatures = _partition_shingles(similarity, shingles, band)[0].view(
                np.int64
            )
            yield *passthrough, size, band, band == bands[-1], similarity.steps(
                size, band
            ), signatures


def list_deletions(
    sieve: Broadcast, similarity: SimilaritySettings, rows: Iterable
) -> Iterator[tuple]:
    """Map (text, band) rows to (segment signature, single-shingle deletion signatures).

    `sieve` is a single-hash Bloom filter of the full signatures, stored in 64-bit words and indexed
    by signature modulo its size in bits. Deletions whose bit is unset cannot match and are dropped.
    Near-duplicates share most segments, so recently emitted segments are skipped.
    """
    seen = set()
    for (_, band), shingles in _hash_shingles(similarity, rows):
        signatures, segments = _partition_shingles(similarity, shingles, band)
        deletions = (signatures[segments] - shingles).view(np.int64)
        may_match = (
            sieve.value[(deletions >> 6) % len(sieve.value)] >> (deletions & 63) & 1
            == 1
        )
        deletions = deletions[may_match]
        segments = segments[may_match]
        bounds = np.searchsorted(segments, range(len(signatures) + 1)).tolist()
        for signature, (start, end) in zip(
            signatures.view(np.int64).tolist(), pairwise(bounds)
        ):
            if start < end and signature not in seen:
                seen.add(signature)
                yield signature, deletions[start:end]
        if len(seen) > _SEGMENT_CACHE_SIZE:
            seen.clear()


def _hash_shingles(
    similarity: SimilaritySettings, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield each (text, ...) row with its sorted, distinct shingle hashes."""
    multipliers = mix64(np.arange(1, similarity.shingle_words + 1, dtype=np.uint64)) | 1
    for chunk in iter_chunks(rows, lambda row: len(row[0])):
        words = Words([row[0] for row in chunk], NON_SPACE)
        word_hashes = words.hashes()
        shingle_hashes = word_hashes * multipliers[0]
        for offset in range(1, len(multipliers)):
            shingle_hashes[:-offset] += word_hashes[offset:] * multipliers[offset]
        for row, (start, end) in zip(chunk, pairwise(words.offsets.tolist())):
            if 0 < end - start < len(multipliers):
                yield row, (word_hashes[start:end] * multipliers[: end - start]).sum(
                    keepdims=True
                )
            else:
                yield row, distinct(
                    shingle_hashes[start : max(start, end - len(multipliers) + 1)]
                )


def _partition_shingles(
    similarity: SimilaritySettings, shingles: np.ndarray, band: int
):
    """Partition shingles by hash range, returning the segment signatures and each shingle's segment.

    A signature is the sum of the segment's shingle hashes plus a constant for that band and segment.
    """
    n_segments = similarity.segments(band)
    segments = ((shingles >> 32) * n_segments >> 32).view(np.int64)
    signatures = np.arange(band << 40, (band << 40) + n_segments, dtype=np.uint64)
    np.add.at(signatures, segments, shingles)
    return signatures, segments


class _Tile:
    """A bounded batch of shingle sets, built from (tile, node, text, probe keys, index keys) rows."""

    def __init__(self, similarity: SimilaritySettings, rows: Iterable[tuple]) -> None:
        self._percent = similarity.percent
        self.nodes, self._sets, self._probes = [], [], []
        shingle_ids = defaultdict(count().__next__)
        inverted_index = defaultdict(list)
        for member, (_, node, text, probe_keys, index_keys) in enumerate(rows):
            shingles = similarity.shingles(text)
            self.nodes.append(node)
            self._sets.append(
                np.fromiter(map(shingle_ids.__getitem__, shingles), np.intp)
            )
            self._probes.append(probe_keys)
            for key in index_keys:
                inverted_index[key].append(member)
        self._index = {
            key: np.array(members) for key, members in inverted_index.items()
        }
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._marks = np.zeros(len(shingle_ids), bool)

    def partners(
        self, member: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Probe the index for eligible matches of `member`; return their indices and similarities."""
        is_candidate = np.zeros(len(self.nodes), bool)
        for key in self._index.keys() & self._probes[member]:
            is_candidate[self._index[key]] = True
        candidates = np.flatnonzero(is_candidate & eligible)
        if not len(candidates):
            return candidates, candidates
        sizes = self._sizes[candidates]
        self._marks[self._sets[member]] = True
        is_shared = self._marks[
            np.concatenate([self._sets[i] for i in candidates.tolist()])
        ]
        self._marks[self._sets[member]] = False
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        union_sizes = sizes + self._sizes[member] - intersection_sizes
        is_similar = 100 * intersection_sizes >= self._percent * union_sizes
        return candidates[is_similar], (intersection_sizes / union_sizes)[is_similar]


def _iter_tiles(
    similarity: SimilaritySettings, rows: Iterable[tuple]
) -> Iterator[_Tile]:
    return (
        _Tile(similarity, tile_rows)
        for _, tile_rows in groupby(rows, lambda row: row[0])
    )


def pair_up(similarity: SimilaritySettings, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the similar pairs in each tile as (lower node, higher node, Jaccard similarity)."""
    for tile in _iter_tiles(similarity, rows):
        nodes = np.array(tile.nodes)
        for member, node in enumerate(tile.nodes):
            matches, scores = tile.partners(member, nodes != node)
            for matched_node, score in zip(nodes[matches].tolist(), scores.tolist()):
                yield min(node, matched_node), max(node, matched_node), score


def connect(similarity: SimilaritySettings, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Find the connected components in each tile and yield (node, root) for every non-root node.

    The root is the smallest node in its component. Sets already in the same component are not
    compared, which keeps clusters of near-duplicates cheap to process.
    """
    for tile in _iter_tiles(similarity, rows):
        roots = np.array(tile.nodes)
        for member in range(len(roots)):
            matches, _ = tile.partners(member, roots != roots[member])
            if len(matches):
                roots_to_merge = distinct(np.append(roots[matches], roots[member]))
                roots[np.isin(roots, roots_to_merge, kind="sort")] = roots_to_merge[0]
        yield from (
            edge for edge in zip(tile.nodes, roots.tolist()) if edge[0] != edge[1]
        )
