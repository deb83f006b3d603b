from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from intentcast.llm.context_tree import compute_ngram_probabilities, extract_ngrams
from intentcast.llm.jobs import language_model_scores
from intentcast.llm.text_scores import score_texts
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_df,
    lower,
    generate_text,
    spaced_words,
)


class ReferenceContextTree:
    """Reference implementation of context-tree weighting (CTW). A bit's probability is the ratio
    of the root's weighted probabilities with and without that bit."""

    def __init__(self, texts: list[str], depth: int) -> None:
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for text in texts:
            for decision in self._decisions(text):
                self._add(*decision, 1)

    def log10_probability(self, text: str | None) -> float:
        log_prob = 0.0
        for bit_prefix, context, bit in self._decisions(text):
            log_prob -= self._log_weighted((bit_prefix,))
            self._add(bit_prefix, context, bit, 1)
            log_prob += self._log_weighted((bit_prefix,))
            self._add(bit_prefix, context, bit, -1)
        return log_prob / math.log(10)

    def _decisions(self, text: str | None):
        data = b"\xff" * self.depth + lower(text).encode() + b"\xff"
        for i in range(self.depth, len(data)):
            bits = f"{data[i]:08b}"
            for bit_index in range(8):
                yield bits[:bit_index], data[i - self.depth : i][::-1], int(
                    bits[bit_index]
                )

    def _add(self, bit_prefix: str, context: bytes, bit: int, delta: int) -> None:
        for depth in range(self.depth + 1):
            node = (bit_prefix, *context[:depth])
            self.counts[node][bit] += delta
            self.children[node[:-1]].add(node)

    def _log_weighted(self, node: tuple) -> float:
        log_kt_estimate = sum(
            math.log(k + 0.5) for count in self.counts[node] for k in range(count)
        )
        log_kt_estimate -= math.log(math.factorial(sum(self.counts[node])))
        if len(node) > self.depth:
            return log_kt_estimate
        return np.logaddexp(
            log_kt_estimate, sum(map(self._log_weighted, self.children[node]))
        ) - math.log(2)


@pytest.mark.parametrize("depth, broadcast_keys", [(2, 10**6), (4, 30), (6, 0)])
def test_scores_match_reference_implementation(spark, depth, broadcast_keys):
    train_texts = [
        "abracadabra Abracadabra",
        "cadabra é bra",
        "",
        "abracadabra Abracadabra",
    ]
    texts = [*train_texts, "dabra zé", "😀", None]
    options = {"depth": depth, "broadcast_keys": broadcast_keys}
    rows = collect_by_id(
        score_texts(make_documents(spark, texts), col("doc_id") < 4, **options)
    )
    tree = ReferenceContextTree(train_texts, depth)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].score == pytest.approx(tree.log10_probability(text))
    # 11 training tokens, 5 distinct; only the end-of-text token of "dabra zé" is in the vocabulary.
    assert (rows[4].n_tokens, rows[4].n_known, rows[4].train_tokens) == (3, 1, 11)
    assert rows[4].base_score == pytest.approx(math.log10(0.1 * 0.1 * 4.1 / 11.6**3))


def test_next_byte_probabilities_sum_to_one(spark):
    counts = Counter(
        extract_ngrams(generate_text(random.Random(0), 500).encode(), 3).tolist()
    )
    continuation_keys = [
        int.from_bytes(b"the" + bytes([byte]), "little") for byte in range(256)
    ]
    ngram_rows = [(key, counts[key]) for key in {*counts, *continuation_keys}]
    rows = collect_by_id(
        compute_ngram_probabilities(
            make_df(spark, ngram_rows, "key long, count long"), 3
        )
    )
    assert sum(10 ** rows[key].log10p for key in continuation_keys) == pytest.approx(1)
    assert 10 ** rows[continuation_keys[ord(" ")]].log10p > 0.7


def test_untrained_model_scores_eight_bits_per_byte(spark):
    texts = [(None, "ab"), (None, "ab"), (1, "c"), (1, None)]
    docs_df = make_df(spark, texts, "doc_id long, text string")
    conflicting_df = corpora.with_conflicting_columns(
        docs_df, "score", "learned", "key"
    )
    rows = score_texts(conflicting_df, col("doc_id") > 5).collect()
    assert sorted(row.n_bytes for row in rows) == [0, 1, 2, 2]
    assert [row.bits_per_byte for row in rows] == pytest.approx([8] * 4)
    assert {(row.learned, row.n_known, row.train_tokens) for row in rows} == {
        (False, 0, 0)
    }


def test_sample_baseline_scores_match_brute_force_and_noise_has_high_bits_per_byte(
    spark, sample_dir, tmp_path
):
    texts = [
        doc["text"] for doc in corpora.read_sample_rows(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    noisy_doc_id = held_out.index(True)
    texts[noisy_doc_id] = random.Random(0).randbytes(500).hex()
    data_dir = corpora.write_data_dir(
        tmp_path / "data", documents=list(enumerate(texts))
    )
    rows = collect_by_id(language_model_scores(spark, data_dir))

    tokenized_docs = [[*spaced_words(lower(text)), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    for doc_id, tokens in enumerate(tokenized_docs):
        n_known = sum(token in counts for token in tokens)
        assert rows[doc_id][1:5] == (held_out[doc_id], len(tokens), n_known, total)
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert rows[doc_id].base_score == pytest.approx(base_score, rel=1e-9)
    median_bits_per_byte = np.median(
        [row.bits_per_byte for row in rows.values() if row.held_out]
    )
    assert median_bits_per_byte < 3 < 4 < rows[noisy_doc_id].bits_per_byte
