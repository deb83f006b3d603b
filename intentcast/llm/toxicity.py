"""Toxicity scoring with a classifier chain: one sparse linear model per category, in order.

Each model uses the text's word features and the predicted probabilities of the preceding
categories. Training uses out-of-fold probabilities, so that later models learn how reliable they
are on unseen text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, octet_length, xxhash64

from intentcast.llm.frames import with_struct_fields
from intentcast.llm.linear import SparseRows, fit_logistic, sigmoid
from intentcast.llm.tasks import iter_chunks, map_rows, make_text_udf, to_utf8
from intentcast.llm.words import LETTERS, Words, distinct, mix64
from intentcast.session import materialize

# Byte lengths of the word prefixes used as features alongside whole words, to cover inflections.
_STEM_BYTES = (5, 6, 8)
_REPEATED_WORD_KEY = np.uint64(256)


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain. Row k of `weights` holds category k's coefficients: one per hashed
    feature in `features`, one per category probability (0 from k onward), and the intercept.
    """

    categories: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Predict probabilities per UTF-8 text (row) and category (column); 0 for wordless text."""
        keys, text_indices, n_words = _extract_features(texts)
        matrix = _compute_term_frequencies(
            pd.Index(self.features).get_indexer(keys), text_indices, n_words
        )
        probs = np.zeros((len(texts), len(self.categories)))
        for k, weights in enumerate(self.weights):
            feature_weights, chain_weights = np.split(
                weights[:-1], [len(self.features)]
            )
            margins = (
                matrix.times(feature_weights) + probs @ chain_weights + weights[-1]
            )
            probs[:, k] = np.where(n_words > 0, sigmoid(margins), 0)
        return probs


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
    max_features: int = 1_000,
    folds: int = 4,
    seed: int = 0,
) -> ClassifierChain:
    """Fit a chain predicting the binary `categories` in `labels` from `text`, joined on `doc_id`.

    The chain is fitted in a single task on a seeded sample of at most `max_rows` labelled documents
    and `max_bytes` of text. Each model selects from its `max_features` most informative features.

    A null label excludes the row for that category only. Rows with a null id or no words, and
    labels with no matching document, are excluded. Identical texts are deduplicated and count as
    positive if any of their labels is. A category with no positive examples always predicts 0.
    """
    if folds < 2:
        raise ValueError("out-of-fold predictions need at least two folds")
    sample = _sample_training_data(
        docs, labels, categories, max_rows, max_bytes, seed
    ).repartition(1)
    fit = partial(_fit_on_sample, len(categories), max_features, folds)
    fitted = map_rows(
        sample, fit, "features array<long>, weights array<double>"
    ).collect()
    if not fitted:
        fitted = list(fit([]))
    features, weights = fitted[0]
    weights = np.reshape(weights, (len(categories), -1))
    return ClassifierChain(
        tuple(categories), np.array(features, np.int64).view(np.uint64), weights
    )


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    *,
    rejected: Sequence[str] | None = None,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add a `p_<category>` column per category and a `toxic` flag, which is true when any of the
    `rejected` categories (default: all) has a probability above `threshold`.

    Each text is scored in full and independently, without a shuffle, so duplicate rows get the same
    results and empty input produces empty output. A null or wordless text has probabilities of 0.
    Other columns pass through, unless an output column of the same name replaces them.
    """
    rejected_indices = [
        chain.categories.index(name) for name in rejected or chain.categories
    ]

    def score_chunk(texts: list[bytes]) -> Iterator[tuple]:
        probs = chain.probabilities(texts)
        return zip(
            *probs.T.tolist(),
            (probs[:, rejected_indices] > threshold).any(axis=1).tolist(),
        )

    schema = (
        "".join(f"`p_{name}` double, " for name in chain.categories) + "toxic boolean"
    )
    return with_struct_fields(docs, make_text_udf(score_chunk, schema)(text))


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Return a size-limited training sample with `draw` (a seeded hash), `text` and `targets`."""
    names = [f"target_{k}" for k in range(len(categories))]
    max_labels = [F.max(name).alias(name) for name in names]
    flags = (col(name).cast("boolean").cast("int") for name in categories)
    labels = (
        labels.select("doc_id", *flags)
        .toDF("doc_id", *names)
        .dropna("all", subset=names)
    )
    labels = labels.groupBy("doc_id").agg(*max_labels)
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = labels.orderBy(xxhash64(lit(seed), "doc_id")).limit(max_rows)

    texts = docs.select("doc_id", to_utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = (
        texts.where(octet_length("text") <= max_bytes).groupBy("text").agg(*max_labels)
    )
    texts = materialize(texts.withColumn("draw", xxhash64(lit(seed), "text")))
    sizes = texts.select("draw", octet_length("text").alias("size"))
    cumulative_sizes = sizes.withColumn(
        "filled", F.sum("size").over(Window.orderBy("draw"))
    )
    cutoff = (
        cumulative_sizes.where(col("filled") <= max_bytes).agg(F.max("draw")).first()[0]
    )
    sample = texts.where(col("draw") <= lit(cutoff))
    return sample.select("draw", "text", array(*names).alias("targets"))


def _fit_on_sample(
    n_categories: int, max_features: int, folds: int, sample: Iterable
) -> Iterator[tuple]:
    """Fit the chain and yield a single row with its selected features and flattened weights."""
    sample = sorted(sample)
    features, blocks = _vectorize_training_texts([text for _, text, _ in sample])
    targets = np.array([labels for _, _, labels in sample], float).reshape(
        -1, n_categories
    )
    n_features = [np.bincount(block.rows, minlength=block.n_rows) for block in blocks]
    targets[np.concatenate(n_features) == 0] = np.nan
    fold_ids = np.arange(len(sample)) % folds

    out_of_fold = np.zeros_like(targets)
    weights = np.zeros((n_categories, len(features) + n_categories + 1))
    for k, target in enumerate(targets.T):
        fit = partial(
            fit_logistic, blocks, len(features), out_of_fold.copy(), max_features
        )
        weights[k], _ = fit(target)
        if k + 1 < n_categories:
            for held_out in (fold_ids == fold for fold in range(folds)):
                _, probs = fit(np.where(held_out, np.nan, target))
                out_of_fold[held_out, k] = probs[held_out]

    unused = np.flatnonzero(~weights[:, : len(features)].any(axis=0))
    yield np.delete(features, unused).view(np.int64), np.delete(
        weights, unused, axis=1
    ).ravel()


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key and text index of every feature occurrence, and the word count per text.

    The features are words, stems, punctuation following a word, and consecutive repeated words.
    """
    words = Words(
        [text.decode(errors="replace").lower().encode() for text in texts], LETTERS
    )
    word_to_text = words.owners()
    hashes = words.hashes()
    repeats = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (word_to_text[1:] == word_to_text[:-1])
    )
    punctuated, punctuation = words.marks_after()
    keys = [
        hashes,
        np.full(len(repeats), _REPEATED_WORD_KEY),
        punctuation.astype(np.uint64),
    ]
    text_indices = [word_to_text, word_to_text[repeats], word_to_text[punctuated]]
    for length in _STEM_BYTES:
        long_enough = np.flatnonzero(words.lengths >= length)
        keys.append(mix64(words.first_bytes(length)[long_enough]))
        text_indices.append(word_to_text[long_enough])
    return np.concatenate(keys), np.concatenate(text_indices), words.counts()


def _compute_term_frequencies(
    columns: np.ndarray, text_indices: np.ndarray, n_words: np.ndarray
) -> SparseRows:
    """Compute sqrt(feature count / word count) per text, skipping unknown features (column -1)."""
    known = columns >= 0
    cells, counts = np.unique(
        text_indices[known] << 32 | columns[known], return_counts=True
    )
    rows = (cells >> 32).astype(np.int32)
    columns = cells.astype(np.int32)
    return SparseRows(
        len(n_words), rows, columns, np.sqrt(counts / n_words[rows], dtype="f4")
    )


def _vectorize_training_texts(
    texts: list[bytes],
) -> tuple[np.ndarray, list[SparseRows]]:
    """Return the features found in at least two texts, and the term-frequency matrix in blocks."""
    chunks = list(iter_chunks(texts)) or [[]]
    features = pd.Index(_find_recurring_features(chunks))
    blocks = []
    for chunk in chunks:
        keys, text_indices, n_words = _extract_features(chunk)
        blocks.append(
            _compute_term_frequencies(features.get_indexer(keys), text_indices, n_words)
        )
    return features.to_numpy(), blocks


def _find_recurring_features(chunks: list[list[bytes]]) -> np.ndarray:
    occurrences = []
    for chunk in chunks:
        keys, text_indices, n_words = _extract_features(chunk)
        columns, unique_keys = pd.factorize(keys)
        doc_freq = np.bincount(
            _compute_term_frequencies(columns, text_indices, n_words).columns
        )
        occurrences.append(np.repeat(unique_keys, np.minimum(doc_freq, 2)))
    occurrences = np.concatenate(occurrences)
    occurrences.sort()
    return distinct(occurrences[1:][occurrences[1:] == occurrences[:-1]])
