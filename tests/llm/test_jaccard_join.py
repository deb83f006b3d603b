from __future__ import annotations

import random
from itertools import combinations

import pytest

from intentcast.llm import jaccard_join
from intentcast.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from intentcast.llm.jobs import near_duplicate_groups
from intentcast.llm.shingles import SimilaritySettings
from intentcast.session import session_settings
from tests.compare import assert_rows
from tests.llm import corpora
from tests.llm.corpora import (
    LARGE_DATA_CONF,
    EDGE_CASE_TEXTS,
    make_documents,
    lower,
    generate_text,
    spaced_words,
)


def brute_force_jaccard_join(
    texts: list[str | None], width: int, percent: int
) -> tuple[list, list]:
    """Return the index pairs of similar texts and one connected-component row per text."""
    shingle_sets = []
    for words in (spaced_words(lower(text)) for text in texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({" ".join(words[i : i + width]) for i in starts})
    pairs, roots = [], list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if min_size and 100 * min_size >= percent * max_size:
            overlap = len(left & right)
            if 100 * overlap >= percent * (min_size + max_size - overlap):
                pairs.append((a, b, overlap / (min_size + max_size - overlap)))
                min_root, max_root = sorted((roots[a], roots[b]))
                roots = [min_root if root == max_root else root for root in roots]
    return pairs, [
        (i, len(shingle_sets[i]), root, roots.count(root))
        for i, root in enumerate(roots)
    ]


def make_near_threshold_texts(seed: int) -> list[str | None]:
    """Generate text variants of varying lengths, many just above or below the similarity threshold."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS) * 2

    def apply_random_edits(words: list[str], n_edits: int) -> str:
        words = list(words)
        for _ in range(n_edits):
            pos = rng.choice(
                [0, len(words) - 1, len(words), rng.randint(0, len(words))]
            )
            words[pos : pos + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 1)
            ).split()
        return " ".join(words)

    for length in (1, 2, 3, 5, 6, 8, 9, 12, 18, 20, 34, 36, 66, 68, 130):
        words = generate_text(rng, length).split()
        texts += [
            apply_random_edits(words, rng.randint(0, 1 + length // 20))
            for _ in range(8)
        ]
    cluster_words = generate_text(rng, 67).split()
    texts += [
        apply_random_edits(cluster_words, rng.randint(1, 4)) for _ in range(120)
    ] + [" ".join(cluster_words).title()]
    passage = generate_text(rng, 60)
    texts += [f"{generate_text(rng, rng.randint(1, 30))} {passage}" for _ in range(60)]
    sliding_window_words = generate_text(rng, 140).split()
    texts += [" ".join(sliding_window_words[i : i + 80]) for i in range(0, 60, 4)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, percent, crowd", [(3, 90, 32), (5, 80, 0), (1, 60, 3)])
def test_pairs_match_brute_force(spark, monkeypatch, width, percent, crowd):
    monkeypatch.setattr(jaccard_join, "CROWD", crowd)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 5_000)
    texts = make_near_threshold_texts(percent)
    first_indices = {texts.index(text) for text in texts}
    pairs = [
        pair
        for pair in brute_force_jaccard_join(texts, width, percent)[0]
        if first_indices >= set(pair[:2])
    ]
    assert any(jaccard == percent / 100 for _, _, jaccard in pairs)
    assert_rows(
        find_similar_pairs(
            make_documents(spark, texts), SimilaritySettings(width, percent)
        ),
        pairs,
    )


def test_components_match_brute_force_when_groups_and_keys_are_split(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 2_500)
    texts = make_near_threshold_texts(1)
    with session_settings(spark, LARGE_DATA_CONF):
        components_df = find_similarity_components(
            make_documents(spark, texts), SimilaritySettings(3, 90)
        )
    assert_rows(components_df, brute_force_jaccard_join(texts, 3, 90)[1])


def test_similar_sets_always_share_a_band_with_enough_steps():
    for percent in (50, 80, 90, 100):
        similarity = SimilaritySettings(percent=percent)
        for min_size in range(1, 300):
            for max_size in range(min_size, min_size * 100 // percent + 1):
                band = min_size.bit_length()
                min_overlap = -(-percent * (min_size + max_size) // (100 + percent))
                for size in (min_size, max_size):
                    assert band in similarity.bands(size)
                    steps = similarity.steps(size, band)
                    assert (
                        min_size + max_size - 2 * min_overlap
                        < steps
                        <= similarity.segments(band)
                    )


def test_keeps_one_row_per_group_regardless_of_ids_and_columns(spark):
    a, b, c, d = (generate_text(random.Random(seed), 80) for seed in range(4))
    expected = [(1, a), (5, b), (None, c), (7, None), (8, None), (9, ""), (1, d)]
    duplicates = [(2, a + " more"), (None, a), (5, b), (5, b), (None, c), (7, a)]
    docs_df = corpora.make_df(spark, duplicates + expected, "doc_id int, text string")
    docs_df = corpora.with_conflicting_columns(docs_df, "component_id", "size", "stays")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_sample_groups_match_brute_force(spark, sample_dir):
    docs = sorted(
        corpora.read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    ids = [doc["doc_id"] for doc in docs]
    _, rows = brute_force_jaccard_join([doc["text"] for doc in docs], 3, 90)
    expected = [
        (ids[i], n_shingles, ids[root], n_members)
        for i, n_shingles, root, n_members in rows
    ]
    assert_rows(near_duplicate_groups(spark, sample_dir), expected)
