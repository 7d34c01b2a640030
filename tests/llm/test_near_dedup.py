import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import collect_by_doc_id, make_documents, random_text
from troylake.llm.near_dedup import NearDedupConfig, cluster_near_duplicates
from troylake.llm.weighted_minhash import WeightedSampler


def brute_force_clusters(texts):
    """Return each text's cluster ID, using exact weighted Jaccard similarity over all pairs."""
    tokenized_texts = [(text or "").lower().split() for text in texts]
    shingle_counts = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for words in tokenized_texts
    ]
    doc_frequencies = Counter(
        shingle for counts in shingle_counts for shingle in counts
    )
    idf = {
        shingle: 1 + math.log((1 + len(texts)) / (1 + n))
        for shingle, n in doc_frequencies.items()
    }
    tfidf_vectors = [
        Counter({shingle: n * idf[shingle] for shingle, n in counts.items()})
        for counts in shingle_counts
    ]
    cluster_ids = list(range(len(texts)))
    for (a, vector_a), (b, vector_b) in combinations(enumerate(tfidf_vectors), 2):
        pairs = [(vector_a, vector_b), (shingle_counts[a], shingle_counts[b])]
        if any((x & y).total() >= 0.8 * (x | y).total() for x, y in pairs):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def make_similar_texts(seed: int, n_texts: int, n_words: int) -> list[str]:
    """Generate texts by editing a few words of an earlier one, giving similarities around 0.8."""
    rng = random.Random(seed)
    texts = [random_text(seed, n_words).split()]
    while len(texts) < n_texts:
        texts.append(list(rng.choice(texts)))
        for _ in range(rng.randint(1, 3)):
            texts[-1][rng.randrange(n_words)] = f"edit{rng.randrange(3)}"
    return [" ".join(words) for words in rng.sample(texts, n_texts)]


LONG_TEXT = random_text(1, 20_000)
EDGE_CASE_TEXTS = [
    random_text(0, 40),
    None,
    "",
    " \n",
    "One two",
    "one\ttwo",
    "one",
    LONG_TEXT,
    f"{LONG_TEXT} and so on",
]
# Identical shingle sets with different shingle frequencies.
EDGE_CASE_TEXTS += ["a b c d e f " * 3, "a b c d e f " * 30]


@pytest.mark.parametrize(
    ("texts", "tile"),
    [
        (EDGE_CASE_TEXTS, 2**16),
        (
            make_similar_texts(2, 60, 90)
            + make_similar_texts(3, 40, 120)
            + [random_text(4, 30)] * 50,
            400,
        ),
        ([], 400),
    ],
    ids=["odd", "chains in small tiles", "empty"],
)
def test_clusters_match_brute_force(spark, texts, tile):
    result_df = cluster_near_duplicates(
        make_documents(spark, texts), NearDedupConfig(tile_shingles=tile)
    )
    cluster_ids = brute_force_clusters(texts)
    expected = [
        (cluster_id, cluster_ids.count(cluster_id), cluster_id == doc_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    assert collect_by_doc_id(result_df, "class_id", "class_size", "kept") == expected


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` words, spaced so that each edit changes five distinct shingles."""
    words = text.split()
    for position in random.Random(seed).sample(range(4, len(words) - 4, 5), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_finds_near_duplicates_in_large_clusters(spark):
    original = random_text(5, 200)
    # Jaccard similarity to the original is 176/216 after four edits and 171/221 after five.
    above_threshold = [replace_words(original, seed, 4) for seed in range(300)]
    below_threshold = [replace_words(original, seed, 5) for seed in range(300, 350)]
    result_df = cluster_near_duplicates(
        make_documents(spark, [original] * 100 + above_threshold + below_threshold)
    )
    assert collect_by_doc_id(result_df, "class_id") == [0] * 400 + list(range(400, 450))


@pytest.mark.parametrize("size", [3, 50, 3000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    hashes = np.sort(rng.integers(0, 2**64, size, np.uint64))
    weights_a, weights_b = rng.uniform(1, 12, (2, size))
    sampler = WeightedSampler(bands=800, band_size=5, seed=0)
    collision_rate = np.mean(
        sampler.samples(hashes, weights_a) == sampler.samples(hashes, weights_b)
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.03)
