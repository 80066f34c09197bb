import itertools
import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, sort_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_words
from touchline.llm import jaccard, queries, sql
from touchline.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from touchline.llm.shingles import prefix_signatures
from touchline.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from touchline.session import overridden


def get_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for (a, first), (b, second) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(first & second)
        if overlap and 5 * overlap >= 4 * (len(first) + len(second) - overlap):
            link_counts.update([a, b])
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    cluster_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        (row[0], len(shingle_sets[i]), cluster_ids[i], link_counts[i])
        for i, row in enumerate(rows)
    )


def generate_adversarial_corpus() -> list[tuple]:
    """Generate exact duplicates, chained and borderline near-duplicates, texts sharing a passage, and edge cases."""
    rng = random.Random(0)

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(0, len(words), 3), num_edits)
        return [
            f"edit{rng.randrange(3)}" if i in positions else word
            for i, word in enumerate(words)
        ]

    base_words, passage, chain_words, long_doc = (
        generate_words(rng, size) for size in (110, 60, 400, 20_000)
    )
    unique_words = [f"w{i}" for i in range(30)]
    texts = [
        *(replace_random_words(base_words, rng.randint(1, 3)) for _ in range(120)),
        *(passage + generate_words(rng, rng.randint(3, 20)) for _ in range(50)),
        *(chain_words[start : start + 100] for start in range(0, 300, 9)),
        *[
            unique_words[:14],
            unique_words[:12],
            unique_words[:10],
            long_doc,
            replace_random_words(long_doc, 100),
            long_doc[:10_000],
            *[base_words[:40]] * 70,
        ],
    ]
    short_texts = [
        "one two",
        "ONE\ttwo\n",
        "one two three",
        "two one",
        "É",
        "é",
        "a b",
        "a\xa0b",
        "la " * 9,
        "la " * 99,
    ]
    texts = [*map(" ".join, texts), *short_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-200, 10_000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (None, rows[1][1]),
        (None, "without a name"),
        (rows[2][0], "under a used name"),
    ]


@pytest.mark.parametrize("count_links", [False, True])
def test_clusters_match_brute_force_with_small_blocks(spark, monkeypatch, count_links):
    monkeypatch.setattr(jaccard, "BLOCK_TOKENS", 2000)
    monkeypatch.setattr(jaccard, "BLOCKS_PER_SHARE", 3)
    rows = generate_adversarial_corpus()
    with overridden(spark, {HOT_KEY_ROWS_SETTING: 60, BROADCAST_ROWS_SETTING: 50}):
        clusters = cluster_by_jaccard(
            create_documents_df(spark, rows),
            SimilarityConfig(class_limits=(4, 45)),
            count_links=count_links,
        )
    assert rows_of(clusters) == [
        row if count_links else row[:3] for row in brute_force_clusters(rows)
    ]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (8, 30), (3, 10, 30)])
def test_similar_sets_share_a_signature_within_size_bounds(threshold, class_limits):
    rng = random.Random(1)
    vocabulary = [rng.getrandbits(64) - 2**63 for _ in range(150)]
    sizes = [
        size
        for size in (1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 18, 30, 34, 60, 70, 120, 140)
        for _ in range(5)
    ]
    token_sets = [
        {token for token in vocabulary[:size] if rng.random() < 0.93} | {vocabulary[0]}
        for size in sizes
    ]
    frequency = Counter(itertools.chain(*token_sets))
    sorted_tokens = [
        sorted((frequency[token], token) for token in tokens if frequency[token] > 1)
        for tokens in token_sets
    ]
    batch = {
        "node": range(len(token_sets)),
        "size": list(map(len, token_sets)),
        "typicality": [0.0] * len(token_sets),
        "tokens": [[token for _, token in entries] for entries in sorted_tokens],
        "frequencies": [[count for count, _ in entries] for entries in sorted_tokens],
    }
    postings = [[] for _ in token_sets]
    for posting in prefix_signatures(
        threshold, class_limits, pa.record_batch(batch)
    ).to_pylist():
        postings[posting["node"]].append((posting["signature"], posting["reach"]))

    def get_eligible_signatures(node, other):
        return {
            signature
            for signature, max_size in postings[node]
            if max_size >= len(token_sets[other])
        }

    pairs = itertools.combinations(range(len(token_sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if len(token_sets[a] & token_sets[b])
        >= threshold * len(token_sets[a] | token_sets[b])
    ]
    assert similar_pairs and all(
        get_eligible_signatures(a, b) & get_eligible_signatures(b, a)
        for a, b in similar_pairs
    )


def test_single_shared_frequent_token_yields_no_candidate_pair():
    rng = random.Random(3)
    tokens = [[1, *(rng.getrandbits(63) for _ in range(4))] for _ in range(2)]
    batch = {
        "node": [0, 1],
        "size": [5, 5],
        "typicality": [0.0] * 2,
        "tokens": tokens,
        "frequencies": [[99] * 5] * 2,
    }
    for class_limits, expected_shared in [((100,), 1), ((10,), 0)]:
        signatures = prefix_signatures(
            Fraction(4, 5), class_limits, pa.record_batch(batch)
        ).to_pandas()
        assert (
            signatures.groupby("signature")["node"].nunique() > 1
        ).sum() == expected_shared


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text = " ".join(generate_words(random.Random(2), 50))
    expected = [
        (2, f"{text} more"),
        (5, "alone"),
        (6, None),
        (7, None),
        (None, "without a name"),
    ]
    corpus = create_documents_df(
        spark, [(3, text), (None, text), *expected, *expected[:2]]
    )
    assert rows_of(drop_near_duplicates(corpus)) == rows_of(
        create_documents_df(spark, expected)
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        queries.near_duplicate_texts(spark, small_tables),
        sql.NEAR_DUPLICATE_TEXTS,
        small_tables,
    )
