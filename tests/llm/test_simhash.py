"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm import queries, simhash
from tests.llm.corpus import EDGE_CASE_ROWS, split_words
from tests.support import bag


def fingerprint(text):
    words = split_words(text)
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def near_pairs(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_components(values, pairs):
    components = {value: frozenset([value]) for value in values}
    for a, b in pairs:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = brute_force_components(values, near_pairs(values, 4))

    def get_min_doc_id(component):
        return min(
            (
                doc_id
                for doc_id, value in fingerprints
                if value in component and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_min_doc_id(components[value]))
        for doc_id, value in fingerprints
    ]


def test_sample_document_groups_match_brute_force(spark, sample_dir, sample_texts):
    expected = expected_groups(sample_texts.items())
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert bag(queries.simhash_components(spark, sample_dir)) == bag(expected)


@pytest.mark.parametrize(
    "distance, crowded, block_size",
    [(4, 10**6, 1), (4, 3, 20), (1, 2, 5), (5, 8, 1000)],
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, distance, crowded, block_size
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    base_values = [rng.getrandbits(64) for _ in range(300)]
    dense_cluster = [
        flip_random_bits(base_values[0], rng.randint(1, 7)) for _ in range(200)
    ]
    boundary_values = [
        flip_random_bits(value, rng.randint(distance, distance + 1))
        for value in base_values
    ]
    values = {
        value - 2**63
        for value in [
            *base_values,
            *dense_cluster,
            *boundary_values,
            0,
            1,
            2**63,
            2**64 - 1,
        ]
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "bits long"
    ).coalesce(1)
    edges = simhash.build_similarity_edges(
        fingerprints_df, distance, crowded, block_size
    ).collect()
    assert brute_force_components(values, edges) == brute_force_components(
        values, near_pairs(values, distance)
    )
    if crowded > len(values):
        assert bag(edges) == bag(near_pairs(values, distance))


def test_edge_case_groups_match_brute_force(odd_documents, as_if_large):
    groups_df = simhash.find_near_duplicate_groups(odd_documents).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert bag(groups_df) == bag(expected_groups(EDGE_CASE_ROWS))


def test_drop_near_duplicates_keeps_one_row_per_group(odd_documents):
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert bag(deduplicated_df.select("doc_id", "text")) == bag(
        {(1, None), *(row for row in EDGE_CASE_ROWS if split_words(row[1]))}
    )


def test_drop_near_duplicates_handles_empty_input(no_documents):
    assert simhash.drop_near_duplicates(no_documents).collect() == []
