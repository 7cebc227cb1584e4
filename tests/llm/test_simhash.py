import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from stakeline.llm.queries import near_duplicate_groups
from stakeline.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    find_shared_variants,
    find_spanning_edges,
    variant_masks,
)
from stakeline.runtime import literal_table, materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_multiset,
    make_document,
    create_documents_df,
    generate_text,
    split_words,
    write_corpus,
)


def compute_reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_brute_force(simhashes, max_distance=3):
    return groups(
        simhashes,
        (
            pair
            for pair in combinations(simhashes, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


@pytest.fixture(scope="module")
def with_near_copies(odd_docs):
    words = split_words(generate_text(300, 600))
    near_duplicates = [
        make_document(300 + n, " ".join(["edited"] * (n > 0) + words[4 * n :]).upper())
        for n in range(20)
    ]
    return odd_docs + near_duplicates


def test_connected_components_match_brute_force(spark, tmp_path, with_near_copies):
    doc_simhashes = [
        (doc["doc_id"], compute_reference_simhash(doc["text"]))
        for doc in with_near_copies
    ]
    components = group_by_brute_force({simhash for _, simhash in doc_simhashes})

    def get_min_doc_id(simhash):
        return min(
            (
                doc_id
                for doc_id, other in doc_simhashes
                if other in components[simhash] and doc_id is not None
            ),
            default=None,
        )

    assert max(map(len, components.values())) > 3
    assert collect_multiset(
        near_duplicate_groups(spark, write_corpus(tmp_path, with_near_copies))
    ) == Counter(
        (doc_id, f"{simhash:016x}", get_min_doc_id(simhash))
        for doc_id, simhash in doc_simhashes
    )


def test_deduplication_keeps_one_row_per_component(spark, with_near_copies):
    components = group_by_brute_force(
        {compute_reference_simhash(doc["text"]) for doc in with_near_copies}
    )
    docs_df = create_documents_df(spark, with_near_copies)
    deduped_rows = drop_near_duplicates(docs_df).collect()

    assert Counter(
        components[compute_reference_simhash(row.text)] for row in deduped_rows
    ) == Counter(set(components.values()))
    assert set(map(tuple, deduped_rows)) <= set(collect_multiset(docs_df))
    assert {-5, 0, 300} <= {row.doc_id for row in deduped_rows}


def test_splitting_oversized_buckets_preserves_connectivity(spark, like_a_cluster):
    rng = random.Random(2)
    base_simhash = rng.getrandbits(63) - 2**63
    same_high_bits = {base_simhash ^ rng.getrandbits(32) for _ in range(150)}
    simhashes = same_high_bits | {base_simhash ^ rng.getrandbits(7) for _ in range(40)}
    simhashes |= {
        simhash ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(3, 4)))
        for simhash in same_high_bits
    }
    fingerprints_df = literal_table(
        spark, [(simhash,) for simhash in simhashes], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, 3, 16, materialize).collect()

    assert groups(simhashes, edges) == group_by_brute_force(simhashes)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
def test_fingerprints_within_max_distance_share_a_variant(max_distance):
    masks = variant_masks(max_distance)
    rng = random.Random(max_distance)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("window_bytes", [1, 12, 200])
def test_windowed_hashing_matches_full_text_fingerprint(window_bytes):
    for text in [*EDGE_CASE_TEXTS[1:], "just three words  \n ", generate_text(1, 300)]:
        assert fingerprints(pa.array([text]), 3, window_bytes)[
            0
        ].as_py() % 2**64 == compute_reference_simhash(text)


def test_skewed_fingerprint_segment_is_spread_across_partitions(spark, like_a_cluster):
    fingerprints_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, shiftleft(xxhash64(id), 32), xxhash64(id)) AS fingerprint"
    )
    hot_bucket_df = find_shared_variants(fingerprints_df, 3, materialize).filter(
        f"members = 1000 AND mask = {variant_masks(3)[0]}"
    )
    partition_sizes = collect_multiset(hot_bucket_df.selectExpr("spark_partition_id()"))
    assert partition_sizes.total() == 1000 and max(partition_sizes.values()) < 200
