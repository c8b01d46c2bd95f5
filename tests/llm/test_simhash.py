import itertools
import random

import pytest
import xxhash

from rehabtally.llm.components import connected_components
from rehabtally.llm.simhash import SimHash, build_bucket_masks
from tests.llm.corpora import (
    make_documents_df,
    lower_ascii,
    make_edge_case_texts,
    generate_text,
    split_words,
)
from tests.support import make_df, collect_sorted_tuples


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def reference_components(fingerprints, radius=3):
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return label_connected_components(len(fingerprints), edges)


def test_fingerprints_and_components_match_brute_force(spark, either_scale):
    rng = random.Random(1)
    base_texts = [generate_text(rng, 900) for _ in range(4)]
    texts = [
        *make_edge_case_texts(),
        *(f"{rng.choice(base_texts)} {generate_text(rng, n % 25)}" for n in range(60)),
    ]
    fingerprints = list(map(reference_fingerprint, texts))
    components = reference_components(fingerprints)
    assert len(set(components)) < len(set(fingerprints))
    marked_rows = collect_sorted_tuples(SimHash().mark(make_documents_df(spark, texts)))
    assert [
        (fingerprint % 2**64, component_id)
        for _, fingerprint, component_id in marked_rows
    ] == list(zip(fingerprints, components))
    deduped_df = SimHash().drop(make_documents_df(spark, texts))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (n, texts[n]) for n in sorted(set(components))
    ]


@pytest.mark.parametrize(
    "radius, tile_size, zone_size", [(3, 16, 10**6), (3, 2, 8), (5, 64, 1)]
)
def test_tiling_preserves_connected_components(spark, radius, tile_size, zone_size):
    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    while len(fingerprints) < 800:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted({value - 2**64 * (value >> 63) for value in fingerprints})
    fingerprints_df = make_df(spark, "fingerprint long", zip(fingerprints))
    edges_df = SimHash(3, radius, tile_size, zone_size).links(fingerprints_df)
    roots = dict(connected_components(edges_df).collect())
    expected = [fingerprints[n] for n in reference_components(fingerprints, radius)]
    assert [roots.get(value, value) for value in fingerprints] == expected


@pytest.mark.parametrize("fingerprints", [10**6, 10**9, 10**12])
def test_near_duplicate_fingerprints_share_a_bucket_at_any_scale(fingerprints):
    masks = build_bucket_masks(fingerprints, 3, 32768)
    assert len(masks) <= 20 and all(
        fingerprints >> m.bit_count() <= 4 * 32768 for m in masks
    )
    for bits in itertools.combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_merges_connected_components_across_tasks(spark):
    rng = random.Random(3)
    edges = [
        *itertools.pairwise(range(100)),
        *((399, n) for n in range(250, 399)),
        (7, 7),
    ]
    edges += [(rng.randrange(100, 250), rng.randrange(100, 250)) for _ in range(100)]
    edges_df = make_df(spark, "a long, b long", [*edges, (None, 3)])
    roots = dict(connected_components(edges_df, edges_per_task=60).collect())
    assert [roots.get(n, n) for n in range(400)] == label_connected_components(
        400, edges
    )
