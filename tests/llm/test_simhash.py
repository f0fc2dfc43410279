import re
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows
from wastetrail.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    find_spanning_edges,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return signed(sum(is_set << bit for bit, is_set in enumerate(bits)))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_distance(a, b, max_distance=3):
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "a b c",
        "a b c d",
        "É é\xa0x\x0by\x1cz w",
    ]
    texts += ["a b c a b c a b c", prose(1), prose(2, 20_000)]
    fingerprints_df = documents(spark, texts).select("doc_id", fingerprint("text"))
    assert collect_rows(fingerprints_df) == list(
        enumerate(map(plain_fingerprint, texts))
    )


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (5, 2), (4, 3)])
def test_spanning_edges_give_same_components_as_all_pairs(spark, distance, segments):
    rng, fingerprints = Random(distance), {0, -1}
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(8):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(signed(bits))
    # Add one skewed bucket that spans many tiles.
    fingerprints |= {signed(rng.getrandbits(20) << 44 | 77) for _ in range(150)}
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = collect_rows(
        find_spanning_edges(fingerprints_df, distance, segments, tile_rows=16)
    )
    pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and is_within_hamming_distance(a, b, distance)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


def test_clique_is_reduced_to_few_edges(spark):
    fingerprints_df = create_df(
        spark, "fingerprint long", [(1 << bit,) for bit in range(60)]
    )
    assert find_spanning_edges(fingerprints_df).count() < 60 * 5


def test_groups_match_brute_force(spark, as_if_large):
    texts = [None, "", *[prose(0)] * 12]
    for seed in range(1, 9):
        texts += [prose(seed, 400) + " more" * extra_words for extra_words in range(5)]
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a in ids
        for b in ids
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    component_ids = reference_connected_components(ids, edges)
    assert len(set(component_ids.values())) < len(set(fingerprints))
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts))
    )
    assert collect_rows(groups_df) == [
        (n, fingerprints[n], component_ids[n]) for n in ids
    ]


def test_handles_null_and_duplicate_ids(spark):
    a, b, c, d = map(prose, range(4))
    rows = [(5, a), (5, a), (7, a), (None, a), (7, b), (None, c), (None, c), (9, d)]
    rows += [(3, None), (3, "")]
    docs_df = create_df(spark, "doc_id long, text string", rows)
    assert collect_rows(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == [
        *[(None, None), (None, None), (None, 5), (3, 3), (3, 3)],
        *[(5, 5), (5, 5), (7, 5), (7, 7), (9, 9)],
    ]
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs_df))
    expected = [(None, c), (3, ""), (5, a), (7, b), (9, d)]
    assert collect_rows(deduplicated_df.select("doc_id", "text").fillna("")) == expected
    assert get_preserved_columns(deduplicated_df) == set(CONFLICTING_COLUMNS)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
