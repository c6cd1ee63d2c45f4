"""SimHash and embedding near duplicates against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from cohortkit.llm import blocks, components, simhash, vector_links


def smallest_linked(adjacent: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each one, by spreading labels until nothing changes."""
    labels = np.arange(len(adjacent))
    while True:
        spread = np.minimum(labels, np.where(adjacent, labels[None, :], len(labels)).min(axis=1, initial=len(labels)))
        if (spread == labels).all():
            return labels
        labels = spread


@pytest.mark.parametrize("text", [None, "", " \n", "one", "A b C", "É é words go here and Here", "x y " * 3000])
def test_fingerprint_counts_bits_of_all_shingles(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected


def near_values(seed: int, groups: int) -> np.ndarray:
    """Random fingerprints, some of them a few bits from another; made up for the test."""
    rng = np.random.default_rng(seed)
    values = []
    for base in rng.integers(0, 1 << 63, groups, dtype=np.uint64):
        values.append(base)
        for _ in range(rng.integers(0, 5)):
            flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 7), dtype=np.uint64))
            values.append(values[-1] ^ flips)
    return np.unique(np.array(values, dtype=np.uint64))


@pytest.mark.parametrize("max_bits", [0, 1, 4, 7])
def test_bit_sliced_comparison_equals_all_pairs(max_bits):
    values = near_values(max_bits, 120)
    block = np.sort(np.random.default_rng(1).integers(0, 3, len(values)))
    adjacent = (np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits) & (block[:, None] == block[None, :])
    assert (simhash.near_fingerprints(values, block, max_bits) == smallest_linked(adjacent)).all()


@pytest.mark.parametrize("n", [10, 10**7, 10**11])
def test_close_fingerprints_agree_under_a_mask(n):
    masks = simhash.agreement_masks(n, 4)
    rng = np.random.default_rng(2)
    for _ in range(300):
        differing = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(mask & differing == 0 for mask in masks)


def test_fingerprint_links_across_split_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "PART_ROWS", 5)
    monkeypatch.setattr(blocks.comparison_blocks, "__defaults__", (5,))
    # All values share their upper bits, so they meet under one hot key.
    values = np.unique(near_values(5, 60) & np.uint64(0xFFFF)).view(np.int64)
    frame = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    found = {r.node: r.component for r in components.smallest_reachable(simhash.fingerprint_links(frame)).collect()}
    expected = smallest_linked(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)
    assert [found.get(int(v), int(v)) for v in values] == values[expected].tolist()


def test_near_duplicates_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    texts = {7: None, 3: "", 9: "  ", 12: long, 11: long + " more", 20: "something else entirely is written here", 21: long}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, long, "x")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in found.collect()}
    assert got == {i: (f"{simhash.fingerprint(t):016x}", {7: 3, 9: 3, 12: 11, 21: 11}.get(i, i)) for i, t in texts.items()} | {
        None: (f"{simhash.fingerprint(long):016x}", 11)
    }
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(5, 5), (None, 3), (900, 800)], "a long, b long")
    found = {r.node: r.component for r in components.smallest_reachable(links).collect()}
    assert found == {**dict.fromkeys(range(100, 161), 100), 800: 800, 900: 800}


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(25, 16))
    vectors = [(c + rng.normal(scale=0.12, size=16)).astype(np.float32).tolist() for c in np.repeat(centres, 12, axis=0)]
    vectors += vectors[:20]  # exact copies
    rows = [(1000 - i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(1, None, 0), (2, [0.0] * 16, 0), (3, [float("nan")] + [1.0] * 15, 0), (4, [None] + [1.0] * 15, 0), (5, vectors[0], None), (6, [], 1), (7, [1.0], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 AS copies")
    found = {r.vec_id: r for r in vector_links.linked_vectors(frame).collect()}
    assert len(found) == len(rows) + len(odd)
    ids, x, label = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float), np.array([r[2] for r in rows])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    got = np.array([found[i].n_links for i in ids])
    assert (got <= near.sum(axis=1)).all() and got.sum() >= 0.9 * near.sum()
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in odd)
    assert all(r.kept == (r.vec_id == r.component_id) and r.component_id <= r.vec_id for r in found.values())
    assert vector_links.linked_vectors(frame.where("false")).count() == 0


def test_links_within_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 64))
    vectors[:1000] = vectors[0] + rng.normal(scale=0.2, size=(1000, 64))
    rows = [(i, v, 0) for i, v in enumerate(vectors.astype(np.float32).tolist())]
    found = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum() - len(vectors)
    assert links > 900_000 and 0.9 * links <= found.groupBy().sum("n_links").first()[0] <= links


@pytest.mark.parametrize("typical", [0.0, 0.5, 0.8])
def test_candidates_grow_no_faster_than_the_table(typical):
    rng = np.random.default_rng(8)
    compared, recall = [], []
    for n in (3000, 30_000):
        vectors = vector_links.to_unit(rng.normal(size=(n, 64))) * np.sqrt(1 - typical)
        vectors[:, 0] += np.sqrt(typical)
        near = vectors[: n // 5] + rng.normal(scale=0.03, size=(n // 5, 64))
        vectors[-len(near) :] = near
        pivots = max(vector_links.MIN_PIVOTS, int(vector_links.PIVOTS_PER_ROOT * n**0.5))
        index = vector_links.PivotIndex(vectors[rng.permutation(n)[: max(2048, 4 * pivots)]], pivots)
        orders = np.sort(index.nearest(vectors), axis=1).astype(np.int64)
        first, second = np.triu_indices(orders.shape[1], 1)
        keys = orders[:, first] * len(index.pivots) + orders[:, second]
        counts = np.unique(keys, return_counts=True)[1]
        compared.append((counts * (counts - 1)).sum() / 2)
        recall.append((keys[: len(near), :, None] == keys[-len(near) :, None, :]).any(axis=(1, 2)).mean())
    assert compared[1] <= 15 * compared[0]
    assert min(recall) >= 0.9


def test_links_across_split_lists_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "LIST_ROWS", 40)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(4, 16))
    vectors = np.repeat(centres, 60, axis=0) + rng.normal(scale=0.1, size=(240, 16))
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist())]
    found = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    assert {r.vec_id: r.n_links for r in found.collect()} == dict(enumerate((near.sum(axis=1) - 1).tolist()))
