"""Mixing of sources: exact quotas, disjoint shards, repeatable results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cohortkit.llm import mixing


@pytest.mark.parametrize("shards", [1, 2, 5, 64])
def test_quotas_split_exactly_and_fairly(shards):
    quotas = np.array([1000, 10, 0, 333])
    places = mixing.split_quotas(quotas, shards, np.random.default_rng(1))
    assert places.shape == (shards, 4) and (places >= 0).all()
    assert (places.sum(axis=0) == quotas).all()
    assert np.ptp(places.sum(axis=1)) <= np.log2(shards) + 1


def test_full_sources_leave_their_excess_to_the_others():
    targets = mixing.source_targets([100, 10, 0, 890], [5, 2, 1, 5], 1500)
    assert targets[:3] == [200, 20, 0]
    assert targets[3] == pytest.approx(1280)
    assert mixing.source_targets([10, 10], [1, 1], 40) == [20, 20]
    assert mixing.source_targets([], [], 0) == []


def corpus(spark, n=900):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 60))), ["a", "b", None, "é", "a"][i % 5]) for i in range(n)]
    rows += [(n, "x\t" * 2000, "b"), (n + 1, None, "b"), (n + 2, "", "zz"), (None, "some words\nhere", "a"), rows[7], rows[7]]
    return spark.createDataFrame([(*r, 3, "k") for r in rows], "doc_id long, text string, source string, size int, key string")


def test_each_source_gives_its_target(spark):
    documents = corpus(spark)
    mixed = mixing.mix_sources(documents, shards=8).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in mixed:
        taken[r["source"]] += sum(d["words"] for d in r["draws"])
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        assert sum(d["words"] for d in r["draws"]) <= 2 * r["size"]
    assert len(mixed) == documents.count()
    assert all(r["source_size"] == size[r["source"]] for r in mixed)
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    again = mixing.mix_sources(documents.repartition(7), shards=8).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_shards_hold_the_drawn_texts(spark):
    documents = corpus(spark, 300)
    mixed = mixing.mix_sources(documents, shards=4)
    expected = Counter((d["shard"], r["doc_id"], d["turn"], d["words"]) for r in mixed.collect() for d in r["draws"])
    rows = mixing.mixed_shards(documents, mixed).collect()
    assert Counter((r["shard"], r["doc_id"], r["turn"], len(r["text"].split())) for r in rows) == expected
    assert {r["shard"] for r in rows} == {0, 1, 2, 3}


def test_no_documents_give_an_empty_mix(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    silent = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [r["draws"] for r in mixing.mix_sources(silent).collect()] == [[], []]
