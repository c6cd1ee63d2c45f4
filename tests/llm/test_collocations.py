"""Phrase mining against counting every phrase by itself."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortkit.llm import collocations
from cohortkit.llm.top_rows import first_rows


def expected_phrases(rows, min_count, top):
    """Every rule applied to plain counters."""
    counts, words_of = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in candidates.items():
            inside = any(
                len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in candidates.items()
            )
            if not inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return found


@pytest.mark.parametrize("max_buckets", [1 << 16, 32])
def test_phrases_match_plain_counts(spark, max_buckets):
    rng = np.random.default_rng(3)
    vocabulary = ["New", "york", "the", "Éa", "x\x00y", "a", "la", "of", "city", "\x1c", "new", "a b"]
    rows = [(None, "en"), ("", None), (" .\t", "de"), ("one", "en")]
    for i in range(150):
        words = rng.choice(vocabulary, rng.integers(1, 30), p=[0.2, 0.2, *[0.06] * 10])
        gaps = rng.choice([" ", "  ", "\t", ". ", "\n", ",", "\r\n"], len(words), p=[0.7, 0.05, 0.05, 0.05, 0.05, 0.05, 0.05])
        rows.append(("".join(w + g for w, g in zip(words, gaps, strict=True)), ["en", "fr", None][i % 3]))
    rows += rows[-5:]
    documents = spark.createDataFrame([(*r, 1, "w") for r in rows], "text string, lang string, n long, phrase string")
    found = collocations.collocations(documents, min_count=4, top=25, max_buckets=max_buckets).collect()
    assert {tuple(r) for r in found} == expected_phrases(rows, 4, 25)
    assert len(found) > 30


def test_texts_longer_than_a_slice_keep_their_phrases(spark, monkeypatch):
    whole = collocations.Words().read(["a b c. d e " * 50, None, "a b"])
    monkeypatch.setattr(collocations, "_SLICE", 16)
    assert (collocations.Words().read(["a b c. d e " * 50, None, "a b"]) == whole).sum() == len(whole)


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_first_rows_of_a_group_in_many_parts(spark):
    rows = spark.range(5000).selectExpr("id % 7 % 2 AS k", "id * 7919 % 5003 AS v")
    found = first_rows(rows, ["k"], ["v"], 40, parts=8).orderBy("k", "place").collect()
    for k in (0, 1):
        expected = sorted(i * 7919 % 5003 for i in range(5000) if i % 7 % 2 == k)[:40]
        assert [r["v"] for r in found if r["k"] == k] == expected
