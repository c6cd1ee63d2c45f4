"""Packing: every token once, gapless sequences, and close to the proven bound."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortkit.llm import packing
from cohortkit.llm.tokens import WordEncoder, read_tokenizer


def fewest_bins(lengths, capacity):
    """Smallest number of bins, by trying every split of a few pieces."""
    best = len(lengths)
    for assignment in itertools.product(range(len(lengths)), repeat=len(lengths)):
        loads = [0] * len(lengths)
        for piece, chosen in zip(lengths, assignment, strict=True):
            loads[chosen] += piece
        if max(loads) <= capacity:
            best = min(best, sum(load > 0 for load in loads))
    return best


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=4))
def test_bound_never_exceeds_the_fewest_sequences(lengths):
    sizes = np.array(lengths)
    fewest = fewest_bins(lengths, 20)
    assert packing.lower_bound(sizes, 20) <= fewest <= len(packing.best_fit_decreasing(sizes, 20)[2])


SPECIAL = st.sampled_from(["<|endoftext|>", "<|ENDoftext|>", "<|startoftext|>"])


@settings(deadline=None, max_examples=80)
@given(st.lists(st.text(st.sampled_from("ab é1.,!#'s\n\t  中<|>"), max_size=20) | SPECIAL, max_size=4).map("".join))
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_the_whole_text(name, text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    whole = [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
    assert ENCODERS[name].ids(text, 7).tolist() == whole


ENCODERS = {name: WordEncoder(read_tokenizer(name)) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def check_sequences(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in by_sequence.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_pack_documents_keeps_every_token(spark):
    texts = [None, "", "one", "two words", "long text " * 40, "long text " * 40, "x" * 500]
    docs = spark.createDataFrame(
        [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "no id", "extra")], "doc_id long, text string, piece string"
    )
    tokenizer_json = read_tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, tokenizer_json, capacity=32).collect()
    check_sequences(rows, 32)
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        ids = ENCODERS["byte_bpe_50k.json"].ids(text, 0)
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.length for r in pieces] == packing.cut_lengths(len(ids), 32)
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces]


def test_groups_exchange_pieces_and_stay_near_the_bound(spark):
    # Lengths are drawn once with a fixed seed for the test.
    lengths = np.random.default_rng(3).integers(1, 90, 3000).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], packing.PIECE_SCHEMA)
    rows = packing.pack_pieces(pieces, capacity=100, group_pieces=200).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    assert check_sequences(rows, 100) <= 1.02 * packing.lower_bound(np.array(lengths), 100)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, read_tokenizer("byte_bpe_50k.json")).count() == 0
