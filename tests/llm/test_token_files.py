"""Token files: exact round trip, and any single token readable on its own."""

from __future__ import annotations

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm import token_files
from cohortkit.llm.tokens import WordEncoder, read_tokenizer


@settings(deadline=None, max_examples=60)
@given(st.lists(st.lists(st.sampled_from([0, 1, 255, 256, 65535, 65536, 2**32 - 1]), max_size=700), max_size=4))
def test_block_gives_back_ranges_and_single_tokens(documents):
    arrays = [np.array(ids, dtype="<u4") for ids in documents]
    block = token_files.TokenBlock(token_files.encode_block(list(range(len(arrays))), arrays))
    flat = [i for ids in documents for i in ids]
    assert block.n_tokens == len(flat)
    assert block.tokens(0, len(flat)).tolist() == flat
    for at in {0, 1, 511, 512, 513, len(flat) - 1} & set(range(len(flat))):
        assert block.token(at) == flat[at]
        assert block.tokens(at, len(flat)).tolist() == flat[at:]


def test_files_hold_every_document_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    texts = {5: "five five five", -2: None, 900: "", 7: "Ünïcode text, " * 60, 8: "  ", 2**60: "last"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(5, "five again", 2)], "doc_id long, text string, start int")
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, tokenizer_json, 2, str(tmp_path / "tokens"))
    rows = sorted(token_files.document_digests(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [-2, 5, 5, 7, 8, 900, 2**60]
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows[:-1]]).tolist()
    encoder = WordEncoder(tokenizer_json)
    for r in rows:
        wanted = ["five again", "five five five"] if r.doc_id == 5 else [texts[r.doc_id]]
        assert r.ids_crc32 in {zlib.crc32(encoder.ids(t, 2)) for t in wanted}


def test_empty_table_and_null_id(spark, tmp_path):
    docs = spark.createDataFrame([(None, "text")], "doc_id long, text string")
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, tokenizer_json, 2, str(tmp_path / "one"))
    assert [r.doc_id for r in token_files.document_digests(spark, str(tmp_path / "one")).collect()] == [None]
    token_files.write_token_files(docs.where("false"), tokenizer_json, 2, str(tmp_path / "none"))
    assert token_files.document_digests(spark, str(tmp_path / "none")).count() == 0
