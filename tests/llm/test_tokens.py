"""Tokenizing operators against the public tokenizer libraries, and exact round trips."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import byte_bpe, packing


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.load_encoder(byte_bpe.vocabulary_path(None, "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "é", "ß", "日本", "한국", "😀", "12", "...", "'s", "\xa0", "\x1c", "ا", "Я", "́"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=30).map("".join) | st.text(max_size=40))
def test_encodes_as_the_library_and_decodes_back(encoder, library, text):
    ids = encoder.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert encoder.decode(ids) == text.encode()


@settings(max_examples=100, deadline=None)
@given(st.text("abcdeinrst ", min_size=1, max_size=120), st.data())
def test_appends_and_edits_equal_a_fresh_encoding(encoder, text, data):
    old = text.encode()
    last = encoder.last_tokens(old)
    assert encoder.last_tokens(old, last[:len(old) // 2]) == last
    start = data.draw(st.integers(0, len(old)))
    stop = data.draw(st.integers(start, len(old)))
    new = data.draw(st.text("abcdeinrst ", max_size=9)).encode()
    edited, tokens = encoder.edit(old, last, start, stop, new)
    assert edited == old[:start] + new + old[stop:]
    assert tokens == encoder.last_tokens(edited)


def test_digests_of_odd_documents(spark, odd_documents, no_documents, library):
    rows = byte_bpe.encoding_digests(odd_documents).collect()
    want = []
    for row in odd_documents.collect():
        ids = library.encode_ordinary(row.text or "")
        packed = np.array(ids, dtype="<u4").tobytes()
        want.append((row.doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((row.text or "").encode()).hexdigest()))
    order = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(map(tuple, rows), key=order) == sorted(want, key=order)
    assert byte_bpe.encoding_digests(no_documents).count() == 0
    assert byte_bpe.encode_texts(odd_documents).count() == len(want)


@pytest.fixture(scope="module")
def word_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    return library


WORDS = [*PARTS, "The", "DON'T", "É", "ΑΣ", "İ", "ẞ", "e\u0301", "ﬁ", "½", "\0", "\u200b", "\x85", "<|endoftext|>", "y" * 1200]


@settings(max_examples=300, deadline=None)
@given(text=st.lists(st.sampled_from(WORDS), max_size=30).map("".join) | st.text(max_size=40))
def test_word_ids_equal_those_of_the_library(word_library, text):
    tokenizer = packing.load_tokenizer(byte_bpe.vocabulary_path(None, "word_bpe_49k.json"))
    ids = np.frombuffer(tokenizer.encode(text), dtype="<u4").tolist()
    assert ids == word_library.encode(text, add_special_tokens=False).ids


def test_packed_windows_hold_every_token_once(spark, odd_documents, no_documents, word_library):
    capacity = 64
    pieces = packing.pack_documents(odd_documents, capacity=capacity, n_open=2).collect()
    sequences = defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) > 0
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, dtype="<u4").tobytes())
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == capacity or at & (at - 1) == 0
    want = sorted([*word_library.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID] for r in odd_documents.collect())
    got, open_ids = [], []
    unique = [p for p in pieces if p.doc_id not in (None, 6)]
    for doc_id in {p.doc_id for p in unique}:
        parts = sorted((p.start, p.ids) for p in unique if p.doc_id == doc_id)
        got.append([i for _, ids in parts for i in ids])
    open_ids = [ids for ids in got if ids not in want]
    assert not open_ids and sum(p.length for p in pieces) == sum(map(len, want))
    assert packing.pack_documents(no_documents).count() == 0
