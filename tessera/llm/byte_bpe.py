"""Byte-level BPE by prefix dynamic programming.

The encoding of a byte string is fixed by one number per prefix: the last
token of that prefix's own encoding.  A token can end a prefix only if it
fits behind the last token of what comes before it, and exactly one does.
So appended bytes need only their own positions, and after an edit the
stored tokens become right again as soon as one token length of positions
agrees.  Tokens are never trained here; ranks come from a vocabulary file.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.batches import map_texts, read_documents

#: How the rank files' vocabularies split a text before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries kept by the caches of chunks and of token pairs; beyond them they start afresh.
CACHED_CHUNKS, CACHED_PAIRS = 1_000_000, 400_000
#: Longer chunks are encoded each time.
CACHED_CHARS = 40

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PrefixEncoder:
    """Encode and decode bytes by the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int]] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._chunks: dict[str, bytes] = {}

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``; itself twice for a single byte."""
        found = self._halves.get(token)
        if found is None:
            parts = [bytes([b]) for b in self.tokens[token]]
            while len(parts) > 2:
                merges = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
                best = min(merges)
                if best >= token:
                    break
                i = merges.index(best)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            found = (self.ranks[parts[0]], self.ranks[parts[-1]]) if len(parts) == 2 else (token, token)
            self._halves[token] = found
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together.

        Undoes the merges of both in falling order: had the tokens at the
        seam ever been able to merge before the next merge that is undone,
        they would have.
        """
        pair = (left, right)
        known = self._pairs.get(pair)
        if known is None:
            if len(self._pairs) >= CACHED_PAIRS:
                self._pairs.clear()
            known = self._pairs[pair] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        tokens, ranks = self.tokens, self.ranks
        limit = len(tokens)  # merges of this rank and above happen later
        while True:
            merged = ranks.get(tokens[left] + tokens[right])
            if merged is not None and merged < limit:
                return False
            last_of_left, first_of_right = self.halves(left)[1], self.halves(right)[0]
            if last_of_left == left and first_of_right == right:
                return True
            if first_of_right == right or (last_of_left != left and left > right):
                limit, left = left, last_of_left
            else:
                limit, right = right + 1, first_of_right

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each prefix of ``data``; ``known`` has those of
        its first prefixes, and only the others are worked out."""
        last = list(known or ())
        for end in range(len(last) + 1, len(data) + 1):
            last.append(self._last(data, end, last))
        return last

    def _last(self, data: bytes, end: int, last: list[int]) -> int:
        get, pairs = self.ranks.get, self._pairs
        for start in range(end - 1, max(end - self.longest, 0) - 1, -1):
            token = get(data[start:end])
            if token is not None:
                if not start:
                    return token
                fits = pairs.get((last[start - 1], token))
                if fits or fits is None and self.fits(last[start - 1], token):
                    return token
        raise ValueError(f"no token can end the first {end} bytes; the vocabulary lacks a byte")

    def edit(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:stop]``; returns the new bytes and their last
        tokens, working out only those near the edit."""
        edited = data[:start] + new + data[stop:]
        fresh, shift, agreed = last[:start], len(new) - (stop - start), 0
        for end in range(start + 1, len(edited) + 1):
            token = self._last(edited, end, fresh)
            fresh.append(token)
            agreed = agreed + 1 if end > start + len(new) and token == last[end - shift - 1] else 0
            if agreed >= self.longest:
                fresh += last[end - shift:]
                break
        return edited, fresh

    def ids(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes stand for."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, each match of the split pattern by itself."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of several texts; each new chunk and piece is encoded once.

        Pieces are remembered as well as chunks, as many words differ only in
        the signs around them.
        """
        known = self._chunks
        if len(known) >= CACHED_CHUNKS:
            known.clear()
        split = [[t] if _blank_run(t) else _chunks(t) for t in texts]
        pieces = {c: _split(c) for c in set().union(*split).difference(known)}
        new = self._encode_pieces(set().union(*pieces.values()).difference(known))
        known |= new
        for chunk, parts in pieces.items():
            new[chunk] = known[chunk] = b"".join([known[p] for p in parts])
        packed = [b"".join([known[c] for c in chunks]) for chunks in split]
        for chunk in new:
            if len(chunk) > CACHED_CHARS:
                del known[chunk]
        return [np.frombuffer(ids, dtype="<u4") for ids in packed]

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed ids of each piece.  In sorted order a piece is an edit of the
        one before: the last tokens of the prefix that both share stay."""
        out, before, last = {}, b"", []
        for piece in sorted(pieces):
            data = piece.encode()
            whole = self.ranks.get(data)
            if whole is None:
                same = next((i for i, (x, y) in enumerate(zip(before, data)) if x != y), min(len(before), len(data)))
                before, last = data, self.last_tokens(data, last[:same])
            out[piece] = array("I", self.ids(last) if whole is None else [whole]).tobytes()
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_split = regex.compile(SPLIT_PATTERN).findall
#: Where no white space follows other white space, no piece spans two of these chunks.
_chunks = re.compile(r" ?[^ \t-\r]+|[ \t-\r]").findall
_blank_run = re.compile(r"\s[ \t-\r]").search


def vocabulary_path(folder: str | None, name: str) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR
    names, or else among the files sent with SparkContext.addFile."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    return os.path.join(folder, name) if folder else SparkFiles.get(name)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> PrefixEncoder:
    """The encoder of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return PrefixEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, ranks_file: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """(doc_id, ids, decoded): token ids of each text and the bytes they decode to.

    A null or empty text has no ids.  Repeated rows are encoded each by itself.
    """

    def run(part):
        encoder = load_encoder(vocabulary_path(tokenizer_dir, ranks_file))
        ids = encoder.encode_all([t or "" for t in part.column("text").to_pylist()])
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array([encoder.decode(x) for x in ids], pa.binary())],
            ["doc_id", "ids", "decoded"],
        )

    return map_texts(docs, run, "doc_id long, ids array<int>, decoded binary")


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None, ranks_file: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each whole text.

    The digests are taken where the text is encoded, so the ids never leave
    their task.  A null or empty text gives 0 and the digests of no bytes.
    """

    def run(part):
        encoder = load_encoder(vocabulary_path(tokenizer_dir, ranks_file))
        rows = []
        for ids in encoder.encode_all([t or "" for t in part.column("text").to_pylist()]):
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()))
        n, ids_sha, decoded_sha = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids_sha), pa.array(decoded_sha)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return map_texts(docs, run, ENCODED)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return encoding_digests(read_documents(spark, data_dir))
