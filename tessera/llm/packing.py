"""Pack token sequences into windows of fixed length, online and in bounded space.

Each partition keeps a fixed number of open windows.  A document's tokens go
to the open window that they fill best; when they fit in none, the fullest
window is topped up with their first tokens and emitted.  At the end the
leftovers are merged, and the last window is cut at powers of two, which
need no padding.  Nothing is shuffled, and a task holds the open windows
and one slice of texts.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.batches import read_documents, text_slices
from tessera.llm.byte_bpe import vocabulary_path

WINDOW = 4096
OPEN_WINDOWS = 16
#: Id that ends each document.
END_ID = 2
#: Text turned into Python strings at once.
SLICE_BYTES = 2 << 20
#: Ranks take time quadratic in a word's length, so longer words (characters) are left to the general tokenizer.
LONG_WORD = 1000

PACKED = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)
PACKED_IDS = PACKED + ", ids array<int>"


class WordTokenizer:
    """Ids of whole texts under a lower-case BPE vocabulary with word ends.

    The vocabulary's merges become ranks over bytes in which a line feed, the
    one sign that no word holds, stands for the word end.  Ranks need far less
    work for a word than the general tokenizer, which keeps the place in the
    text of every character.  That one encodes only texts with very long
    words, or with characters so new that the libraries class them differently.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._path, self._general = path, None
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        vocabulary, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = byte_letters()
        to_byte = {letter: bytes([byte]) for byte, letter in enumerate(letters)}

        def spelled(token: str) -> bytes:
            word = token.removesuffix(suffix)
            return b"".join(map(to_byte.__getitem__, word)) + (b"\n" if word != token else b"")

        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        tokens = [x + suffix for x in letters] + letters + ["".join(m) for m in merges]
        self._ids = np.array([vocabulary[t] for t in tokens], dtype="<u4")
        self._ranks = tiktoken.Encoding(
            "words", pat_str=r"[^\n]+\n", special_tokens={}, mergeable_ranks={spelled(t): rank for rank, t in enumerate(tokens)},
        )

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text."""
        # A capital sigma has one small form here, wherever it stands in a word.
        words = self._words(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())
        if not words:
            return b""
        if max(map(len, words)) > LONG_WORD or not text.isascii() and "Cn" in map(unicodedata.category, set(text)):
            return array("I", self._any_length().encode(text, add_special_tokens=False).ids).tobytes()
        return self._ids[self._ranks.encode_to_numpy("\n".join([*words, ""]), disallowed_special=())].tobytes()

    def _any_length(self) -> Tokenizer:
        if self._general is None:
            self._general = Tokenizer.from_file(self._path)
            self._general.encode_special_tokens = True
        return self._general


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: visible
    Latin-1 signs for themselves, the other bytes in order from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class Piece:
    """A run of a document's tokens."""

    __slots__ = ("doc_id", "start", "ids", "doc_tokens")

    def __init__(self, doc_id, start: int, ids: bytes, doc_tokens: int):
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` tokens, and the rest."""
        return (
            Piece(self.doc_id, self.start, self.ids[:4 * n], self.doc_tokens),
            Piece(self.doc_id, self.start + n, self.ids[4 * n:], self.doc_tokens),
        )


class WindowPacker:
    """Best-fit packing with a fixed number of open windows."""

    def __init__(self, capacity: int = WINDOW, n_open: int = OPEN_WINDOWS):
        self.capacity, self.n_open = capacity, n_open
        self._open: list[tuple[int, list[Piece]]] = []  # free space, pieces

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document; yields the windows that this completes."""
        while len(piece) >= self.capacity:
            full, piece = piece.cut(self.capacity)
            yield [full]
        if not len(piece):
            return
        fitting = [i for i, (free, _) in enumerate(self._open) if free >= len(piece)]
        if fitting:
            i = min(fitting, key=lambda i: self._open[i][0])
            free, pieces = self._open[i]
            pieces.append(piece)
            if free == len(piece):
                del self._open[i]
                yield pieces
            else:
                self._open[i] = free - len(piece), pieces
            return
        if len(self._open) == self.n_open:
            fullest = min(range(self.n_open), key=lambda i: self._open[i][0])
            free, pieces = self._open.pop(fullest)
            head, piece = piece.cut(free)
            yield [*pieces, head]
        self._open.append((self.capacity - len(piece), [piece]))

    def finish(self) -> Iterator[list[Piece]]:
        """Merge the windows still open; the last is cut at powers of two."""
        left = [p for _, pieces in sorted(self._open, key=lambda w: w[0]) for p in pieces]
        self._open = []
        total = sum(map(len, left))
        while total:
            size = min(self.capacity, 1 << total.bit_length() - 1)
            if total >= self.capacity:
                size = self.capacity
            room, window = size, []
            while room:
                piece = left.pop(0)
                if len(piece) > room:
                    piece, rest = piece.cut(room)
                    left.insert(0, rest)
                window.append(piece)
                room -= len(piece)
            total -= size
            yield window


def _rows(windows: Iterator[list[Piece]], first_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in PACKED.split(", ")]
    rows, ids, sequence = [], [], first_id

    def batch():
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
        if with_ids:
            columns.append(pa.array(ids, pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(columns, [*names, "ids"] if with_ids else names)

    for window in windows:
        offset = 0
        for p in window:
            rows.append((p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, sequence, offset))
            if with_ids:
                ids.append(np.frombuffer(p.ids, dtype="<u4").astype(np.int32))
            offset += len(p)
        sequence += 1
        if len(rows) >= 2000:
            yield batch()
            rows, ids = [], []
    if rows:
        yield batch()


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, vocabulary: str = "word_bpe_49k.json",
    capacity: int = WINDOW, n_open: int = OPEN_WINDOWS, with_ids: bool = True,
) -> DataFrame:
    """Pieces of all documents with their place in a packed sequence.

    Every document, a null or empty text too, ends with one END_ID, and each
    of its tokens lies in exactly one piece.  ``ids`` holds a piece's tokens.
    A repeated row is packed as a document of its own.  A sequence shorter
    than ``capacity`` has a power of two as its length.
    """

    def run(batches):
        tokenizer = load_tokenizer(vocabulary_path(tokenizer_dir, vocabulary))
        packer = WindowPacker(capacity, n_open)
        end = np.array([END_ID], dtype="<u4").tobytes()

        def windows():
            for batch in batches:
                for part in text_slices(batch, max_bytes=SLICE_BYTES):
                    for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                        ids = tokenizer.encode(text or "") + end
                        yield from packer.add(Piece(doc_id, 0, ids, len(ids) // 4))
            yield from packer.finish()

        yield from _rows(windows(), TaskContext.get().partitionId() << 33, with_ids)

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(run, PACKED_IDS if with_ids else PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return pack_documents(read_documents(spark, data_dir), with_ids=False)
