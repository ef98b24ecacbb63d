"""Secrets in texts: fixed credential formats, and values too hard to guess.

Three formats are found by pattern alone.  Any other value that a text
assigns to something named like a credential is judged by its guess cost:
a dynamic programme finds the cheapest way to build it from common words,
dates, repeats, sequences, keyboard walks and brute force.  Placeholders
such as ``password = changeme`` are cheap; real secrets are not.  Values may
also be plain prose or code, as in ``the secret is well-known`` and ``auth =
config.load_key(path)``.  So only the parts of a value count that are no words
of a tokenizer's vocabulary.
"""

from __future__ import annotations

import base64
import math
import re
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts, read_documents
from tessera.llm.byte_bpe import vocabulary_path

KINDS = ("assign", "access", "hex", "guess")
#: log10 of the guesses from which a credential's value counts as a secret.
MIN_GUESSES = 8.0
#: The vocabulary that tells which words people write, frequent ones first.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

SPANS = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Names after which a value is judged by its guess cost.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth|bearer|api_?key|access_?key|private_?key)"""
    r"""["']?\x20*(?:[:=]|\x20is\x20)\x20*(?:"([^"\s]{6,})"|'([^'\s]{6,})'|([^\s"']{6,}))""", re.ASCII | re.IGNORECASE
)
_CONTEXT_HINTS = (b"pass", b"pwd", b"secret", b"token", b"credential", b"auth", b"bearer", b"key")

#: Frequent passwords and words in them, most frequent first.
COMMON_WORDS = (
    "password 123456 qwerty admin letmein welcome monkey dragon master login princess abc123 football shadow "
    "sunshine iloveyou baseball superman trustno1 hello freedom whatever starwars passw0rd secret changeme default "
    "example test testing sample dummy placeholder none null undefined required string value your enter user root "
    "guest temp token apikey access private public insert here xxxx love summer winter spring autumn monday friday "
    "january december the and for you this that with from have not are was but all can will one out get new"
).split()
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_DATE = re.compile(
    r"(?:19|20)\d\d([-/._]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01])"
    r"|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d"
)
#: Signs that join words in prose, names, calls and addresses.
_JOINTS = re.compile(r"[-._/():,;=&?\[\]{}<>]+")
_CAMEL = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^A-Za-z]+")
_LEET = str.maketrans("@4301!$57", "aaeoiisst")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@lru_cache(maxsize=1)
def _tables() -> tuple[dict[str, float], set[str]]:
    ranks = {w: math.log10(i + 2) for i, w in enumerate(COMMON_WORDS)}
    near = set()
    for y, row in enumerate(KEYBOARD_ROWS):
        for x, key in enumerate(row):
            for other in (row[x + 1:x + 2], *(KEYBOARD_ROWS[y + 1][i:i + 1] for i in (x - 1, x) if y + 1 < len(KEYBOARD_ROWS) and i >= 0)):
                if other:
                    near |= {key + other, other + key}
    return ranks, near


@lru_cache(maxsize=1)
def _written_words() -> dict[str, float]:
    """The vocabulary's words in lower case beside the common ones."""
    words: dict[str, float] = {}
    with open(vocabulary_path(None, VOCABULARY), "rb") as lines:
        for token, rank in map(bytes.split, lines):
            word = base64.b64decode(token).decode(errors="replace").strip().lower()
            if len(word) > 2 and word.isalpha():
                words.setdefault(word, math.log10(int(rank) + 2))
    return words | _tables()[0]


def guess_cost(value: str) -> float:
    """log10 of the guesses for ``value``: the cheapest split into spans.

    A word costs its rank, twice as much with capitals or look-alike signs;
    a date about the days of a century; a repeat its unit and count; a
    sequence or keyboard walk its start and length; any other character the
    size of its class.

    Costs from MIN_GUESSES on are given as infinite.  So a value of any length
    is read only as far as some split of its beginning stays below that.
    """
    ranks, near = _tables()
    if value.isalpha():
        ranks = _written_words()
    lower = value.lower()
    plain = lower.translate(_LEET)
    n = len(value)
    best = {0: 0.0}  # beginnings that cost less than MIN_GUESSES, by length
    furthest = 0
    longest = max(map(len, ranks))
    run_ends: dict[tuple[str, int], int] = {}

    def run_end(kind, start, holds):
        """The first position from ``start`` on where ``holds`` fails."""
        end = run_ends.get(kind, -1)
        if end < start:
            end = start
            while holds(end):
                end += 1
            run_ends[kind] = end
        return end

    for start in range(n):
        if start > furthest:
            return math.inf
        if start not in best:
            continue
        c = value[start]
        single = 1.0 if c.isdigit() else math.log10(26) if c.isalpha() else math.log10(33)
        spans = [(start + 1, single)]
        for end in range(start + 3, min(n, start + longest) + 1):
            rank = ranks.get(lower[start:end], ranks.get(plain[start:end]))
            if rank is not None:
                spans.append((end, rank + math.log10(2) * (value[start:end] != lower[start:end] or lower[start:end] not in ranks)))
        if found := _DATE.match(value, start):
            spans.append((found.end(), math.log10(365 * 100) if found.end() - start > 4 else 2.0))
        for size in range(1, min(math.ceil(MIN_GUESSES), (n - start) // 2 + 1)):  # longer units cost too much by themselves
            same = run_end(("repeat", size), start, lambda i: i + size < n and value[i] == value[i + size]) - start
            times = 1 + same // size
            if times > 1 and times * size >= 3:
                spans.append((start + times * size, min(size * single, single + 1.5 * (size - 1)) + math.log10(times)))
        for step in (1, -1):
            end = 1 + run_end(("sequence", step), start, lambda i: i + 1 < n and ord(value[i + 1]) - ord(value[i]) == step)
            if end - start >= 3:
                spans.append((end, 1.0 + math.log10(end - start)))
        end = 1 + run_end(("walk", 1), start, lambda i: i + 1 < n and lower[i:i + 2] in near)
        if end - start >= 3:
            spans.append((end, math.log10(47) + math.log10(end - start) + 0.3 * (end - start)))
        for end, cost in spans:
            if best[start] + cost < min(MIN_GUESSES, best.get(end, math.inf)):
                best[end] = best[start] + cost
                furthest = max(furthest, end)
    return best.get(n, math.inf)


def _is_written(part: str) -> bool:
    """Whether a part of a value is a short number, or a word or several in camel case."""
    if part.isdigit():
        return len(part) <= 4
    words = _written_words()
    return part.isalpha() and (all(w.lower() in words for w in _CAMEL.findall(part)) or part[1:].islower() and guess_cost(part) < MIN_GUESSES)


def secret_cost(value: str) -> float:
    """log10 of the guesses for the parts of ``value`` that no one writes in prose or code."""
    return sum(guess_cost(part) for part in _JOINTS.split(value) if part and not _is_written(part))


def find_spans(text: str) -> list[Span]:
    """All secrets of a text in order of start, then kind; code points, end exclusive.

    Spans of a fixed format cover the whole match.  A ``guess`` span covers
    the value alone, and only where no other span overlaps it.
    """
    spans = [Span("hex", *m.span()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [Span("access", *m.span()) for m in _ACCESS.finditer(text)]
    lower = text.encode().lower()
    if any(hint in lower for hint in _CONTEXT_HINTS):
        spans += [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
        fixed = list(spans)
        for m in _CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            value = text[start:end].rstrip(".,;:!?)")
            end = start + len(value)
            if len(value) < 6 or any(s.start < end and start < s.end for s in fixed):
                continue
            if min(guess_cost(value), secret_cost(value)) >= MIN_GUESSES:
                spans.append(Span("guess", start, end))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))



def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row; a null or empty text has none.  Repeated rows are searched each by itself."""

    def run(part):
        spans = [[s._asdict() for s in find_spans(t)] if t else [] for t in part.column("text").to_pylist()]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])

    return map_texts(docs, run, SPANS)


def masked(text: str, label: str = "[secret]") -> str:
    """The text with each secret replaced by a label."""
    out, at = [], 0
    for s in find_spans(text):
        if s.end > at:
            out += [text[at:s.start], label] if s.start >= at else []
            at = s.end
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; all other columns stay.

    A text without secrets, null or empty, stays as it is.
    """

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(masked, na_action="ignore")

    return docs.withColumn("text", mask("text"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts by format, a digest of the spans of fixed formats, and all spans."""
    spans = F.col("spans")
    fixed = F.filter(spans, lambda s: s["kind"] != "guess")
    text = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]), F.sha2(text(fixed), 256).alias("base_sha256"), text(spans).alias("spans")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, as counts and spans."""
    return secret_digests(read_documents(spark, data_dir))
