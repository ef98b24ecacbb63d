"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the next letter given the three before it.
The n-grams of all languages stand in one sorted array of hashes per order,
with every language's probability beside them, so one search serves all.
A text gets the language with the lowest cross-entropy per character.  A
text far less likely than the language's own texts of that length is
marked as rejected.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts, read_documents, text_slices
from tessera.llm.samples import collect_texts, crc_remainder, draw_rows

ORDER = 4
DISCOUNT = 0.75
#: The model is fitted on at most about so many texts and characters of each language.
TEXTS_PER_LANGUAGE = 600
MAX_SAMPLE_CHARS = 2_000_000
#: Share of the sample kept back to calibrate the rejection.
CALIBRATION = 5
#: A text is rejected beyond this multiple of the deviation that this share of the
#: calibration texts stays below.  The few above it may be junk or wrongly labelled.
USUAL_SHARE = 0.97
TOLERANCE = 6.0
#: Up to this length a text's cross-entropy is expected to settle as it grows.
SETTLED_CHARS = 100
UNKNOWN = "und"
#: Text judged at once; the n-grams of a character take about 100 bytes.
SLICE_BYTES = 1 << 20

IDENTIFIED = "doc_id long, lang_pred string, score double, entropy double, rejected boolean"

_CODES = np.random.default_rng(5).integers(1, 1 << 63, ORDER, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or a space."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for c in range(0x323B0):  # no letters are assigned beyond
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0])
    return table


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts, each run of other characters as one space, and
    where each text begins.  A text begins with a space."""
    joined = "".join([" " + t for t in texts])
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    keep = codes != 32
    keep[1:] |= codes[:-1] != 32
    keep[begins[:-1]] = True
    return codes[keep], np.concatenate(([0], np.cumsum(keep)))[begins]


def gram_hashes(codes: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    """For each position, hashes of the n-grams of 1 to ORDER letters that end
    there; before a text stand spaces."""
    at = np.arange(len(codes)) - np.repeat(begins[:-1], np.diff(begins))
    out, total = [], np.zeros(len(codes), dtype=np.uint64)
    for back in range(ORDER):
        shifted = np.full(len(codes), 32, dtype=np.uint64)
        shifted[back:] = codes[:len(codes) - back]
        shifted[at < back] = 32
        total = total + shifted * _CODES[back]
        out.append(total)
    return out


class Level(NamedTuple):
    """The n-grams of one order: sorted hashes, and for each language the log
    probability of the last letter and the weight of going on to shorter n-grams."""

    hashes: np.ndarray
    log_p: np.ndarray
    log_back: np.ndarray

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return at, self.hashes[at] == wanted


class LanguageModels(NamedTuple):
    languages: list[str]
    levels: list[Level]
    log_unseen: float
    centre: np.ndarray  # usual cross-entropy of each language's texts
    limit: np.ndarray  # largest deviation that is accepted

    def deviations(self, entropy: np.ndarray, lengths: np.ndarray, language) -> np.ndarray:
        """How far texts lie above their language's usual cross-entropy, for their length."""
        return (entropy - self.centre[language]) * np.sqrt(np.minimum(lengths, SETTLED_CHARS))

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character in nats under each language, and lengths."""
        codes, begins = letters_of(texts)
        grams = gram_hashes(codes, begins)
        log_p = np.zeros((len(codes), len(self.languages)), dtype=np.float32)
        rest = np.arange(len(codes))
        for order in range(ORDER, 0, -1):
            level = self.levels[order - 1]
            at, found = level.find(grams[order - 1][rest])
            log_p[rest[found]] += level.log_p[at[found]]
            rest = rest[~found]
            if order > 1 and len(rest):
                context = self.levels[order - 2]
                before = rest - 1
                inside = before >= 0
                at, found = context.find(grams[order - 2][before])
                found &= inside & ~np.isin(rest, begins[:-1])
                log_p[rest[found]] += context.log_back[at[found]]
        log_p[rest] += self.log_unseen
        lengths = np.diff(begins)
        return -np.add.reduceat(log_p, begins[:-1], axis=0, dtype=np.float64) / lengths[:, None], lengths


def _count_levels(texts: list[str]) -> list[Counter]:
    """Kneser-Ney counts of one language: how often each longest n-gram
    occurs, and for shorter ones how many different letters precede them."""
    top: Counter = Counter()
    for text in texts:
        codes, _ = letters_of([text])
        s = " " * (ORDER - 1) + "".join(map(chr, codes.tolist()))
        top.update(s[i:i + ORDER] for i in range(len(s) - ORDER + 1))
    levels = [top]
    for _ in range(ORDER - 1):
        levels.insert(0, Counter(gram[1:] for gram in levels[0]))
    return levels


def _hash(gram: str) -> int:
    return sum(ord(c) * int(k) for c, k in zip(reversed(gram), _CODES)) % (1 << 64)


def fit_models(sample: list[tuple[str, str]]) -> LanguageModels | None:
    """Models of all languages in (language, text) rows; None without any."""
    fitted, kept_back = defaultdict(list), defaultdict(list)
    for i, (language, text) in enumerate(sample):
        (kept_back if i % CALIBRATION == 0 else fitted)[language].append(text)
    languages = sorted({*fitted, *kept_back})
    if not languages:
        return None
    counts = [_count_levels(fitted[x] or kept_back[x]) for x in languages]
    n, alphabet = len(languages), len(set().union(*(c[0] for c in counts))) + 1
    levels: list[Level] = []
    shorter: dict[str, np.ndarray] = {"": np.full(n, 1 / alphabet)}
    for order in range(1, ORDER + 1):
        total, kinds = defaultdict(lambda: np.zeros(n)), defaultdict(lambda: np.zeros(n))
        for k, c in enumerate(counts):
            for gram, times in c[order - 1].items():
                total[gram[:-1]][k] += times
                kinds[gram[:-1]][k] += 1
        back = {context: np.where(t > 0, DISCOUNT * kinds[context] / np.maximum(t, 1), 1.0) for context, t in total.items()}
        if order > 1:  # weights belong to the n-grams that are contexts here
            last = levels[-1]
            log_back = np.zeros_like(last.log_p)
            contexts = list(back)
            at, found = last.find(np.array([_hash(c) for c in contexts], dtype=np.uint64))
            log_back[at[found]] = np.log(np.array([back[c] for c in contexts]))[found]
            levels[-1] = last._replace(log_back=log_back)
        p = {}
        for gram in set().union(*(c[order - 1] for c in counts)):
            seen = np.array([c[order - 1].get(gram, 0) for c in counts], dtype=float)
            context = gram[:-1]
            p[gram] = np.maximum(seen - DISCOUNT, 0) / np.maximum(total[context], 1) + back[context] * shorter[gram[1:]]
        grams = list(p)
        hashes = np.array([_hash(g) for g in grams], dtype=np.uint64)
        order_of = np.argsort(hashes)
        log_p = np.log(np.array([p[grams[i]] for i in order_of])).astype(np.float32)
        levels.append(Level(hashes[order_of], log_p, np.zeros_like(log_p)))
        shorter = p
    models = LanguageModels(languages, levels, float(np.log(1 / alphabet)), np.zeros(n), np.full(n, np.inf))
    centre, limit = np.zeros(n), np.full(n, np.inf)
    for k, language in enumerate(languages):
        if len(kept_back[language]) > 1:
            entropy, lengths = models.entropies(kept_back[language])
            centre[k] = np.average(entropy[:, k], weights=lengths)
            deviations = models._replace(centre=centre).deviations(entropy[:, k], lengths, k)
            limit[k] = TOLERANCE * max(1.0, np.quantile(deviations, USUAL_SHARE))
    return models._replace(centre=centre, limit=limit)


def fit_language_models(docs: DataFrame) -> LanguageModels | None:
    """Fit on rows of ``docs`` (doc_id, text, lang) whose lang is not null."""
    drawn = draw_rows(docs.select("doc_id", "text", "lang"), "lang", "doc_id", TEXTS_PER_LANGUAGE)
    return fit_models(collect_texts(drawn, "lang", "doc_id", MAX_SAMPLE_CHARS))


def verdicts(models: LanguageModels | None, texts: list[str]) -> tuple[np.ndarray, ...]:
    """Language, score, cross-entropy and rejection of each text."""
    pred = np.full(len(texts), UNKNOWN, dtype=object)
    if models is None:
        return pred, np.zeros(len(texts)), np.full(len(texts), np.nan), np.ones(len(texts), dtype=bool)
    entropies, lengths = models.entropies(texts)
    best = entropies.argmin(axis=1)
    lowest = entropies[np.arange(len(texts)), best]
    with_letters = lengths > 1
    pred[with_letters] = np.array(models.languages, dtype=object)[best[with_letters]]
    score = 1 / np.exp((lowest[:, None] - entropies) * lengths[:, None]).sum(axis=1)
    rejected = ~with_letters | (models.deviations(lowest, lengths, best) > models.limit[best])
    return pred, np.where(with_letters, score, 0.0), np.where(with_letters, lowest, np.nan), rejected


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """(doc_id, lang_pred, score, entropy, rejected) of every row's whole text.

    ``score`` is the language's probability among all languages.  A text that
    is null or has no letter is ``und`` with score 0 and rejected, as is every
    text when there are no models.  Repeated rows are identified each by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(part):
        pred, score, entropy, rejected = verdicts(shared.value, [t or "" for t in part.column("text").to_pylist()])
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(pred, pa.string()), pa.array(score), pa.array(entropy, from_pandas=True), pa.array(rejected)],
            ["doc_id", "lang_pred", "score", "entropy", "rejected"],
        )

    return map_texts(docs, run, IDENTIFIED, SLICE_BYTES)


def keep_identified(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language, all columns kept.

    Texts that are null, have no letter or are rejected go; without models all do.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                rejected = verdicts(shared.value, [t or "" for t in part.column("text").to_pylist()])[3]
                yield part.filter(pa.array(~rejected))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_documents(spark, data_dir)
    held_out = crc_remainder("doc_id", 4) == 2
    models = fit_language_models(docs.where(~held_out))
    return identify_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy", "rejected")
