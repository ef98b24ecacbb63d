"""Log-likelihood of whole documents under a recurrent language model.

Texts are tokenised once into blocks, each with a vocabulary of its own.
The counts of all tokens of the corpus are summed over the blocks and joined
back to them, so no task needs the whole vocabulary.  The most frequent
tokens are symbols of a gated recurrent network.  All others are grouped by
their last two letters: the network gives a group's probability, the counts
of the whole corpus each token's share in it.  The network starts from the
full counts and is trained on all training documents: in every round each
task trains a copy on its own blocks, and the copies' weights are averaged.
"""

from __future__ import annotations

import copy
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import mix, read_documents, text_slices, words_of
from tessera.llm.gated_network import STEP, GatedNetwork
from tessera.operators.components import join_summary
from tessera.session import checkpointed

#: Tokens that are symbols of their own, and groups of all others.
FREQUENT = 2_000
GROUPS = 64
#: How often the copies are averaged while the corpus is read once.
ROUNDS = 3
#: Tasks that add up the weights before they reach the driver.
ADDING_TASKS = 16
#: A block's number is that of its partition, and in these low bits its own.
BLOCK_BITS = 33
#: Slices of text in a block.
BLOCK_SLICES = 3
#: Added to every count, and the count of the one unseen token.
SMOOTHING = 0.1
#: Each document ends with this token.
END = np.uint64(0x656E64)

BLOCKS = (
    "block long, doc_ids array<long>, held_out binary, lengths binary, tokens binary, hashes binary, "
    "counts binary, groups binary"
)
LIKELIHOODS = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and groups of all tokens, text after text, and each text's number of tokens."""
    words = words_of(texts)
    last, before = words.data[words.ends - 1].astype(np.uint64), words.data[words.ends - 2].astype(np.uint64)
    groups = (mix(last * np.uint64(256) + before) % np.uint64(GROUPS)).astype(np.uint8)
    return np.insert(words.hashes, words.bounds[1:], END), np.insert(groups, words.bounds[1:], 0), np.diff(words.bounds) + 1


def packed_numbers(numbers: np.ndarray, below: int) -> bytes:
    """Numbers from 0 to ``below`` - 1, in no more bytes each than the largest needs."""
    width = max(1, -(-(below - 1).bit_length() // 8))
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes()


def unpacked_numbers(data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``packed_numbers`` packed."""
    numbers = np.zeros((count, 4), dtype=np.uint8)
    numbers[:, :len(data) // max(count, 1)] = np.frombuffer(data, dtype=np.uint8).reshape(count, -1)
    return numbers.view("<u4").ravel()


def tokenised_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """Blocks of documents as numbers into the block's own sorted vocabulary,
    with each token's count in the block's training documents.

    A document is held out where crc32(doc_id as text) is a multiple of ``parts``.
    """

    def block(number, pieces):
        ids = [i for p in pieces for i in p[0]]
        lengths = np.concatenate([p[3] for p in pieces])
        held = np.array([zlib.crc32(b"" if i is None else str(i).encode()) % parts == 0 for i in ids])
        words = pa.array(np.concatenate([p[1] for p in pieces])).dictionary_encode()
        seen = words.dictionary.to_numpy()
        order = np.argsort(seen)
        hashes, place, groups = seen[order], np.empty(len(seen), dtype=np.int64), np.empty(len(seen), dtype=np.uint8)
        place[order] = np.arange(len(seen))
        tokens = place[words.indices.to_numpy()]
        groups[tokens] = np.concatenate([p[2] for p in pieces])
        counts = np.bincount(tokens[~np.repeat(held, lengths)], minlength=len(hashes))
        packed = (
            held.tobytes(), lengths.astype("<u4").tobytes(), packed_numbers(tokens, len(hashes)), hashes.tobytes(),
            packed_numbers(counts, int(counts.max()) + 1), groups.tobytes(),
        )
        columns = [pa.array([number]), pa.array([ids], pa.list_(pa.int64())), *(pa.array([x], pa.binary()) for x in packed)]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in BLOCKS.split(", ")])

    def run(batches):
        number, pieces = TaskContext.get().partitionId() << BLOCK_BITS, []
        for batch in batches:
            for part in text_slices(batch):
                pieces.append((part.column("doc_id").to_pylist(), *tokens_of(part.column("text"))))
                if len(pieces) == BLOCK_SLICES:
                    yield block(number, pieces)
                    number, pieces = number + 1, []
        if pieces:
            yield block(number, pieces)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, BLOCKS)


def block_tokens(blocks: DataFrame) -> DataFrame:
    """(hash, block, count, grp): the distinct tokens of every block."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.frombuffer(row["hashes"], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array(np.full(len(hashes), row["block"])),
                     pa.array(unpacked_numbers(row["counts"], len(hashes)).astype(np.int64)),
                     pa.array(np.frombuffer(row["groups"], dtype=np.uint8).astype(np.int32))],
                    ["hash", "block", "count", "grp"],
                )

    return blocks.select("block", "hashes", "counts", "groups").mapInArrow(run, "hash long, block long, count long, grp int")


class CorpusModel(NamedTuple):
    """Totals of the training tokens, the frequent tokens and the network."""

    total: int
    distinct: int
    frequent: np.ndarray  # sorted hashes
    symbols: np.ndarray  # the symbol of each
    group_mass: np.ndarray  # smoothed count of all other tokens by group, one unseen token included
    network: GatedNetwork

    def symbols_of(self, hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Symbols: 0 is the end, then the frequent tokens, then the groups."""
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, self.symbols[at], len(self.frequent) + groups.astype(np.int64))


def fit_model(counts: DataFrame) -> CorpusModel:
    """The model before its network is trained; ``counts`` (hash, count, grp): all training tokens."""
    end = int(END)
    total, distinct, ends = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0), F.coalesce(F.sum(F.when(F.col("hash") == end, F.col("count"))), F.lit(0))
    ).first()
    top = counts.where((F.col("count") > 0) & (F.col("hash") != end)).orderBy(F.desc("count"), "hash").limit(FREQUENT).collect()
    mass = np.full(GROUPS, SMOOTHING)
    others = counts.where((F.col("count") > 0) & (F.col("hash") != end))
    for grp, c, n in others.groupBy("grp").agg(F.sum("count"), F.count("*")).collect():
        mass[grp] += c + SMOOTHING * n
    for row in top:
        mass[row["grp"]] -= row["count"] + SMOOTHING
    mass = np.maximum(mass, SMOOTHING)
    hashes = np.array([end, *(r["hash"] for r in top)], dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    network = GatedNetwork(np.array([ends, *(r["count"] for r in top), *mass], dtype=float))
    return CorpusModel(total, distinct, hashes[order], order, mass, network)


def train_network(model: CorpusModel, blocks: DataFrame) -> None:
    """Train the model's network on the training documents of all blocks.

    Each round takes its share of the blocks of every partition.  The averages are weighted by
    the number of tokens that each copy was trained on.
    """
    weights = "tokens double, weights binary"

    def total(rows):
        tokens, summed = 0.0, 0.0
        for n, vector in rows:
            tokens, summed = tokens + n, summed + vector
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([summed.tobytes()], pa.binary())], ["tokens", "weights"])

    def add(batches):
        return total((r["tokens"], np.frombuffer(r["weights"])) for batch in batches for r in batch.to_pylist())

    turn = F.pmod(F.shiftright("block", BLOCK_BITS) + F.col("block"), F.lit(ROUNDS))
    for number in range(ROUNDS):
        shared = blocks.sparkSession.sparkContext.broadcast(model)
        rates = [STEP * (1 - 0.9 * k / ROUNDS) for k in (number, number + 1)]

        def train(batches, shared=shared, rates=rates):
            m, trained = shared.value, 0
            network = copy.deepcopy(m.network)
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    lengths = np.frombuffer(row["lengths"], dtype="<u4")
                    learnt = ~np.repeat(np.frombuffer(row["held_out"], dtype=bool), lengths)
                    symbols = m.symbols_of(np.frombuffer(row["hashes"], dtype=np.uint64), np.frombuffer(row["groups"], dtype=np.uint8))
                    tokens = symbols[unpacked_numbers(row["tokens"], int(lengths.sum()))[learnt]]
                    network.train(np.concatenate(([0], tokens)), *rates)
                    trained += len(tokens)
            return total([(trained, trained * network.packed().astype(np.float64))] if trained else [])

        copies = blocks.where(turn == number).select("held_out", "lengths", "tokens", "hashes", "groups").mapInArrow(train, weights)
        sums = copies.repartition(ADDING_TASKS).mapInArrow(add, weights).collect()
        if sums:
            model.network.unpack(sum(np.frombuffer(r["weights"]) for r in sums) / sum(r["tokens"] for r in sums))
        shared.unpersist()


def document_scores(docs: DataFrame, parts: int = 10) -> DataFrame:
    """Likelihood of every whole text of ``docs`` (doc_id, text).

    The model learns from the documents that are not held out.
    ``base_score`` is the log10 probability under smoothed token counts alone,
    ``score`` under the network.  A null or empty text has one token, its end;
    repeated rows are scored each by itself.
    """
    blocks = checkpointed(tokenised_blocks(docs, parts))
    tokens = block_tokens(blocks)
    counts = checkpointed(tokens.groupBy("hash").agg(F.sum("count").alias("count"), F.min("grp").alias("grp")))
    fitted = fit_model(counts)
    train_network(fitted, blocks)
    model = docs.sparkSession.sparkContext.broadcast(fitted)
    known = join_summary(tokens.select("hash", "block"), counts.select("hash", "count"), "hash")

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        m, row = model.value, block.to_pylist()[0]
        hashes = np.frombuffer(row["hashes"], dtype=np.uint64)
        c = np.zeros(len(hashes))
        c[np.searchsorted(hashes, known.column("hash").to_numpy().view(np.uint64))] = known.column("count").to_numpy()
        lengths = np.frombuffer(row["lengths"], dtype="<u4").astype(np.int64)
        tokens = unpacked_numbers(row["tokens"], int(lengths.sum()))
        starts = np.cumsum(lengths) - lengths
        base = np.log10((c + SMOOTHING) / (m.total + SMOOTHING * (m.distinct + 1)))
        groups = np.frombuffer(row["groups"], dtype=np.uint8)
        symbols = m.symbols_of(hashes, groups)
        share = np.where(symbols >= len(m.frequent), np.log((c + SMOOTHING) / m.group_mass[groups]), 0)
        log_p = m.network.score(symbols[tokens], starts, lengths) + share[tokens]
        sums = lambda x: np.add.reduceat(x, starts)
        columns = [
            pa.array(row["doc_ids"], pa.int64()), pa.array(np.frombuffer(row["held_out"], dtype=bool)), pa.array(lengths),
            pa.array(sums((c > 0)[tokens].astype(np.int64))), pa.array(np.full(len(lengths), m.total, dtype=np.int64)),
            pa.array(sums(base[tokens])), pa.array(sums(log_p) / np.log(10)),
        ]
        return pa.Table.from_arrays(columns, [c.split()[0] for c in LIKELIHOODS.split(", ")])

    return blocks.drop("counts").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, LIKELIHOODS)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them."""
    return document_scores(read_documents(spark, data_dir))
