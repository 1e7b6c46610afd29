"""Document scores under a byte-context model (prediction by partial matching).

The model is a trie of byte contexts.  A byte seen before in the longest known
context takes its share of that context's count; otherwise the context's
escape probability is paid and the next shorter context decides among the
bytes that were not excluded, those the longer context had already offered.

Every context of the training texts is kept.  The model therefore grows with
them and is never in one place: contexts that end alike are brought together
with the distinct byte sequences that they score, and the scores return to the
texts in blocks.  Only the shortest contexts are sent to every executor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm import word_blocks
from fleetscope.session import stored

#: Longest context in bytes.  A context and its next byte fit one long.
ORDER = 5
#: Contexts shorter than this are sent to every executor; longer ones are
#: dealt out by their last ``SHARED`` bytes.
SHARED = 3
#: Bytes of text whose scores are looked up together.
BLOCK_BYTES = 24 << 20
#: Byte sequences that are scored at once, about.
DEALT = 1 << 20
#: Stands before and after a text; no UTF-8 text holds this byte.
EDGE = b"\xff"
#: Positions looked up at once; bounds a task's memory for texts of any length.
CHUNK = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _keys(data: bytes) -> np.ndarray:
    """For each byte after the first ``ORDER``: it and the bytes before it."""
    b = np.frombuffer(data, np.uint8).astype(np.int64)
    keys = np.zeros(len(b) - ORDER, np.int64)
    for i in range(ORDER + 1):
        keys = (keys << 8) | b[i : len(keys) + i]
    return keys


def _chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text numbers, keys) of all positions of ``texts``, in bounded chunks."""
    parts, owners, size = [], [], 0
    for number, text in enumerate(texts):
        text = EDGE * ORDER + text.lower() + EDGE
        for start in range(ORDER, len(text), CHUNK):
            keys = _keys(text[start - ORDER : start + CHUNK])
            parts.append(keys)
            owners.append(np.full(len(keys), number))
            size += len(keys)
            if size >= CHUNK:
                yield np.concatenate(owners), np.concatenate(parts)
                parts, owners, size = [], [], 0
    if parts:
        yield np.concatenate(owners), np.concatenate(parts)


@dataclass
class Level:
    """The trie's nodes of one order, by key, with log10 probabilities.

    ``escapes`` are the log10 weights that a context passes to the next
    shorter one.
    """

    nodes: np.ndarray
    scores: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def _scores_by_key(keys: np.ndarray, scores: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Looks up the scores of any of ``keys`` (sorted, distinct).

    Most are read from a table by hash; keys whose slot has several scores are
    searched for.
    """
    bits = max((4 * len(keys)).bit_length(), 1)
    slots = lambda some: ((some.view(np.uint64) * _MIX) >> np.uint64(64 - bits)).view(np.int64)
    own = slots(keys)
    table = np.zeros(1 << bits)
    table[own] = scores
    table[own[table[own] != scores]] = np.nan
    rest = np.isnan(table[own])
    rest_keys, rest_scores = keys[rest], scores[rest]

    def find(wanted: np.ndarray) -> np.ndarray:
        found = table[slots(wanted)]
        open_ = np.flatnonzero(np.isnan(found))
        found[open_] = rest_scores[np.searchsorted(rest_keys, wanted[open_])]
        return found

    return find


def _add_counts(keys: np.ndarray, n: np.ndarray, more: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``keys`` and their counts with those of ``more`` added; all are sorted
    and distinct."""
    at, known = _find(keys, more)
    n[at[known]] += times[known]
    new = np.searchsorted(keys, more[~known])
    return np.insert(keys, new, more[~known]), np.insert(n, new, times[~known])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def log_probability(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """log10 probability of each key's last byte after the bytes before it.

    ``levels`` go from the empty context to the longest; keys may have more
    context than the levels use.
    """
    score = np.zeros(len(keys))
    open_ = np.arange(len(keys))
    for order in range(len(levels) - 1, -1, -1):
        level = levels[order]
        key = keys[open_] & ((1 << 8 * (order + 1)) - 1)
        at, hit = _find(level.nodes, key)
        score[open_[hit]] += level.scores[at[hit]]
        open_, key = open_[~hit], key[~hit]
        at, hit = _find(level.contexts, key >> 8)
        score[open_[hit]] += level.escapes[at[hit]]
    score[open_] -= math.log10(256)
    return score


def build_levels(
    order: np.ndarray, keys: np.ndarray, n: np.ndarray, total: np.ndarray, shorter: list[Level] | None = None
) -> list[Level]:
    """The model from its nodes: each key's count ``n`` and the ``total``
    count of its context.  ``shorter`` has the levels that exist already."""
    levels = list(shorter or [])
    for k in range(len(levels), int(order.max(initial=-1)) + 1):
        mine = np.flatnonzero(order == k)
        mine = mine[np.argsort(keys[mine])]
        key = keys[mine]
        # Half a count of each different byte is set aside for escapes.
        share = (n[mine] - 0.5) / total[mine]
        lower = 10.0 ** log_probability(levels, key)
        context, first = np.unique(key >> 8, return_index=True)
        if len(context):
            left = 1 - np.add.reduceat(share, first)
            not_excluded = 1 - np.add.reduceat(lower, first)
        else:
            left = not_excluded = np.zeros(0)
        # With all 256 bytes known nothing is left to escape to.
        escape = np.log10(np.maximum(left, 1e-12) / np.maximum(not_excluded, 1e-12))
        levels.append(Level(key, np.log10(share), context, escape))
    return levels


def _levels(keys: np.ndarray, n: np.ndarray, orders: range, shorter: list[Level] | None = None) -> list[Level]:
    """``shorter`` and the levels of ``orders``, from counted byte sequences."""
    nodes = []
    for k in orders:
        key, place = np.unique(keys[n > 0] & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
        times = np.bincount(place, n[n > 0], len(key))
        _, context = np.unique(key >> 8, return_inverse=True)
        nodes.append((np.full(len(key), k), key, times, np.bincount(context, times)[context]))
    return build_levels(*map(np.concatenate, zip(*nodes)), shorter)


def _in_blocks(texts: DataFrame) -> DataFrame:
    """``texts`` with ``block``, the number of a group of neighbours, stored."""
    at = texts.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            blocks = []
            for text in batch.column(at):
                blocks.append(number)
                size += len(text.as_py() or b"")
                if size >= BLOCK_BYTES:
                    number, size = number + 1, 0
            yield batch.append_column("block", pa.array(blocks, pa.int64()))

    return stored(texts.mapInArrow(run, texts.withColumn("block", F.lit(0).cast("long")).schema), "text_blocks")


def _sequences(texts: DataFrame) -> DataFrame:
    """(block, key, n): the byte sequences of each block, with the number of
    times that counted texts have them.  A sequence may have several rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, key, n = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        held = lambda: pa.record_batch({"block": np.full(len(key), block), "key": key, "n": n})
        for batch in batches:
            owners, counted = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            for number in np.unique(owners):
                if number != block:
                    if len(key):
                        yield held()
                    block, key, n = number, np.zeros(0, np.int64), np.zeros(0, np.int64)
                mine = np.flatnonzero(owners == number)
                for owner, found in _chunks([batch.column(2)[int(i)].as_py() or b"" for i in mine]):
                    learned = counted[mine][owner]
                    more, times = np.unique(found[learned], return_counts=True)
                    key, n = _add_counts(key, n, more, times)
                    others = np.unique(found[~learned])
                    key, n = _add_counts(key, n, others, np.zeros(len(others), np.int64))
        if len(key):
            yield held()

    return stored(texts.select("block", "counted", "text").mapInArrow(run, "block long, key long, n long"), "byte_sequences")


def _sums(texts: list[bytes], scores: pa.Table) -> list[float]:
    """Each text's summed ``scores``, which have all of the texts' sequences."""
    unpack = zstandard.ZstdDecompressor().decompress
    keys = np.concatenate([np.cumsum(np.frombuffer(unpack(k.as_py()), np.int64)) for k in scores["keys"]])
    values = np.concatenate([np.frombuffer(unpack(s.as_py())) for s in scores["scores"]])
    order = np.argsort(keys)
    find = _scores_by_key(keys[order], values[order])
    total = np.zeros(len(texts))
    for owner, wanted in _chunks(texts):
        total += np.bincount(owner, find(wanted), len(texts))
    return total.tolist()


def score_texts(texts: DataFrame) -> DataFrame:
    """Word blocks of ``texts`` (doc_id, counted, text), stored.

    A row's ``score`` is the log10 probability of ``text`` (binary) under the
    model learned from all rows with ``counted``.  Words are packed where the
    text is scored, so that texts don't pass through a second Python process.
    """
    texts = _in_blocks(texts.select("doc_id", "counted", "text"))
    sequences = _sequences(texts)
    ends = F.col("key").bitwiseAND((1 << 8 * SHARED) - 1).alias("key")
    short = sequences.where("n > 0").groupBy(ends).agg(F.sum("n").alias("n")).toArrow()
    shared = texts.sparkSession.sparkContext.broadcast(
        _levels(short["key"].to_numpy(), short["n"].to_numpy(), range(SHARED))
    )

    def score(table: pa.Table) -> pa.Table:
        block = table["block"].to_numpy()
        keys, place = np.unique(table["key"].to_numpy(), return_inverse=True)
        n = np.bincount(place, table["n"].to_numpy(), len(keys))
        scores = log_probability(_levels(keys, n, range(SHARED, ORDER + 1), shared.value), keys)
        order = np.lexsort((place, block))
        owners, starts = np.unique(block[order], return_index=True)
        parts = [place[part] for part in np.split(order, starts[1:])]
        parts = [part[np.diff(part, prepend=-1) > 0] for part in parts]
        pack = zstandard.ZstdCompressor(level=1).compress
        return pa.table(
            {
                "block": owners,
                "keys": pa.array([pack(np.diff(keys[p], prepend=0).tobytes()) for p in parts], pa.binary()),
                "scores": pa.array([pack(scores[p].tobytes()) for p in parts], pa.binary()),
            }
        )

    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        held = [text or b"" for text in left["text"].to_pylist()]
        rows = zip(left["doc_id"].to_pylist(), left["counted"].to_pylist(), _sums(held, right), held)
        return pa.Table.from_batches([word_blocks.block_of(left["block"][0].as_py(), list(rows), _tokens)])

    # Contexts with equal last bytes need each other and stay together.
    context = F.shiftright("key", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    group = F.pmod(F.xxhash64(context), F.lit(sequences.count() // DEALT + 12))
    scores = sequences.groupBy(group.alias("group")).applyInArrow(score, "block long, keys binary, scores binary")
    blocks = texts.groupBy("block").cogroup(scores.groupBy("block")).applyInArrow(add_up, word_blocks.SCHEMA)
    return stored(blocks, "word_frequencies")


def _tokens(text: bytes) -> list[bytes]:
    """Lower-cased words, then the end of the text (no word is empty)."""
    return [*text.lower().split(), b""]


def language_model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every text under the byte-context model and a word baseline.

    ``docs`` has doc_id (long, unique or not) and text; other columns are
    ignored.  Rows for which ``held_out`` is true are scored only; the others
    are also learned from.  A to Z count as a to z.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    that the training texts have), train_tokens, base_score (log10 probability
    under word frequencies, half a count added to each), score (log10
    probability under the byte-context model) and n_bytes, a row for each row.
    Null texts count as empty and equal texts score alike.  Without training
    texts every byte is equally likely.
    """
    texts = docs.select(
        "doc_id",
        (~F.coalesce(held_out, F.lit(False))).alias("counted"),
        F.col("text").cast("binary").alias("text"),
    )
    blocks = score_texts(texts)
    word = Window.partitionBy("word")
    counts = stored(
        word_blocks.words(blocks).select(
            "block",
            "pos",
            "total",
            F.sum("total").over(word).alias("n"),
            (F.row_number().over(word.orderBy("block")) == 1).alias("first"),
        ),
        "word_counts",
    )
    train_tokens, train_words = counts.agg(
        F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("first") & (F.col("n") > 0))
    ).first()
    per_word = counts.select(
        "block", "pos", F.log10(F.col("n") + 0.5).alias("weight"), (F.col("n") > 0).cast("double").alias("known")
    )
    norm = math.log10(train_tokens + 0.5 * (train_words + 1))
    return word_blocks.sum_by_document(blocks, per_word, ["weight", "known"]).select(
        "doc_id",
        (~F.col("counted")).alias("held_out"),
        F.col("n_words").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("weight") - F.col("n_words") * norm).alias("base_score"),
        "score",
        "n_bytes",
    )


def language_model_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; one in five, chosen by its id, is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return language_model_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
