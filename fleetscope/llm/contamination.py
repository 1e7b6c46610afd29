"""Benchmark passages in documents, found with a positional inverted index.

The index is a table with one row per block of documents.  A row lists the
block's distinct words and, for each, the sorted positions where it stands.
A phrase is searched from its rarest word outwards: the positions of the
neighbouring words, moved by their distance, are intersected until no
candidate is left.  Documents are never split between blocks, so a search is
one pass over the index without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.packing import packed, unpacked
from fleetscope.session import stored

#: Bytes of text after which a block is closed; bounds a task's memory.
BLOCK_BYTES = 32 << 20
#: Bytes of benchmark text sent to the executors at once.  A larger benchmark
#: is searched in several passes.
SEARCH_BYTES = 16 << 20
#: Consecutive words that count as taken from a benchmark item.
WINDOW = 13

_INDEX = "block long, doc_ids array<long>, lengths binary, words array<binary>, counts binary, positions binary"
_MATCHES = "block long, number int, doc_id long, n_words long, matches array<struct<item_id: string, start: long, end: long>>"


def index_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters (as lower case), digits and non-ASCII characters."""
    return _WORDS(text.lower())


_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs`` (doc_id long, text), stored.

    Positions run through a block; one is left free after each document, so
    no phrase goes from one into the next.
    """

    def row(number: int, ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        index: defaultdict[bytes, int] = defaultdict()
        index.default_factory = index.__len__
        codes = np.concatenate([np.fromiter(map(index.__getitem__, t), np.int32, len(t)) for t in texts])
        lengths = np.array([len(t) for t in texts])
        place = np.arange(len(codes)) + np.repeat(np.arange(len(texts)), lengths)
        order = np.argsort(codes, kind="stable")
        counts = np.bincount(codes, minlength=len(index))
        steps = np.diff(place[order], prepend=0)
        first = (np.cumsum(counts) - counts)[counts > 0]
        steps[first] = place[order[first]]
        values = [number], [ids], [packed(lengths)], [list(index)], [packed(counts)], [packed(steps)]
        return pa.record_batch([pa.array(v, f.type) for v, f in zip(values, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                ids.append(doc_id)
                texts.append(index_words(text))
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield row(number, ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield row(number, ids, texts)

    binary = pa.binary()
    arrow = pa.schema(
        {"block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": binary}
        | {"words": pa.list_(binary), "counts": binary, "positions": binary}
    )
    texts = docs.select("doc_id", F.col("text").cast("binary"))
    return stored(texts.mapInArrow(run, _INDEX), "word_positions")


@dataclass
class Block:
    """A block's posting lists, for a search of some words."""

    lengths: np.ndarray
    words: pa.Array
    starts: np.ndarray
    steps: np.ndarray

    def postings(self, words: list[bytes]) -> dict[bytes, np.ndarray]:
        """The sorted positions of each of ``words`` that the block has."""
        at = pc.index_in(pa.array(words, pa.binary()), value_set=self.words).to_pylist()
        return {
            w: np.cumsum(self.steps[self.starts[i] : self.starts[i + 1]]) for w, i in zip(words, at) if i is not None
        }

    def documents(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The document number of each position, and the place within it."""
        starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        number = np.searchsorted(starts, positions, side="right") - 1
        return number, positions - starts[number]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, Block]]:
    for batch in batches:
        for i in range(len(batch)):
            get = {name: batch.column(name)[i] for name in batch.schema.names}
            counts = unpacked(get["counts"].as_py())
            starts = np.concatenate([[0], np.cumsum(counts)])
            steps = unpacked(get["positions"].as_py())
            block = Block(unpacked(get["lengths"].as_py()), get["words"].values, starts, steps)
            yield get["block"].as_py(), get["doc_ids"].as_py(), block


def _among(positions: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(positions, wanted), len(positions) - 1)
    return positions[at] == wanted


def find_phrase(lists: dict[bytes, np.ndarray], phrase: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of runs of ``phrase`` that hold ``window`` of
    its consecutive words (all of a shorter phrase)."""
    window = min(window, len(phrase))
    none = np.zeros(0, np.int64)
    sizes = np.array([len(lists.get(w, none)) for w in phrase])
    if not window or len(phrase) < window:
        return none, none
    views = np.lib.stride_tricks.sliding_window_view(sizes, window)
    rarest = np.argmin(views, axis=1) + np.arange(len(views))
    firsts, lasts = [none], [none]
    for anchor in np.unique(rarest[views.min(axis=1) > 0]):
        found = lists[phrase[anchor]]
        reach = []
        for step in (-1, 1):
            far, alive = np.zeros(len(found), np.int64), np.arange(len(found))
            for distance in range(1, window):
                at = anchor + step * distance
                if not len(alive) or not 0 <= at < len(phrase) or not sizes[at]:
                    break
                alive = alive[_among(lists[phrase[at]], found[alive] + step * distance)]
                far[alive] = distance
            reach.append(far)
        whole = reach[0] + reach[1] + 1 >= window
        firsts.append((found - reach[0])[whole])
        lasts.append((found + reach[1])[whole])
    return np.concatenate(firsts), np.concatenate(lasts)


def find_near(block: Block, words: list[bytes], within: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the shortest stretches of at most
    ``within`` words of one document that hold all of ``words``."""
    lists = block.postings(sorted(set(words)))
    if not words or len(lists) < len(set(words)):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rarest = min(lists.values(), key=len)
    starts = np.unique(np.concatenate(list(lists.values())))
    # Each stretch holds one of the rarest word's positions.
    ahead = np.searchsorted(rarest, starts)
    starts = starts[(ahead < len(rarest)) & (rarest[np.minimum(ahead, len(rarest) - 1)] - starts < within)]
    last, whole = starts.copy(), np.ones(len(starts), bool)
    for positions in lists.values():
        at = np.searchsorted(positions, starts)
        whole &= at < len(positions)
        last = np.maximum(last, positions[np.minimum(at, len(positions) - 1)])
    whole &= last - starts < within
    whole &= block.documents(starts)[0] == block.documents(last)[0]
    starts, last = starts[whole], last[whole]
    shortest = np.append(last[1:] > last[:-1], True) if len(last) else np.zeros(0, bool)
    return starts[shortest], last[shortest]


def _rows(number: int, ids: list, block: Block, found: list[tuple[str | None, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """A row for each document of a block with the matches in it."""
    matches: list[list[dict]] = [[] for _ in ids]
    for item, first, last in found:
        docs, start = block.documents(first)
        for doc, begin, length in zip(docs.tolist(), start.tolist(), (last - first + 1).tolist()):
            matches[doc].append({"item_id": item, "start": begin, "end": begin + length})
    match = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return pa.record_batch(
        {
            "block": pa.array([number] * len(ids), pa.int64()),
            "number": pa.array(range(len(ids)), pa.int32()),
            "doc_id": pa.array(ids, pa.int64()),
            "n_words": pa.array(block.lengths, pa.int64()),
            "matches": pa.array(matches, pa.list_(match)),
        }
    )


def proximity_matches(index: DataFrame, phrases: dict[str, str], within: int) -> DataFrame:
    """Documents with all words of a phrase close together, in any order.

    Returns block, number, doc_id, n_words and matches (item_id, start, end in
    words, end exclusive) for every indexed document; each match is a shortest
    stretch of at most ``within`` words.  Phrases without words match nothing.
    """
    wanted = {item: index_words(text.encode()) for item, text in phrases.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, ids, block in _blocks(batches):
            yield _rows(number, ids, block, [(i, *find_near(block, w, within)) for i, w in wanted.items()])

    return index.mapInArrow(run, _MATCHES)


def _benchmark_parts(benchmark: DataFrame) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items' words in parts of bounded size."""
    part, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        words = index_words((text or "").encode("utf-8", "surrogatepass"))
        if words:
            part.append((item, words))
            size += len(text)
        if size >= SEARCH_BYTES:
            yield part
            part, size = [], 0
    yield part


def phrase_matches(index: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Places where documents repeat ``window`` consecutive words of an item.

    ``benchmark`` has item_id and text.  An item with fewer words must occur
    whole; one without words never does.  Returns block, number, doc_id,
    n_words and matches (item_id, start, end in words, end exclusive) for
    every indexed document.  Matches of one item may overlap.
    """

    def search(part: list[tuple[str | None, list[bytes]]]) -> DataFrame:
        items = index.sparkSession.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary = sorted({w for _, words in items.value for w in words})
            for number, ids, block in _blocks(batches):
                lists = block.postings(vocabulary)
                found = [(item, *find_phrase(lists, words, window)) for item, words in items.value]
                yield _rows(number, ids, block, found)

        return index.mapInArrow(run, _MATCHES)

    first, *others = map(search, _benchmark_parts(benchmark))
    if not others:
        return first
    for other in others:
        first = first.unionAll(other)
    return first.groupBy("block", "number", "doc_id", "n_words").agg(
        F.flatten(F.collect_list("matches")).alias("matches")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """How much of each document repeats benchmark items.

    ``docs`` has doc_id (long) and text, ``benchmark`` item_id and text; other
    columns are ignored.  A word is hit if it lies in 13 consecutive words of
    an item.  Returns doc_id, n_words, n_hit, n_items, items (distinct item
    ids as sorted strings), items_sha256 (of those, comma-joined) and
    contaminated, which tells whether hit words are at least ``percent`` of
    all.  There is a row for each row of ``docs``; null texts have no words.
    Items without an id hit words but aren't listed.
    """
    found = phrase_matches(build_index(docs), benchmark)
    # Matches in order of their start; each adds what the earlier left open.
    n_hit = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda done, m: F.struct(
            F.greatest(done["end"], m["end"]).alias("end"),
            (done["hit"] + F.greatest(m["end"] - F.greatest(done["end"], m["start"]), F.lit(0))).alias("hit"),
        ),
        lambda done: done["hit"],
    )
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"]))))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        "items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated"),
    )


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark items."""
    return contamination(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
