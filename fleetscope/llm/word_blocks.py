"""Joins between the words of documents and one value per distinct word.

A row per (document, word) would make the shuffle several times the corpus.
Documents are therefore packed into blocks: a block lists each of its
distinct words once, and holds the documents' word frequencies as compressed
integers that refer to that list.  Only the word lists are shuffled to meet
their values; the values then return to their block in packed lists, and the
sums per document are taken there.  A word, however common, has one row per
block.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.packing import packed, unpacked
from fleetscope.session import stored

#: Bytes of text after which a block is closed; bounds a task's memory.
BLOCK_BYTES = 64 << 20
#: Values that a task packs at once on their way back to the blocks.
RETURNED = 4 << 20
#: Words held as Python objects at once, about.
CONVERTED = 1 << 18

#: Columns of a block.
SCHEMA = (
    "block long, words array<binary>, totals array<long>, "
    "rows array<struct<doc_id: long, counted: boolean, score: double, n_bytes: long>>, "
    "distinct binary, codes binary, counts binary"
)
_ROW = pa.struct({"doc_id": pa.int64(), "counted": pa.bool_(), "score": pa.float64(), "n_bytes": pa.int64()}.items())


def _squeeze(values: np.ndarray) -> bytes:
    return zlib.compress(packed(values), 1)


def _unsqueeze(data: bytes) -> np.ndarray:
    return unpacked(zlib.decompress(data))


def _words(texts: Iterator[bytes], split: Callable[[bytes], list[bytes]]) -> tuple[pa.Array, np.ndarray, list[int]]:
    """The distinct words in order, the place there of every word of ``texts``,
    and the texts' numbers of words."""
    parts, held, lengths = [], [], []
    for text in texts:
        words = split(text)
        held += words
        lengths.append(len(words))
        # Words take ten times less room in Arrow than as Python objects.
        if len(held) >= CONVERTED:
            parts.append(pa.array(held, pa.binary()).dictionary_encode())
            held = []
    parts.append(pa.array(held, pa.binary()).dictionary_encode())
    parts = pa.chunked_array(parts).unify_dictionaries().chunks
    distinct = parts[0].dictionary
    # In sorted order neighbours share their beginnings and compress well.
    order = pc.array_sort_indices(distinct)
    rank = np.empty(len(order), np.int32)
    rank[order.to_numpy()] = np.arange(len(order), dtype=np.int32)
    return distinct.take(order), np.concatenate([rank[part.indices.to_numpy()] for part in parts]), lengths


def block_of(number: int, docs: list[tuple], split: Callable[[bytes], list[bytes]]) -> pa.RecordBatch:
    """Block ``number`` as one row: ``docs`` are (doc_id, counted, score, text),
    ``split`` gives a text's words."""
    words, places, lengths = _words((text for *_, text in docs), split)
    codes, counts, distinct, totals = [], [], [], np.zeros(len(words), np.int64)
    end = 0
    for (_, counted, *_), length in zip(docs, lengths):
        own, times = np.unique(places[end : end + length], return_counts=True)
        end += length
        codes.append(np.diff(own, prepend=np.int32(0)))
        counts.append(times.astype(np.int32))
        distinct.append(len(own))
        if counted:
            totals[own] += times
    one_list = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    rows = [{"doc_id": d[0], "counted": d[1], "score": d[2], "n_bytes": len(d[3])} for d in docs]
    columns = [
        pa.array([number], pa.int64()),
        one_list(words),
        one_list(pa.array(totals)),
        one_list(pa.array(rows, _ROW)),
        *(pa.array([_squeeze(values)], pa.binary()) for values in (np.array(distinct), *map(np.concatenate, (codes, counts)))),
    ]
    # Python processes outlive their task; what they keep is missing elsewhere.
    pa.default_memory_pool().release_unused()
    return pa.RecordBatch.from_arrays(columns, ["block", "words", "totals", "rows", "distinct", "codes", "counts"])


def pack(docs: DataFrame, split: Callable[[bytes], list[bytes]], name: str) -> DataFrame:
    """Blocks of ``docs`` (doc_id long, counted boolean, score double, text
    binary), stored.

    ``split`` gives a text's words.  ``totals`` has, for each word of the
    block, its occurrences in documents with ``counted``.  ``score`` is any
    number that goes with the document.  Null texts count as empty; a text
    longer than a block is in a block of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for *row, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                held.append((*row, text or b""))
                size += len(held[-1][-1])
                if size >= BLOCK_BYTES:
                    yield block_of(number, held, split)
                    number, held, size = number + 1, [], 0
        if held:
            yield block_of(number, held, split)

    return stored(docs.select("doc_id", "counted", "score", "text").mapInArrow(run, SCHEMA), name)


def words(blocks: DataFrame) -> DataFrame:
    """(block, pos, word, total): each block's distinct words."""
    return blocks.select("block", F.posexplode(F.arrays_zip("words", "totals"))).select(
        "block", "pos", F.col("col.words").alias("word"), F.col("col.totals").alias("total")
    )


def _returned(values: DataFrame, columns: list[str]) -> DataFrame:
    """(block, places, *columns) with many of ``values`` in each row."""

    def packs(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        block, pos = table["block"].to_numpy(), table["pos"].to_numpy()
        order = np.lexsort((pos, block))
        owners, starts = np.unique(block[order], return_index=True)
        parts = np.split(order, starts[1:])
        packed_up = {"places": [_squeeze(np.diff(pos[part], prepend=0)) for part in parts]}
        for name in columns:
            value = table[name].to_numpy()
            packed_up[name] = [zlib.compress(value[part].tobytes(), 1) for part in parts]
        return pa.record_batch({"block": owners} | {n: pa.array(v, pa.binary()) for n, v in packed_up.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= RETURNED:
                yield packs(held)
                held, size = [], 0
        if size:
            yield packs(held)

    schema = "block long, places binary" + "".join(f", {name} binary" for name in columns)
    return values.select("block", "pos", *columns).mapInArrow(run, schema)


def sum_by_document(blocks: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """(doc_id, counted, score, n_bytes, n_words, *columns) for every packed
    document.

    Each column is the sum of the words' values times their frequency;
    ``values`` holds (block, pos, *columns), the latter double, for all words
    of all blocks.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        block = {name: left[name][0].as_py() for name in ("distinct", "codes", "counts")}
        distinct = _unsqueeze(block["distinct"])
        counts = _unsqueeze(block["counts"])
        owner = np.repeat(np.arange(len(distinct)), distinct)
        # Codes are stored as steps within each document.
        steps = _unsqueeze(block["codes"])
        ends = np.cumsum(steps)
        first = np.cumsum(distinct) - distinct
        before = np.concatenate([[0], ends])[first]
        codes = ends - before[owner]
        rows = left["rows"][0].values
        out = {name: rows.field(name) for name in ("doc_id", "counted", "score", "n_bytes")}
        out["n_words"] = np.bincount(owner, counts, len(distinct)).astype(np.int64)
        places = [np.cumsum(_unsqueeze(steps)) for steps in right["places"].to_pylist()]
        for name in columns:
            value = np.zeros(sum(map(len, places)))
            for pos, data in zip(places, right[name].to_pylist()):
                value[pos] = np.frombuffer(zlib.decompress(data))
            out[name] = np.bincount(owner, counts * value[codes], len(distinct)).astype(float)
        return pa.table(out)

    schema = "doc_id long, counted boolean, score double, n_bytes long, n_words long"
    schema += "".join(f", {c} double" for c in columns)
    return (
        blocks.select("block", "rows", "distinct", "codes", "counts")
        .groupBy("block")
        .cogroup(_returned(values, columns).groupBy("block"))
        .applyInArrow(run, schema)
    )
