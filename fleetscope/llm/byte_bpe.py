"""Byte-level BPE encoding and decoding of document texts.

A pre-token that the vocabulary holds whole is found through a minimal perfect
hash: one slot per token, no empty ones.  Any other is merged pair by pair, by
lowest rank, with a heap over linked bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are cut into pre-tokens; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words a Python worker remembers; when there are more it starts anew.
REMEMBERED = 1 << 20


class PerfectHash:
    """Numbers 0 to n - 1 for n keys, without storing empty slots.

    Keys are thrown into n buckets.  A bucket of several keys gets the first
    seed that sends all of them to free slots; the others take what is left.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        self.seeds = [0] * self.n
        buckets: dict[int, list[int]] = {}
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(h % self.n, []).append(h)
        free = [True] * self.n
        alone = []
        for bucket, hashes in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(hashes) == 1:
                alone.append(bucket)
                continue
            seed = 1
            while len(slots := {self._slot(h, seed) for h in hashes}) < len(hashes) or not all(free[s] for s in slots):
                seed += 1
            self.seeds[bucket] = seed
            for s in slots:
                free[s] = False
        for bucket, slot in zip(alone, (s for s in range(self.n) if free[s])):
            self.seeds[bucket] = -slot

    def _slot(self, h: int, seed: int) -> int:
        return ((h ^ seed * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 >> 32 & 0xFFFFFFFF) % self.n

    def __call__(self, key: bytes) -> int:
        """The key's number; any number for what isn't a key."""
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % self.n]
        return self._slot(h, seed) if seed > 0 else -seed


class Vocabulary:
    """Tokens and ranks of a byte-level vocabulary; a token's rank is its id."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines())}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.slot = PerfectHash(list(self.ranks))
        self.by_slot = [(b"", 0)] * len(self.ranks)
        for item in self.ranks.items():
            self.by_slot[self.slot(item[0])] = item

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one pre-token."""
        token, rank = self.by_slot[self.slot(piece)]
        return [rank] if token == piece else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of a pre-token that isn't a token: its bytes, joined while
        a neighbouring pair is one, the lowest rank first and from the left."""
        rank, n = self.ranks.get, len(piece)
        # end[i] is where the part that begins at i ends, 0 if none does.
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle == n or end[middle] != stop:
                continue
            end[i], end[middle], before[stop] = stop, 0, i
            if stop < n and (r := rank(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := rank(piece[before[i] : stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids


class Words(dict):
    """The ids of words, as bytes; a missing word is encoded.

    A word that doesn't begin with a line break stands for itself and the
    space before it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = self.encode_part(word if word[:1] == "\n" else f" {word}")
        return ids

    def encode_part(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in _PIECES(text):
            ids += self.vocabulary.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_text(self, text: str) -> bytes:
        # No pre-token goes on from a visible character to white space.  Texts
        # without runs of white space are cut there: their words repeat and
        # are encoded once.
        if _SPACES(text):
            return self.encode_part(text)
        first, *words = text.replace("\n", " \n").split(" ")
        return self.encode_part(first) + b"".join(map(self.__getitem__, words))


_PIECES = regex.compile(PATTERN).findall
_SPACES = re.compile(r"\s\s").search


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of column ``text`` as little-endian
    unsigned 32-bit integers (``numpy.frombuffer(token_ids, "<u4")``).

    ``vocabulary`` is the content of a rank file, a base64 token and its rank
    in each line.  Special tokens are ordinary text.  Null and empty texts
    have no ids.  A column named token_ids is replaced.
    """
    docs = docs.drop("token_ids")
    words = docs.sparkSession.sparkContext.broadcast(Words(Vocabulary(vocabulary)))
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = words.value.encode_text
        for batch in batches:
            coded = [encode_text(text.as_py() or "") for text in batch.column(at)]
            yield batch.append_column("token_ids", pa.array(coded, pa.binary()))

    return docs.mapInArrow(run, docs.withColumn("token_ids", F.lit(b"")).schema)


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that column ``token_ids`` stands
    for, none for null.  A column named decoded is replaced."""
    encoded = encoded.drop("decoded")
    tokens = encoded.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary).tokens)
    at = encoded.columns.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in batch.column(at)]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit(b"")).schema)


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A vocabulary file's content; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = vocabulary_file()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, vocabulary).drop("text"), vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
