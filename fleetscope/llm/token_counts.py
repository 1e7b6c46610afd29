"""Token counts of documents without materialising token ids.

The tokenizer never merges across a space, so a text's count is the sum over
its pre-tokens.  Each distinct pre-token of the corpus is encoded once; the
counts are then joined to the documents' pre-token frequencies and summed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import word_blocks
from fleetscope.llm.byte_bpe import vocabulary_file

#: The mark that stands for a space inside the tokenizer.
MARK = "▁"


@cache
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _splitter(model: bytes) -> Callable[[bytes], list[bytes]]:
    """Splits a text where no piece of the vocabulary can cross.

    Every pre-token begins with its spaces, the first with the one that the
    tokenizer puts before a text.  A line break also begins one if no longer
    piece of the vocabulary holds it.
    """
    processor = _processor(model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
        raise ValueError("the vocabulary has pieces that cross a space")
    lines = not any("\n" in p and len(p) > 1 for p in pieces) and MARK in pieces
    find = re.compile(rb" +[^ \n]*|\n[^ \n]*" if lines else rb" +[^ ]*").findall
    mark = MARK.encode()

    def split(text: bytes) -> list[bytes]:
        return find(b" " + text.replace(mark, b" ")) if text else []

    return split


def token_counts(docs: DataFrame, model: bytes, limit: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``docs``.

    ``docs`` has doc_id (long) and text; other columns are ignored.  ``model``
    is the content of a SentencePiece BPE model that leaves texts as they are
    before splitting.  ``n_bytes`` is the text's length in UTF-8,
    ``over_limit`` tells whether it has more than ``limit`` tokens.  Null and
    empty texts have no tokens; repeated rows give a row each.
    """
    split = _splitter(model)
    blocks = word_blocks.pack(
        docs.select(
            "doc_id",
            F.lit(False).alias("counted"),
            F.lit(None).cast("double").alias("score"),
            F.col("text").cast("binary").alias("text"),
        ),
        split,
        "token_counts",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _processor(model).encode
        last, n = None, 0
        for batch in batches:
            out = []
            pieces = batch.column(2).to_pylist()
            fresh = [w for w, before in zip(pieces, [last, *pieces]) if w != before]
            # The tokenizer adds the first space itself; before a line break
            # that space is a token of its own, which the text does not have.
            texts = [(w[1:] if w[:1] == b" " else w).decode("utf-8", "replace") for w in fresh]
            sizes = iter(
                [len(ids) - (w[:1] == b"\n") if t else 1 for w, t, ids in zip(fresh, texts, encode(texts, num_threads=1))]
            )
            for word in pieces:
                if word != last:
                    last, n = word, next(sizes)
                out.append(n)
            yield pa.record_batch(
                {"block": batch.column(0), "pos": batch.column(1), "n_tokens": pa.array(out, pa.float64())}
            )

    # Equal pre-tokens arrive one after another, so each is encoded once.
    counted = (
        word_blocks.words(blocks)
        .select("block", "pos", "word")
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(count, "block long, pos int, n_tokens double")
    )
    sums = word_blocks.sum_by_document(blocks, counted, ["n_tokens"])
    return sums.select(
        "doc_id",
        "n_bytes",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece model in the tokenizer
    folder, with those over 4,096 marked."""
    model = vocabulary_file("piece_bpe_32k.model")
    return token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), model, limit=4096)


