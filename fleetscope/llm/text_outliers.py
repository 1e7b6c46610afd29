"""Quality rules: documents whose text statistics lie far from those of their
language and source.

What is usual is estimated per language and source by the minimum covariance
determinant: the mean and covariance of the three quarters of the documents
that lie closest together, so that junk cannot shift them.  Concentration steps
lead there from the medians: each takes the distances of all documents from the
last estimate and estimates anew from the nearest ones.  Sums are kept per
distance bin, which makes a step one pass of grouped sums, whatever the size of
a source.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import stored

#: Share of a group's documents that the estimate rests on.
CORE = 0.75
#: Groups of fewer documents are judged together; if all of those are fewer
#: still, none of them is rejected.
SMALL = 50
#: A document in a million that follows its group lies beyond the limit.
CHANCE = 1e-6
#: No statistic is taken to vary less than this, as those of few documents may.
FLOOR = 0.03
#: Distance bins for every doubling of the squared distance.
FINENESS = 8
#: Bytes of text measured at a time.
CHUNK = 1 << 21

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#*$%&|<>"
_MARKS = b".,;:!?'\"()[]{}-_/\\+=@^~`"
#: Length of words, capitals, symbols, other marks, different words.
DIMENSIONS = 5
_PAIRS = list(combinations_with_replacement(range(DIMENSIONS), 2))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(words: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window of words that its document holds twice.

    ``words`` are numbers, ``docs`` the document of each.  Windows are numbered
    by joining the numbers of their halves, so equal numbers are equal windows.
    ``window`` is a power of two."""
    if len(words) < window:
        return np.zeros(len(words), bool)
    numbers, size = words.astype(np.int64), 1
    while size < window:
        joined = numbers[:-size] * (numbers.max() + 1) + numbers[size:]
        numbers, size = np.unique(joined, return_inverse=True)[1], 2 * size
    starts = np.flatnonzero(docs[: len(numbers)] == docs[window - 1 :])
    _, which, counts = np.unique(numbers[starts] * (docs.max() + 1) + docs[starts], return_inverse=True, return_counts=True)
    starts = starts[counts[which] > 1]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return np.cumsum(edges[:-1]) > 0


def _measure(texts: list[str | None]) -> dict[str, np.ndarray]:
    """The counts of each text and, as ``z``, its transformed statistics."""
    rows, words, others = [], [], []
    for text in texts:
        data = (text or "").encode()
        found = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        chars = len(text or "") - len(data) + sum(map(len, found))
        held = lambda marks: len(data) - len(data.translate(None, marks))
        rows.append((len(found), chars, held(_SYMBOLS), len(lines) - len(set(lines))))
        others.append((held(_CAPITALS), held(_MARKS), len(set(found))))
        words += found
    n, chars, symbols, lines = np.array(rows, np.int64).reshape(-1, 4).T
    capitals, marks, different = np.array(others, np.int64).reshape(-1, 3).T
    docs = np.repeat(np.arange(len(texts)), n)
    numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
    repeats = np.bincount(docs[_repeated(numbers, docs, 8)], minlength=len(texts))
    some, letters = np.maximum(n, 2), np.maximum(chars, 1)
    z = [np.log(letters / some), *[np.sqrt(c / letters) for c in (capitals, symbols, marks)]]
    z.append(np.log(np.maximum(different, 1)) / np.log(some))
    return dict(zip(_COUNTS, (n, chars, symbols, lines, repeats))) | {"z": np.column_stack(z)}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, lang, source, text): doc_id, ``peers`` (its
    language and source), five counts, and the statistics ``z``."""
    schema = "doc_id long, peers string, " + ", ".join(f"{c} long" for c in _COUNTS) + ", z array<double>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy().astype(np.int64))
            chunks = np.flatnonzero(np.diff(read // CHUNK, prepend=-1))
            for start, end in zip(chunks, [*chunks[1:], len(batch)]):
                part = batch.slice(start, end - start)
                columns = _measure(part.column(2).to_pylist())
                z = columns.pop("z")
                arrays = [part.column(0), part.column(1), *map(pa.array, columns.values()), pa.array(list(z), pa.list_(pa.float64()))]
                yield pa.record_batch(arrays, names=["doc_id", "peers", *columns, "z"])

    return docs.select("doc_id", F.to_json(F.struct("lang", "source")).alias("peers"), "text").mapInArrow(measure, schema)


def _chi_square(share: float) -> float:
    """The squared distance that ``share`` of a normal distribution lies within
    (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * DIMENSIONS)
    return DIMENSIONS * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5) ** 3


def _distance() -> Column:
    """Squared Mahalanobis distance of ``z`` from ``mean`` under ``inverse``."""
    off = [F.get("z", F.lit(i)) - F.get("mean", F.lit(i)) for i in range(DIMENSIONS)]
    return sum((1 if i == j else 2) * off[i] * off[j] * F.get("inverse", F.lit(k)) for k, (i, j) in enumerate(_PAIRS))


def _estimate(bins: pa.Table, last: bool) -> pa.Table:
    """A group's new mean and covariance from its sums per distance bin: of the
    nearest CORE of all documents, or at ``last`` of those that lie no farther
    than 97.5 % of a normal distribution."""
    bins = bins.sort_by("bin")
    at, counts, *sums = [bins[name].to_numpy() for name in bins.column_names[1:]]
    total, before = counts.sum(), np.cumsum(counts) - counts
    if last:
        middle = np.searchsorted(np.cumsum(counts), total / 2)
        median = at[middle] + (total / 2 - before[middle]) / counts[middle]
        taken = np.clip(median + FINENESS * np.log2(_chi_square(0.975) / _chi_square(0.5)) - at, 0, 1)
    else:
        taken = np.clip((CORE * total - before) / counts, 0, 1)
    share = np.array([(taken * s).sum() for s in sums]) / (taken * counts).sum()
    mean, covariance = share[:DIMENSIONS], np.zeros((DIMENSIONS, DIMENSIONS))
    for (i, j), product in zip(_PAIRS, share[DIMENSIONS:]):
        covariance[i, j] = covariance[j, i] = product - mean[i] * mean[j]
    covariance += np.eye(DIMENSIONS) * FLOOR**2
    inverse = np.linalg.inv(covariance)
    return pa.table(
        {
            "peers": bins["peers"].slice(0, 1),
            "mean": pa.array([mean], pa.list_(pa.float64())),
            "inverse": pa.array([[inverse[p] for p in _PAIRS]], pa.list_(pa.float64())),
            "size": [float(np.linalg.slogdet(covariance)[1])],
        }
    )


def robust_estimates(rows: DataFrame) -> DataFrame:
    """The minimum covariance determinant of ``z`` for each ``peers`` of
    ``rows``: peers, mean, inverse (the upper half of the inverse covariance)
    and size (the determinant's logarithm)."""
    z = [F.get("z", F.lit(i)) for i in range(DIMENSIONS)]
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, c in enumerate(z)]
    spread = [(F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349 for i in range(DIMENSIONS)]
    first = rows.groupBy("peers").agg(*quartiles).select(
        "peers",
        F.array(*[F.get(f"q{i}", F.lit(1)) for i in range(DIMENSIONS)]).alias("mean"),
        F.array(*[1 / (spread[i] ** 2 + FLOOR**2) if i == j else F.lit(0.0) for i, j in _PAIRS]).alias("inverse"),
        F.lit(float("inf")).alias("size"),
    )
    sums = [F.sum(c) for c in z] + [F.sum(z[i] * z[j]) for i, j in _PAIRS]
    bin_of = F.floor(F.log2(F.greatest(_distance(), F.lit(1e-9))) * FINENESS)

    def step(estimates: DataFrame, last: bool) -> DataFrame:
        bins = rows.join(estimates, "peers").groupBy("peers", bin_of.alias("bin")).agg(
            F.count("z").alias("count"), *[s.alias(f"sum{i}") for i, s in enumerate(sums)]
        )
        schema = "peers string, mean array<double>, inverse array<double>, size double"
        # A group has one row per bin here, some hundreds at most.
        return stored(bins.groupBy("peers").applyInArrow(lambda table: _estimate(table, last), schema), "text_estimates")

    estimates = stored(first, "text_estimates")
    while True:
        closer = step(estimates, last=False)
        moved = closer.join(estimates.select("peers", F.col("size").alias("before")), "peers").where("size < before - 0.01")
        estimates = closer
        if moved.isEmpty():
            return step(estimates, last=True)


def judge_texts(docs: DataFrame, is_bad: str) -> DataFrame:
    """Judge each row of ``docs`` (doc_id, lang, source, text; other columns are
    ignored): doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines equal
    to an earlier one), n_repeat_words (words in windows of eight that occur
    twice), base_failed and kept.

    ``is_bad`` is an SQL condition over these counts: what it fails is not kept, and does
    not count for what is usual.  The others are kept unless they lie too far
    from the documents of their language and source.  Null and empty texts have
    no words; repeated rows count and are judged each; a null language or
    source is one like any other.
    """
    rows = stored(text_statistics(docs).withColumn("base_failed", F.expr(is_bad)), "text_statistics")
    usual = rows.where("NOT base_failed")
    sizes = stored(usual.groupBy("peers").count().where(F.col("count") >= SMALL).select("peers", F.col("peers").alias("own")), "large_groups")
    grouped = lambda table: table.join(sizes, "peers", "left").drop("peers").withColumn("peers", F.coalesce("own", F.lit(""))).drop("own")
    fitted = grouped(usual.select("peers", "z"))
    enough = stored(fitted.groupBy("peers").count().where(F.col("count") >= SMALL).select("peers"), "judged_groups")
    estimates = robust_estimates(fitted.join(enough, "peers"))
    near = F.coalesce(_distance() <= _chi_square(1 - CHANCE), F.lit(True))
    return grouped(rows).join(estimates, "peers", "left").select(
        "doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & near).alias("kept")
    )


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents.  Fewer than 20 words, or more than 30 % of them in
    repeated windows, fail in any case."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_texts(docs, "n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
