"""Document quality from two views that teach each other (co-training).

One classifier sees a text's content, the other only what is known about the
document: source, language, length and line structure.  In each round either
labels the documents that it is surest of, and the other learns from them.
Their scores are then calibrated and combined for every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.session import stored

#: Most labelled documents that are learned from.  Those that the views label
#: for each other are chosen among all others.
LABELLED = 20_000
ROUNDS = 5
#: Documents that each view labels for the other in a round, of either class.
TAUGHT = 200
#: Documents that are less likely than this to be good are rejected.
THRESHOLD = 0.5

_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_VIEWS = ("content", "metadata")
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_SLOTS = 16
#: Slots for the words of a text and its pairs of words, by hash.
_WORD_SLOTS = 128
#: How much more evidence a word slot needs than another feature does.
_WORD_CAUTION = 300
_MIX = np.uint64(0x9E3779B97F4A7C15)


def content_features(text: bytes) -> list[float]:
    """Which words and pairs of words a text uses, and its shares of repeated
    words, symbols, capitals and the like."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    counts = Counter(words)
    share = lambda kind: 1 - len(text.translate(None, kind)) / size
    symbols = share(_SYMBOLS)
    upper, lower = share(_UPPER), share(_LOWER)
    return [
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        symbols,
        min(symbols * n, 4) if not words else symbols * size / n,
        upper,
        upper / max(upper + lower, 1e-9),
        share(b"0123456789"),
        size / n,
        float(np.log1p(len(words))),
        *_word_shares(text.lower().split()),
    ]


def _word_shares(words: list[bytes]) -> list[float]:
    """Signed sums of hashed words and pairs of words, for their number."""
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.concatenate([single, (single[:-1] * _MIX) ^ single[1:]]) * _MIX
    slots = (hashes >> np.uint64(32)).astype(np.int64) % _WORD_SLOTS
    signs = np.where(hashes >> np.uint64(63), 1.0, -1.0)
    return (np.bincount(slots, signs, _WORD_SLOTS) / max(len(hashes), 1) ** 0.5).tolist()


def metadata_features(source: str | None, lang: str | None, text: bytes) -> list[float]:
    """Source and language in hashed slots, length and line structure."""
    slots = [0.0] * (2 * _SLOTS)
    slots[xxhash.xxh32_intdigest(source or "") % _SLOTS] = 1.0
    slots[_SLOTS + xxhash.xxh32_intdigest(lang or "") % _SLOTS] = 1.0
    lines = np.array([len(line) for line in text.split(b"\n")])
    return [*slots, *np.log1p([len(text), len(lines), lines.mean(), lines.max(), lines.std()]).tolist()]


@dataclass
class View:
    """A logistic classifier of one view's features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of being good."""
        x = (features - self.mean) / self.scale
        return np.clip(np.column_stack([x, x**2, np.ones(len(x))]), -10, 10) @ self.weights


def fit(features: np.ndarray, good: np.ndarray, words: int = 0) -> View:
    """Logistic regression on the features and their squares, by Newton steps.

    The last ``words`` features are word slots, which are many and weak.
    """
    view = View(features.mean(axis=0), features.std(axis=0) + 1e-9, np.zeros(2 * features.shape[1] + 1))
    view.scale[features.shape[1] - words :] *= _WORD_CAUTION**0.5
    x = (features - view.mean) / view.scale
    x = np.column_stack([x, x**2, np.ones(len(x))])
    np.clip(x, -10, 10, out=x)
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ view.weights, -30, 30)))
        slope = x.T @ (good - p) - view.weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        view.weights = view.weights + np.linalg.solve(bend, slope)
    return view


#: Documents of one class that a view is surest of: the view's number, the
#: class, and both views' features.
Taught = tuple[int, float, list[np.ndarray]]


def co_train(
    views: list[np.ndarray], good: np.ndarray, surest: Callable[[list[View]], list[Taught]]
) -> tuple[list[View], View]:
    """The two views' classifiers, and one that combines their log-odds.

    ``views`` has the features of labelled documents; ``surest`` chooses new
    ones among the unlabelled in each round.  A quarter of the labelled
    documents is kept from the views, for calibration.
    """
    test = np.arange(len(good)) % 4 == 0
    x, y = [v[~test] for v in views], [good[~test]] * 2
    fitted = [fit(*each) for each in zip(x, y, (_WORD_SLOTS, 0))]
    for _ in range(ROUNDS):
        for teacher, label, features in surest(fitted):
            x[1 - teacher] = np.vstack([x[1 - teacher], features[1 - teacher]])
            y[1 - teacher] = np.concatenate([y[1 - teacher], np.full(len(features[0]), label)])
        fitted = [fit(*each) for each in zip(x, y, (_WORD_SLOTS, 0))]
    odds = np.column_stack([view.score(v[test]) for view, v in zip(fitted, views)])
    return fitted, fit(odds, good[test])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def surest_documents(features: DataFrame, fitted: list[View], taken: np.ndarray) -> DataFrame:
    """The ``TAUGHT`` documents of either class that each view is surest of.

    ``features`` has row, content and metadata; rows in ``taken`` (sorted) are
    left out.  Each task passes on only its own surest documents.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], pa.Table] = {}
        for batch in batches:
            new = ~np.isin(batch.column("row").to_numpy(), taken)
            for teacher, view in enumerate(fitted):
                odds = view.score(_matrix(batch.column(_VIEWS[teacher])))
                for label, sure in ((0, -odds), (1, odds)):
                    # Nothing is taught that the teacher itself is unsure of.
                    at = np.flatnonzero(new & (sure > 3))
                    rows = pa.table(
                        {"teacher": np.full(len(at), teacher, np.int32), "label": np.full(len(at), label, np.int32), "sure": sure[at]}
                        | {name: batch.column(name).take(pa.array(at)) for name in ("row", *_VIEWS)}
                    )
                    rows = pa.concat_tables([*filter(None, [best.get((teacher, label))]), rows])
                    best[teacher, label] = rows.sort_by([("sure", "descending"), ("row", "ascending")]).slice(0, TAUGHT).combine_chunks()
        for rows in best.values():
            yield from rows.to_batches()

    schema = "teacher int, label int, sure double, row long, content array<float>, metadata array<float>"
    place = F.row_number().over(Window.partitionBy("teacher", "label").orderBy(F.desc("sure"), "row"))
    return features.select("row", *_VIEWS).mapInArrow(choose, schema).withColumn("place", place).where(F.col("place") <= TAUGHT)


def labelled_documents(features: DataFrame) -> pa.Table:
    """The documents to learn from: ``LABELLED`` of those with a quality, in an
    order by hash.

    The last of them is found first, by its place alone: no features but
    theirs leave the executors.
    """
    labelled = features.where("quality is not null").withColumn("hash", F.xxhash64("doc_id"))
    places = labelled.select("hash", "row").orderBy("hash", "row").limit(LABELLED)
    last = places.agg(F.max(F.struct("hash", "row")).alias("last")).select("last.*").first()
    first = (F.col("hash") < last["hash"]) | ((F.col("hash") == last["hash"]) & (F.col("row") <= last["row"]))
    chosen = labelled.where(first).select("hash", "row", "quality", *_VIEWS).toArrow()
    return chosen.sort_by([("hash", "ascending"), ("row", "ascending")])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each document is to be good.

    ``docs`` has doc_id, text, source and lang, ``labels`` doc_id and quality
    (1 good, 0 bad, null unknown); other columns are ignored.  Returns doc_id,
    content_score and metadata_score (log-odds of either view), quality_score
    (the combined probability) and kept, a row for each row of ``docs``.  Null
    texts count as empty.  If the labels lack one of the classes, or have
    fewer than 40 documents, nothing can be learned: scores are null and every
    document is kept.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, metadata = [], []
            for source, lang, text in zip(*(batch.column(i) for i in (1, 2, 3))):
                text = text.as_py() or b""
                content.append(content_features(text))
                metadata.append(metadata_features(source.as_py(), lang.as_py(), text))
            kind = pa.list_(pa.float32())
            yield pa.record_batch(
                {"doc_id": batch.column(0), "content": pa.array(content, kind), "metadata": pa.array(metadata, kind)}
            )

    texts = docs.select("doc_id", F.col("source").cast("string"), F.col("lang").cast("string"), F.col("text").cast("binary"))
    schema = texts.select("doc_id", *(F.lit(None).cast("array<float>").alias(c) for c in _VIEWS)).schema
    # Each row gets a number, since documents may lack a doc_id or share one.
    features = texts.mapInArrow(describe, schema).withColumn("row", F.monotonically_increasing_id())
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # Stored with the labels, which every round needs.
    features = stored(features.join(known, "doc_id", "left"), "document_features")
    learned = labelled_documents(features)
    good = (learned["quality"].to_numpy() > 0).astype(float)
    held = good[::4]
    if len(good) < 40 or min(held.sum(), len(held) - held.sum()) == 0:
        none = F.lit(None).cast("double")
        return features.select(
            "doc_id",
            *(none.alias(c) for c in ("content_score", "metadata_score", "quality_score")),
            F.lit(True).alias("kept"),
        )
    matrix = lambda column: np.array(column.tolist(), float)
    unlabelled = features.where("quality is null")
    taken = np.zeros(0, np.int64)

    def surest(fitted: list[View]) -> list[Taught]:
        nonlocal taken
        rows = surest_documents(unlabelled, fitted, taken).toPandas().sort_values(["teacher", "label", "place"])
        taken = np.union1d(taken, rows["row"].to_numpy(np.int64))
        return [(t, float(label), [matrix(of[name]) for name in _VIEWS]) for (t, label), of in rows.groupby(["teacher", "label"])]

    views = [_matrix(learned[name].combine_chunks()).astype(float) for name in _VIEWS]
    fitted, combined = co_train(views, good, surest)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [
                view.score(_matrix(batch.column(name)))
                for view, name in zip(fitted, _VIEWS)
            ]
            score = 1 / (1 + np.exp(-np.clip(combined.score(np.column_stack(odds)), -30, 30)))
            columns = {"doc_id": batch.column("doc_id"), "content_score": odds[0], "metadata_score": odds[1]}
            yield pa.record_batch(columns | {"quality_score": score, "kept": score >= THRESHOLD})

    scores = [F.lit(None).cast("double").alias(c) for c in ("content_score", "metadata_score", "quality_score")]
    return features.mapInArrow(judge, features.select("doc_id", *scores, F.lit(None).cast("boolean").alias("kept")).schema)


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    return quality_scores(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet")
    )
