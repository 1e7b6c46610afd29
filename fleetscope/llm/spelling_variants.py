"""Groups words that are spelled alike: variants one edit apart, each with the
form that most texts use.

Near words are found by pivotal grams.  Bigrams are ordered from rare to
frequent, and the three rarest of a word are its prefix.  Its pivots are the
two disjoint bigrams of the prefix that are rarest together: one edit cannot
touch both, so one of them stands unchanged in a near word, at most one place
away.  If that word's prefix reaches at least as far in the order, it holds the
pivot; otherwise the roles are swapped.  So looking up all pivots among all
prefixes finds every pair.

What stands on one side of such a bigram is then equal in both words, and so is
half of the other side.  The index is therefore keyed by the bigram with that
text rather than by the bigram alone, which keeps its lists short however many
words there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import stored

_RUN = "[a-zÀ-ÿ]{%d,}"
#: Stands for the part of a word in which the edit may lie.
_GAP = "\0"


def word_counts(docs: DataFrame, min_length: int) -> DataFrame:
    """How often each word of ``min_length`` or more letters occurs in ``docs``
    (column text): word, n.  Words are runs of Latin letters up to U+00FF, of
    which A-Z are lower-cased."""
    find = re.compile(_RUN % min_length).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(find(text.as_buffer().to_pybytes().lower().decode()))
            yield pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _prefix(word: str, order: dict[str, tuple[int, str]]) -> list[int]:
    """Where the rarest bigrams of ``word`` begin: three, and any repeats."""
    ranks = [order[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[2]
    return [i for i, rank in enumerate(ranks) if rank <= last]


def _pivots(word: str, prefix: list[int], order: dict[str, tuple[int, str]]) -> tuple[int, int]:
    """The two disjoint bigrams of ``prefix`` with the smallest total count."""
    best, first, waiting = None, None, []
    for place in prefix:
        cost = order[word[place : place + 2]][0]
        while waiting and waiting[0][1] <= place - 2:
            first = min(filter(None, (first, waiting.pop(0))))
        if first:
            best = min(filter(None, (best, (first[0] + cost, first[1], place))))
        waiting.append((cost, place))
    return best[1:]


def _keys(word: str, place: int, changes: tuple[int, ...]) -> set[str]:
    """``word`` with a gap for each half of each side of the bigram at
    ``place``.  ``changes`` says by how much the side with the edit may be
    longer in the word that is looked up."""
    left, right, keys = word[:place], word[place + 2 :], set()
    for change in changes:
        if (size := len(right) + change) >= 0:
            near = size // 2
            keys |= {word[: place + 2 + near] + _GAP, word[: place + 2] + _GAP + right[len(right) - min(size - near, len(right)) :]}
        if (size := len(left) + change) >= 0:
            near = size // 2
            keys |= {_GAP + word[max(place - near, 0) :], left[: size - near] + _GAP + word[place:]}
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """Every two of the distinct ``words`` (column word, of four or more
    letters each) that differ by one inserted, deleted or replaced letter:
    a, b, with a before b."""
    bigrams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    # One row for each two letters of the alphabet at most.
    counted = words.select(F.explode(bigrams).alias("gram")).groupBy("gram").count()
    order = {gram: (n, gram) for gram, n in counted.collect()}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            asked, held = [], []
            for word in texts:
                prefix = _prefix(word, order)
                asked.append(list(set().union(*[_keys(word, p, (0,)) for p in _pivots(word, prefix, order)])))
                held.append(list(set().union(*[_keys(word, p, (-1, 0, 1)) for p in prefix])))
            listed = pa.list_(pa.string())
            yield pa.record_batch({"word": batch.column(0), "asked": pa.array(asked, listed), "held": pa.array(held, listed)})

    keyed = stored(words.select("word").mapInArrow(index, "word string, asked array<string>, held array<string>"), "word_keys")
    found = keyed.select(F.col("word").alias("a"), F.explode("asked").alias("key")).join(
        keyed.select(F.col("word").alias("b"), F.explode("held").alias("key")), "key"
    )
    near = found.where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The words of ``docs`` (column text; other columns are ignored) that
    occur at least ``min_count`` times, with what they are variants of: word,
    n, n_near, form, form_n, root.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent
    of them (ties: the first in code-point order) if it occurs at least
    ``ratio`` times as often as the word.  ``root`` is where following forms
    ends: the word itself without one.  Null and empty texts have no words, and
    repeated rows count each time.  ``min_length`` must be 4 or more, ``ratio``
    2 or more.
    """
    if min_length < 4 or ratio < 2:
        raise ValueError("min_length must be at least 4 and ratio at least 2")
    words = stored(word_counts(docs, min_length).where(F.col("n") >= min_count), "words")
    pairs = near_words(words)
    near = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"), F.col("near_n")))
    forms = (
        pairs.select(near)
        .select(F.col("pair.a").alias("word"), F.col("pair.b").alias("near"))
        .join(known, "near")
        .groupBy("word")
        .agg(F.count("near").alias("n_near"), best.alias("best"))
    )
    taken = F.col("best.near_n") >= ratio * F.col("n")
    table = stored(
        words.join(forms, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(taken, F.col("best.near")).alias("form"),
            F.when(taken, F.col("best.near_n")).alias("form_n"),
        ),
        "word_forms",
    )
    # A form is ``ratio`` times as frequent as its word, so these chains are
    # short; each round halves what is left of them.
    roots = table.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word_roots")
        roots = stepped.select("word", "root")
        if stepped.where("next IS NOT NULL").isEmpty():
            break
    return table.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
