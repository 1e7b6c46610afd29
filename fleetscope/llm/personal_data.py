"""Personal data in document texts, and words that give it away.

Addresses and numbers are found by their form.  In the same texts stand words that
may reveal the same person elsewhere: the corpus tells how often a word comes
with one particular value.  If most of what there is to know about that value
can be told from the word, the word is disclosing.  It is marked wherever it
stands, so that both can be generalised or removed.

Everything is built from Spark's own functions.  Patterns give back nothing
they have taken (``++``), which keeps very long matches off the stack.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import stored

_MAIL = "A-Za-z0-9._%+-"
#: Kinds in the order of their spans, with their patterns.  A match begins
#: where its characters begin or where the last match ended; saying so keeps
#: the search linear in long runs of such characters.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_IP = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
_LETTER = r"[\p{L}\p{N}]"

#: Texts without the value that are added to those of every word, so that a
#: word seen once tells less than one seen often.
SMOOTHING = 1
#: Share of a value's information that a disclosing word gives.
DISCLOSURE = 0.7
#: Frequent words that are left out early when disclosing words are looked up.
USUAL = 2000
#: Characters that are passed over at most to reach a part of a text.
_BLOCK = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    places = F.sequence(F.lit(1), F.length(digits))
    digit = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 1, digit(i)).otherwise(2 * digit(i) - F.when(digit(i) > 4, 9).otherwise(0))
    return F.aggregate(places, F.lit(0), lambda total, i: total + doubled(i)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = _digits(match)
    return {
        "email": F.lit(True),
        "ip": match.rlike(_IP),
        "card": F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once."""
    return F.transform(F.array(value), use)[0]


def _running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each number of an array joined with all before it, as by a running sum.

    Every step doubles how far back a number has looked.
    """
    steps = F.transform(F.sequence(F.lit(0), F.length(F.bin(F.size(numbers))) - 1), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(
        steps,
        numbers,
        lambda done, back: F.transform(done, lambda n, i: F.when(i >= back, join(n, F.get(done, i - back))).otherwise(n)),
    )


def _matches(text: Column, pattern: str) -> Column:
    """All matches as structs of start, end (in characters) and value.

    The texts between matches tell where each of them stands.
    """

    def placed(parts: Column) -> Column:
        lengths = F.zip_with(
            F.slice(parts["between"], 1, F.size(parts["found"])), parts["found"], lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            parts["found"],
            _once(lengths, lambda n: _running(n, lambda a, b: a + b)),
            lambda value, end: F.struct(
                (end - F.length(value)).cast("long").alias("start"), end.cast("long").alias("end"), value.alias("value")
            ),
        )

    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start: long, end: long, value: string>>")
    spans = _once(F.struct(found.alias("found"), between.alias("between")), placed)
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(none)


def _part(blocks: Column, start: Column, end: Column) -> Column:
    """Characters from ``start`` to ``end`` of a text cut into blocks."""
    first = F.floor(start / _BLOCK).cast("int")
    held = F.slice(blocks, first + 1, F.floor(end / _BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(held, ""), (start % _BLOCK + 1).cast("int"), (end - start).cast("int"))


def _replace(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with a mark in place of each span (sorted by start); one mark
    stands for what overlapping spans cover together."""

    def joined(t: Column) -> Column:
        covered = lambda i: F.when(i > 0, F.get(t["covered"], i - 1)).otherwise(F.lit(0).cast("long"))
        part = lambda s, i: F.when(s["start"] >= covered(i), F.concat(_part(t["blocks"], covered(i), s["start"]), mark(s))).otherwise("")
        last = F.element_at(t["covered"], -1)
        return F.concat(F.array_join(F.transform(t["spans"], part), ""), _part(t["blocks"], last, last + F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    covered = lambda spans: _once(F.transform(spans, lambda s: s["end"]), lambda ends: _running(ends, F.greatest))
    return _once(spans, lambda s: _once(F.struct(s.alias("spans"), covered(s).alias("covered"), blocks.alias("blocks")), joined))


def find_by_form(docs: DataFrame) -> DataFrame:
    """``docs`` (with column text) and ``found``: structs of start, order,
    end, kind and value, sorted by start and then by kind."""

    def spans(order: int, kind: str) -> Column:
        valid = F.filter(_matches(F.col("text"), PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(
            valid,
            lambda m: F.struct(
                m["start"].alias("start"),
                F.lit(order).alias("order"),
                m["end"].alias("end"),
                F.lit(kind).alias("kind"),
                m["value"].alias("value"),
            ),
        )

    kinds = [spans(order, kind) for order, kind in enumerate(PATTERNS)]
    return docs.withColumn("found", F.array_sort(F.concat(*kinds)))


def _words(text: Column) -> Column:
    """The different words of a text in lower case."""
    words = F.array_distinct(F.split(text, r"[^\p{L}\p{N}]+"))
    return F.array_remove(F.array_distinct(F.transform(words, F.lower)), "")


def _discloses(n_together: Column, n_value: Column, n_word: Column, n_texts: int) -> Column:
    """Whether a word in ``n_word`` texts discloses a value in ``n_value``."""
    chance = n_value / n_texts
    share = (n_together + SMOOTHING * chance) / (n_word + SMOOTHING)
    return (chance < 1) & (F.log(share / chance) >= -DISCLOSURE * F.log(chance)) & (n_together * n_together >= n_word)


def disclosing_words(texts: DataFrame) -> DataFrame:
    """text_key and disclosing: where disclosing words stand in each text that
    has any.

    ``texts`` has text_key, text and found for every different text.  All
    counts are of different texts; a word comes with a value wherever both
    stand in one text, however far apart.  It discloses the value if their pointwise mutual
    information is at least ``DISCLOSURE`` of the value's information.  A word
    that also stands elsewhere must come with the value more than once, by the
    square root of its texts.
    """
    n_texts = texts.count()
    everywhere = stored(
        texts.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n_word")),
        "word_counts",
    )
    private = texts.where(F.size("found") > 0)
    around = _replace(F.col("text"), F.col("found"), lambda s: F.lit(" "))
    value = lambda s: F.concat_ws(":", s["kind"], s["value"])
    values = private.select("text_key", F.explode(F.array_distinct(F.transform("found", value))).alias("value"))
    # Values that stand in the same texts are disclosed by the same words, so
    # they take part as one: a long list of addresses isn't paired with words.
    mark = lambda seed: F.bit_xor(F.xxhash64("text_key", F.lit(seed)))
    same = values.groupBy("value").agg(F.count("*").alias("n_value"), F.struct(mark(0).alias("a"), mark(1).alias("b")).alias("texts"))
    values = values.join(same, "value").select("text_key", "texts", "n_value").distinct()
    words = private.select("text_key", F.explode(_words(around)).alias("word")).join(everywhere, "word")
    # Most words are too frequent to disclose a value even if always beside it.
    possible = _discloses(F.least("n_value", "n_word"), F.col("n_value"), F.col("n_word"), n_texts)
    revealing = stored(
        words.join(values, "text_key")
        .where(possible)
        .groupBy("texts", "n_value", "word", "n_word")
        .agg(F.count("*").alias("n_together"))
        .where(_discloses(F.col("n_together"), F.col("n_value"), F.col("n_word"), n_texts))
        .groupBy("word")
        .agg(F.bool_and(F.col("n_word") > F.col("n_together")).alias("elsewhere")),
        "disclosing_words",
    )
    # Few of these words also stand in texts without any value.
    elsewhere = stored(revealing.where("elsewhere").select("word"), "disclosing_words_elsewhere")
    # Most words of a text are among the usual ones and needn't be looked up.
    usual = everywhere.join(revealing, "word", "left_anti").orderBy(F.desc("n_word"), "word").limit(USUAL).collect()

    def marked(some: DataFrame, words: DataFrame) -> DataFrame:
        return (
            some.select("text_key", F.explode(_matches(F.col("text"), f"{_LETTER}+")).alias("at"))
            .select("text_key", F.struct("at.start", "at.end").alias("span"), F.lower("at.value").alias("word"))
            .where(~F.col("word").isin([row.word for row in usual]))
            .join(words, "word")
            .groupBy("text_key")
            .agg(F.array_sort(F.collect_list("span")).alias("disclosing"))
        )

    return marked(private, revealing.select("word")).union(marked(texts.where(F.size("found") == 0), elsewhere))


def _text_key() -> Column:
    text = F.coalesce("text", F.lit(""))
    return F.struct(F.xxhash64(text), F.length(text), F.crc32(text.cast("binary"))).cast("string")


def _marked(docs: DataFrame) -> DataFrame:
    """text_key, text, found and disclosing of every different text."""
    texts = docs.select(_text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    texts = stored(find_by_form(texts.dropDuplicates(["text_key"])), "personal_data")
    none = F.array().cast("array<struct<start: long, end: long>>")
    return texts.join(disclosing_words(texts), "text_key", "left").select(
        "text_key", "text", "found", F.coalesce("disclosing", none).alias("disclosing")
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every document: doc_id, found and disclosing.

    ``docs`` has doc_id and text; other columns are ignored.  ``found`` holds
    e-mail addresses, IP addresses, card and phone numbers, ``disclosing`` all
    words that reveal such a value of any document, both as structs with start
    and end in characters, the end exclusive.  There is a row for each row of
    ``docs``.  Null texts count as empty; equal texts have equal results.
    """
    marked = _marked(docs).select("text_key", "found", "disclosing")
    return docs.select("doc_id", _text_key().alias("text_key")).join(marked, "text_key", "left").drop("text_key")


def generalise(docs: DataFrame, remove: bool = False) -> DataFrame:
    """``docs`` with personal data and disclosing words in ``text`` replaced.

    Each is replaced by its kind in brackets (``[email]``, ``[word]``), or by
    nothing with ``remove``.  Where they overlap, one mark stands for what they
    cover together.  Null texts stay null.
    """
    span = lambda s, kind: F.struct(s["start"].alias("start"), s["end"].alias("end"), kind.alias("kind"))
    spans = F.array_sort(
        F.concat(F.transform("found", lambda s: span(s, s["kind"])), F.transform("disclosing", lambda s: span(s, F.lit("word"))))
    )
    mark = lambda s: F.lit("") if remove else F.concat(F.lit("["), s["kind"], F.lit("]"))
    marked = _marked(docs).where((F.size("found") > 0) | (F.size("disclosing") > 0))
    # Names of its own keep the two columns apart from any that ``docs`` has.
    key, text = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "text"))
    return (
        docs.withColumn(key, _text_key())
        .join(marked.select(F.col("text_key").alias(key), _replace(F.col("text"), spans, mark).alias(text)), key, "left")
        .withColumn("text", F.coalesce(text, "text"))
        .select(docs.columns)
    )


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of every document's personal data."""
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    data = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    listed = lambda spans: F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )
    plain = lambda column, order, kind: F.transform(
        column, lambda s: F.struct(s["start"].alias("start"), order(s).alias("order"), s["end"].alias("end"), kind(s).alias("kind"))
    )
    found = plain("found", lambda s: s["order"], lambda s: s["kind"])
    words = plain("disclosing", lambda s: F.lit(len(PATTERNS)), lambda s: F.lit("word"))
    return data.select(
        "doc_id",
        *map(count, PATTERNS),
        F.sha2(listed(F.col("found")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat(found, words))).alias("spans"),
    )
