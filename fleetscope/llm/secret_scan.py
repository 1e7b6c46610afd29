"""Secrets in document texts, found with a trigram index.

Every rule is a regular expression.  From its syntax tree follow the trigrams
that a matching text must hold, as alternatives of several trigrams each.  An
inverted index over a batch of texts has the postings of those trigrams; their
intersection leaves few candidates, on which the expression is then run.  A
rule without such trigrams is run on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


_BREAK = r"(?:[\r\n]|\\[rn])"
#: A private key from its first line through its last.  One that breaks off
#: ends with its last line, or long run, of key characters.  Line breaks may be
#: written as \n.  What has been passed is never tried again (``++``), so the
#: search stays linear.
_PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?:(?:\s|{_BREAK})*+(?:Proc-Type|DEK-Info):(?:(?!{_BREAK}).)*+)*+"
    rf"(?:(?:{_BREAK}|[^A-Za-z0-9-])*+[A-Za-z0-9+/=]{{20,}}+"
    rf"|(?:[\x20\t]*+{_BREAK})++[\x20\t]*+[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:{_BREAK}|\Z)))*+)"
)

#: Assigned passwords and tokens, cloud access keys, long hexadecimal strings
#: and private keys.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    # A run of these characters is one match, so short ones can be passed over.
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", _PRIVATE_KEY),
)
BASE_KINDS = ("assign", "access", "hex")

#: Bytes of text that are indexed at once.
INDEXED_BYTES = 8 << 20
#: Alternatives that are followed in one rule; beyond them it scans fully.
_ALTERNATIVES = 256

#: A way to match: the literal runs it must hold, the last still open.
_Runs = tuple[str, ...]


def _follow(ways: set[_Runs], tree) -> set[_Runs]:
    """``ways`` continued by the parts of a syntax tree, in order."""
    closed = lambda some: {w if not w[-1] else (*w, "") for w in some}
    for kind, value in tree:
        if kind is syntax.LITERAL:
            ways = {(*w[:-1], w[-1] + chr(value)) for w in ways}
        elif kind is syntax.SUBPATTERN:
            ways = _follow(ways, value[-1])
        elif kind is syntax.BRANCH:
            ways = set().union(*(_follow(ways, branch) for branch in value[1]))
        elif kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            least, most, body = value
            skipped = set() if least else ways
            ways = _follow(ways, body)
            ways = skipped | (ways if most == 1 else closed(ways))
        elif kind is not syntax.AT:
            ways = closed(ways)
        if len(ways) > _ALTERNATIVES:
            return {("",)}
    return ways


def trigram_query(pattern: str) -> list[set[int]] | None:
    """Alternatives of trigrams, one of which every match of ``pattern`` has in
    full, in lower case; None if some match needs no trigram."""
    query = []
    for way in _follow({("",)}, parser.parse(pattern)):
        runs = [run.encode().lower() for run in way]
        grams = {int.from_bytes(run[i : i + 3]) for run in runs for i in range(len(run) - 2)}
        if not grams:
            return None
        if grams not in query:
            query.append(grams)
    return query


def _postings(texts: list[bytes], wanted: np.ndarray) -> dict[int, np.ndarray]:
    """For each of ``wanted``, sorted, the numbers of the texts that hold it."""
    listed = np.zeros(1 << 24, bool)
    listed[wanted] = True
    data = np.frombuffer(b"\0\0".join([*texts, b""]).lower(), np.uint8).astype(np.uint32)
    grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    places = np.flatnonzero(listed[grams])
    ends = np.cumsum([len(text) + 2 for text in texts])
    owners, found = np.searchsorted(ends, places, side="right"), grams[places]
    return {int(gram): np.unique(owners[found == gram]) for gram in wanted}


def _candidates(texts: list[bytes], queries: list[list[set[int]] | None]) -> list[set[int]]:
    """For each query the numbers of the texts that may match."""
    wanted = np.array(sorted({gram for query in queries for grams in query or () for gram in grams}), np.int64)
    lists = _postings(texts, wanted) if len(wanted) and any(texts) else dict.fromkeys(wanted.tolist(), np.zeros(0, int))
    every = set(range(len(texts)))

    def meet(grams: set[int]) -> set[int]:
        return set(reduce(np.intersect1d, sorted((lists[g] for g in grams), key=len)).tolist())

    return [every if query is None else set().union(*map(meet, query)) for query in queries]


def _searched(texts: list[bytes], rules: tuple[Rule, ...], queries: list[list[set[int]] | None]) -> list[list[tuple]]:
    """(start, number of the rule, end) of every secret in each text, sorted."""
    found: list[list[tuple]] = [[] for _ in texts]
    decoded: dict[int, str] = {}
    for order, (rule, numbers) in enumerate(zip(rules, _candidates(texts, queries))):
        search = re.compile(rule.pattern, re.ASCII).finditer
        for i in numbers:
            text = decoded.get(i) or decoded.setdefault(i, texts[i].decode("utf-8", "replace"))
            for match in search(text):
                if len(match[rule.group]) >= rule.least:
                    found[i].append((match.start(), order, match.end()))
    return [sorted(spans) for spans in found]


def _blocks(column: pa.Array) -> Iterator[list[bytes | None]]:
    """The texts of a column, as many at a time as are indexed together."""
    held, size = [], 0
    for text in column.cast(pa.binary()):
        held.append(text.as_py())
        size += len(held[-1] or b"")
        if size >= INDEXED_BYTES:
            yield held
            held, size = [], 0
    yield held


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``, the spans (kind, start, end) in column ``text``.

    Start and end count characters, the end is exclusive.  Spans are sorted by
    start, then in the order of ``rules``; those of one kind don't overlap.
    Null and empty texts have none.  A column named secrets is replaced.
    """
    docs = docs.drop("secrets")
    at = docs.columns.index("text")
    queries = [trigram_query(rule.pattern) for rule in rules]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
        for batch in batches:
            rows = []
            for texts in _blocks(batch.column(at)):
                for spans in _searched([text or b"" for text in texts], rules, queries):
                    rows.append([{"kind": rules[k].kind, "start": start, "end": end} for start, k, end in spans])
            yield batch.append_column("secrets", pa.array(rows, kind))

    none = F.lit(None).cast("array<struct<kind: string, start: long, end: long>>")
    return docs.mapInArrow(run, docs.withColumn("secrets", none).schema)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets.

    Where secrets overlap, one mark stands for what they cover together.  Null
    texts stay null; all other columns stay as they are.
    """
    at = docs.columns.index("text")
    queries = [trigram_query(rule.pattern) for rule in rules]

    def clean(data: bytes, spans: list[tuple]) -> bytes:
        text, parts, done = data.decode("utf-8", "replace"), [], 0
        for start, order, end in spans:
            if start >= done:
                parts += [text[done:start], f"[{rules[order].kind}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]).encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in _blocks(batch.column(at)):
                found = _searched([text or b"" for text in texts], rules, queries)
                rows += [clean(text, spans) if spans else text for text, spans in zip(texts, found)]
            column = pa.array(rows, pa.binary()).cast(batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), column)

    return docs.mapInArrow(run, docs.schema)


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts, positions and a digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_secrets(docs).select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
