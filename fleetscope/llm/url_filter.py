"""Allow and block verdicts for page addresses.

The rules' 64-bit digests lie sorted in a file that each executor maps into
memory, beside their full texts.  An address is judged by the digests of its
host and parent domains with the beginnings of its path: one vectorised binary
search finds them, and the stored text tells a match from a collision.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, host and path of each rule.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_ENTRY = np.dtype([("key", "<u8"), ("start", "<i8"), ("size", "<i4"), ("host", "<i4"), ("labels", "<i4"), ("block", "?")])
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)").search
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def write_digests(rules: Iterable[tuple[str, str, str]], folder: str) -> tuple[str, str]:
    """Two new files in ``folder``: sorted digests, and the rules' texts.

    A host and path may be listed once; a later rule for it takes effect.
    """
    verdicts = {(host.translate(_LOWER), path): verdict == "block" for verdict, host, path in rules}
    entries, texts, start = np.zeros(len(verdicts), _ENTRY), [], 0
    for (host, path), block in verdicts.items():
        text = (host + path).encode()
        labels = host.count(".") + 1
        entries[len(texts)] = (xxhash.xxh64_intdigest(text), start, len(text), len(host.encode()), labels, block)
        texts.append(text)
        start += len(text)
    name = os.path.join(folder, f"url-rules-{uuid.uuid4().hex}")
    np.save(f"{name}.npy", np.sort(entries, order="key"))
    with open(f"{name}.txt", "wb") as file:
        file.write(b"".join(texts) or b"\0")
    return f"{name}.npy", f"{name}.txt"


class Digests:
    """The rules, mapped from their files."""

    def __init__(self, entries: str, texts: str):
        self.entries = np.load(entries, mmap_mode="r")
        self.texts = np.memmap(texts, np.uint8, "r")
        sizes = self.entries["size"] - self.entries["host"]
        self.paths = np.unique(sizes).tolist()
        self.labels = int(self.entries["labels"].max(initial=0))

    def candidates(self, host: str, path: str) -> list[bytes]:
        """Every text that a fitting rule can have, the longest first."""
        suffix, suffixes = host, []
        skipped = host.count(".") + 1 - self.labels
        if skipped > 0:
            suffix = host.split(".", skipped)[-1]
        while suffix:
            suffixes.append(suffix.encode())
            suffix = suffix.partition(".")[2]
        path = path.encode()
        found = [s + path[:size] for s in suffixes for size in self.paths if size <= len(path)]
        return sorted(found, key=len, reverse=True)

    def find(self, wanted: list[bytes]) -> list[np.void | None]:
        """The entry of each of ``wanted`` that is a rule."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, wanted), np.uint64, len(wanted))
        at = np.searchsorted(self.entries["key"], keys)
        found: list[np.void | None] = [None] * len(wanted)
        hits = np.flatnonzero(self.entries["key"][np.minimum(at, len(self.entries) - 1)] == keys) if len(self.entries) else ()
        for i in hits:
            j = at[i]
            while j < len(self.entries) and self.entries["key"][j] == keys[i]:
                entry = self.entries[j]
                if self.texts[entry["start"] : entry["start"] + entry["size"]].tobytes() == wanted[i]:
                    found[i] = entry
                j += 1
        return found


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for each row of ``pages``.

    ``pages`` has page_id and url; other columns are ignored.  The host ends
    at the first ``/``, ``?`` or ``#`` after ``://``, with A to Z as a to z;
    the path ends at ``?`` or ``#``.  Both are empty without ``://`` and for
    null.  A rule fits its host and all subdomains, on paths that begin with
    its own.  The longest fitting rule decides, of equally long ones that with
    the longer host; without one, ``rule`` is null and the verdict
    ``default``.
    """
    context = pages.sparkSession.sparkContext
    names = []
    for file in write_digests(rules, tempfile.mkdtemp(prefix="url-rules-")):
        context.addFile(file)
        names.append(os.path.basename(file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = Digests(*map(SparkFiles.get, names))
        for batch in batches:
            parts = [_PARTS(url or "") for url in batch.column(1).to_pylist()]
            hosts = [p[1].translate(_LOWER) if p else "" for p in parts]
            paths = [p[2] if p else "" for p in parts]
            texts = [digests.candidates(host, path) for host, path in zip(hosts, paths)]
            entries = iter(digests.find([text for some in texts for text in some]))
            chosen, verdicts = [], []
            for some in texts:
                fitting = [(text, entry) for text, entry in zip(some, entries) if entry is not None]
                text, entry = max(fitting, key=lambda f: (len(f[0]), f[1]["host"]), default=(None, None))
                chosen.append(text and text.decode())
                verdicts.append(default if entry is None else "block" if entry["block"] else "allow")
            columns = {"page_id": batch.column(0), "host": pa.array(hosts, pa.string()), "path": pa.array(paths, pa.string())}
            yield pa.record_batch(columns | {"rule": pa.array(chosen, pa.string()), "verdict": pa.array(verdicts, pa.string())})

    schema = pages.select("page_id", *(F.lit(None).cast("string").alias(c) for c in ("host", "path", "rule", "verdict"))).schema
    return pages.select("page_id", "url").mapInArrow(run, schema)


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
