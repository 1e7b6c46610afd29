"""Near-duplicate documents by a chosen-path set similarity join.

Each of several independent trees branches the documents by tokens of their
own choice: at every node a document follows the two of its word shingles that
hash lowest there.  Similar documents choose the same shingles and stay
together, others part.  Nodes that have become small are compared
exhaustively, on full shingle sets.  At a similarity of 0.8 a pair is parted
in a tree with a probability of about 0.07 at most, in all four with 2 in
100,000.

Documents with equal shingle sets take part as one.  Groups of near copies
never part, however deep the tree: such a node is dealt into parts that share
one document, and what then remains outside the node's largest component is
compared with the whole node, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.graph import linked_components
from fleetscope.session import stored

TREES = 4
DEPTH = 2
#: Most documents of a node that are compared at once.
GROUP = 512
#: Most documents, and about as many shingles, on each side when what is left
#: of a large node is compared.
SIDE = 1024
SIDE_SHINGLES = 1 << 22

#: Shingles whose owners are laid out at once while comparing.
_COLUMNS = 8192
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.array([xxhash.xxh3_64_intdigest(bytes([tree])) for tree in range(TREES)], np.uint64)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` lower-cased words;
    of the whole text if it has fewer words, none without words."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i : len(runs) + i]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def _branch(tokens: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The two children of each of ``nodes`` that a document goes to."""
    order = (tokens[None, :] ^ nodes[:, None]) * _MIX
    order = (order ^ (order >> np.uint64(32))) * _MIX
    lowest = np.partition(order, 1, axis=1)[:, :2] if len(tokens) > 1 else np.repeat(order, 2, axis=1)
    return ((lowest ^ nodes[:, None]) * _MIX).ravel()


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets, null for empty ones)
    and the nodes at each depth, for every row of ``docs``."""
    nodes = [f"nodes_{depth}" for depth in range(1, DEPTH + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, paths = [], [], [[] for _ in nodes]
            for text in batch.column(1):
                tokens = shingles(text.as_py() or b"", size)
                sizes.append(len(tokens))
                keys.append(xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None)
                at = _SEEDS
                for path in paths:
                    at = _branch(tokens, at) if len(tokens) else None
                    path.append(None if at is None else at.view(np.int64))
            columns = {"doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64())}
            columns |= {"set_key": pa.array(keys, pa.binary())}
            yield pa.record_batch(columns | {n: pa.array(p, pa.list_(pa.int64())) for n, p in zip(nodes, paths)})

    schema = "doc_id long, n_shingles long, set_key binary" + "".join(f", {n} array<long>" for n in nodes)
    return stored(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema), "shingle_sketches")


def _groups(sets: DataFrame) -> DataFrame:
    """(doc_id, set_key, n_shingles, node, n, shared, part): who is to be compared with whom.

    ``sets`` has one document for each distinct shingle set.  ``n`` is the
    size of the node and ``shared`` its smallest document, which is in every
    part.
    """
    small, large = [], None
    for depth in range(1, DEPTH + 1):
        rows = sets.select("doc_id", "set_key", "n_shingles", F.posexplode(f"nodes_{depth}").alias("pos", "node"))
        if large is not None:
            parents = sets.select("doc_id", F.posexplode(f"nodes_{depth - 1}").alias("pos", "node"))
            above = parents.join(large, "node", "left_semi").select("doc_id", F.explode(F.array(2 * F.col("pos"), 2 * F.col("pos") + 1)).alias("pos"))
            rows = rows.join(above, ["doc_id", "pos"])
        rows = stored(rows.select("doc_id", "set_key", "n_shingles", "node").distinct(), "tree_nodes")
        counts = stored(
            rows.groupBy("node")
            .agg(
                F.count("doc_id").alias("n"),
                F.min("doc_id").alias("shared"),
                F.bit_xor(F.xxhash64("doc_id")).alias("members"),
                F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("members_too"),
            )
            .where("n > 1"),
            "tree_node_sizes",
        )
        # Nodes of different trees often hold the same documents.
        distinct = counts.groupBy("n", "shared", "members", "members_too").agg(F.min("node").alias("node"))
        chosen = distinct if depth == DEPTH else distinct.where(F.col("n") <= GROUP)
        small.append(rows.join(chosen.select("node", "n", "shared"), "node"))
        large = counts.where(F.col("n") > GROUP).select("node")
    rows = small[0]
    for more in small[1:]:
        rows = rows.unionAll(more)
    parts = F.ceil(F.col("n") / GROUP)
    own = F.array(F.pmod(F.xxhash64("doc_id"), parts))
    return rows.select(
        "doc_id",
        "set_key",
        "n_shingles",
        "node",
        "n",
        "shared",
        F.explode(F.when(F.col("doc_id") == F.col("shared"), F.sequence(F.lit(0), parts - 1)).otherwise(own)).alias("part"),
    )


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or not.

    Sets are linked if their intersection is at least ``percent`` of their
    union.  Every pair is compared.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of one set alone are in no intersection.
    shared = times[codes] > 1
    row, column = np.repeat(np.arange(n), sizes)[shared], (np.cumsum(times > 1) - 1)[codes[shared]]
    order = np.argsort(column)
    row, column = row[order], column[order]
    common = np.zeros((n, n))
    for start in range(0, column[-1] + 1 if len(column) else 0, _COLUMNS):
        mine = slice(*np.searchsorted(column, (start, start + _COLUMNS)))
        holds = np.zeros((n, min(_COLUMNS, column[-1] + 1 - start)), np.float32)
        holds[row[mine], column[mine] - start] = 1
        common += holds @ holds.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    root = np.arange(n)
    while True:
        nearest = np.where(linked, root, n).min(axis=1)
        nearest = nearest[nearest]
        if (nearest == root).all():
            return root
        root = nearest


def _compare(groups: DataFrame, keys: list[str], docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b) for the members of each group: a document and the smallest one
    of the group that it is linked with."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        sets = [shingles(text.as_py() or b"", size) for text in table["text"]]
        # Rows may repeat a doc_id with another text, which isn't meant here.
        meant = [i for i, s in enumerate(sets) if xxhash.xxh3_128_digest(s.tobytes()) == table["set_key"][i].as_py()]
        ids = table["doc_id"].to_numpy()[meant]
        return pa.table({"a": ids, "b": ids[link_sets([sets[i] for i in meant], percent)]})

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return (
        groups.join(texts, "doc_id")
        .groupBy(*keys)
        .applyInArrow(run, "a long, b long")
    )


def _across(groups: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Groups that compare what is still apart in a dealt node with all of it.

    Apart is what isn't in the component that most of the node's documents
    belong to.  A large group of near copies fills many nodes of all trees, so
    nodes with the same such component are taken as one and compared once.  Only documents of similar size can be linked, so a node is cut
    into cells by size, which overlap by the ratio that a link allows.  In
    each cell what is apart is dealt into rows and the whole cell into blocks;
    each row meets each block.
    """
    ratio = (percent - 0.1) / 100
    width = -3 * math.log(ratio)

    def cell(size: Column) -> Column:
        return F.floor(F.log(size) / width)

    def sides(apart: Column) -> Column:
        documents, hashes = F.count_if(apart), F.sum(F.when(apart, F.col("n_shingles")).otherwise(0))
        return F.ceil(F.greatest(documents / SIDE, hashes / SIDE_SHINGLES))

    whole = groups.where(F.col("n") > GROUP).select("doc_id", "set_key", "node", "n_shingles").distinct()
    placed = whole.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    largest = (
        placed.groupBy("node", "component")
        .agg(F.count("doc_id").alias("members"))
        .groupBy("node")
        .agg(F.max_by("component", F.struct("members", "component")).alias("largest"))
    )
    cells = stored(
        placed.join(largest, "node").select(
            "doc_id",
            "set_key",
            F.col("largest").alias("node"),
            "n_shingles",
            (F.col("component") != F.col("largest")).alias("apart"),
            F.explode(F.array_distinct(F.array(cell(F.col("n_shingles")), cell(F.col("n_shingles") * ratio)))).alias("cell"),
        ).distinct(),
        "size_cells",
    )
    dealt = (
        cells.groupBy("node", "cell")
        .agg(sides(F.col("apart")).alias("rows"), sides(F.lit(True)).alias("blocks"))
        .where("rows > 0")
    )
    row, block = F.pmod(F.xxhash64("doc_id", F.lit("row")), "rows"), F.pmod(F.xxhash64("doc_id"), "blocks")
    as_row = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(row.alias("row"), b.alias("block")))
    as_block = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: F.struct(r.alias("row"), block.alias("block")))
    meets = F.when(F.col("apart"), F.array_union(as_row, as_block)).otherwise(as_block)
    return cells.join(dealt, ["node", "cell"]).select("doc_id", "set_key", "node", "cell", F.inline(meets))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    ``docs`` has doc_id (long) and text; other columns are ignored.  Two
    documents are linked if the intersection of their sets of ``size``-word
    shingles is at least ``percent`` of the union; groups are linked
    documents, directly or through others.  Returns doc_id, n_shingles,
    component_id (the group's smallest doc_id) and kept (whether that is this
    document), a row for each row.  Texts with fewer words are one shingle.
    Null and empty texts are linked with nothing.  Rows without a doc_id are
    linked with none but equal texts.
    """
    sketches = _sketch(docs, size)
    sets = stored(
        sketches.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min_by(F.struct("doc_id", "n_shingles", *[f"nodes_{d}" for d in range(1, DEPTH + 1)]), "doc_id").alias("first"))
        .select("set_key", "first.*"),
        "shingle_sets",
    )
    groups = stored(_groups(sets.where("doc_id is not null")), "compared_groups")
    links = stored(_compare(groups, ["node", "part"], docs, size, percent), "links")
    components = linked_components(links)
    links = _compare(_across(groups, components, percent), ["node", "cell", "row", "block"], docs, size, percent)
    components = linked_components(links.unionAll(components.select("node", "component")))

    by_set = stored(
        sets.join(components, sets["doc_id"] == components["node"], "left").select(
            "set_key", F.coalesce("component", "doc_id").alias("component")
        ),
        "set_components",
    )
    component = F.coalesce("component", "doc_id")
    return sketches.join(by_set, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4)
