"""Near duplicates of whole tables, and of rows that share an id."""

import re

from pyspark.sql import functions as F

from fleetscope.llm.near_duplicates import near_duplicates


def test_groups_of_a_whole_table_match_all_pairs(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    sets = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), row.text or ""))
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    order = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for at, a in enumerate(order):
        for b in order[at + 1 :]:
            if 100 * len(sets[a]) < 80 * len(sets[b]):
                break
            common = len(sets[a] & sets[b])
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), top(i)) for i, s in sets.items()}
    assert sum(top(i) != i for i in sets) > 20


def test_a_repeated_id_may_lack_a_text(spark):
    texts = [(1, "a b c d e f"), (1, None), (2, "a b c d e f"), (3, "a b c d e g"), (3, ""), (None, "a b c d e f"), (None, None)]
    rows = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).orderBy(F.col("doc_id")).collect()
    assert len(rows) == len(texts)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows if r.doc_id} == {(1, 2, 1), (1, 0, 1), (2, 2, 1), (3, 2, 3), (3, 0, 3)}
