"""Text statistics against a plain version, and outliers among texts made up
for the test."""

import re
from collections import Counter

import numpy as np

from fleetscope.llm import text_outliers
from fleetscope.llm.text_outliers import judge_texts

SHORT = "n_words < 20"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {j for i, w in enumerate(windows) if w in often for j in range(i, i + 8)}
    duplicates = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)


def prose(random, n=120):
    words = ["".join(random.choice(list("aeinrst"), random.integers(2, 9))) for _ in range(n)]
    return ". ".join(" ".join(words[i : i + 9]).capitalize() for i in range(0, n, 9))


def test_counts_match_a_plain_version(spark, monkeypatch):
    random = np.random.default_rng(2)
    eight = "a b c d e f g h"
    texts = [
        None, "", " \n\t", "x", eight, f"{eight} {eight}", f"{eight}\n{eight}\n \n \n", "a " * 30, "é# ü\x85日本 <|>\xa0x\x1cy",
        "same line\nsame line\r\nsame line\n", "z" * 50_000, f"{eight} i " * 3,
    ]
    texts += [" ".join(random.choice(list("abc"), 60)) + "\n" for _ in range(40)]
    monkeypatch.setattr(text_outliers, "CHUNK", 500)
    rows = [(i, None, "s", t, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, lang string, source string, text string, n_words int")
    got = judge_texts(docs, SHORT).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_counts(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 20)
        assert not (row.base_failed and row.kept)


def test_junk_is_rejected_even_where_it_is_common(spark):
    random = np.random.default_rng(3)
    junk = lambda: " ".join(w.upper() + "###" for w in prose(random, 60).split())
    rows = []
    for source, bad in (("a", 0.0), ("b", 0.2)):
        rows += [(source, junk() if i < 300 * bad else prose(random), i < 300 * bad) for i in range(300)]
    rows += [("few", prose(random), False)] * 3 + [(None, junk(), True)]
    docs = spark.createDataFrame([(i, "xx", s, t, b) for i, (s, t, b) in enumerate(rows)], "doc_id long, lang string, source string, text string, bad boolean")
    kept = {r.doc_id: r.kept for r in judge_texts(docs, SHORT).collect()}
    wrong = [i for i, (source, _, bad) in enumerate(rows) if source in ("a", "b") and kept[i] == bad]
    assert wrong == []
    # Too few documents to tell what is usual: all stay.
    assert all(kept[i] for i in range(600, 604))


def test_estimates_match_a_plain_determinant_search(spark):
    random = np.random.default_rng(4)
    z = random.standard_normal((2000, 5)) @ random.standard_normal((5, 5))
    z[:300] += 40
    rows = spark.createDataFrame([("g", row.tolist()) for row in z], "peers string, z array<double>")
    estimate = text_outliers.robust_estimates(rows).first()
    clean = z[300:]
    inverse = np.zeros((5, 5))
    for (i, j), value in zip(text_outliers._PAIRS, estimate.inverse):
        inverse[i, j] = inverse[j, i] = value
    assert np.allclose(estimate.mean, clean.mean(axis=0), atol=0.25)
    far = lambda mean, inv: np.einsum("ij,jk,ik->i", clean - mean, inv, clean - mean)
    ratio = far(np.array(estimate.mean), inverse) / far(clean.mean(axis=0), np.linalg.inv(np.cov(clean.T)))
    assert 0.9 < np.median(ratio) < 1.4


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert judge_texts(docs, SHORT).collect() == []
