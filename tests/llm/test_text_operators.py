"""Text operators against brute force, exact round trips and reference
tokenizers, on small rows with nulls, empty texts, ties and repeats."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetscope.llm import (
    byte_bpe,
    contamination,
    language_model,
    near_duplicates,
    nearest,
    personal_data,
    secret_scan,
    text_quality,
    token_counts,
    url_filter,
    word_blocks,
)

WORDS = [f"w{i}" for i in range(40)]
ODD = [None, "", " ", "\n", "a  b\n\n c ", "It's x\x1c!", "日本語 🎉 <|endoftext|>", "x" * 3000, "tab\tend\r\n", "▁a b"]


def table(spark, texts, **more):
    """Documents with a clashing extra column, and one repeated row."""
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    rows += rows[-1:]
    return spark.createDataFrame(rows, "doc_id long, text string, score long")


def random_text(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def test_token_counts_match_the_tokenizer(spark):
    import sentencepiece

    model = byte_bpe.vocabulary_file("piece_bpe_32k.model")
    encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
    got = token_counts.token_counts(table(spark, ODD), model, limit=5).collect()
    assert len(got) == len(ODD) + 1
    for row in got:
        text = ODD[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(encode(text)))
        assert row.over_limit == (row.n_tokens > 5)


def test_byte_bpe_round_trip_and_ids(spark):
    import tiktoken

    content = byte_bpe.vocabulary_file()
    ranks = byte_bpe.Vocabulary(content).ranks
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(table(spark, ODD), content), content).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(row.text or "")
        assert row.decoded.decode() == (row.text or "")


def test_language_model_is_a_distribution_and_prefers_known_text(spark):
    texts = [random_text(i) for i in range(60)] + [None, "zzqq kjx vvv"]
    rows = language_model.language_model_scores(table(spark, texts), F.col("doc_id") % 5 == 1).collect()
    counts = Counter(w for i, t in enumerate([*texts, texts[-1]]) if min(i, 61) % 5 != 1 for w in [*(t or "").split(), 0])
    total = sum(counts.values())
    for row in rows:
        words = [*(texts[row.doc_id] or "").split(), 0]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
    held = [r for r in rows if r.held_out and r.doc_id < 60]
    assert sum(r.score for r in held) / sum(r.n_bytes for r in held) > -math.log10(256) / 2
    keys, n = np.unique(np.concatenate([k for _, k in language_model._chunks([b"abracadabra"])]), return_counts=True)
    parts = [np.unique(keys & ((1 << 8 * (k + 1)) - 1), return_inverse=True) for k in range(language_model.ORDER + 1)]
    order = np.concatenate([np.full(len(u), k) for k, (u, _) in enumerate(parts)])
    key = np.concatenate([u for u, _ in parts])
    times = np.concatenate([np.bincount(inverse, n) for _, inverse in parts])
    totals = np.array([times[(order == o) & (key >> 8 == k >> 8)].sum() for o, k in zip(order, key)])
    levels = language_model.build_levels(order, key, times, totals)
    every = (int.from_bytes(b"abr") << 8) + np.arange(256)
    assert (10 ** language_model.log_probability(levels[:4], every)).sum() == pytest.approx(1)


def test_language_model_keeps_contexts_seen_once(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1 << 20)
    filler = random_text(0, 1 << 18)
    docs = table(spark, [filler] * 3 + ["zqxjkv", "zqxjkv", "vkjxqz"])
    rows = {r.doc_id: r for r in language_model.language_model_scores(docs, F.col("doc_id") >= 4).collect()}
    data = [t.encode() for t in [filler] * 3 + ["zqxjkv"]]
    keys, n = np.unique(np.concatenate([k for _, k in language_model._chunks(data)]), return_counts=True)
    levels = language_model._levels(keys, n, range(language_model.ORDER + 1))
    for i, text in ((3, b"zqxjkv"), (4, b"zqxjkv"), (5, b"vkjxqz")):
        (_, wanted), = language_model._chunks([text])
        assert rows[i].score == pytest.approx(language_model.log_probability(levels, wanted).sum())
    assert rows[4].score > rows[5].score + 5


@pytest.mark.parametrize("group", [4, 512])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(near_duplicates, "GROUP", group)
    monkeypatch.setattr(near_duplicates, "SIDE", max(1, group // 2))
    base = [random_text(i, 80).split() for i in range(6)]
    texts = [None, "", "one two"]
    for i in range(48):
        words = list(base[i % 6])
        for at in np.random.default_rng(i).choice(80, i % 5, replace=False):
            words[at] = f"new{i}"
        texts.append(" ".join(words))
    sets = [near_duplicates.shingles((t or "").encode(), 4) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if common and 100 * common >= 80 * (len(a) + len(b) - common):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    for row in near_duplicates.near_duplicates(table(spark, texts), size=4).collect():
        assert (row.component_id, row.n_shingles) == (root[row.doc_id], len(sets[row.doc_id]))


def test_contamination_matches_windows_and_finds_near_words(spark):
    items = ["a b c", " ".join(WORDS[:20]), None, "!"]
    texts = ["x A, b; c a b", " ".join(["q", *WORDS[3:18], "r"]), " ".join(WORDS[:12]), None, "c b a"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = {r.doc_id: r for r in contamination.contamination(table(spark, texts), benchmark).collect()}
    assert [rows[i].n_hit for i in range(5)] == [3, 15, 0, 0, 0]
    assert [rows[i]["items"] for i in range(5)] == [["0"], ["1"], [], [], []]
    index = contamination.build_index(table(spark, texts))
    near = {r.doc_id: len(r.matches) for r in contamination.proximity_matches(index, {"p": "a c"}, 3).collect()}
    assert near == {0: 2, 1: 0, 2: 0, 3: 0, 4: 1}


def test_secrets_match_plain_search(spark):
    # Made-up credentials.
    texts = ['Token = "abcdef123" x', "AKIA" + "B" * 16, "f" * 24, "secret: ab", None, "", "é password=hunter22"]
    rows = {r.doc_id: r for r in secret_scan.find_secrets(table(spark, texts)).collect()}
    found = {i: [(s.kind, s.start, s.end) for s in rows[i].secrets] for i in rows}
    assert found == {0: [("assign", 0, 18)], 1: [("access", 0, 20)], 2: [("hex", 0, 24)], 3: [], 4: [], 5: [], 6: [("assign", 2, 19)]}
    assert {r.doc_id: r.text for r in secret_scan.redact(table(spark, texts)).collect()}[6] == "é [assign]"
    assert secret_scan.trigram_query("[0-9]+") is None
    assert len(secret_scan.trigram_query("api_?key")) == 2


def test_private_keys_are_removed_whole(spark):
    # Made-up keys.
    begin, end, line = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "Ab+/" * 16
    texts = {
        f"a\n{begin}\n{line}\n{line}\nab==\n{end}\nz": "a\n[private_key]\nz",
        f"a {begin}\\n{line}\\nab==\\n{end}\\n z": "a [private_key]\\n z",
        f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES,00\n\n{line}\n  ab==\nThat was it": "[private_key]\nThat was it",
        f"> {begin}\n> {line}\n> {line}\n> so much": "> [private_key]\n> so much",
        f"{begin}\n{line}\n\nin between -- text\n{begin}\n{line}\n{end}": "[private_key]\n\nin between -- text\n[private_key]",
        f"The line {begin} comes first": "The line [private_key] comes first",
    }
    rows = {r.doc_id: r.text for r in secret_scan.redact(table(spark, list(texts))).collect()}
    assert [rows[i] for i in range(len(texts))] == list(texts.values())


def test_personal_data_by_form_and_disclosing_words(spark):
    # Made-up addresses and numbers.
    texts = [f"Zorblat{'' if i else ' '} a@b.example {i}" for i in range(4)]
    texts += ["é 1.2.3.255 256.1.1.1, 4111 1111 1111 1111", "+1 (017) 555-7713", None, ""]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    found = {i: [(s.kind, s.start, s.end) for s in rows[i].found] for i in rows}
    assert found[4] == [("ip", 2, 11), ("card", 23, 42)]
    assert found[5] == [("phone", 0, 17)]
    assert found[6] == found[7] == []
    assert [(s.start, s.end) for s in rows[1].disclosing] == [(0, 7)]


def marked_words(docs):
    found = personal_data.find_personal_data(docs).join(docs.distinct(), "doc_id").collect()
    return {r.doc_id: [r.text[s.start : s.end] for s in r.disclosing if not r.text[s.start : s.end].isdigit()] for r in found}


def test_copies_do_not_hide_disclosing_words(spark):
    # Made-up names and addresses.
    texts = [f"Zorblat a@b.example {i}" for i in range(3)] * 3 + [random_text(i) for i in range(30)]
    assert [marked_words(table(spark, texts))[i] for i in range(9)] == [["Zorblat"]] * 9


def test_disclosing_words_are_marked_everywhere_and_replaced(spark):
    # Made-up names and addresses.
    texts = [f"Zorblat a@b.example {i} {'w1 ' * 50} zorblat" for i in range(3)]
    texts += ["w3 ZORBLAT w5", "Zorblatter"] + [random_text(i) for i in range(100)]
    docs = table(spark, texts)
    marked = marked_words(docs)
    assert [marked[i] for i in range(5)] == [["Zorblat", "zorblat"]] * 3 + [["ZORBLAT"], []]
    assert not any(marked[i] for i in range(5, len(texts)))
    assert {r.doc_id: r.text for r in personal_data.generalise(docs).collect()}[3] == "w3 [word] w5"
    assert {r.doc_id: r.text for r in personal_data.generalise(docs, remove=True).collect()}[3] == "w3  w5"


def test_words_with_a_value_in_one_or_two_texts_disclose_it(spark):
    # Made-up names and addresses.
    texts = ["Quuxly c@d.example w1 w2", "w2 Quuxly, w4", "w1 Quuxly c@d.example", "Solozip e@f.example", "Once g@h.example", "once"]
    texts += [f"w1 w2 w4 {random_text(i)}" for i in range(100)]
    marked = marked_words(table(spark, texts))
    assert [marked[i] for i in range(6)] == [["Quuxly"]] * 3 + [["Solozip"], [], []]
    assert not any(marked[i] for i in range(6, len(texts)))


def test_url_rules(spark):
    urls = [None, "x", "HTTP://A.Example.COM/en/x?y", "http://www.example.com/en/", "http://com", "http://a.net/fr/#"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = [(r.rule, r.verdict) for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    none = (None, "allow")
    assert rows == [none, none, ("example.com/en/", "block"), ("www.example.com/en/", "allow"), none, ("net/fr/", "block")]


def test_nearest_neighbours_recall_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 200)
    vectors = np.random.default_rng(0).standard_normal((600, 32))
    vectors[7] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [1.0]), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, mine in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(mine["vec_id"]))
        assert sorted(mine["rank"]) == list(range(1, 11))
    assert hits >= 0.9 * len(found) and found["query_id"].nunique() == 30


def test_quality_on_held_out_documents(spark):
    texts = [random_text(i) if i % 3 else " ".join(["spam"] * (20 + i)) for i in range(300)]
    docs = table(spark, texts).withColumns({"source": F.lit("s"), "lang": F.lit(None).cast("string")})
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    rows = text_quality.quality_scores(docs, labels).where("doc_id >= 200").collect()
    assert all(r.kept == (r.doc_id % 3 > 0) for r in rows)
    assert text_quality.quality_scores(docs, labels.limit(0)).where("kept").count() == 301


def test_pipeline_judges_rows_by_their_own_text(spark, scratch):
    item, copied = random_text(0), random_text(1)
    rows = [(None, copied), (None, random_text(2)), (1, item), (1, random_text(3)), (2, copied), (2, random_text(4)), (None, item)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    ids = [r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()]
    assert sorted(ids, key=str) == [1, 2, 2, None]


def plain_personal_data(text):
    """(kind, start, end) of personal data, one match after the other."""

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0

    digits = lambda match: re.sub("[^0-9]", "", match)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(n) <= 255 for n in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [
        (m.start(), order, m.end(), kind)
        for order, (kind, (pattern, valid)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text)
        if valid(m[0])
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_personal_data_matches_plain_search(spark):
    # Made-up addresses and numbers, in random order and broken at random.
    parts = ["a.b@c.example", "@", "x@y", "10.0.0.7", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "-4", "+49 30 1234567", "+", ".", " ", "é", "🎉", "\n", "w"]
    texts = ["".join(np.random.default_rng(i).choice(parts, 12)) for i in range(300)]
    for row in personal_data.find_personal_data(table(spark, texts)).collect():
        assert [(s.kind, s.start, s.end) for s in row.found] == plain_personal_data(texts[row.doc_id])


def test_words_far_from_a_value_disclose_it_too(spark):
    # Made-up names and addresses.
    texts = [f"Zorblat {'w1 w2 ' * 100} a@b.example" for _ in range(1)] + ["w1 Zorblat w2 w3 a@b.example"]
    texts += [f"w1 w2 {random_text(i)}" for i in range(100)]
    marked = marked_words(table(spark, texts))
    assert [marked[i] for i in range(2)] == [["Zorblat"]] * 2
    assert not any(marked[i] for i in range(2, len(texts)))


def test_personal_data_in_a_very_long_text(spark):
    # Made-up addresses.
    text = " ".join(f"é 10.0.{i % 256}.{i // 256}" for i in range(30_000))
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, text_key string")
    (row,) = personal_data.find_personal_data(docs).collect()
    assert [(s.kind, s.start, s.end) for s in row.found] == plain_personal_data(text)
    (row,) = personal_data.generalise(docs).collect()
    assert (row.text, row.text_key) == (" ".join(["é [ip]"] * 30_000), "x")


def test_surest_documents_are_chosen_among_all(spark, monkeypatch):
    monkeypatch.setattr(text_quality, "TAUGHT", 7)
    odds = np.random.default_rng(0).normal(0, 5, (500, 2)).round(1)
    rows = [(i, [float(a)], [float(b)]) for i, (a, b) in enumerate(odds)]
    features = spark.createDataFrame(rows, "row long, content array<float>, metadata array<float>").repartition(5)
    view = text_quality.View(np.zeros(1), np.ones(1), np.array([1.0, 0, 0]))
    taken = np.arange(0, 500, 3)
    got = text_quality.surest_documents(features, [view, view], taken).collect()
    for teacher in (0, 1):
        for label, sign in ((0, -1), (1, 1)):
            sure = np.clip(sign * odds[:, teacher], -10, 10)
            best = sorted((-sure[i], i) for i in range(500) if i % 3 and sure[i] > 3)[:7]
            mine = sorted((r.place, r.row) for r in got if (r.teacher, r.label) == (teacher, label))
            assert [row for _, row in mine] == [i for _, i in best]


def test_only_features_learned_from_are_collected(spark, monkeypatch):
    monkeypatch.setattr(text_quality, "LABELLED", 7)
    rows = [(i // 2, i, i % 3 or None, [float(i)], [0.0]) for i in range(300)]
    schema = "doc_id long, row long, quality int, content array<float>, metadata array<float>"
    features = spark.createDataFrame(rows, schema).repartition(5)
    got = text_quality.labelled_documents(features)
    by_hash = features.where("quality is not null").orderBy(F.xxhash64("doc_id"), "row").collect()
    assert got["row"].to_pylist() == [r.row for r in by_hash[:7]]
    assert got["content"].to_pylist() == [r.content for r in by_hash[:7]]
    assert len(text_quality.labelled_documents(features.where("false"))) == 0


def test_labels_are_joined_to_documents_once(spark, monkeypatch):
    docs = table(spark, [random_text(i) if i % 3 else "spam " * (20 + i) for i in range(200)])
    docs = docs.withColumns({"source": F.lit("s"), "lang": F.lit("en")})
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)], "doc_id long, quality int")
    plans = []
    choose = text_quality.surest_documents

    def surest(features, *others):
        plans.append(features._jdf.queryExecution().optimizedPlan().toString())
        return choose(features, *others)

    monkeypatch.setattr(text_quality, "surest_documents", surest)
    text_quality.quality_scores(docs, labels)
    assert len(plans) == text_quality.ROUNDS and not any("Join" in plan for plan in plans)


def test_language_model_finds_every_score_and_count():
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(0, 1 << 48, 5000))
    scores = rng.normal(size=len(keys)).round(1)
    wanted = rng.integers(0, len(keys), 20_000)
    assert (language_model._scores_by_key(keys, scores)(keys[wanted]) == scores[wanted]).all()
    key, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
    parts = [rng.integers(0, 500, 300) for _ in range(5)]
    for part in parts:
        key, n = language_model._add_counts(key, n, *np.unique(part, return_counts=True))
    expected = np.unique(np.concatenate(parts), return_counts=True)
    assert (key == expected[0]).all() and (n == expected[1]).all()


def test_packing_many_words_takes_little_memory(monkeypatch):
    monkeypatch.setattr(word_blocks, "CONVERTED", 1 << 12)
    docs = [(i, True, 0.0, b" ".join(b"%07d" % w for w in range(i * 5000, (i + 2) * 5000))) for i in range(40)]
    word_blocks.block_of(0, docs[:1], bytes.split)  # loads what is imported on first use
    tracemalloc.start()
    try:
        block = word_blocks.block_of(0, docs, bytes.split)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    (row,) = block.to_pylist()
    assert row["words"] == [b"%07d" % w for w in range(205_000)]
    assert row["totals"] == [1] * 5000 + [2] * 195_000 + [1] * 5000
    # Python objects in a dictionary would take about 200 bytes a word.
    assert peak < 100 * 205_000


def test_many_secrets_in_a_long_text_are_replaced(spark):
    # Made-up credentials.
    text = "é token=abcdef123 \n" * 30_000
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x")], "doc_id long, text string, secrets string")
    rows = secret_scan.redact(docs).orderBy("doc_id").collect()
    assert [(r.text, r.secrets) for r in rows] == [("é [assign] \n" * 30_000, "x"), (None, "x")]
