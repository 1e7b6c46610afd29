"""Spelling variants against brute force, on words made up for the test."""

import random
import re
from collections import Counter

import pytest

from fleetscope.llm.spelling_variants import near_words, spelling_variants

LETTERS = "abeßé"


def edits(word):
    """All texts one inserted, deleted or replaced letter away."""
    places = range(len(word) + 1)
    found = {word[:i] + c + word[i:] for i in places for c in LETTERS}
    found |= {word[:i] + c + word[i + 1 :] for i in places[:-1] for c in (*LETTERS, "")}
    return found - {word}


@pytest.mark.parametrize("length", [4, 7])
def test_near_words_are_all_found(spark, length):
    pick = random.Random(length)
    words = {"".join(pick.choices(LETTERS, [5, 3, 1, 1, 1], k=pick.randint(length, length + 3))) for _ in range(1500)}
    words |= {"a" * length, "a" * (length + 1), "ab" * length, "ab" * length + "a", "ba" * length}
    words |= {w for word in list(words)[:150] for w in edits(word) if len(w) >= length}
    expected = {(a, b) for a in words for b in edits(a) & words if a < b}
    rows = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(rows) == len(expected)
    assert {tuple(r) for r in rows} == expected


def test_forms_and_roots_match_brute_force(spark):
    pick = random.Random(1)
    base = ["".join(pick.choices(LETTERS, k=pick.randint(7, 10))) for _ in range(30)]
    texts, bag = [None, "", " \n", "short ab", "x" * 100_000, "÷" * 8 + "×a"], []
    for word in base:
        chain = [word, pick.choice(sorted(w for w in edits(word) if len(w) >= 7))]
        chain.append(pick.choice(sorted(w for w in edits(chain[1]) if len(w) >= 7)))
        for w, n in zip(chain, (200, pick.choice((20, 21, 1)), pick.choice((2, 1)))):
            bag += [w.replace("a", "A")] * n
    pick.shuffle(bag)
    texts += [", ".join(bag[i::50]) for i in range(50)]
    docs = spark.createDataFrame([(t, t, 1) for t in texts + texts[-1:]], "text string, word string, n int")
    counts = Counter()
    for text in texts + texts[-1:]:
        # The other letters keep their case.
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        counts.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n > 1}
    near = {w: [v for v in edits(w) if v in counts] for w in counts}
    forms = {}
    for word, others in near.items():
        if others and counts[best := min(others, key=lambda v: (-counts[v], v))] >= 10 * counts[word]:
            forms[word] = best
    got = {r.word: r for r in spelling_variants(docs).collect()}
    assert set(got) == set(counts)
    for word, row in got.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (counts[word], len(near[word]), form, counts.get(form), root)
    assert any(forms.get(f) for f in forms.values())


def test_no_words_and_wrong_limits(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants(docs).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(docs, min_length=3)
