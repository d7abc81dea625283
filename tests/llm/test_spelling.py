"""Spelling variants against all pairs of a small made-up vocabulary."""

import random
from collections import Counter

from barwise.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_force(words):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 7).items() if c >= 2}
    out, forms = {}, {}
    for w in n:
        others = [x for x in n if near(w, x)]
        top = min(others, key=lambda x: (-n[x], x), default=None)
        forms[w] = top if top and n[top] >= 10 * n[w] else None
        out[w] = [n[w], len(others), forms[w], n.get(forms[w])]
    for w in n:
        end = w
        while forms[end]:
            end = forms[end]
        out[w].append(end)
    return {w: tuple(v) for w, v in out.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    bases = ["aabbaabb", "abababab", "éclairage", "ÿÿÿÿÿÿÿ", "strings"]
    words = ["aabbaabb"] * 400 + ["aabbaab"] * 40 + ["aabbaac"] * 4 + [None, "", "short", "short"]
    for _ in range(1500):
        w = list(rng.choice(bases))
        for _ in range(rng.randint(0, 2)):
            k = rng.randrange(len(w))
            w[k : k + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
        words.append("".join(w))
    got = spelling.variants(spark.createDataFrame([(w, 1) for w in words], "word string, N int"))
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got.collect()} == brute_force(words)


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straßen-Verkehr, ÉCLAIRS x7 UPPERCASE"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.words_in(docs).collect()) == ["straßen", "uppercase", "verkehr", "Éclairs"]


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0
