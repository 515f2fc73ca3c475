"""Runs of repeated words against a brute-force search, and on odd rows."""

import random

from reportfold.llm import word_runs


def plain_runs(words):
    """(start, end, period) of all runs, by comparing all words with those a period on."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted(((s, e, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(chance, size):
    words = []
    while len(words) < size:
        base = [chance.choice("abcd"[:chance.randint(1, 4)]) for _ in range(chance.randint(1, 12))]
        words += base * chance.randint(1, 7) + base[:chance.randint(0, 5)]
    return words


def test_runs_equal_brute_force():
    chance = random.Random(3)
    for _ in range(60):
        texts = [repetitive_words(chance, chance.choice([0, 20, 60, 200])) for _ in range(chance.randint(0, 5))]
        found = word_runs.text_runs([" ".join(t).encode() for t in texts])
        assert [[tuple(r) for r in own.tolist()] for _, own in found] == [plain_runs(t) for t in texts]


def test_common_extension_of_two_places():
    chance = random.Random(5)
    words = [ord(w) for w in repetitive_words(chance, 300)]
    import numpy as np

    i, j = np.array([(a, b) for a in range(0, 300, 7) for b in range(a + 1, 300, 11)]).T
    plain = []
    for a, b in zip(i, j):
        n = 0
        while b + n < len(words) and words[a + n] == words[b + n]:
            n += 1
        plain.append(n)
    assert word_runs.Grammar(np.array([*words, 999])).common(i, j).tolist() == plain


def test_odd_rows(spark):
    texts = [None, "", " \n", "one", "x " * 6, "x " * 5, "start " + "a b c " * 5 + "end", "ü ü " * 8, "w " * 100_000]
    rows = [(i % 8, t, "kept", 1) for i, t in enumerate(texts)] + [(None, "x " * 6, None, 2)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, collapsed int").repartition(3)
    found = {r.text: r for r in word_runs.find_runs(docs).collect()}
    assert word_runs.find_runs(docs).count() == len(rows)
    assert all(found[t].runs == [] and found[t].main_run is None for t in (None, "", " \n", "one", "x " * 5))
    assert found[None].collapsed == "" and found["x " * 5].collapsed == "x x x x x"
    assert tuple(found["x " * 6].main_run) == (0, 6, 1) and found["x " * 6].collapsed == "x"
    assert found[texts[6]].collapsed == "start a b c end" and [tuple(r) for r in found[texts[6]].runs] == [(1, 15, 3)]
    assert tuple(found[texts[7]].main_run) == (0, 8, 1)  # a no-break space parts no words
    assert tuple(found[texts[8]].main_run) == (0, 100_000, 1) and len(found[texts[8]].runs) == 1
    assert word_runs.run_digests(docs.limit(0)).isEmpty()
    assert sum(r.n_runs for r in word_runs.run_digests(docs).collect()) == 6
