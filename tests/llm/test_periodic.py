"""Runs of repeated words against every period tried at every place, on small invented texts."""

import random

import pytest

from quarry.llm.periodic import find_runs, periodic_runs


def plain_runs(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            stretch = words[start : i + period]
            shorter = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if i > start and len(stretch) >= max(least, 2 * period) and not shorter:
                found.append((start, period, len(stretch)))
            i += 1
    return sorted(found)


def plain_collapsed(words, runs):
    dropped = {k for start, period, length in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def looping_words(rng, n, vocabulary):
    words = [rng.choice(vocabulary) for _ in range(n)]
    if n > 3 and rng.random() < 0.6:  # a made-up loop, possibly broken by one word
        a, period = rng.randrange(n), rng.randint(1, 9)
        words[a:] = [words[min(a + k % period, n - 1)] for k in range(n - a)]
        if rng.random() < 0.3:
            words[rng.randrange(n)] = "stop"
    return words


@pytest.mark.parametrize("least", [2, 12])
def test_every_run_is_found(least):
    rng = random.Random(least)
    for _ in range(1500):
        words = looping_words(rng, rng.randint(0, 60), "abcd"[: rng.randint(1, 4)])
        assert find_runs(words, least) == plain_runs(words, least), words


def test_long_repetitions_take_linear_steps():
    assert find_runs(["x"] * 50_000) == [(0, 1, 50_000)]
    assert find_runs([k % 20_000 for k in range(50_000)]) == [(0, 20_000, 50_000)]


def test_documents_are_searched_whole(spark):
    rng = random.Random(5)
    texts = [rng.choice([" ", "\n", " \t", "\x0b"]).join(looping_words(rng, rng.randint(1, 200), ["é", "no\0pe", "a", "b c", "dd", "Dd"])) for _ in range(300)]
    texts += [None, "", " \n", "one", "go " * 11, "go " * 12, texts[0], texts[0], "w1 w2 w3 w4 w5 w6 " * 2, " ".join(map(str, range(9000))) * 2]
    rows = [(None if k % 50 == 7 else k // 2, t, "x", [1]) for k, t in enumerate(texts)]  # repeated and missing ids, clashing names
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs array<int>").repartition(7)
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=repr)
    expect = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words, 12) if len(words) < 1000 else find_runs(words)
        expect.append((doc_id, len(words), runs, plain_collapsed(words, runs)))
    assert got == sorted(expect, key=repr)
    assert periodic_runs(docs.where("false")).collect() == []
