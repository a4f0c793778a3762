"""Tokens, keyword labels and counts on literal lines."""

from __future__ import annotations

from quarry.operators import text
from quarry.plans import text as text_jobs

LINES = [
    ("d1", 1, "Orlan, ORLAN. Orlando"),
    ("d1", 2, "  \tOrlanMirela\tmirela's\u00a0kiss  "),
    ("d1", 3, ""),
    ("d1", 4, "   "),
    ("d2", 1, "Juliet\fMIRELA.\rend"),
    ("d2", 2, "solo"),
]


def lines(spark):
    return spark.createDataFrame(LINES, "doc string, line_no long, value string")


def test_tokenize_positions_and_separators(spark):
    got = [(r.doc, r.line_no, r.pos, r.token) for r in text.tokenize(lines(spark)).collect()]
    assert ("d1", 2, 1, "OrlanMirela") in got
    assert ("d1", 2, 2, "mirela's\u00a0kiss") in got  # a no-break space is part of a token
    assert ("d2", 1, 2, "MIRELA.") in got and ("d2", 2, 1, "solo") in got
    assert not [g for g in got if g[1] in (3, 4) and g[0] == "d1"]
    assert len(got) == 9


def test_word_count_keeps_case_and_punctuation(spark):
    got = {r.word: r.n for r in text.word_count(lines(spark)).collect()}
    assert got["Orlan,"] == 1 and got["ORLAN."] == 1 and "orlan" not in got
    assert sum(got.values()) == 9


def test_keyword_first_match_once(spark):
    got = {r.keyword: r.n for r in text.keyword_count(lines(spark)).collect()}
    # orlan: Orlan, ORLAN. Orlando OrlanMirela; mirela: mirela's.. MIRELA.
    assert got == {"orlan": 4, "mirela": 2}
    labels = {r.token: r.keyword for r in text.with_keyword(lines(spark)).collect()}
    assert labels["OrlanMirela"] == "orlan" and labels["Juliet"] is None


def test_variant_totals_count_both_terms(spark):
    counts = text.word_count(lines(spark))
    got = {r.term: r.n for r in text.variant_totals(counts, ["orlan", "mirela", "zzz"]).collect()}
    assert got == {"orlan": 4, "mirela": 3, "zzz": 0}
    found = {r.word for r in text.vocabulary_search(counts, "MIRELA").collect()}
    assert found == {"OrlanMirela", "mirela's\u00a0kiss", "MIRELA."}


def test_counts_written_as_tab_lines(spark, sf0001, tmp_path):
    out = str(tmp_path / "wc")
    counts = {r.word: r.n for r in text_jobs.word_count(spark, sf0001, out).collect()}
    written = {}
    for r in spark.read.text(f"{out}/lines").collect():
        word, n = r.value.rsplit("\t", 1)
        written[word] = int(n)
    assert written == counts
    text_jobs.word_count(spark, sf0001, out)
    assert spark.read.text(f"{out}/lines").count() == len(counts)


def test_tokens_on_random_text(spark):
    import random
    import re

    rng = random.Random(3)
    alphabet = ["a", "B", ",", " ", "\t", "\n", "\r", "\f", "\u00a0", "\u2003", "\u00e9", "\ufb01", "'"]
    lines = [("d", i, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))) for i in range(1500)]
    df = spark.createDataFrame(lines, "doc string, line_no long, value string")
    got = sorted((r.line_no, r.pos, r.token) for r in text.tokenize(df).collect())
    expect = sorted((i, p + 1, t) for _, i, v in lines
                    for p, t in enumerate(w for w in re.split("[ \t\n\r\f]+", v) if w))
    assert got == expect
