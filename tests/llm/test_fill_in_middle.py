"""Fill-in-middle: cuts against plain slicing, and texts rebuilt exactly."""

import hashlib
import random
import re


from quarry.llm.fill_in_middle import UnitList, fill_in_middle, restored

# Made-up texts: marks and halves of marks, characters beyond the basic plane, odd white space.
ODD = [None, "", "a", "<P>", "x<S>y", "end <", "P> start", "<<S", "é́😀\0", "\n\n", "a  b\tc\r\nd", "same", "same"]


def plain_cut(doc_id, text):
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k : k + 8], 16) for k in (0, 8, 16, 24))
    text = text or ""
    n = len(text)
    if text == "" or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, "<S>" + text[b:] + "<P>" + text[:a] + "<M>" + text[a:b]
    return n, "psm", a, b - a, "<P>" + text[:a] + "<S>" + text[b:] + "<M>" + text[a:b]


def test_every_rank_is_reached():
    rng = random.Random(3)
    for unit in (None, r"\S+\s*", r"[^\n]*\n", "b", "x*"):
        for size in (0, 1, 15, 16, 17, 300, 5000):
            text = "".join(rng.choices("ab é😀\n", k=size))
            ends = [m.end() for m in re.finditer(unit or "(?s).", text) if m.group()]
            ends = [0, *ends, *([len(text)] if text and (not ends or ends[-1] < len(text)) else [])]
            units = UnitList(text, unit and re.compile(unit))
            assert units.units == len(ends) - 1
            assert [units.code_points(k) for k in range(len(ends))] == ends


def test_output_and_round_trip(spark):
    rng = random.Random(8)
    texts = ODD * 9 + ["".join(rng.choices("ab<PSM>é😀 \n", k=rng.randint(1, 400))) for _ in range(300)] + ["long é" * 50_000]
    rows = [(k, t, "user's own", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n_units int").repartition(5)
    found = fill_in_middle(docs).withColumn("back", restored("output", "form")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {k: plain_cut(k, t) for k, t, *_ in rows}
    assert {r.doc_id: r.back for r in found} == {k: t or "" for k, t, *_ in rows}
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).collect() == []


def test_word_units_and_missing_ids(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (None, text), ("k", text)], "doc_id string, text string")
    rows = fill_in_middle(docs, unit=r"\S+\s*", plain=0).withColumn("back", restored("output", "form")).collect()
    assert len(rows) == 3 and len(set(rows)) == 2
    for r in rows:
        assert r.back == text and r.n_units == 6 and r.form != "plain"
        for cut in (r.prefix_chars, r.prefix_chars + r.middle_chars):
            assert cut in (0, len(text)) or text[cut - 1] == " "
