"""Suffix arrays and the removal of repeated passages against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from quarry.llm import repeated_text
from quarry.llm.suffix_array import permuted_common_prefixes, suffix_array

TEXTS = [b"", b"a", b"aaaaaaa", b"banana", b"mississippi", b"abcabcabcabc", b"zyxw", bytes(range(1, 60))]


@pytest.mark.parametrize("seed", range(40))
def test_suffix_array_equals_sorting(seed):
    rng = random.Random(seed)
    text = TEXTS[seed] if seed < len(TEXTS) else bytes(rng.choices(b"abcdefgh"[: rng.randint(1, 8)], k=rng.randint(2, 300)))
    found = suffix_array(np.frombuffer(text, np.uint8))
    assert found.tolist() == sorted(range(len(text)), key=lambda k: text[k:])


@pytest.mark.parametrize("size", [8, 12, 50])
def test_limited_depth_keeps_equal_passages_together(size):
    rng = random.Random(size)
    some = [bytes(rng.choices(b"ab", k=rng.randint(1, 70))) for _ in range(12)]
    data = np.frombuffer(b"".join(rng.choices(some, k=300)), np.uint8)
    order = suffix_array(data, size)
    order = order[order <= len(data) - size]
    passages = [data[k : k + size].tobytes() for k in order]
    assert passages == sorted(passages)
    common = permuted_common_prefixes(data, order, size)[order]
    assert (common[1:] == size).tolist() == [a == b for a, b in zip(passages, passages[1:])]


def plain_removal(texts, ids, size):
    first = {}
    for text, own in zip(texts, ids):
        for k in range(len(text) - size + 1):
            first[text[k : k + size]] = min(first.get(text[k : k + size], own), own)
    for text, own in zip(texts, ids):
        gone = [False] * len(text)
        for k in range(len(text) - size + 1):
            if first[text[k : k + size]] < own:
                gone[k : k + size] = [True] * size
        yield bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("blocks", [1, 30])
def test_removed_text_equals_brute_force(spark, monkeypatch, blocks):
    """Copies, near copies, shared passages, runs of one character, short, empty and null texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(50)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passages = [say(14), say(9), "x" * 120, "ab" * 60, "\0" * 55]
    texts = [say(rng.randint(0, 60)) + rng.choice(["", *passages]) + say(rng.randint(0, 30)) for _ in range(90)]
    texts += [None, "", "y" * 49, "y" * 50, "y" * 51, *texts[:9], texts[3] + " more", passages[0], passages[2], passages[2][:50]]
    order = rng.sample(range(1000), len(texts))
    order[5] = order[40]  # a repeated id
    total = sum(len((t or "").encode()) for t in texts)
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", total // blocks + 1)
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", total // blocks + 1)
    monkeypatch.setattr(repeated_text, "SORTED_BYTES", 900 if blocks > 1 else 1 << 20)
    docs = spark.createDataFrame([(k, t, "z", 1) for k, t in zip(order, texts)], "doc_id long, text string, block string, shard int")
    raw = [(t or "").encode() for t in texts]
    found = repeated_text.remove_repeats(docs).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == sorted(zip(order, plain_removal(raw, order, 50)))
    by_id = {r.doc_id: r for r in found if order.count(r.doc_id) == 1}
    for own, text in zip(order, raw):
        if own in by_id:
            keep, at = b"", 0
            for s in by_id[own].spans:
                keep, at = keep + text[at : s.start], s.end
            assert keep + text[at:] == bytes(by_id[own].kept) and by_id[own].n_bytes == len(text)


def test_a_common_phrase_spreads_over_all_shards(spark, monkeypatch):
    """A phrase in made-up texts that differ around it, besides whole copies and one endless line."""
    rng = random.Random(7)
    phrase = "all rights reserved by us"
    say = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    texts = [say(rng.randint(40, 90)) + phrase + say(rng.randint(40, 90)) for _ in range(300)]
    texts += [texts[3], texts[8][20:] + say(9), "x" * 700, "x" * 300 + say(60)]
    raw, ids = [t.encode() for t in texts], rng.sample(range(1000), len(texts))
    for name, limit in (("BLOCK_BYTES", 6000), ("SHARD_BYTES", 6000), ("CROWDED_BYTES", 2000)):
        monkeypatch.setattr(repeated_text, name, limit)
    docs = spark.createDataFrame([*zip(ids, texts)], "doc_id long, text string")
    found = repeated_text.remove_repeats(docs).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == sorted(zip(ids, plain_removal(raw, ids, 50)))

    blocks = [pa.table({"doc_id": ids[k::4], "text": texts[k::4], "block": [k] * len(ids[k::4])}) for k in range(4)]
    keys = pa.concat_tables([repeated_text._send_keys(b, 50, 8) for b in blocks])
    of = lambda table, column, k: table.filter(pc.equal(table.column(column), k))
    shared = pa.concat_tables([repeated_text._find_shared(of(keys, "shard", k), 50, 2000) for k in range(8)])
    sent = [repeated_text._send_segments(b, of(shared, "block", k), 50, 8) for k, b in enumerate(blocks)]
    sizes = Counter()
    for row in pa.concat_tables(sent).to_pylist():
        for key, count in zip(np.frombuffer(row["keys"], "<u8").tolist(), np.frombuffer(row["counts"], "<u4").tolist()):
            sizes[key] += count + 49
    assert max(sizes.values()) <= 2000


def test_documents_without_an_id_come_last(spark):
    own, shared = "only here " * 3, "".join(map(chr, range(40, 110)))
    rows = [(None, own + shared), (7, shared + own), (None, shared), (None, None), (9, "short")]
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, bytes(r.kept).decode()) for r in found) == Counter([(None, own), (7, shared + own), (None, ""), (None, ""), (9, "short")])


def test_no_documents(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_shards_are_sorted_in_small_parts(monkeypatch):
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh ", k=1_500_000))
    docs = pa.table({"doc_id": [1, 2], "text": [text, text], "block": [0, 0]})
    shared = repeated_text._find_shared(repeated_text._send_keys(docs, 50, 1), 50, repeated_text.CROWDED_BYTES)
    sizes, sort = [], repeated_text.earliest_documents
    monkeypatch.setattr(repeated_text, "earliest_documents", lambda parts, *rest: sizes.append(sum(map(len, parts))) or sort(parts, *rest))
    repeated_text._answer(repeated_text._send_segments(docs, shared, 50, 1), 50)
    assert sum(sizes) > 3 << 20 and max(sizes) < 3 << 19
