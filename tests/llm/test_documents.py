"""Operators on documents against brute-force versions, over small invented texts."""

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import components, decontamination, packing, simhash, token_files, tokens
from quarry.session import fresh_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, hash string, bits string, word string"


def documents(spark, texts, first=0):
    """Rows with columns that the operators don't know, some of whose names they use themselves."""
    rows = [(first + k, t, "en", None, None, "x", "y", "z") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def invented(seed, n, vocabulary=60, words=80):
    """Made-up texts with copies, near copies, empty texts, nulls and odd white space."""
    rng = random.Random(seed)
    names = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(vocabulary)]
    texts = [rng.choice([" ", " ", "\n", "  ", ", "]).join(rng.choices(names, k=rng.randint(1, words))) for _ in range(n)]
    return [None, "", "   ", "\t\n", "ONE", "one", *texts, texts[0], texts[0], texts[1] + " end", texts[2].upper()]


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


def encoded(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


# --- components and SimHash -------------------------------------------------------------------


def roots(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return [find(x) for x in range(n)]


def test_components_of_random_graphs_and_a_chain(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(300, 360)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {k: r for k, r in enumerate(roots(361, edges)) if r != k}


def test_components_without_edges(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("pairwise", [0, 500])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, pairwise):
    """Both ways of finding links in a block bucket give the links of a full comparison."""
    monkeypatch.setattr(simhash, "PAIRWISE_BUCKET", pairwise)
    texts = invented(5, 60)
    long = " ".join(f"w{k}" for k in range(400))
    texts += [long + f" tail{k}" for k in range(12)]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_simhash(t) for t in texts]
    assert [found[k].bits % (1 << 64) for k in range(len(texts))] == prints
    near = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert [found[k].component_id for k in range(len(texts))] == roots(len(texts), near)


@pytest.mark.parametrize(("distance", "pairwise"), [(1, 0), (2, 0), (2, 500), (3, 0), (3, 500)])
def test_close_fingerprints_connect_what_all_pairs_connect(spark, monkeypatch, distance, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE_BUCKET", pairwise)
    rng = random.Random(distance)
    seeds = [rng.getrandbits(63) for _ in range(8)]
    prints = sorted({s ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3))) for s in seeds for _ in range(12)})
    found = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "bits long"), distance).collect()
    number = {p: k for k, p in enumerate(prints)}
    near = [(a, b) for a, b in itertools.combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= distance]
    assert roots(len(prints), [(number[r.a], number[r.b]) for r in found]) == roots(len(prints), near)


def test_no_documents(spark, tmp_path):
    none = documents(spark, [])
    assert simhash.near_duplicates(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert decontamination.find_benchmark(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    token_files.write_token_files(none, str(tmp_path / "t"))
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0


# --- benchmark passages -----------------------------------------------------------------------


def plain_words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return "".join(c if c.isascii() and (c.isdigit() or "a" <= c <= "z") or not c.isascii() else " " for c in low).split(" ")


def plain_hits(text, items, size=10):
    words, hit, found = [w for w in plain_words(text) if w], set(), set()
    for name, item in items:
        own = [w for w in plain_words(item) if w]
        n = min(size, len(own))
        windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k : k + n]) in windows:
                hit |= {*range(k, k + n)}
                found |= {str(name)} - {"None"}  # items without an id can't be listed
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("limit", [8 << 20, 600])
def test_benchmark_hits_equal_a_plain_search(spark, monkeypatch, limit):
    """Also when the benchmark exceeds what is broadcast at once."""
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", limit)
    texts = invented(8, 50, vocabulary=40)
    cut = [" ".join(t.split()[3:30]) for t in texts[10:16]]
    items = [(k, t) for k, t in enumerate([*cut, cut[0], "a b", "", None, "...", texts[20], "no such passage here"])] + [(None, "a"), (3, cut[2])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.hit_words, r.hit_items) for r in decontamination.find_benchmark(documents(spark, texts), bench).collect()}
    assert found == {k: plain_hits(t, items) for k, t in enumerate(texts)}


def test_passages_or_documents_are_removed(spark):
    passage = "Eins, zwei; drei vier fünf sechs sieben acht neun zehn elf."
    texts = ["Before " + passage + " After.", "clean text", None, passage, "ü! " + passage.upper().replace("Ü", "ü")]
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = decontamination.decontaminate(documents(spark, texts), bench, remove="spans")
    assert rows.columns == documents(spark, []).columns
    assert {r.doc_id: r.text for r in rows.collect()} == {0: "Before . After.", 1: "clean text", 2: None, 3: ".", 4: "ü! ."}
    assert {r.doc_id for r in decontamination.decontaminate(documents(spark, texts), bench).collect()} == {1, 2}


# --- tokens -----------------------------------------------------------------------------------


def test_word_cache_gives_the_ids_of_whole_texts(tokenizer):
    rng = random.Random(1)
    pieces = ["a", "The", "don't", "12", "é", "  ", " ", "\n", "\t ", " \n", " ", "　", "\x1c", "<|endoftext|>", "...", "🙂", "'s", "\r\n", " x"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(3000)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encode = tokens.WordEncoder(f.read()).encode
    for part in range(0, 3000, 500):
        for text, ids in zip(texts[part:], encode(texts[part : part + 500])):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_heads_of_words_have_the_ids_of_whole_texts(tokenizer, monkeypatch):
    rng = random.Random(2)
    letters = ["a", "th", "É", "ß", "ʯ", "Ω", "ж", "à", "中", "ǆ", "e\u0301", "\xad", "\xa0", "\x7f", "ª", "7", "'", "'s", ".", ",\n", "\0", "Ġ", "Ċ", "҂"]
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(20)) for _ in range(400)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = tokens.WordEncoder(f.read())
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    single, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: single.extend(texts) or encode(texts))
    encoder.encode([" ".join("x" + "".join(rng.choices("abcdeé", k=9)) + rng.choice(["", ".", ","]) for _ in range(1000))])
    assert len(single) < 5  # new words aren't encoded one by one


def test_words_that_come_again_stay_known_when_the_cache_is_full(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 300)
    rng = random.Random(3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = tokens.WordEncoder(f.read())
    seen, heads = [], encoder.heads
    encoder.heads = SimpleNamespace(encode_batch_fast=lambda texts, **options: seen.extend(texts) or heads.encode_batch_fast(texts, **options))
    for _ in range(10):
        text = " ".join(["first", "common", *("".join(rng.choices("abcdé", k=9)) for _ in range(100)), "common.", "abc中"])
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(t.count("common") for t in seen) == 1


def test_words_that_cannot_be_divided_have_the_ids_of_whole_texts():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.add_tokens(["own.word"])  # an ordinary token, found before words are cut
    encoder = tokens.WordEncoder(t.to_str())
    texts = ["own.word in own.word, and", "", "no heads: own.", "one"]
    assert not encoder.divides
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == t.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_are_forgotten_after_a_task():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = SimpleNamespace(value=f.read())
    batch = pa.record_batch({"doc_id": [1], "text": ["some words to remember"]})
    pieces = packing._pieces([batch], definition, 2048, packing.END_ID)
    assert next(pieces).num_rows == 1 and tokens.encoder(definition).words
    assert not list(pieces) and not tokens.encoder(definition).words


def test_token_files_round_trip(spark, tokenizer):
    texts = invented(2, 70)
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, texts).repartition(5, "text"), path)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = encoded(tokenizer, text, token_files.END_ID)
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    some = token_files.read_documents(spark, path, [9, 30]).collect()
    assert {r.doc_id: bytes(r.ids) for r in some} == {r.doc_id: bytes(r.ids) for r in rows if r.doc_id in (9, 30)}


def test_pieces_fill_sequences_without_gaps(spark, tokenizer):
    size = 64
    texts = invented(4, 150, words=200) + ["copy of a text"] * 100
    placed = packing.pack_documents(documents(spark, texts), size)
    rows = placed.collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for k, text in enumerate(texts):
        ids = b"".join(bytes(r.ids) for r in sorted(by_doc[k], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == encoded(tokenizer, text, packing.END_ID)
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [0, *np.cumsum([r.length for r in parts])[:-1]]
        assert sum(r.length for r in parts) <= size
        assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in parts)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= 1.03 * total / size + 2
    for r in packing.sequences(placed, size).collect():
        n = sum(r.lengths)
        assert len(r.ids) == 4 * (n if n & (n - 1) == 0 else size)
        assert r.ids.startswith(b"".join(bytes(x.ids) for x in by_sequence[r.sequence_id]))


def test_planned_patterns_use_every_piece_and_few_sequences():
    rng = np.random.default_rng(2)
    for classes, most in ((8, 5), (64, 1000), (256, 40)):
        demand = rng.integers(0, most, classes)
        plan = packing.plan_patterns(demand)
        used = sum(p * n for p, n in plan)
        assert (used == demand).all()
        assert all(p @ np.arange(1, classes + 1) <= classes for p, _ in plan)
        volume = demand @ np.arange(1, classes + 1) / classes
        halves = demand[classes // 2 :].sum()  # no two of these fit one sequence
        assert sum(n for _, n in plan) <= 1.01 * max(volume, halves) + classes / 4
    assert packing.plan_patterns(np.zeros(16, int)) == []


@pytest.mark.parametrize("lengths, padding", [((9,), 0.03), ((30,), 0.03), ((1, 2), 0.03), ((*range(5, 31), 2048), 0.03), ((65, 100), 0.04)])
def test_short_pieces_leave_little_padding(lengths, padding):
    counts = {n: 30_000 + 7 * n for n in lengths}
    filled, seen = Counter(), Counter()
    for length, low, high, together, skipped, each, first in sorted(packing.plan_slots(counts, 2048)):
        assert low == seen[length]  # every rank of a length has one slot
        seen[length] = high
        ranks = np.arange(low, high)
        for sequence, n in zip(*np.unique(first + ((ranks - low) // together + skipped) // each, return_counts=True)):
            filled[int(sequence)] += int(n) * length
    assert seen == counts and sorted(filled) == list(range(len(filled))) and max(filled.values()) <= 2048
    assert len(filled) <= (1 + padding) * sum(n * k for k, n in counts.items()) / 2048 + 5


def test_documents_that_share_an_id_are_packed_once_each(spark):
    docs = documents(spark, ["one text", "another text", "one text", None]).withColumn("doc_id", F.lit(None).cast("long"))
    rows = packing.pack_documents(docs).collect()
    assert len(rows) == 4 and sorted(r.offset for r in rows) == [0, *np.cumsum(sorted((r.length for r in rows), reverse=True))[:-1].tolist()]


def test_best_pattern_equals_enumeration():
    value = np.array([0.1, 0.25, 0.3, 0.55, 0.1, 0.9])
    best = max(sum(value[k] for k in c) for n in range(7) for c in itertools.combinations_with_replacement(range(6), n) if sum(k + 1 for k in c) <= 6)
    gain, pattern = packing.best_pattern(value)
    assert gain == pytest.approx(best) and pattern @ value == pytest.approx(best)
    assert Counter(np.repeat(np.arange(6), pattern).tolist()).total() == pattern.sum()


def test_item_digest_is_of_sorted_strings(spark, tmp_path):
    passage = " ".join(f"p{k}" for k in range(12))
    documents(spark, [passage, "none"]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(10, passage), (9, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r for r in decontamination.benchmark_hits(spark, str(tmp_path)).collect()}
    assert rows[0].items_sha256 == hashlib.sha256(b"10,9").hexdigest() and rows[0].n_hit == 12
    assert rows[1].items_sha256 == hashlib.sha256(b"").hexdigest() and not rows[1].contaminated
