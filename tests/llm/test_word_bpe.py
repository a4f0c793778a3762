"""Byte-pair encoding and decoding against the tokenizers library, on made-up texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import word_bpe
from quarry.llm.word_bpe import WordBpe, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LETTERS = "aaaaabcdeEst'''lrmv  \n\t\x0b\x0c\r\x1c\x85\xa0 éÉßİΣσς😀１½²_-!?<|>0123ǅ한글中\0é"
ODD = [None, "", " \n", "<|endoftext|>", "a<|endoftext|>b <|startoftext|>x", "<|endoftext|", "aaaaaaa aaaa", "they'll'd I'M", "same", "same"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return len(ids), np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)


def test_documents_like_the_library(spark, library):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices(LETTERS, k=rng.randint(0, 80))) for _ in range(3000)]
    rows = [(None if k % 90 == 5 else k // 2, t, "x", "y") for k, t in enumerate(texts)]  # repeated and missing ids
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded string").repartition(6)
    found = encode_documents(docs, decode=True).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((k, n, ids, back)) for k, t, *_ in rows for n, ids, back in [expected(library, t)])
    assert encode_documents(docs.where("false")).collect() == []


def test_long_texts_and_a_full_cache(library, monkeypatch):
    monkeypatch.setattr(word_bpe, "SMALL_SLICE_BYTES", 1000)
    monkeypatch.setattr(word_bpe, "CACHED_WORDS", 50)
    rng = random.Random(6)
    codec = WordBpe(library.to_str())
    for text in ["".join(rng.choices(LETTERS, k=20_000)) for _ in range(3)] + ["x" * 5000, "in" * 700 + " in"]:
        n, ids, back = expected(library, text)
        assert codec.encode(text.encode()) == ids and codec.decode(ids).decode() == back


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        WordBpe(f.read())
