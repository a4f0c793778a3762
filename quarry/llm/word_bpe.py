"""Byte-pair encoding of whole texts, and decoding, for tokenizers that mark the ends of words."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from quarry.llm.batches import SMALL_SLICE_BYTES, raw_texts, slices, with_package
from quarry.llm.tokens import read_tokenizer
from quarry.session import table_path

# Words and pieces of words that a worker keeps the ids of, at about 150 bytes each.
CACHED_WORDS = 1_000_000
_SPACE = re.compile(rb"[ \t-\r]")


class WordBpe:
    """Encodes and decodes texts with the vocabulary and merges of a ``tokenizers`` file.

    The file must lower-case its text and leave out white space, so that a word's ids don't depend on its
    neighbours. Only words not seen before are merged, all those of a batch at once.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        content = json.loads(definition)
        model = content["model"]
        if not (suffix := model.get("end_of_word_suffix")) or self.library.pre_tokenizer.pre_tokenize_str(" "):
            raise ValueError("the tokenizer must mark the ends of words and leave out white space")
        self.pattern = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        vocabulary = model["vocab"]
        # Ids of single characters within a word and at its end, by code point.
        self.inner, self.final = np.full((2, 1 << 10), -1)
        for token, k in vocabulary.items():
            if len(token) == 1:
                self.inner[ord(token)] = k
            elif len(token) == 1 + len(suffix) and token.endswith(suffix):
                self.final[ord(token[0])] = k
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.ranks = {a << 32 | b: rank for rank, (a, b, _) in enumerate(self.merges)}
        self.pairs = np.array(sorted(self.ranks), np.int64)
        self.rank_of = np.array([self.ranks[pair] for pair in self.pairs.tolist()])
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.added = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None
        self.tokens = {k: token.encode() for token, k in (vocabulary | added).items()}
        # Pieces are ids by text; the keys of added tokens are tuples, as ordinary text may spell the same.
        self.fixed = {(token,): np.array([k], "<u4").tobytes() for token, k in added.items()}
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict = dict(self.fixed)

    def _cut(self, word: str) -> list:
        """The pieces of a word that are encoded on their own, as the file's normaliser and splitter see them."""
        if self.added and len(parts := self.added.split(word)) > 1:
            return [x for k, part in enumerate(parts) for x in ([(part,)] if k % 2 else self._cut(part) if part else [])]
        if word.isascii() and word.isprintable():
            return self.pattern.findall(word.lower())
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))]

    def _merge(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of each piece. An index holds all places of each pair of neighbouring symbols that can be
        merged. Pairs are merged in ascending rank, everywhere at once, which adds new pairs to the index."""
        codes = np.frombuffer("\0".join(["", *pieces, ""]).encode("utf-32-le"), "<u4")
        start = np.where(np.append(codes[1:], 0) == 0, self.final[codes], self.inner[codes])
        start[codes == 0] = -1
        pairs = start[:-1] << 32 | start[1:]
        slot = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        at = np.flatnonzero(self.pairs[slot] == pairs)
        rank = self.rank_of[slot[at]]
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        firsts = np.flatnonzero(np.diff(rank, prepend=-1))
        places = {r: part.tolist() for r, part in zip(rank[firsts].tolist(), np.split(at, firsts[1:]))}
        symbols, after, before = start.tolist(), [*range(1, len(start) + 1)], [*range(-1, len(start) - 1)]
        ranks = self.ranks
        active = [*places]
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            first, second, both = self.merges[rank]
            found = places.pop(rank)
            for i in sorted(found) if first == second else found:  # of overlapping pairs the leftmost counts
                j = after[i]
                if symbols[i] != first or symbols[j] != second:
                    continue
                symbols[i], symbols[j] = both, -2
                h, k = before[i], after[j]
                after[i], before[k] = k, i
                for place, pair in ((h, symbols[h] << 32 | both), (i, both << 32 | symbols[k])):
                    if (rank := ranks.get(pair)) is not None:
                        if rank in places:
                            places[rank].append(place)
                        else:
                            places[rank] = [place]
                            heapq.heappush(active, rank)
        left = np.array(symbols)
        left = left[left != -2]
        edges = np.flatnonzero(left == -1).tolist()
        ids = left.astype("<u4").tobytes()
        return (ids[4 * a + 4 : 4 * b] for a, b in zip(edges, edges[1:]))

    def _learn(self, words: list[bytes]) -> None:
        cut = {w: self._cut(w.decode()) for w in words}
        new = [piece for piece in set().union(*cut.values()) if piece not in self.pieces]
        self.pieces.update(zip(new, self._merge(new)))
        for word, pieces in cut.items():
            self.words[word] = b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        return b"".join(self._encode([part])[0] for part in _parts(text))

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.pieces) > CACHED_WORDS:
            self.pieces = dict(self.fixed)
        split = [text.split() for text in texts]
        if new := [w for w in set().union(*split) if w not in self.words]:
            self._learn(new)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """:meth:`encode` for many texts, whose new words are merged together."""
        if len(texts) == 1:
            return [self.encode(texts[0])]
        return self._encode(texts)

    def decode(self, ids: bytes) -> bytes:
        """The tokens of the ids, special ones included, with a space between them."""
        numbers = np.frombuffer(ids, "<u4")
        parts = (numbers[k : k + SMALL_SLICE_BYTES].tolist() for k in range(0, len(numbers), SMALL_SLICE_BYTES))
        return b" ".join(b" ".join(map(self.tokens.__getitem__, part)) for part in parts)


def _parts(text: bytes) -> Iterator[bytes]:
    """A long text in parts that end at white space."""
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + SMALL_SLICE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


_CODECS: dict[int, WordBpe] = {}


def codec(definition: Broadcast) -> WordBpe:
    """This worker's tokenizer, made once and kept between tasks."""
    text = definition.value
    if (key := hash(text)) not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = WordBpe(text)
    return _CODECS[key]


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, decode: bool = False) -> DataFrame:
    """One row per document: doc_id, n_tokens and ids (little-endian unsigned 32-bit integers), and with
    ``decode`` also decoded, the text that the ids stand for.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names. Ids are those of the
    ``tokenizers`` library without the special tokens it can add; such tokens spelled out in a text count as
    themselves. Null and empty texts have no ids. Rows are encoded one by one, so repeated
    or missing ids don't matter, and an empty table gives an empty result.
    """
    tokenizer = read_tokenizer(docs.sparkSession, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = with_package(docs).select("doc_id", F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["doc_id"]]).add("n_tokens", LongType()).add("ids", BinaryType())
    schema = schema.add("decoded", StringType()) if decode else schema

    def encode(batches):
        for batch in slices(batches, limit=SMALL_SLICE_BYTES):
            ids = codec(tokenizer).encode_all(raw_texts(batch))
            columns = [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array(map(codec(tokenizer).decode, ids), pa.binary()).cast(pa.string()))
            yield pa.record_batch(columns, schema.names)

    return rows.mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with SHA-256 digests of its ids and of the text decoded from them."""
    found = encode_documents(spark.read.parquet(table_path(tables_dir, "documents")), decode=True)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
