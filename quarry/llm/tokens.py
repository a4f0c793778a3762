"""Token ids of whole texts with a Hugging Face ``tokenizers`` byte-level BPE."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import SparkSession

# A space after other white space: there a text can't be cut before the space.
_RUN_OF_SPACE = re.compile(r" (?<=\s.)")
CACHED_WORDS = 200_000
# More words at once make the library faster, and take more memory.
WORDS_AT_ONCE = 20_000
# A word that starts with a head of letters, up to a character that is certainly no letter, and the rest.
# The tokenizer always ends a token there, so both have ids of their own.
_PARTS = r"(?s)^(?P<head>[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁҊ-ӿ]+)(?P<rest>(?:[\x00-@\[-`{-\x7f].*)?)$"
# The character that byte-level vocabularies write for each byte, but for line feeds, which here part words.
_WRITTEN = np.arange(256, dtype="<u2")
_WRITTEN[[*range(0x21), *range(0x7F, 0xA1), 0xAD]] = np.arange(256, 324)
_WRITTEN[0x0A] = 0x0A


def read_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file (a few MB) for all tasks; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class KnownWords:
    """A cache of words and their ids as Arrow columns, which take little memory and no Python objects."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def __len__(self) -> int:
        return len(self.words)

    def look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word, null for null. New words are encoded, each once."""
        coded = words.dictionary_encode()
        at = pc.index_in(coded.dictionary, self.words)
        new = coded.dictionary.filter(at.is_null())
        if len(self) + len(new) > CACHED_WORDS:  # keep those that came again
            again = at.drop_null()
            self.words, self.ids = self.words.take(again), self.ids.take(again)
            at = pc.index_in(coded.dictionary, self.words)
        place = np.array(at.fill_null(-1))
        place[place < 0] = np.arange(len(self), len(self) + len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, *(self.encode(new.slice(k, WORDS_AT_ONCE)) for k in range(0, len(new), WORDS_AT_ONCE))])
        return self.ids.take(pa.array(place)).take(coded.indices)


class WordEncoder:
    """Encodes texts word by word with a cache of words, giving the ids of encoding the whole text.

    Byte-level BPE never joins a space to what stands before it, so a text may be cut before
    each space that follows a character other than white space. Texts with runs of white
    space are encoded whole. Strings of special tokens in a text are ordinary text.

    Most new words start with letters. These heads go to the library many at a time, already cut, which
    spares it the search for token bounds and an object for each word.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        cut, vocabulary, space = self.tokenizer.pre_tokenizer, self.tokenizer.get_vocab(), chr(_WRITTEN[0x20])
        usual = isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space and self.tokenizer.normalizer is None
        self.divides = usual and space in vocabulary and all(t.special for t in self.tokenizer.get_added_tokens_decoder().values())
        self.heads = Tokenizer(self.tokenizer.model)
        self.heads.pre_tokenizer = CharDelimiterSplit("\n")
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens[[k for t, k in vocabulary.items() if t.startswith(space)]] = True
        self.words = KnownWords(self._encode_heads)
        self.rests = KnownWords(lambda rests: pa.array(self._encode(rests.to_pylist()), pa.large_binary()))

    def forget(self) -> None:
        """Empty the cache."""
        self.words.forget()
        self.rests.forget()

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_heads(self, heads: pa.Array) -> pa.Array:
        """The ids of each head after a space. Only its first token starts with a space."""
        text = "\n ".join(["", *heads.to_pylist()])[1:].encode()
        text = _WRITTEN[np.frombuffer(text, np.uint8)].tobytes().decode("utf-16-le")
        ids = np.array(self.heads.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        cuts = 4 * np.append(np.flatnonzero(self.opens[ids]), len(ids))
        return pa.Array.from_buffers(pa.large_binary(), len(heads), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word after a space."""
        parts = pc.extract_regex(words, _PARTS) if self.divides else pa.nulls(len(words), pa.struct({"head": words.type, "rest": words.type}))
        head, rest = parts.flatten()
        empty, space = pa.scalar("", words.type), pa.scalar(" ", words.type)
        rest = pc.if_else(head.is_null(), pc.binary_join_element_wise(empty, words, space), pc.if_else(pc.equal(rest, empty), None, rest))
        ids = self.words.look_up(head), self.rests.look_up(rest)
        return pc.binary_join_element_wise(*ids, pa.scalar(b"", pa.large_binary()), null_handling="replace", null_replacement=b"")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out: list = [None] * len(texts)
        whole = [k for k, t in enumerate(texts) if _RUN_OF_SPACE.search(t) or t[:1] == " "]
        for k, ids in zip(whole, self._encode([texts[k] for k in whole])):
            out[k] = ids
        cut = [k for k, ids in enumerate(out) if ids is None]
        if cut:
            words = pc.split_pattern(pa.array([texts[k] for k in cut], pa.large_string()), " ")
            coded = words.flatten().dictionary_encode()
            _, ends, data = self._encode_words(coded.dictionary).take(coded.indices).buffers()
            ends, data, bounds = np.frombuffer(ends, np.int64), memoryview(data), words.offsets.to_numpy()
            firsts = self._encode([texts[k].partition(" ")[0] for k in cut])  # these have no space before them
            for k, first, a, b in zip(cut, firsts, ends[bounds[:-1] + 1].tolist(), ends[bounds[1:]].tolist()):
                out[k] = first + data[a:b]
        return out


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(definition: Broadcast) -> WordEncoder:
    """This worker's encoder, made once and kept between tasks."""
    text = definition.value
    if (key := hash(text)) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(text)
    return _ENCODERS[key]


def forget_words() -> None:
    """Give back the memory of this worker's cache, at the end of a task: other work may follow in the same process."""
    for one in _ENCODERS.values():
        one.forget()
