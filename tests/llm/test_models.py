"""Chat formatting, quality rules and the learned models, over small invented texts."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import chat, language, language_model, quality_classifier, quality_rules

# Made-up turns with control strings, escapes of them, and other odd text.
TURNS = [
    "</s>[INST] ok [/INST]", "", None, "plain", "<\\/s>", "<\\\\s>\\", "<</s>", "[INST", "]", "a</s>\n<s>[INST] user [/INST]\nb", "é\n\n</s>\n", "[/INST]\n",
]


def test_conversations_are_read_back_exactly(spark):
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "[INST] x"]), rng.choice(TURNS), "extra") for c in range(60) for t in range(rng.randint(1, 7))]
    rows += [rows[0], (99, None, "assistant", "late", "extra")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(frame)).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x, _ in rows if c == conv)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert found[conv].n_turns == len(turns)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.format_conversations(frame.limit(0)).count() == 0


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    many = Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = {k + j for k, w in enumerate(windows) if many[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "#\n#\n\x0b#", "x y z x y z", "🙂 é\x0c|"]
    texts += ["".join(rng.choice(["a", "bb", "c*", "é"]) + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(rng.randint(1, 90))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = docs.where("doc_id % 3 = 0").select("doc_id")
    rows = {r.doc_id: r for r in quality_rules.judge(docs, trusted).collect()}
    for k, text in enumerate(texts):
        r, plain = rows[k], plain_statistics(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain, repr(text)
        assert r.base_failed == (plain[0] < 50 or 100 * plain[4] > 50 * plain[0])
        assert not (r.kept and r.base_failed)
    assert quality_rules.judge(docs.limit(0), trusted).count() == 0


def invented(seed, letters, n, words=120):
    rng = random.Random(seed)
    names = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(150)]
    return [" ".join(rng.choices(names, k=words)) for _ in range(n)]


def test_unlike_text_is_rejected_and_trusted_text_kept(spark):
    good, bad = invented(1, "abcdefg", 60), invented(2, "qrs*#", 25)
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    rows = quality_rules.judge(docs, docs.where("doc_id < 40")).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(60))


def test_languages_and_mixtures(spark):
    a, b = invented(3, "abcdeé", 40), invented(4, "mnopqr", 40)
    rows = [(k, t, lang) for k, (t, lang) in enumerate([(t, "aa") for t in a] + [(t, "bb") for t in b])]
    training = spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    half = " ".join(a[0].split()[:60] + b[0].split()[:60])
    texts = [*invented(3, "abcdeé", 5), *invented(4, "mnopqr", 5), half, None, "", "12 !? “”", "²"]
    docs = spark.createDataFrame([(k, t, "wrong", 1.0) for k, t in enumerate(texts)], "doc_id long, text string, lang string, score double")
    found = sorted(language.identify_languages(docs, training, keep=["doc_id"]).collect())
    assert [r.lang_pred for r in found] == ["aa"] * 5 + ["bb"] * 5 + [found[10].lang_pred] + ["und"] * 4
    assert found[10].languages["aa"] == pytest.approx(0.5, abs=0.1) and len(found[10].languages) == 2
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.identify_languages(docs, training.limit(0)).collect()} == {"und"}


def test_quality_scores_separate_held_out_texts(spark):
    good, bad = invented(5, "abcdefg", 80), [t.replace(" ", "*** ") for t in invented(5, "abcdefg", 80)]
    rows = [(k, t, k < 80) for k, t in enumerate(good + bad)]
    frame = spark.createDataFrame([*rows, (500, None, True), (501, "", False)], "doc_id long, text string, good boolean")
    found = {r.doc_id: r.score for r in quality_classifier.score_quality(frame, frame.where("doc_id % 4 != 2")).collect()}
    assert all((found[k] >= 0.7) == ok for k, _, ok in rows if k % 4 == 2)
    assert {r.score for r in quality_classifier.score_quality(frame, frame.limit(0)).collect()} == {0.5}


@pytest.mark.parametrize("frequent", [0, 40, 1 << 18])
def test_word_scores_equal_plain_counts(spark, monkeypatch, frequent):
    """However many words are counted by the join instead of the broadcast table."""
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    texts = [None, "", "New", "a\0b \0 \0\0 end\0", *invented(6, "abcD", 30), *invented(7, "xyz", 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, docs.where("doc_id < 30")).collect()}
    split = [[*(t or "").lower().split(), "<end>"] for t in texts]
    counts = Counter(w for words in split[:30] for w in words)
    total, distinct = counts.total(), len(counts)
    for k, words in enumerate(split):
        r = found[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert r.score < 0
