"""Chat formatting that can be read back exactly, with column expressions only.

A turn is written as ``<s>[INST] role [/INST]``, a line break, its text, ``</s>`` and a line
break. Whatever looks like one of these marks inside a role or text gets a backslash after its
first character, and one that already has backslashes gets one more, so removing one restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE = "<s>[INST] ", " [/INST]\n", "</s>\n"
_MARK = r"/?(?:s>|INST\])"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{_MARK})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_MARK})", "$1$2")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(ROLE_END), text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text).

    The parser knows the marks only: it ends a turn at the first closing mark, drops marks
    that stand inside a text, as a tokenizer would, and then removes one backslash from each
    escaped mark.
    """
    header = r"(?s)^<s>\[INST\] (.*?) \[/INST\]\n"
    clean = lambda part: unescape(F.regexp_replace(part, rf"[<\[]{_MARK}", ""))
    turn = lambda x: F.struct(clean(F.regexp_extract(x, header, 1)).alias("role"), clean(F.regexp_replace(x, header, "")).alias("text"))
    turns = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans and n_turns.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    turn (null first), then role and text, and repeated rows are repeated turns. Null roles and
    texts are empty. ``loss_spans`` lists start and length, in UTF-8 bytes of ``formatted``, of
    each assistant text.

    Every turn is first written as it is and parsed again. Where the parser doesn't recover
    exactly that turn, its role and text are escaped. The whole conversation is then parsed and
    compared once more; a difference, which escaping rules out, would fail the job.
    """
    turns = rows.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    source = F.array(F.struct("role", "text"))
    plain = render(F.col("role"), F.col("text"))
    turns = turns.withColumn("safe", parse(plain) == source)
    written = lambda c: F.when(F.col("safe"), F.col(c)).otherwise(escape(F.col(c)))
    turns = turns.select("conv_id", "turn", "role", "text", written("role").alias("role_out"), written("text").alias("text_out"))
    part = F.struct("turn", "role", "text", render(F.col("role_out"), F.col("text_out")).alias("part"), F.octet_length("role_out").alias("role_bytes"), F.octet_length("text_out").alias("text_bytes"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    formatted = grouped.select(
        "conv_id",
        F.array_join("parts.part", "").alias("formatted"),
        _loss_spans(F.col("parts")).alias("loss_spans"),
        F.size("parts").cast("long").alias("n_turns"),
        F.transform("parts", lambda p: F.struct(p.role.alias("role"), p.text.alias("text"))).alias("source"),
    )
    exact = F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted"))
    return formatted.select("conv_id", F.coalesce(exact, F.raise_error(F.lit("a conversation can't be read back"))).alias("formatted"), "loss_spans", "n_turns")


def _loss_spans(parts: Column) -> Column:
    """Start and length of each assistant text, from the sizes of the parts before it."""
    head = len(OPEN) + len(ROLE_END)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def step(done, p):
        span = F.struct((done.at + head + p.role_bytes).alias("start"), p.text_bytes.cast("long").alias("length"))
        size = head + p.role_bytes + p.text_bytes + len(CLOSE)
        return F.struct((done.at + size).alias("at"), F.when(p.role == LOSS_ROLE, F.concat(done.spans, F.array(span))).otherwise(done.spans).alias("spans"))

    return F.aggregate(parts, start, step, lambda done: done.spans)


def text_under_loss(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    cut = lambda data: F.array_join(F.transform(loss_spans, lambda s: unescape(F.decode(F.substring(data, s.start.cast("int") + 1, s.length.cast("int")), "UTF-8"))), "")
    return F.transform(F.array(F.encode(formatted, "UTF-8")), cut)[0]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations: their turns and the text under loss."""
    turns = F.array_join(F.transform(parse(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = formatted.select("conv_id", "formatted", F.size(parse(F.col("formatted"))).cast("long").alias("n_turns"), turns.alias("turns"), text_under_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    digest = lambda c: F.sha2(F.encode(c, "UTF-8"), 256)
    return read.select(
        "conv_id",
        "n_turns",
        digest("turns").alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        digest("loss").alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
