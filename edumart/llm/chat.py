"""Chat conversations as training text, with Spark expressions only.

Turns become ``<|im_start|>role``, a new line, the text and ``<|im_end|>``.  Adjacent
turns of one role share a block, with ``<|im_sep|>`` between their texts.  Control
strings inside roles and texts are escaped, so no text can open or end a turn, and
the original turns can be read back exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of this and other common templates, which no text may contain as they are.
CONTROL_STRINGS = [START, SEPARATOR, END, "<|endoftext|>", "[INST]", "[/INST]", "<s>", "</s>"]
#: The role whose texts are learned.
LEARNED_ROLE = "assistant"

# Every backslash of an escaped text begins a two-character code, so the codes can be undone one by one.
_CODES = [("\\", "\\0"), ("\n", "\\n"), *((c, f"\\{chr(ord('a') + i)}") for i, c in enumerate(CONTROL_STRINGS))]
_TEXT_CODES = [(plain, code) for plain, code in _CODES if plain != "\n"]


def _escape(text: Column, codes: list[tuple[str, str]] = _TEXT_CODES) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c[0]), F.lit(c[1])), codes, text)


def _unescape(text: Column, codes: list[tuple[str, str]] = _TEXT_CODES) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c[1]), F.lit(c[0])), reversed(codes), text)


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_mask) of every conversation of ``turns`` (conv_id, turn, role, text).

    ``loss_mask`` lists the stretches of ``formatted`` that hold assistant texts, as start and
    length in characters.  Turns are ordered by turn, then role, then text, NULLs first; every row is a
    turn, repeated ones too.  A NULL text or role is empty.  A conversation is one row, so
    it must fit one task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    learned = role == LEARNED_ROLE
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    in_order = F.array_sort(F.collect_list(F.struct(
        turn.alias("turn"), _escape(role, _CODES).alias("role"), _escape(text).alias("text"), learned.alias("learned")
    )))

    def add(done: Column, turn: Column) -> Column:
        same = done["role"].eqNullSafe(turn["role"])
        opening = F.concat(F.lit(START), turn["role"], F.lit("\n"))
        before = F.when(same, F.lit(SEPARATOR)).when(done["role"].isNull(), opening).otherwise(F.concat(F.lit(f"{END}\n"), opening))
        begin = done["chars"] + F.length(before)
        span = F.struct(begin.alias("start"), F.length(turn["text"]).cast("long").alias("length"))
        return F.struct(
            turn["role"].alias("role"),
            (begin + F.length(turn["text"])).alias("chars"),
            F.concat(done["parts"], F.array(before, turn["text"])).alias("parts"),
            F.when(turn["learned"], F.concat(done["mask"], F.array(span))).otherwise(done["mask"]).alias("mask"),
        )

    start = F.struct(
        F.lit(None).cast("string").alias("role"), F.lit(0).cast("long").alias("chars"),
        F.array().cast("array<string>").alias("parts"), F.array().cast("array<struct<start:long,length:long>>").alias("mask"),
    )
    return (
        turns.groupBy("conv_id").agg(in_order.alias("turns"))
        .select("conv_id", F.aggregate("turns", start, add).alias("done"))
        .select("conv_id", F.concat(F.array_join("done.parts", ""), F.lit(f"{END}\n")).alias("formatted"), F.col("done.mask").alias("loss_mask"))
    )


def read_turns(formatted: Column) -> Column:
    """The original turns (role, text) of a formatted conversation."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = _unescape(head.substr(F.lit(len(START) + 1), F.length(head)), _CODES)
        texts = F.split(block.substr(F.length(head) + 2, F.length(block)), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), _unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return _unescape(F.array_join(F.transform(loss_mask, lambda s: formatted.substr(s["start"].cast("int") + 1, s["length"].cast("int"))), ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of what can be read back from every formatted conversation."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
