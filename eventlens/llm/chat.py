"""Chat transcripts as one training text each, with typed content parts and a loss mask.

A turn's content is a list of parts: text, image, audio or document. Formatting
visits them in order: text is escaped, every other part becomes a placeholder such
as ``<|image|>``, its reference joins the transcript's attachments, and the tokens
it expands to are counted. A turn reads ``<|im_start|>role``, a line break, the
content and ``<|im_end|>``.

Control strings start with ``<|`` and a letter. Escaping adds a bar to every ``<``
that bars follow, so a text can never hold one, and removing a bar restores it.

Rules for odd input: turns are ordered by number, role and content, nulls first;
a null role or text is empty; parts of unknown type count as documents; rows that
repeat a turn are turns of their own; a null conversation id is one conversation;
other columns are ignored. A transcript is one text and so one row, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Tokens that a part expands to unless it states its own number.
PART_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PART = "array<struct<type:string,text:string,reference:string,tokens:int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", "<$1")


def text_parts(text: Column) -> Column:
    """The content of a turn that is one text."""
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("reference"), F.lit(None).alias("tokens"))
    return F.array(part).cast(PART)


def _kind(part: Column) -> Column:
    return F.when(part["type"].isin("text", *PART_TOKENS), part["type"]).otherwise("document")


def _visited(part: Column) -> Column:
    """A part's share of the text."""
    text = escape(F.coalesce(part["text"], F.lit("")))
    return F.when(_kind(part) == "text", text).otherwise(F.concat(F.lit("<|"), _kind(part), F.lit("|>")))


def _expanded(part: Column) -> Column:
    default = F.coalesce(*[F.when(_kind(part) == k, n) for k, n in PART_TOKENS.items()], F.lit(0))
    return F.when(_kind(part) == "text", 0).otherwise(F.coalesce(part["tokens"], default))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, parts).

    ``formatted`` is the training text; ``loss`` lists the ranges to learn from, as
    turn and first character and number of characters within that turn's text;
    ``attachments`` holds type, reference and tokens of the other parts in order.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PART))
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", "<|break|>")
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            role.alias("role"),
            F.array_join(F.transform(parts, _visited), "").alias("content"),
            F.transform(
                F.filter(parts, lambda p: _kind(p) != "text"),
                lambda p: F.struct(_kind(p).alias("type"), p["reference"].alias("reference"), _expanded(p).alias("tokens")),
            ).alias("attachments"),
        ).alias("said"),
    )
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    segment = lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["content"], F.lit(END))
    mask = lambda t, i: F.when(
        t["role"] == learned_role,
        F.struct(i.alias("turn"), (F.length(t["role"]) + len(START) + 1).alias("start"), F.length(t["content"]).alias("length")),
    )
    attachments = F.flatten(F.transform("said", lambda t: t["attachments"]))
    return gathered.select(
        "conv_id",
        F.array_join(F.transform("said", segment), "").alias("formatted"),
        F.filter(F.transform("said", mask), lambda m: m.isNotNull()).alias("loss"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """``turns`` (role and text) and ``learned`` (the texts under the loss mask) of each formatted conversation."""
    segments = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30)
    role = lambda s: F.substring_index(s, "\n", 1)
    text = lambda s: s.substr(F.length(role(s)) + 2, F.length(s) - F.length(role(s)) - len(END) - 1)
    under = lambda m: F.get("segments", m["turn"]).substr(m["start"] + 1 - len(START), m["length"])
    return formatted.withColumn("segments", segments).select(
        "conv_id",
        F.transform(
            "segments",
            lambda s: F.struct(unescape(F.regexp_replace(role(s), r"<\|break\|>", "\n")).alias("role"), unescape(text(s)).alias("text")),
        ).alias("turns"),
        F.transform("loss", lambda m: unescape(under(m))).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format the text turns (conv_id, turn, role, text), read them back, and digest what was read."""
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    learned = F.array_join("learned", "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
