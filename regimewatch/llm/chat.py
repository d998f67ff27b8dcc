"""Chat formatting: turns of typed parts become one training string.

A turn holds an ordered array of parts (text, image, audio, document).  A
visitor handles each part by its type: text stays text, any other part becomes
a placeholder, and its reference and the number of tokens it expands to are
recorded.  Control strings in the text of a turn are escaped once its parts are
joined, so a string cut over two parts is escaped too.  Escaping is reversible,
and the turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.llm.texts import read_table, whole

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Parts other than text, with the tokens one unit expands to: image tiles, seconds of sound, pages.
ATTACHMENTS = {"image": 256, "audio": 25, "document": 512}
#: What follows the first character of a control string: this template's, and those of common chat formats.
CONTROL = r"\|[a-z_]+\|>|/?s>|/?INST\]"

#: Stands before a letter: that of an attachment, or ``t`` where a text has this character itself.
MARK = "\0"

PARTS = "array<struct<type: string, text: string, ref: string, units: int>>"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of each control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def joined(texts: Column) -> Column:
    """The content of a turn from the texts of its visited parts: escaped, with placeholders."""
    content = escape(F.array_join(texts, ""))
    for kind in ATTACHMENTS:
        content = F.replace(content, F.lit(MARK + kind[0]), F.lit(f"<|{kind}|>"))
    return F.replace(content, F.lit(MARK + "t"), F.lit(MARK))


def visit(part: Column) -> Column:
    """One part as (text, ref, kind, tokens): text, or the mark of a placeholder with what it stands for.

    A part of unknown type, or a null part, gives no text.
    """
    none = F.lit(None)
    as_struct = lambda text, ref, kind, tokens: F.struct(
        text.alias("text"), ref.cast("string").alias("ref"), kind.cast("string").alias("kind"), tokens.cast("long").alias("tokens"))
    out = F.when(part["type"] == "text", as_struct(F.replace(whole(part["text"]), F.lit(MARK), F.lit(MARK + "t")), none, none, F.lit(0)))
    for kind, tokens in ATTACHMENTS.items():
        out = out.when(part["type"] == kind, as_struct(
            F.lit(MARK + kind[0]), part["ref"], F.lit(kind), F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1)) * tokens))
    return out.otherwise(as_struct(F.lit(""), none, none, F.lit(0)))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    Turns are ordered by number (null first), then by role and content, so
    ties and repeated rows have a fixed place; all of them stay.  A null role
    is empty.  Returns conv_id, formatted, loss_spans (start and end in
    characters of each assistant content, also empty ones) and attachments
    (kind, ref, tokens, in the order of their placeholders).
    """
    seen = F.transform("parts", visit)
    said = turns.select(
        "conv_id", "turn", whole("role").alias("role"),
        F.coalesce(joined(F.transform(seen, lambda p: p["text"])), F.lit("")).alias("content"),
        F.coalesce(F.filter(F.transform(seen, lambda p: F.struct(p["kind"], p["ref"], p["tokens"])),
                            lambda p: p["kind"].isNotNull()), F.array()).alias("attached"),
    ).select(
        "conv_id",
        F.struct(
            "turn", "role", "content", "attached",
            F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)).alias("head"),
        ).alias("t"),
    )
    chats = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    begun = lambda done: F.coalesce(F.element_at(done, -1)["next"], F.lit(0))
    size = lambda t: F.char_length(t["head"]) + F.char_length(t["content"])
    spans = F.aggregate(
        "t",
        F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(0).alias("next"), F.lit("").alias("role"))),
        lambda done, t: F.concat(done, F.array(F.struct(
            (begun(done) + F.char_length(t["head"])).alias("start"), (begun(done) + size(t)).alias("end"),
            (begun(done) + size(t) + len(END)).alias("next"), t["role"].alias("role")))),
    )
    return chats.select(
        "conv_id",
        F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["content"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["role"] == "assistant"),
                    lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("loss_spans"),
        F.flatten(F.transform("t", lambda t: t["attached"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string as (role, content), unescaped; placeholders stay as they are."""
    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda b: b != "")
    halves = F.transform(blocks, lambda b: F.split(F.regexp_replace(b, r"<\|end\|>$", ""), r"<\|says\|>"))
    return F.transform(halves, lambda h: F.struct(
        unescape(F.get(h, F.lit(0))).alias("role"), unescape(F.get(h, F.lit(1))).alias("content")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def text_parts(conversations: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) with the text as the only part."""
    part = F.struct(F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("int").alias("units"))
    return conversations.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format text conversations and digest what the formatted strings say when read back."""
    chats = format_chats(text_parts(conversations)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat_digests(read_table(spark, data_dir, "conversations"))
