"""Chat conversations as training text, with a mask of what to learn.

Messages hold typed content parts. Text parts become escaped text; image, audio
and document parts become numbered placeholders, with a record of what they
refer to and how many tokens they stand for. Turns are marked by control
strings. Inside texts these get a backslash after their first character, one
more than they had, so that they never read as a mark and can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Control strings of the template: <s>role[INST]text[/INST] for what is given,
# <s>role[INST]text</s> for what the model shall learn to say.
OPEN, BODY, GIVEN, LEARNT = "<s>", "[INST]", "[/INST]", "</s>"
MARK = r"([<\[])(\\*)(/?(?:s>|INST\]|part:))"
ESCAPED_MARK = r"([<\[])\\(\\*)(/?(?:s>|INST\]|part:))"
TURN = r"(?s)<s>(.*?)\[INST\](.*?)(\[/INST\]|</s>)"
LEARNT_ROLES = ("assistant",)
PART_FIELDS = "struct<type:string,text:string,uri:string,tokens:int>"


def escape(text: Column) -> Column:
    """Text in which no control string of the template is left."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), MARK, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, ESCAPED_MARK, "$1$2$3")


def text_part(text: Column) -> Column:
    """Content of a message that is plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("uri"), F.lit(0).alias("tokens")).cast(PART_FIELDS))


def _shown(parts: Column) -> Column:
    """The texts of content parts, with numbered placeholders for the others.
    Texts next to each other are joined before they are escaped, as a control
    string may be spread over them."""
    numbered = F.transform(parts, lambda p, i: F.struct(p["type"].alias("type"), F.coalesce(p["text"], F.lit("")).alias("text"), (i + 1).cast("string").alias("number")))
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))

    def add(shown: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<part:"), escape(part["type"]), F.lit(":"), part["number"], F.lit(">"))
        text = F.struct(shown["done"].alias("done"), F.concat(shown["open"], part["text"]).alias("open"))
        other = F.struct(F.concat(shown["done"], escape(shown["open"]), placeholder).alias("done"), F.lit("").alias("open"))
        return F.when(part["type"] == "text", text).when(part["type"].isNotNull(), other).otherwise(shown)

    return F.aggregate(numbered, start, add, lambda shown: F.concat(shown["done"], escape(shown["open"])))


def format_conversations(messages: DataFrame, learnt_roles: tuple[str, ...] = LEARNT_ROLES) -> DataFrame:
    """One formatted text for each conversation.

    ``messages`` has conv_id, turn, role and content, an array of parts (type,
    text, uri, tokens); other columns are ignored. Returns

    - formatted: all turns in order of ``turn``, nulls last, ties by role and text;
    - loss_mask: (start, length) in characters of what the model shall learn,
      the bodies of messages in ``learnt_roles``;
    - attachments: (turn, part, type, uri, tokens) of each part that isn't text,
      ``part`` being the number in its placeholder;
    - attachment_tokens: tokens that the placeholders expand to.

    Null roles, texts and contents count as empty, a part without a type leaves
    no trace in the text, repeated messages are kept, and messages without a
    conv_id form one conversation.
    """
    parts = F.coalesce(F.col("content"), F.array().cast(f"array<{PART_FIELDS}>"))
    learnt = F.coalesce(F.col("role").isin(*learnt_roles), F.lit(False))
    turns = messages.select(
        "conv_id",
        "turn",
        F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(BODY)).alias("head"),
        _shown(parts).alias("body"),
        F.when(learnt, LEARNT).otherwise(GIVEN).alias("tail"),
        learnt.alias("learnt"),
        F.filter(
            F.transform(parts, lambda p, i: F.struct(F.col("turn").alias("turn"), (i + 1).alias("part"), p["type"].alias("type"), p["uri"].alias("uri"), p["tokens"].alias("tokens"))),
            lambda p: p["type"] != "text",
        ).alias("attached"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "head", "body")
    size = F.length("head") + F.length("body") + F.length("tail")
    placed = turns.withColumns(
        {"place": F.row_number().over(order), "start": F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size}
    )
    span = F.struct((F.col("start") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"))
    row = F.struct("place", F.concat("head", "body", "tail").alias("text"), F.when(F.col("learnt"), span).alias("span"), "attached")
    rows = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    attachments = F.flatten(F.col("rows.attached"))
    return rows.select(
        "conv_id",
        F.array_join("rows.text", "").alias("formatted"),
        F.filter("rows.span", lambda s: s.isNotNull()).alias("loss_mask"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as it was before escaping."""
    found = F.arrays_zip(F.regexp_extract_all(formatted, F.lit(TURN), 1).alias("role"), F.regexp_extract_all(formatted, F.lit(TURN), 2).alias("text"))
    return F.transform(found, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def round_trip_report(messages: DataFrame) -> DataFrame:
    """What can be read back from the formatted text of each conversation:
    number and digest of its turns, length and digest of what is learnt."""
    done = format_conversations(messages).withColumn("turns", read_turns(F.col("formatted")))
    learnt = F.transform("loss_mask", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    done = done.withColumn("learnt", F.array_join(learnt, ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
