"""Conversations rebuilt from messages that quote each other.

Replies in mail and forums repeat what they answer in lines that start with
``>``, one sign for each level. The quoted passages lead back to the original
messages, which gives the order of replies; the quotes themselves are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.intermediate import stored

QUOTE_MARKS = r"^(?:[ \t]*>)+"


def _lines(text: Column) -> Column:
    """Level, and text without quote marks, of every line."""
    def read(line: Column) -> Column:
        marks = F.regexp_extract(line, QUOTE_MARKS, 0)
        return F.struct(
            (F.char_length(marks) - F.char_length(F.replace(marks, F.lit(">")))).alias("level"),
            F.regexp_replace(line, QUOTE_MARKS, "").alias("body"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r\n|\r|\n"), read)


def _passages(messages: DataFrame) -> DataFrame:
    """Hash, length and lines of each passage: a paragraph of one quote level, or one line of it.

    Case and line breaks do not count, since replies wrap what they quote.
    """
    def level_of(i: Column) -> Column:
        return F.element_at("lines", i.cast("int"))["level"]

    # A line starts a passage if its level differs from the one before or that is blank.
    starts = F.filter(
        F.sequence(F.lit(1), F.size("lines")),
        lambda i: (i == 1) | (level_of(i) != level_of(F.greatest(i - 1, F.lit(1))))
        | (F.trim(F.element_at("lines", F.greatest(i - 1, F.lit(1)).cast("int"))["body"]) == ""))
    placed = messages.withColumn("starts", starts).select(
        "message", "conv_id", "turn", "lines", F.posexplode("starts").alias("n", "start"),
        "starts")
    stop = F.coalesce(F.get("starts", F.col("n") + 1), F.size("lines") + 1)
    own = placed.select("message", "conv_id", "turn", "start", F.slice(
        "lines", F.col("start"), stop - F.col("start")).alias("own"))
    def unit(passage: Column, first: Column, last: Column) -> Column:
        return F.struct(passage.alias("passage"), first.alias("first"), last.alias("last"))

    bodies = F.transform("own", lambda x: F.trim(x["body"]))
    whole = unit(F.array_join(bodies, " "), F.col("start"), F.col("start") + F.size("own") - 1)
    units = F.concat(F.filter(F.array(whole), lambda _: F.size("own") > 1),
                     F.transform(bodies, lambda body, i: unit(body, F.col("start") + i, F.col("start") + i)))
    return (own.select("message", "conv_id", "turn", F.col("own")[0]["level"].alias("level"),
                       F.explode(units).alias("unit")).select("message", "conv_id", "turn", "level", "unit.*")
            .withColumn("passage", F.lower(F.trim(F.regexp_replace("passage", r"\s+", " "))))
            .where("passage != ''")
            .select("message", "conv_id", "turn", "level", "first", "last",
                    F.xxhash64("passage", F.reverse("passage")).alias("hash"),
                    F.char_length("passage").alias("size")))


def link_replies(messages: DataFrame) -> DataFrame:
    """Order messages by what they reply to, and drop their quotes.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. A message
    replies to the earlier one of its conversation that its outermost quotes
    come from, the longest match first. Passages that several messages hold
    belong to the earliest. Returns one row per input row, sorted by
    conversation, thread and depth: ``conv_id``, ``thread`` (turn of the first
    message), ``depth`` (replies down from it), ``turn``, ``reply_to``,
    ``role``, ``text`` without those quotes and ``formatted``, the text under a role
    header. Quotes from elsewhere stay, and lines keep their indentation. In
    ``formatted``, ``<|`` in a text becomes ``< |``, so that no text can pass for a
    header. A message without known quotes starts a thread; so does one whose
    conversation or turn is null. Null texts count as empty.
    """
    numbered = stored(messages.select(
        F.monotonically_increasing_id().alias("message"), "conv_id", "turn", "role",
        _lines(F.col("text")).alias("lines")), "messages")
    passages = stored(_passages(numbered.where("conv_id IS NOT NULL AND turn IS NOT NULL")),
                      "passages")
    originals = (passages.where("level = 0").groupBy("conv_id", "hash")
                 .agg(F.min(F.struct("turn", "message")).alias("original")))
    quotes = stored(passages.where("level > 0").join(originals, ["conv_id", "hash"])
                    .where("original.turn < turn"), "quotes")
    known = quotes.groupBy("message").agg(F.array_distinct(F.flatten(F.collect_list(
        F.sequence("first", "last")))).alias("known"))
    parents = (quotes.dropDuplicates(["message", "hash"]).groupBy("message", "original")
               .agg(F.min("level").alias("level"), F.sum("size").alias("size"))
               .groupBy("message").agg(F.max_by("original", F.struct(
                   -F.col("level"), "size", "original")).alias("parent"))
               .select("message", F.col("parent.message").alias("parent"),
                       F.col("parent.turn").alias("reply_to")))
    linked = stored(parents, "parents")

    # Each pass doubles how far up a message sees, until all see their first one.
    reach = stored(linked.select("message", F.col("parent").alias("top"), F.lit(1).alias("depth")),
                   "reach")
    while True:
        above = reach.select(F.col("message").alias("top"), F.col("top").alias("higher"),
                             F.col("depth").alias("more"))
        further = reach.join(above, "top", "left")
        if not further.where("higher IS NOT NULL").head(1):
            break
        reach = stored(further.select("message", F.coalesce("higher", "top").alias("top"), (
            F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "reach")

    first = numbered.select(F.col("message").alias("top"), F.col("turn").alias("thread"))
    placed = reach.join(first, "top").join(linked, "message").select(
        "message", "thread", "depth", "reply_to")
    # Quotes that no earlier message holds are part of the message.
    quoted_here = F.coalesce("known", F.array().cast("array<int>"))
    own_lines = F.filter("lines", lambda x, i: (x["level"] == 0) | (
        (F.trim(x["body"]) != "") & ~F.array_contains(quoted_here, i + 1)))
    text = F.regexp_replace(F.array_join(F.transform(own_lines, lambda x: F.concat(
        F.repeat(F.lit(">"), x["level"]), x["body"])), "\n"), r"^\s*\n|\s+$", "")
    return (numbered.join(placed, "message", "left").join(known, "message", "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), "turn", "reply_to", "role",
                    text.alias("text"))
            .withColumn("formatted", F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")),
                                              F.lit("|>\n"), F.replace("text", F.lit("<|"), F.lit("< |"))))
            .orderBy("conv_id", "thread", "depth", "turn"))
