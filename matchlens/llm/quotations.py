"""Turn quoted messages into reply-ordered conversations without quotes.

Replies often carry the text they answer, marked by ``>`` and nested for older
messages. The quote levels are parsed, each quoted passage is hashed in a normal form
and looked up among the messages' own passages. A message answers the one that it
quotes at the shallowest level whose original is there. Linked messages form a thread,
and their own words are what remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from matchlens.llm.common import stored
from matchlens.llm.components import connected_components

#: Quote marks before a line: ``>``, each with at most one blank after it.
MARKS = r"^\s{0,3}((?:>\s?)+)"

#: Earlier passages are searched in ranges of 2 to this power turns, so that no task sorts a whole long conversation.
RANGE_BITS = 12


def quote_level(line: Column) -> Column:
    """How many quote marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"\s", ""))


def plain(text: Column) -> Column:
    """A passage without case, punctuation and extra blanks."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def find_passages(parsed: DataFrame) -> DataFrame:
    """The passages of every message, one row per ``conv_id``, ``turn`` and ``key``, the passage's hash.

    A passage is a line, or all that a message says at one level together. ``own`` tells
    whether the message says it itself, ``level`` is the shallowest at which it quotes it
    (null if it doesn't), and ``weight`` grows with its length.
    """
    unmarked = lambda p: F.regexp_replace(p["lines"], MARKS, "")
    zipped = F.arrays_zip("lines", "levels")
    lines = F.transform(zipped, lambda p: F.struct(p["levels"].alias("at"), F.lit(0).alias("whole"), plain(unmarked(p)).alias("text")))
    wholes = F.transform(F.array_distinct("levels"), lambda level: F.struct(
        level.alias("at"), F.lit(1).alias("whole"),
        plain(F.array_join(F.transform(F.filter(zipped, lambda p: p["levels"] == level), unmarked), "\n")).alias("text")))
    return (parsed.where("conv_id is not null and turn is not null")
            .select("conv_id", "turn", F.explode(F.concat(lines, wholes)).alias("p")).select("conv_id", "turn", "p.*")
            .where("text != ''")
            .groupBy("conv_id", "turn", F.sha2(F.concat_ws(":", "whole", "text").cast("binary"), 256).alias("key"))
            .agg(F.max(F.col("at") == 0).alias("own"), F.min(F.when(F.col("at") > 0, F.col("at"))).alias("level"),
                 F.max(F.length("text") + F.col("whole")).cast("long").alias("weight")))


def find_originals(passages: DataFrame, range_bits: int = RANGE_BITS) -> DataFrame:
    """Add ``original`` to each quoted passage: the latest earlier turn that says it itself.

    One row per quoted passage comes out, however often a passage is said and quoted.
    Passages said by no earlier turn are left out.
    """
    ranged = passages.withColumn("range", F.shiftright("turn", range_bits)).withColumn("said", F.when(F.col("own"), F.col("turn")))
    earlier = lambda order, *group: Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    near = ranged.withColumn("near", F.max("said").over(earlier("turn", "conv_id", "key", "range"))).where("level is not null")
    far = (ranged.groupBy("conv_id", "key", "range").agg(F.max("said").alias("last"))
           .withColumn("far", F.max("last").over(earlier("range", "conv_id", "key"))))
    return (near.join(far, ["conv_id", "key", "range"]).withColumn("original", F.coalesce("near", "far"))
            .where("original is not null").select("conv_id", "turn", "key", "level", "weight", "original"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Threads of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``turn``, ``role``, ``text`` without quotes, ``quote_depth``
    (deepest level), ``reply_to`` (turn of the message answered) and ``thread`` (turn
    that began it). Reading a thread by turn gives every reply after its original.

    Each quoted passage points to the latest earlier message of the conversation that says
    it. Those of the shallowest level with an original decide: the message answers the one
    that most of their text points to, the latest of several. Without a match it starts a thread. Rows that
    repeat a conversation and turn are one message to link to, and each stays. Null
    texts are empty; rows with a null conversation or turn are linked with nothing.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\r?\n")
    parsed = stored(messages.select("conv_id", "turn", "role", lines.alias("lines"))
                    .withColumn("levels", F.transform("lines", quote_level)), "messages")
    links = (find_originals(stored(find_passages(parsed), "passages"))
             .groupBy("conv_id", "turn", "level", "original").agg(F.sum("weight").alias("weight"))
             .groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), "weight", "original")).alias("best"))
             .select("conv_id", "turn", F.col("best.original").alias("reply_to")))
    links = stored(links, "replies")
    name = lambda turn: F.xxhash64("conv_id", turn)
    members = connected_components(links.select(name("turn").alias("a"), name("reply_to").alias("b")))
    ends = links.select("conv_id", F.explode(F.array("turn", "reply_to")).alias("turn")).distinct()
    placed = ends.withColumn("id", name("turn")).join(members, "id", "left").withColumn("component", F.coalesce("component", "id"))
    starts = placed.groupBy("component").agg(F.min("turn").alias("thread"))
    threads = placed.join(starts, "component").select("conv_id", "turn", "thread")

    said = F.filter(F.arrays_zip("lines", "levels"), lambda p: p["levels"] == 0)
    text = F.trim(F.array_join(F.transform(said, lambda p: p["lines"]), "\n"))
    return (parsed.select("conv_id", "turn", "role", text.alias("text"), F.array_max("levels").alias("quote_depth"))
            .join(links, ["conv_id", "turn"], "left").join(threads, ["conv_id", "turn"], "left")
            .withColumn("thread", F.coalesce("thread", "turn")))
