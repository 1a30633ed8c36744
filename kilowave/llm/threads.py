"""Rebuild conversations from quoted replies.

Mail and forum posts repeat what they answer behind ``>`` marks.  Every quoted line is a passage:
its marks give the quote level, and a hash of its normalised words finds the message that last
said it before in the same conversation.  The least quoted level names the message that is answered.
Quotes and the line that introduces them ("Ann wrote:") are then removed, and each message gets its
thread, its depth in it, and its place.  Places are in order of time: an answer comes after what it
answers, but branches of a thread interleave as they were written; ``parent_turn`` tells them apart.

Results for odd input: a NULL or empty text is a message without words; a message whose quotes match
nothing starts a thread; repeated rows each keep a place; a NULL turn stands alone; other columns
are ignored; an empty table gives no conversations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowave.llm import tables

MARKS = r"^((?:[ \t]*>)+)"
#: Turns that one task sorts, to count places or to find who said a line.
BLOCK_TURNS = 1000


def passages(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, level, passage``: one row per line with words; level 0 is the writer's own."""
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", r"\r?\n")).alias("line"))
    marks = F.regexp_extract("line", MARKS, 1)
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace("line", MARKS, "")), r"\s+", " "))
    return lines.select("conv_id", "turn", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                        F.when(words != "", F.xxhash64(words)).alias("passage")).where("passage is not null")


def last_said(lines: DataFrame) -> DataFrame:
    """The quoted rows of ``lines`` with ``said``, the latest earlier turn whose writer said the passage.

    A running maximum over sayings and quotes, taken per block of turns and carried from block to
    block: a frequent line is not paired with itself, and no task sorts all its turns.
    """
    lines = lines.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    own = F.when(F.col("level") == 0, F.col("turn"))
    in_block = Window.partitionBy("conv_id", "passage", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    blocks_before = Window.partitionBy("conv_id", "passage").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (lines.groupBy("conv_id", "passage", "block").agg(F.max(own).alias("last"))
               .select(F.col("conv_id").alias("_conv"), F.col("passage").alias("_passage"), F.col("block").alias("_block"),
                       F.max("last").over(blocks_before).alias("carried")).where("carried is not null"))
    return (lines.withColumn("said", F.max(own).over(in_block)).where("level > 0")
            .join(carried, (F.col("conv_id") == F.col("_conv")) & (F.col("passage") == F.col("_passage")) & (F.col("block") == F.col("_block")), "left")
            .select("conv_id", "turn", "level", "passage", F.coalesce("said", "carried").alias("said")).where("said is not null"))


def answered(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, parent_turn`` of the messages that quote an earlier one.

    The passages of the least quoted level decide.  Where they were last said in different messages,
    the earliest of these is answered if it said them all (the others only repeat a line of it),
    else the latest.
    """
    lines = (passages(messages).where("conv_id is not null and turn is not null")
             .groupBy("conv_id", "passage", "turn", (F.col("level") > 0).alias("quoted")).agg(F.min("level").alias("level")))
    levels = last_said(lines).groupBy("conv_id", "turn", "level").agg(
        F.min("said").alias("earliest"), F.max("said").alias("latest"), F.collect_list("passage").alias("passages"))
    least = levels.groupBy("conv_id", "turn").agg(F.min(F.struct("level", "earliest", "latest", "passages")).alias("least")).select("conv_id", "turn", "least.*")
    # only where the messages differ is there a passage to look up
    asked = least.select("conv_id", "turn", "earliest", "latest", F.explode_outer(F.when(F.col("earliest") < F.col("latest"), F.col("passages"))).alias("passage"))
    own = lines.where("level = 0").select(F.col("conv_id").alias("_conv"), F.col("passage").alias("_passage"), F.col("turn").alias("_turn"))
    checked = asked.join(own, (F.col("conv_id") == F.col("_conv")) & (F.col("passage") == F.col("_passage")) & (F.col("earliest") == F.col("_turn")), "left")
    return checked.groupBy("conv_id", "turn").agg(
        F.when(F.every(F.col("_turn").isNotNull()), F.min("earliest")).otherwise(F.max("latest")).alias("parent_turn"))


def threads(answers: DataFrame) -> DataFrame:
    """``conv_id, turn, thread_turn, depth``: follow parents to the start, doubling the stride each time."""
    starts = answers.select("conv_id", F.col("parent_turn").alias("turn")).distinct().join(answers, ["conv_id", "turn"], "left_anti")
    walk = tables.store(answers.select("conv_id", "turn", F.col("parent_turn").alias("up"), F.lit(1).alias("depth"))
                        .unionByName(starts.select("conv_id", "turn", F.col("turn").alias("up"), F.lit(0).alias("depth"))), "thread-walk")
    while True:
        above = walk.select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"), F.col("up").alias("_up"), F.col("depth").alias("_depth"))
        walk = tables.store(
            walk.join(above, (F.col("conv_id") == F.col("_conv")) & (F.col("up") == F.col("_turn")))
            .select("conv_id", "turn", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"),
                    (F.col("_depth") > 0).alias("moved")), "thread-walk")
        if walk.where("moved").isEmpty():
            return walk.select("conv_id", "turn", F.col("up").alias("thread_turn"), "depth")


def conversations_without_quotes(messages: DataFrame) -> DataFrame:
    """``conv_id, thread_turn, place, turn, parent_turn, depth, role, text`` of every message.

    ``messages`` has ``conv_id, turn, role, text``.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    answers = tables.store(answered(messages), "answers")
    own = F.regexp_replace("text", r"(?m)^[^\n>]*:[ \t]*\r?\n(?=[ \t]*>)", "")
    own = F.trim(F.regexp_replace(own, r"(?m)^[ \t]*>[^\n]*(?:\n|\z)", ""))
    own = F.regexp_replace(own, r"^\s+|\s+\z", "")
    links = (threads(answers).join(answers, ["conv_id", "turn"], "left")
             .select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"), "thread_turn", "parent_turn", "depth"))
    placed = (messages.withColumn("text", F.coalesce(own, F.lit("")))
              .join(links, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("turn") == F.col("_turn")), "left").drop("_conv", "_turn")
              .withColumn("thread_turn", F.coalesce("thread_turn", "turn")).withColumn("depth", F.coalesce("depth", F.lit(0))))
    placed = tables.numbered(tables.store(placed, "placed"), ["conv_id", "thread_turn"], F.floor(F.col("turn") / BLOCK_TURNS),
                             [F.col("turn"), F.col("role"), F.col("text")], "place")
    return placed.select("conv_id", "thread_turn", "place", "turn", "parent_turn", "depth", "role", "text")
