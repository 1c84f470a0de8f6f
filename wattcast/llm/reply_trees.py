"""Chat formatting: the best branches of reply trees, each as one conversation with a loss mask.

A message answers at most one other message, so the messages of a conversation form trees.

1. Self-joins double the distance from every message to an ancestor until all have met
   their root. On the way the scores of the messages in between add up.
2. A message that nobody answered ends a branch. Branches are ranked by their score.
3. The same tables of ancestors, read backwards, halve the chosen branches down to single
   messages, so a tree with many long branches never unfolds in full.
4. Each branch becomes one text. Marks that also occur inside a message are escaped.

Rounds grow with the logarithm of a branch's length. All joins are on single messages, so
a conversation of any size is spread over all tasks; only its finished text is one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.llm.tables import store

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"
# Each escape is a backslash and one letter. The backslash itself comes first when escaping and last when reading.
_ESCAPES = [("\\", "\\b"), ("</turn>", "\\t"), ("###", "\\h"), (":", "\\c")]
# Positions or messages that are numbered or joined to a text together.
_TOGETHER = 256


def escape(text: Column, marks: list = _ESCAPES[:3]) -> Column:
    """`text` without any mark of the template."""
    for mark, code in marks:
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for mark, code in reversed(_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def replies_in_order(turns: DataFrame) -> DataFrame:
    """Messages from rows of conv_id, turn, role, text in which every turn answers the one before.

    Rows of equal turn follow one another by role and text, nulls first; so do rows without a turn.
    """
    row = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").withColumn("part", F.floor(F.col("turn") / _TOGETHER))
    by_part = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (row.groupBy("conv_id", "part").count()
              .select(F.col("conv_id").alias("own_conv"), F.col("part").alias("own_part"), F.coalesce(F.sum("count").over(by_part), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text"))
    return (row.withColumn("place", place).join(before, F.col("conv_id").eqNullSafe(F.col("own_conv")) & F.col("part").eqNullSafe(F.col("own_part")))
            .select("conv_id", (F.col("before") + F.col("place")).alias("message_id"), (F.col("before") + F.col("place") - 1).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def _ancestors(replies: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables with the ancestors 1, 2, 4, ... steps above the messages that have them, and the way of every reply to its root.

    `replies` has row, up and score; a root has no row in it. All tables have row, up, steps and
    score, the sum from `row` to below `up`. A reply leaves the rounds once it has met its root, so
    many short conversations cost no more rounds because of a long one. Messages in a circle of replies never meet one.
    """
    levels, ended = [replies.withColumn("steps", F.lit(1))], []
    # By then the longest possible way is done and its end noticed.
    for _ in range(replies.count().bit_length() + 1):
        known = reduce(DataFrame.unionByName, ended, levels[-1])
        far = known.select(F.col("row").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("score").alias("added"))
        moved = store(levels[-1].join(far, "up", "left"), "replies")
        ended.append(moved.where("next is null").select("row", "up", "steps", "score"))
        further = moved.where("next is not null")
        if further.isEmpty():
            break
        levels.append(further.select("row", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), (F.col("score") + F.col("added")).alias("score")))
    return levels, reduce(DataFrame.unionByName, ended, levels[0].limit(0))


def _on_the_way(ends: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """All messages from the roots to `ends` (branch, rank, steps), as rows of branch, rank, row and place.

    A way is halved again and again: its upper part starts at an ancestor that a table names.
    """
    way = ends.select("branch", "rank", F.col("branch").alias("row"), F.col("steps").alias("place"), (F.col("steps") + 1).alias("length"))
    parts = way.limit(0)
    for i, level in reversed(list(enumerate(levels))):
        half = 2**i
        parts = parts.union(way.where((F.col("length") > half) & (F.col("length") <= 2 * half)))
        lower = F.struct("row", "place", F.least("length", F.lit(half)).alias("length"))
        upper = F.struct(F.col("up").alias("row"), (F.col("place") - half).alias("place"), (F.col("length") - half).alias("length"))
        parts = (parts.join(level.where(F.col("steps") == half).select("row", "up"), "row", "left")
                 .select("branch", "rank", F.explode(F.when(F.col("length") > half, F.array(lower, upper)).otherwise(F.array(lower))).alias("part"))
                 .select("branch", "rank", "part.*"))
    return parts.union(way.where("length = 1")).select("branch", "rank", "row", "place")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of the `branches` best branches of each conversation, as rows of branch, rank, place and the message.

    `messages` has conv_id, message_id, parent_id, role, text and score. A branch runs from a
    message whose parent is null or unknown to one without replies; its score is the mean of
    its messages' scores, a null counting as 0. Of equal branches the one whose last message has the smaller id is better.
    place counts from 0. Of rows with the same conv_id and message_id one counts. Messages
    that answer one another in a circle belong to no branch. Other columns are ignored.
    """
    content = F.struct(F.col("parent_id"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    kept = messages.groupBy("conv_id", "message_id").agg(F.min(content).alias("m")).select("conv_id", "message_id", "m.*")
    kept = store(kept.withColumn("row", F.monotonically_increasing_id()), "messages")
    parents = kept.select(F.col("conv_id").alias("its_conv"), F.col("message_id").alias("its_id"), F.col("row").alias("up"))
    linked = store(kept.select("row", "conv_id", "message_id", "parent_id", "score")
                   .join(parents, F.col("conv_id").eqNullSafe(F.col("its_conv")) & (F.col("parent_id") == F.col("its_id")), "left")
                   .select("row", "conv_id", "message_id", "score", "up"), "linked")
    levels, ways = _ancestors(linked.where("up is not null").select("row", "up", "score"))
    roots = linked.where("up is null").select("row", F.col("row").alias("up"), F.lit(0).alias("steps"), F.lit(0.0).alias("score"))
    ends = (ways.unionByName(roots).join(linked.select(F.col("up").alias("row")).where("row is not null").distinct(), "row", "left_anti")
            .join(linked.select("row", "conv_id", "message_id"), "row").join(linked.select(F.col("row").alias("up"), F.col("score").alias("first")), "up"))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc((F.col("score") + F.col("first")) / (F.col("steps") + 1)), "message_id"))
    chosen = store(ends.withColumn("rank", rank).where(F.col("rank") <= branches).select(F.col("row").alias("branch"), "rank", "steps"), "branches")
    path = _on_the_way(chosen, levels)
    return path.join(kept, "row").select("branch", "rank", "place", "conv_id", "message_id", "role", "text")


def format_conversations(messages: DataFrame, branches: int = 1, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per chosen branch: conv_id, rank, n_turns, and segments, whose texts joined are the conversation.

    A segment's `loss` tells whether a model is trained on it: the texts of `trained_role`
    are, marks and other roles are not. Every turn has three segments: mark and role, text,
    end mark. A null role or text counts as empty. See `best_branches` for the input.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    part = lambda content, loss: F.struct(content.alias("text"), loss.alias("loss"))
    turn = F.array(part(F.concat(F.lit(TURN_START), escape(role, _ESCAPES), F.lit(ROLE_END)), F.lit(False)),
                   part(escape(text), role == trained_role), part(F.lit(TURN_END), F.lit(False)))
    in_order = lambda rows: F.flatten(F.transform(F.array_sort(F.collect_list(rows)), lambda r: r["turn"]))
    found = best_branches(messages, branches).withColumn("turn", turn)
    parts = found.groupBy("branch", "conv_id", "rank", F.floor(F.col("place") / _TOGETHER).alias("part")).agg(
        in_order(F.struct("place", "turn")).alias("turn"), F.count("*").alias("n"))
    return (parts.groupBy("branch", "conv_id", "rank").agg(F.sum("n").alias("n_turns"), in_order(F.struct("part", "turn")).alias("segments"))
            .select("conv_id", "rank", "n_turns", "segments"))


def read_turns(text: Column) -> Column:
    """Role and text of every turn of a formatted conversation."""
    def turn(piece: Column) -> Column:
        colon = F.instr(piece, ":")
        return F.struct(unescape(F.substring(piece, len(TURN_START) + 1, colon - len(TURN_START) - 1)).alias("role"),
                        unescape(F.substring(piece, colon + len(ROLE_END), F.length(piece))).alias("text"))

    return F.transform(F.filter(F.split(text, TURN_END), lambda piece: piece != ""), turn)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """The best branch of each conversation, formatted and read back: counts and digests of turns and of the text under the loss mask."""
    text = F.array_join("segments.text", "")
    turns = F.array_join(F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = format_conversations(messages).withColumn("text", text).withColumn("trained", loss)
    return read.select("conv_id", F.size(read_turns(F.col("text"))).cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))
