"""Reply trees to training conversations.

A reply tree holds messages that each answer a parent message.  Every path from
a root to a leaf is one possible conversation.  ``best_branches`` ranks those
paths by score and returns the turns of the chosen ones; ``format_turns`` renders
each as one text with a loss mask, and ``read_turns`` recovers the turns.

Paths are found by joining the messages with themselves, each join doubling the
distance covered, so a thread of a thousand replies takes ten joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlog.llm.columns import cut_lineage

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"

# Strings that chat templates use as control tokens: <|...|>, <s>, </s>, [INST], [/INST].
# One backslash more behind the opening character keeps a text from forming one.
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Text that holds no control string; ``unescape`` restores it exactly."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", r"$1$2")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Turns of the ``branches`` best root-to-leaf paths of each tree.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id, role,
    text and score; other columns are ignored.  A path scores the sum of its
    messages' scores (null counts as 0); the smaller leaf id wins ties.  A parent
    that is null, missing or the message itself makes a root.  A message that is
    stored several times counts once, with the first of its rows in column order.  Messages that
    answer each other in a circle have no root and so no path.

    Returns tree_id, branch (1 is the best), score and turns, an array of
    (depth, role, text) in reading order with null roles and texts as empty.
    """
    rows = F.min(F.struct("parent_id", "role", "text", "score")).alias("row")
    messages = messages.groupBy("tree_id", "message_id").agg(rows).select("tree_id", "message_id", "row.*")
    # A struct key compares equal when its fields do, nulls included.
    node = F.struct("tree_id", "message_id")
    parent = F.when(F.col("parent_id").isNotNull() & ~F.col("parent_id").eqNullSafe(F.col("message_id")),
                    F.struct("tree_id", F.col("parent_id").alias("message_id")))
    links = messages.select(node.alias("node"), parent.alias("up"), F.coalesce("score", F.lit(0)).cast("double").alias("total"))
    known = links.select(F.col("node").alias("up"), F.lit(True).alias("known"))
    state = cut_lineage(links.join(known, "up", "left").select(
        "node", F.when(F.col("known"), F.col("up")).alias("up"), F.lit(1).cast("long").alias("depth"), "total"))
    leaves = state.select("node").join(state.select(F.col("up").alias("node")), "node", "left_anti")

    # jumps[k] leads from a message to its ancestor 2^k replies up.
    jumps: list[DataFrame] = []
    n_messages = state.count()
    partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while 2 ** len(jumps) <= n_messages:
        waiting = state.where(F.col("up").isNotNull())
        if waiting.isEmpty():
            break
        jumps.append(waiting.select("node", "up"))
        ahead = state.select(F.col("node").alias("up"), F.col("up").alias("next_up"),
                             F.col("depth").alias("more_depth"), F.col("total").alias("more_total"))
        moved = waiting.join(ahead, "up").select(
            "node", F.col("next_up").alias("up"), (F.col("depth") + F.col("more_depth")).alias("depth"),
            (F.col("total") + F.col("more_total")).alias("total"))
        # A union has the partitions of both sides; keep their number steady over the joins.
        state = cut_lineage(state.where(F.col("up").isNull()).unionByName(moved).coalesce(partitions))

    rooted = state.where(F.col("up").isNull())
    order = Window.partitionBy(F.col("node.tree_id")).orderBy(F.desc("total"), F.col("node.message_id"))
    chosen = (rooted.join(leaves, "node").withColumn("branch", F.row_number().over(order))
              .where(F.col("branch") <= branches)
              .select("node", "branch", F.col("total").alias("score")))
    for jump in reversed(jumps):
        reached = F.filter(F.array("node", "up"), lambda n: n.isNotNull())
        chosen = chosen.join(jump, "node", "left").select(F.explode(reached).alias("node"), "branch", "score")

    texts = messages.select(node.alias("node"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return (chosen.join(rooted.select("node", "depth"), "node").join(texts, "node")
            .groupBy(F.col("node.tree_id").alias("tree_id"), "branch", "score")
            .agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns")))


def threads(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations (conv_id, turn, role, text), each answering the one before it.

    Rows follow ``turn``, null first; rows that share a turn follow role and
    text, and repeated rows stay repeated turns.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("message_id"), "role", "text")
    return placed.select("tree_id", "message_id",
                         F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                         "role", "text", F.lit(0.0).alias("score"))


def format_turns(branches: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Add ``segments`` and ``formatted`` to rows with ``turns``.

    ``formatted`` is the training text.  ``segments`` is the same text cut where
    the loss mask changes: an array of (text, loss), where loss marks the turns
    of ``learn_role``.  Control strings inside texts are escaped.
    """
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN_START), _escape_role(t.role), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t.text).alias("text"), (t.role == learn_role).alias("loss")),
        F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")))))
    return (branches.withColumn("segments", pieces)
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) read back from a formatted text."""
    # The last piece is what follows the last end marker: nothing.
    turns = F.split(formatted, r"<\|im_end\|>\n", -1)
    body = F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.substr(t, F.lit(len(TURN_START) + 1)))
    return F.transform(body, lambda t: F.struct(
        _unescape_role(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, F.lit("\n")) + 1)).alias("text")))


def read_learned(segments: Column) -> Column:
    """The text under the loss mask, unescaped, with nothing between its parts."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what its formatted text gives back.

    Lets a team compare a formatted corpus with its source: number of turns,
    digest of roles and texts, and length and digest of the text to learn.
    """
    formatted = format_turns(best_branches(threads(turns)))
    read = formatted.select(F.col("tree_id").alias("conv_id"), read_turns(F.col("formatted")).alias("read"),
                            read_learned(F.col("segments")).alias("learned"), "formatted")
    told = F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
