"""Conversations from reply trees: every path from a root to a leaf, ranked and formatted.

Paths come from repeated self-joins of the replies. Each round doubles how far a message
knows its ancestors, so a thread of a thousand replies takes ten rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fieldline.session import materialize

#: Signs of the template: before the role, between role and text, after the text.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Control strings, of this template and of common others, start with one of these signs and
#: go on like this. In a text, a backslash is put between the two, or added to those there.
_CONTROL = r"(\||/?s>|/?INST\])"
_PLAIN, _ESCAPED = r"([<\[])(\\*)" + _CONTROL, r"([<\[])(\\*)\\" + _CONTROL
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless; ``unescape`` gives the text back."""
    return F.regexp_replace(text, _PLAIN, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, id, up): the messages on the path to each leaf, ``up`` steps above it.

    A reply to a message that is not there begins a path. Messages that answer each other in
    a circle have no root and lie on no path.
    """
    ids = messages.select("tree", "id")
    known = ids.select("tree", F.col("id").alias("parent"))
    jumps = [materialize(messages.select("tree", "id", "parent").join(known, ["tree", "parent"], "left_semi").select("tree", "id", "parent"))]
    longest = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while not jumps[-1].isEmpty() and 2 ** (len(jumps) - 1) < longest:
        last = jumps[-1]
        further = last.select("tree", F.col("id").alias("parent"), F.col("parent").alias("beyond"))
        jumps.append(materialize(last.join(further, ["tree", "parent"]).select("tree", "id", F.col("beyond").alias("parent"))))
    leaves = ids.join(jumps[0].select("tree", F.col("parent").alias("id")).distinct(), ["tree", "id"], "left_anti")
    leaves = leaves.join(jumps[-1], ["tree", "id"], "left_anti")  # led there by a circle
    paths = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up"))
    for k, jump in enumerate(jumps[:-1]):
        above = paths.join(jump, ["tree", "id"]).select("tree", "leaf", F.col("parent").alias("id"), (F.col("up") + 2**k).alias("up"))
        paths = materialize(paths.union(above))
    return paths


def format_branches(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One formatted conversation per root-to-leaf path of each reply tree.

    ``messages`` has tree_id, message_id, parent_id (null at a root), role, text and score.
    Returns tree_id, leaf_id, branch_rank (by the path's mean score, ties to the smaller
    leaf), n_turns, formatted, and learned: start and end, in code points of ``formatted``,
    of each assistant text. ``branches`` keeps that many of the best paths of each tree; all
    by default. Null texts, roles and scores count as empty and 0. Of rows with the same tree
    and message id one stays, the smallest; rows without either take no part.
    """
    body = F.struct(
        F.col("parent_id").alias("parent"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    named = messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL")
    single = named.groupBy(F.col("tree_id").alias("tree"), F.col("message_id").alias("id")).agg(F.min(body).alias("m"))
    single = materialize(single.select("tree", "id", "m.*"))
    paths = _paths(single)
    scored = paths.join(single.select("tree", "id", "score"), ["tree", "id"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.col("score").desc(), "leaf")
    ranked = scored.withColumn("branch_rank", F.row_number().over(order)).drop("score")
    if branches is not None:
        ranked = ranked.where(F.col("branch_rank") <= branches)
    turns = paths.join(ranked, ["tree", "leaf"]).join(single.select("tree", "id", "role", "text"), ["tree", "id"])
    turn = F.struct((-F.col("up")).alias("at"), escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    whole = turns.groupBy("tree", "leaf", "branch_rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(SAYS), t["text"], F.lit(END)))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        begin = done["at"] + F.length(t["role"]) + len(TURN) + len(SAYS)
        end = begin + F.length(t["text"])
        span = F.array(F.struct(begin.cast("long").alias("start"), end.cast("long").alias("end")))
        spans = F.when(t["role"] == LEARNED_ROLE, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + len(END)).cast("long").alias("at"), spans.alias("spans"))

    return whole.select(
        F.col("tree").alias("tree_id"),
        F.col("leaf").alias("leaf_id"),
        "branch_rank",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(written, "").alias("formatted"),
        F.aggregate("turns", start, add)["spans"].alias("learned"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), as they were."""
    parts = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
            unescape(F.substring_index(p, SAYS, -1)).alias("text"),
        ),
    )


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask, end to end, as it was before formatting."""
    cut = lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    return F.array_join(F.transform(learned, cut), "")


def chat_report(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and report what the output holds.

    Rows follow each other by turn, ties by role and text; each answers the one before.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    above = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    messages = rows.withColumnRenamed("conv_id", "tree_id").withColumns({"parent_id": above, "score": F.lit(1.0)})
    done = format_branches(messages)
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    report = done.select(
        F.col("tree_id").alias("conv_id"), "formatted", said.alias("said"), learned_text(F.col("formatted"), F.col("learned")).alias("loss")
    )
    return report.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
