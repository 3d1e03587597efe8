"""Chat formatting: every reply tree's best branch as one training conversation.

A branch is the path from a first message to a reply that nobody answered. Paths
are found by self-joins that double their reach each time, so a thread of n
replies takes log2(n) joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagecast.session import freeze

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` with a backslash (one more, if there are some) inside every ``<|``, so it holds no control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def threads(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text) as reply trees of one branch.

    Every row answers the one before it, in the order of turn, role and text;
    repeated rows follow each other.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("message"),
                            "role", "text")
    return numbered.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
                           "role", "text", F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, rank, message, depth): the messages on the best ``branches`` branches of every tree.

    ``messages`` has tree (no NULLs), message, parent and score; (tree, message) is unique.
    A branch ranks by the mean score of its messages, then by its leaf's number;
    NULL scores count as 0. A reply to a missing message starts a branch. Messages
    that answer each other in a circle belong to none. ``depth`` counts from the leaf.
    """
    # These tables grow with the messages but shrink so well when compressed that the runtime takes them for small; the
    # merge hints keep them from being broadcast.
    nodes = freeze(messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score")))
    known = nodes.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known"))
    first = nodes.join(known.hint("merge"), ["tree", "parent"], "left").select(
        "tree", "message", F.when(F.col("known"), F.col("parent")).alias("above"), "score", F.lit(1).cast("long").alias("length"))
    # Each row spans the messages from ``message`` up to, not including, ``above``; a join appends the span above.
    reach = [freeze(first)]
    waiting = reach[0].where("above is not null").count()
    while waiting:
        spans = reach[-1]
        upper = spans.select("tree", F.col("message").alias("above"), F.col("above").alias("next"),
                             F.col("score").alias("more"), F.col("length").alias("longer"))
        grown = spans.where("above is not null").join(upper.hint("merge"), ["tree", "above"]).select(
            "tree", "message", F.col("next").alias("above"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("length") + F.col("longer")).alias("length"))
        # Spans that have reached a first message only wait, so a long thread costs no passes over the others.
        spans = freeze(spans.where("above is null").union(grown.select(spans.columns)))
        reach.append(spans)
        before, waiting = waiting, spans.where("above is not null").count()
        if waiting == before:  # only circles are left
            break
    answered = nodes.select("tree", F.col("parent").alias("message")).distinct()
    leaves = reach[-1].where("above is null").join(answered.hint("merge"), ["tree", "message"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("length")), "message")
    path = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).select(
        "tree", F.col("message").alias("leaf"), "rank", "message", F.lit(0).cast("long").alias("depth"))
    path = freeze(path)
    # From the longest reach to the shortest, add to every message found the one that far above it.
    for step in reversed(range(len(reach) - 1)):
        jumps = reach[step].where("above is not null").select("tree", "message", "above", "length")
        # Frozen, since each step holds the plan of the one before it twice.
        path = freeze(path.union(path.join(jumps.hint("merge"), ["tree", "message"]).select(
            "tree", "leaf", "rank", F.col("above").alias("message"), F.col("depth") + F.col("length"))))
    return path


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, rank, conversation, loss_spans): the best branches of every tree, formatted.

    A message reads START role newline text END newline. Control strings inside
    roles and texts are escaped, and new lines in roles become spaces; NULL counts as
    empty. ``loss_spans`` (start from 0, length, in code points) marks the texts to
    learn from, those of the assistant. Messages whose tree is NULL form one tree.
    """
    # Wrapped, a NULL is equal to itself in the joins.
    messages = messages.withColumn("tree", F.struct(F.col("tree").alias("id")))
    path = best_branches(messages, branches)
    role = escape(F.translate(F.coalesce("role", F.lit("")), "\n", " "))
    body = escape(F.coalesce("text", F.lit("")))
    pieces = path.hint("merge").join(messages.select("tree", "message", role.alias("role"), body.alias("body")), ["tree", "message"])
    piece = F.concat(F.lit(START), "role", F.lit("\n"), "body", F.lit(END + "\n"))
    earlier = Window.partitionBy("tree", "rank").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("piece", piece).withColumn("at", F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)))
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(
        (F.col("at") + len(START) + F.length("role") + 1).cast("int").alias("start"), F.length("body").alias("length")))
    gathered = placed.groupBy("tree", "rank").agg(
        F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"))
    return gathered.select(F.col("tree.id").alias("tree"), "rank", F.array_join("pieces.piece", "").alias("conversation"), "loss_spans")


def read_turns(conversation: Column) -> Column:
    """The (role, text) of every message of a formatted conversation."""
    pieces = F.filter(F.split(conversation, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) and digest what the formatted conversations give back."""
    made = format_branches(threads(turns))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substr("conversation", s["start"] + 1, s["length"])))
    read = made.withColumn("turns", read_turns(F.col("conversation"))).withColumn("learned", F.array_join(learned, ""))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       digest(F.array_join(spoken, "")).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
                       F.length("conversation").cast("long").alias("formatted_chars"))
