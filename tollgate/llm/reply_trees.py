"""Formatting conversations from trees of replies.

Every message names the message it answers. Self-joins find the ancestors 1, 2, 4, 8, ... steps up,
so a thread of any depth takes a logarithmic number of joins. Each leaf then collects its path from
the root, branches are ranked by score, and each chosen path becomes one conversation in which
control strings mark the turns and a mask marks what a model is trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.tables.locations import stored

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
# Starts of control strings, of this format and of others in use. A text that holds one gets a
# backslash after the first character; texts that already have backslashes there get one more.
_CONTROL_TAIL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _CONTROL_TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _CONTROL_TAIL, "$1$2$3")


def replies_from_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """Messages of plain conversations: each row answers the one before it. Rows with the same turn
    follow in order of role and text; rows without a turn come first."""
    order = Window.partitionBy(conversation).orderBy(turn, role, text)
    rows = turns.select(F.col(conversation).alias("tree"), F.row_number().over(order).cast("long").alias("message"),
                        F.col(role).alias("role"), F.col(text).alias("text"))
    return rows.withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1)).withColumn("score", F.lit(0.0))


def root_to_leaf_paths(nodes: DataFrame) -> DataFrame:
    """All messages on the path of every leaf: ``leaf``, ``node`` and ``steps`` above the leaf, from
    ``node`` and ``up`` (the message it answers, NULL at a root)."""
    jumps = [stored(nodes.where("up IS NOT NULL"), "reply-jumps")]
    n_nodes = nodes.count()
    while not jumps[-1].isEmpty() and 2 ** (len(jumps) - 1) <= n_nodes:
        further = jumps[-1].select(F.col("node").alias("up"), F.col("up").alias("further"))
        jumps.append(stored(jumps[-1].join(further, "up").select("node", F.col("further").alias("up")), "reply-jumps"))
    # A message that still has an ancestor that far up hangs on a circle of replies.
    paths = (nodes.join(nodes.select(F.col("up").alias("node")), "node", "left_anti")
             .join(jumps.pop().select("node"), "node", "left_anti")
             .select(F.col("node").alias("leaf"), "node", F.lit(0).alias("steps")))
    for k in reversed(range(len(jumps))):
        here = F.struct("node", "steps")
        above = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("node"), (F.col("steps") + 2**k).alias("steps")))
        paths = (paths.join(jumps[k], "node", "left").select("leaf", F.explode(F.array_compact(F.array(here, above))).alias("at"))
                 .select("leaf", "at.*"))
    return paths


def format_reply_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One conversation for every path from a root to a leaf, or for the ``branches`` best of each tree.

    ``messages`` has ``tree``, ``message``, ``parent``, ``role``, ``text`` and ``score``. Returns
    ``tree``, ``leaf``, ``branch_score`` (mean score of the path), ``formatted`` and ``segments``: the
    pieces of ``formatted`` in order, each with ``trained``, true for the texts of the assistant.

    A NULL role or text is empty and a NULL score is 0. Of messages that repeat an identifier one
    stays. A message whose parent is missing is a root. Messages that answer each other in a circle,
    and those below them, have no root and give no conversation. Equal scores rank by leaf."""
    body = F.struct("parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                    F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    unique = stored(messages.select(F.struct("tree", "message").alias("node"), body.alias("body")).groupBy("node")
                    .agg(F.min("body").alias("body")).select("node", "body.*"), "reply-messages")
    answered = F.when(F.col("parent").isNotNull(), F.struct(F.col("node.tree"), F.col("parent").alias("message")))
    present = unique.select(F.col("node").alias("up"))
    nodes = stored(unique.select("node", answered.alias("wanted")).join(present, F.col("wanted") == F.col("up"), "left")
                   .select("node", "up"), "reply-nodes")
    paths = root_to_leaf_paths(nodes)
    if branches is not None:
        paths = stored(paths, "reply-paths")
        scores = paths.join(unique.select("node", "score"), "node").groupBy("leaf").agg(F.avg("score").alias("mean"))
        place = F.row_number().over(Window.partitionBy("leaf.tree").orderBy(F.desc("mean"), "leaf"))
        chosen = scores.withColumn("place", place).where(F.col("place") <= branches)
        paths = paths.join(chosen.select("leaf"), "leaf", "left_semi")
    turn = F.struct((-F.col("steps")).alias("place"), escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"),
                    (F.col("role") == TRAINED_ROLE).alias("trained"))

    def pieces(t: Column) -> Column:
        marks = F.concat(F.lit(START), t["role"], F.lit(SEPARATOR))
        return F.array(*[F.struct(text.alias("text"), trained.alias("trained"))
                         for text, trained in ((marks, F.lit(False)), (t["text"], t["trained"]), (F.lit(END), F.lit(False)))])

    whole = (paths.join(unique, "node").groupBy("leaf")
             .agg(F.avg("score").alias("branch_score"), F.sort_array(F.collect_list(turn)).alias("turns")))
    return (whole.select("leaf.tree", F.col("leaf.message").alias("leaf"), "branch_score",
                         F.flatten(F.transform("turns", pieces)).alias("segments"))
            .select("tree", "leaf", "branch_score", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """What a formatted conversation says: role, line break, text and line break of every turn."""
    plain = F.replace(F.replace(F.replace(formatted, F.lit(START), F.lit("")), F.lit(SEPARATOR), F.lit("\n")), F.lit(END), F.lit("\n"))
    return unescape(plain)


def count_turns(formatted: Column) -> Column:
    return ((F.length(formatted) - F.length(F.replace(formatted, F.lit(END), F.lit("")))) / len(END)).cast("long")


def read_trained(segments: Column) -> Column:
    """All texts under the training mask, in order and as they were before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
