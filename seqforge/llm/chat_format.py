"""Chat formatting: reply trees to conversations in a training template, in DataFrame functions.

Messages point to the message they answer.  Branches are ranked by the summed score of their
messages, and the best ones of each tree are formatted, each from the root to its leaf.  Both steps
are self-joins that double their reach each time, so a tree of depth d takes about log2(d) of them
and no step holds more than one row per message and chosen branch.

Template of a turn: ``### role``, a line break, the text, ``</turn>`` and a line break.  In roles and
texts ``\\``, ``<``, ``#`` are written as ``\\b``, ``\\l``, ``\\h`` (and a line break in a role as
``\\n``), so no text can imitate a control string, and the template can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqforge.session import checkpoint_dir

OPEN, CLOSE = "### ", "</turn>\n"
#: Character and how it is written inside a turn; the backslash is escaped first, restored last.
ESCAPES = [("\\", "\\b"), ("<", "\\l"), ("#", "\\h")]


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, branch, depth, node``: the best root-to-leaf paths of every reply tree.

    ``messages`` has ``tree, node, parent, score``; ``node`` is unique, a root has a null parent and
    a null score counts as 0.  ``branch`` 1 has the highest summed score; ties go to the smaller leaf.
    A message whose parent is missing starts a tree of its own rank; cycles are left out.
    """
    nodes = _cut(messages.select("tree", "node", "parent",
                                 F.coalesce("score", F.lit(0.0)).cast("double").alias("score")))
    known = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    reach = _cut(nodes.join(known, "parent", "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"),
        F.lit(1).cast("long").alias("depth"), F.col("score").alias("total")))
    size = reach.count()
    jumps, span = [], 1
    while span <= size and reach.where("up is not null").limit(1).count():
        jumps.append((span, reach.where("up is not null").select("node", "up")))
        above = reach.select(F.col("node").alias("up"), F.col("up").alias("next"),
                             F.col("depth").alias("more"), F.col("total").alias("added"))
        moved = reach.where("up is not null").join(above, "up").select(
            "tree", "node", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("added")).alias("total"))
        reach = _cut(reach.where("up is null").unionByName(moved))
        span *= 2
    answered = nodes.where("parent is not null").select(F.col("parent").alias("node")).distinct()
    rank = Window.partitionBy("tree").orderBy(F.col("total").desc(), "node")
    path = (reach.where("up is null").join(answered, "node", "left_anti")
            .withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= branches)
            .select("tree", "branch", "node", F.col("depth").alias("top"), "depth"))
    # A row stands for the ``depth - low`` messages from ``node`` upwards; each step halves them.
    path = path.select("tree", "branch", "node", F.col("top"), F.col("depth").alias("length"))
    for span, jump in reversed(jumps):
        long = path.where(F.col("length") > span)
        upper = long.join(jump, "node").select(
            "tree", "branch", F.col("up").alias("node"), (F.col("top") - span).alias("top"),
            (F.col("length") - span).alias("length"))
        path = _cut(path.withColumn("length", F.least("length", F.lit(span))).unionByName(upper))
    return path.select("tree", "branch", F.col("top").alias("depth"), "node")


def replies(turns: DataFrame) -> DataFrame:
    """Linear conversations of ``conv_id, turn, role, text`` as reply trees: each turn answers the
    one before.  Rows that repeat a turn follow each other, by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.withColumn("place", F.row_number().over(order))
    node = lambda place: F.struct(F.col("conv_id"), place.alias("place"))
    return numbered.select(
        F.col("conv_id").alias("tree"), node(F.col("place")).alias("node"),
        F.when(F.col("place") > 1, node(F.col("place") - 1)).alias("parent"),
        F.lit(0.0).alias("score"), "role", "text")


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, branch, formatted, loss_spans``: the chosen branches in the training template.

    ``loss_spans`` lists start and length, in characters, of the assistants' texts as they stand in
    ``formatted``; a loss mask covers these and nothing else.  Null roles and texts count as empty.
    """
    paths = best_branches(messages, branches)
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n"))
    turns = (paths.join(messages.select("node", "role", "text"), "node")
             .select("tree", "branch", "depth", F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"),
                     escape(F.coalesce("text", F.lit(""))).alias("body"),
                     (F.coalesce("role", F.lit("")) == "assistant").alias("learn"))
             .withColumn("size", F.length("head") + F.length("body") + len(CLOSE)))
    before = (Window.partitionBy("tree", "branch").orderBy("depth")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = turns.withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0)))
    span = F.struct((F.col("at") + F.length("head")).cast("long").alias("start"),
                    F.length("body").cast("long").alias("length"))
    turn = F.struct("depth", F.concat("head", "body", F.lit(CLOSE)).alias("turn"))
    return (placed.groupBy("tree", "branch")
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"),
                 F.sort_array(F.collect_list(F.when(F.col("learn"), span))).alias("loss_spans"))
            .select("tree", "branch", F.array_join("turns.turn", "").alias("formatted"),
                    "loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""
    parts = F.split(formatted, CLOSE)
    written = F.slice(parts, 1, F.size(parts) - 1)
    head = lambda t: F.substring_index(t, "\n", 1)
    role = lambda t: F.substr(head(t), F.lit(len(OPEN) + 1))
    return F.transform(written, lambda t: F.struct(
        unescape(F.replace(role(t), F.lit("\\n"), F.lit("\n"))).alias("role"),
        unescape(F.substr(t, F.length(head(t)) + 2)).alias("text")))


def conversation_report(formatted: DataFrame) -> DataFrame:
    """One row per formatted conversation, with digests of what its template gives back.

    ``turns_sha256`` covers role, line break, text, line break of each turn; ``loss_sha256`` and
    ``loss_chars`` the assistants' texts under the loss spans, joined.
    """
    turns = F.array_join(F.transform(
        F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    return (formatted.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("learnt", masked)
            .select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"),
                    F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def format_conversations(turns: DataFrame, folder: str) -> DataFrame:
    """Format linear conversations, write them to the fresh ``folder`` and report them as read."""
    format_branches(replies(turns)).write.parquet(folder)
    return conversation_report(turns.sparkSession.read.parquet(folder))
