"""Chat formatting: reply trees become one marked-up conversation per chosen root-to-leaf branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import staged

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def branches(nodes: DataFrame) -> DataFrame:
    """Every root-to-leaf branch of reply trees, one row per node: tree, leaf, up (steps from the leaf), node.

    ``nodes`` has tree, node and parent; a node whose parent is null or unknown is a root.  Each round
    joins the table of ancestors with itself, which doubles its reach, so a branch of n turns takes
    log2(n) rounds.  Nodes on a cycle have no root and belong to no branch.
    """
    nodes = nodes.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    up = staged(nodes.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("above")), "replies")
    answered = up.select("tree", F.col("above").alias("node")).distinct()
    path = nodes.join(answered, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), F.lit(0).cast("long").alias("up"), "node")
    roots = nodes.join(up, ["tree", "node"], "left_anti").select("tree", "node")
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < largest and not up.isEmpty():
        higher = path.join(up, ["tree", "node"]).select(
            "tree", "leaf", (F.col("up") + reach).alias("up"), F.col("above").alias("node"))
        path = staged(path.unionByName(higher), "branches")
        nearer = up.select("tree", F.col("node").alias("start"), F.col("above").alias("node"))
        up = staged(nearer.join(up, ["tree", "node"]).select("tree", F.col("start").alias("node"), "above"), "replies")
        reach *= 2
    rooted = path.join(roots, ["tree", "node"], "left_semi").select("tree", "leaf")
    return path.join(rooted, ["tree", "leaf"], "left_semi")


def format_trees(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Format the best branches of each reply tree.

    ``messages`` has tree, node, parent, role, text and score; (tree, node) is unique.  Branches rank by
    their mean score (null counts as 0), then by length, then by leaf.  Result: tree, leaf, rank,
    ``formatted`` and ``loss`` (start, from 0, and length of each assistant text in ``formatted``).
    Null roles and texts are empty; rows without a tree are left out; other columns are ignored.
    """
    every = branches(messages)
    scores = messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score"))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("turns"), "leaf")
    chosen = (every.join(scores, ["tree", "node"]).groupBy("tree", "leaf")
              .agg(F.avg("score").alias("score"), F.count("*").alias("turns"))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tree)
              .select("tree", "leaf", "rank"))
    # url_encode keeps a role on one line and leaves plain names as they are.
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = (every.join(chosen, ["tree", "leaf"]).join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
             .select("tree", "leaf", "rank", "up", "role", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
             .withColumn("turn", F.concat("head", "body", F.lit(END + "\n"))))
    so_far = Window.partitionBy("tree", "leaf", "rank").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.char_length("turn")).over(so_far), F.lit(0)) + F.char_length("head")
    placed = turns.withColumn("start", at).select("tree", "leaf", "rank", F.struct(
        (-F.col("up")).alias("up"), "turn", "start", F.char_length("body").cast("long").alias("length"),
        (F.col("role") == "assistant").alias("learn")).alias("t"))
    return (placed.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list("t")).alias("t"))
            .select("tree", "leaf", "rank", F.array_join("t.turn", "").alias("formatted"),
                    F.expr("transform(filter(t, x -> x.learn), x -> struct(x.start, x.length))").alias("loss")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, read back: an array of (role, text)."""
    marked = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 2_000_000_000)
    return F.transform(marked, lambda t: F.struct(
        F.url_decode(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(t, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """Flat conversations (conv_id, turn, role, text) as reply trees in which each turn answers the one before.

    Equal turn numbers are ordered by role, then text; repeated rows stay separate turns.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.where("conv_id IS NOT NULL").withColumn("node", F.row_number().over(order).cast("long"))
            .select(F.col("conv_id").alias("tree"), "node", F.expr("nullif(node - 1, 0)").alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format each conversation and report what reads back from it.

    conv_id, n_turns, turns_sha256 (of role, line end, text, line end per turn), loss_chars and
    loss_sha256 (the text under the loss mask) and formatted_chars.
    """
    made = format_trees(staged(conversation_tree(conversations), "conversations"))
    back = made.select("tree", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(told, 256).alias("turns_sha256"), F.char_length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
