"""Prefix trie of conversations: which openings they share and what sharing them saves.

A node stands for a sequence of turns with which at least one conversation starts. The trie is
built by halving, as in a van Emde Boas layout: all conversations are cut at half depth, the part
before the cut gets a name, and the parts before and after are treated alike until single turns
are left. All pieces of one size are cut in the same Spark job, so the number of jobs grows with
the logarithm of the longest conversation, and a conversation of any length is spread over tasks.
Totals go the other way: those of each lower half are added to the turns of the half above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstack.llm.lookups import with_facts
from voltstack.llm.sharding import number_rows
from voltstack.llm.storage import written

ROOT = "root"
WORD = r"[^\x20\x09-\x0D]+"


def ordered(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Turns as ``conv_id``, ``at`` (gapless from 0 in each conversation), ``role`` and ``text``.

    Null orders come first; turns of equal order are sorted by role, then by a digest of role and text.
    Null roles and texts become empty; turns without a conversation are left out.
    """
    empty = F.lit("")
    steps = turns.select(
        F.col(f"`{conversation}`").alias("conv_id"),
        F.col(f"`{order}`").alias("o"),
        F.coalesce(f"`{role}`", empty).alias("role"),
        F.coalesce(f"`{text}`", empty).alias("text"),
    ).where("conv_id IS NOT NULL")
    numbered = number_rows(steps.withColumn("x", _content()), ["conv_id", "o", "role", "x"], "n")
    starts = numbered.groupBy("conv_id").agg(F.min("n").alias("start"))
    return with_facts(numbered, starts, "conv_id").select("conv_id", (F.col("n") - F.col("start")).alias("at"), "role", "text")


def _content() -> Column:
    return F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))


def _named(steps: DataFrame, sizes: DataFrame, levels: int) -> DataFrame:
    """Names of all prefixes: ``conv_id``, ``size``, ``depth`` and ``node``; equal prefixes have equal names."""
    blocks = [steps.select("conv_id", F.col("at").alias("k"), "x")]
    for _ in range(1, levels):
        half = blocks[-1].groupBy("conv_id", F.shiftright("k", 1).alias("k")).agg(
            F.max(F.when(F.col("k") % 2 == 0, F.col("x"))).alias("upper"), F.max(F.when(F.col("k") % 2 == 1, F.col("x"))).alias("lower")
        )
        whole = half.where("lower IS NOT NULL").select("conv_id", "k", F.md5(F.concat("upper", "lower")).alias("x"))
        blocks.append(written(whole, "turn-blocks"))
    cuts = sizes.select("conv_id", "size", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"))
    for level in reversed(range(levels)):
        # Every piece that starts at a known cut is cut again in its middle.
        lower = cuts.withColumn("k", F.shiftright("depth", level)).join(blocks[level], ["conv_id", "k"])
        lower = lower.select("conv_id", "size", (F.col("depth") + (1 << level)).alias("depth"), F.md5(F.concat("node", "x")).alias("node"))
        cuts = written(cuts.unionByName(lower), "prefixes")
    return cuts


def _grafted(own: DataFrame, levels: int) -> DataFrame:
    """Sums of ``saved`` and ``leaves`` over each node's subtree, from the shares of single conversations in ``own``."""
    heights = F.array(*[F.lit(level) for level in range(max(levels, 1))])
    block = F.expr("shiftright(depth, level)")
    lower = own.select("conv_id", "depth", "saved", "leaves", F.explode(heights).alias("level")).withColumn("k", block)
    lower = lower.where("k % 2 = 1").groupBy("conv_id", "level", "k").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    upper = own.select("conv_id", "depth", "size", "node", F.explode(heights).alias("level")).withColumn("k", block + 1)
    upper = upper.where("k % 2 = 1 AND shiftleft(k, level) <= size").join(lower, ["conv_id", "level", "k"])
    shares = own.select("node", "saved", "leaves").unionByName(upper.select("node", "saved", "leaves"))
    return shares.groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))


def prefix_trie(
    turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text", conversations: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and where each conversation ends.

    Nodes have ``node`` (a name), ``depth`` (turns), ``conv_id`` (smallest conversation that starts this way),
    ``parent``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes of the subtree without children) and
    ``saved_tokens``: words of last turns in the subtree that need not be stored or computed again because conversations
    share them. A node's last turn is turn ``depth - 1`` of ``ordered`` in conversation ``conv_id``. The second table has
    ``node`` and ``conv_id``. ``conversations`` lists ids in its first column, for conversations that may have no turn.
    For the order of turns, nulls and ties see :func:`ordered`; repeated rows are turns of their own. Without any
    conversation both tables are empty.
    """
    steps = ordered(turns, conversation, order, role, text).select("conv_id", "at", _content().alias("x"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    steps = written(steps, "turns")
    sizes = steps.groupBy("conv_id").agg(F.count(F.lit(1)).alias("size"))
    if conversations is not None:
        known = conversations.select(F.col(conversations.columns[0]).alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        sizes = known.join(sizes, "conv_id", "full").select("conv_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    sizes = written(sizes, "conversations")
    levels = (sizes.agg(F.max("size")).first()[0] or 0).bit_length()
    prefixes = _named(steps, sizes, levels)

    nodes = prefixes.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("depth").alias("depth"))
    nodes = written(nodes, "nodes")
    above = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = nodes.join(above, ["conv_id", "depth"], "left")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "linked-nodes")

    # The smallest conversation of a node pays for its last turn, the others save it.
    first = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"))
    words = steps.select("conv_id", (F.col("at") + 1).alias("depth"), "words")
    own = prefixes.join(first, ["conv_id", "depth"], "left").join(words, ["conv_id", "depth"], "left").select(
        "conv_id",
        "depth",
        "size",
        "node",
        F.when(F.col("leaf").isNull(), F.coalesce("words", F.lit(0))).otherwise(0).cast("long").alias("saved"),
        F.coalesce("leaf", F.lit(0)).cast("long").alias("leaves"),
    )
    totals = _grafted(written(own, "shares"), levels)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = with_facts(nodes, parents, "parent").join(totals, "node")
    return nodes, prefixes.where("depth = size").select("node", "conv_id")
