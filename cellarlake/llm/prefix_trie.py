"""The trie of conversations that begin alike, and what sharing it saves.

A conversation's first d turns are a node of the trie. Nodes are told apart by
two sums over the turns' hashes with their places, so a long conversation is
never gathered. Totals over subtrees come from an Euler tour: an arc enters each
node and one leaves it, every arc names the next, and ranking that list gives
the sums up to each arc. What lies between a node's two arcs is its subtree.

The list is ranked in two steps. Nodes are numbered by smallest member and
depth, so the tour mostly stays among near numbers; blocks of nodes are followed
to where the tour leaves them. The few arcs that enter a block then double their
reach until they see the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import with_dense_ids

WORD = r"[^\x20\x09-\x0D]+"
KEY = ["depth", "key_a", "key_b"]
SUMS = ["arcs", "leaves", "saved"]


# --- nodes ----------------------------------------------------------------------

def _sums_before(rows: DataFrame, values: list[str], block_rows: int = 100_000) -> DataFrame:
    """Each value's sum over all rows with smaller ``row`` numbers, in its place."""
    rows = rows.withColumn("block", F.floor(F.col("row") / block_rows))
    blocks = rows.groupBy("block").agg(*[F.sum(v).alias(f"all_{v}") for v in values])
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", *[F.sum(f"all_{v}").over(earlier).alias(f"all_{v}")
                                      for v in values])
    inside = Window.partitionBy("block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    sums = {v: F.sum(v).over(inside) for v in values}
    return rows.withColumns({f"in_{v}": s for v, s in sums.items()}).join(blocks, "block").select(
        *[c for c in rows.columns if c != "block"],
        *[(F.coalesce(f"in_{v}", F.lit(0)) + F.coalesce(f"all_{v}", F.lit(0)))
          .cast("decimal(38,0)").alias(f"{v}_before") for v in values])


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth from 1: the keys of the node and of
    its parent, the words of the last turn, and whether the conversation ends."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    slim = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("mark_a"),
        F.xxhash64(F.lit(1), role, text).alias("mark_b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    numbered, _ = with_dense_ids(slim, ["conv_id", "turn", "role", "mark_a", "mark_b"], "row")
    spans = numbered.groupBy("conv_id").agg(F.min("row").alias("first"),
                                            F.count("*").alias("turns"))
    depth = F.col("row") - F.col("first") + 1
    placed = numbered.join(spans, "conv_id").select(
        "conv_id", "row", "words", depth.alias("depth"), (depth == F.col("turns")).alias("ends"),
        *[F.xxhash64(F.lit(i), depth, "mark_a", "mark_b").cast("decimal(20,0)").alias(v)
          for i, v in enumerate(("a", "b"))])
    summed = _sums_before(placed, ["a", "b"])
    starts = summed.where("depth = 1").select(
        "conv_id", *[F.col(f"{v}_before").alias(f"{v}_start") for v in ("a", "b")])

    def key(value: Column) -> Column:
        return F.pmod(value, F.lit(2 ** 62).cast("decimal(20,0)")).cast("long")
    before = {v: F.col(f"{v}_before") - F.col(f"{v}_start") for v in ("a", "b")}
    return summed.join(starts, "conv_id").select(
        "conv_id", "depth", "words", "ends",
        *[key(before[v] + F.col(v)).alias(f"key_{v}") for v in before],
        *[key(before[v]).alias(f"parent_{v}") for v in before])


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, in order and joined by commas.
    Ids run through the hash as a sorted stream, so a node may have any number."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_key, sha = None, None
        for batch in batches:
            keys, ids = batch[KEY].to_numpy(np.int64), batch["id"].to_list()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            done = []
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                key, part = tuple(keys[start]), ",".join(ids[start:end]).encode()
                if key == open_key:
                    sha.update(b"," + part)
                    continue
                if sha:
                    done.append((*open_key, sha.hexdigest()))
                open_key, sha = key, hashlib.sha256(part)
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if sha:
            yield pd.DataFrame([(*open_key, sha.hexdigest())], columns=[*KEY, "ends_sha256"])
    return (ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
            .select(*KEY, F.col("conv_id").cast("string").alias("id"))
            .mapInPandas(digest, "depth long, key_a long, key_b long, ends_sha256 string"))


# --- the tour -------------------------------------------------------------------

def _with_next_arcs(nodes: DataFrame) -> DataFrame:
    """Nodes with the arcs that follow their two arcs on the tour. Arc 2n enters
    node n, arc 2n + 1 leaves it; children are visited in order of number."""
    edges, _ = with_dense_ids(nodes.where("parent IS NOT NULL").select("parent", "node"),
                              ["parent", "node"], "place")
    following = edges.select((F.col("place") - 1).alias("place"), F.col("parent").alias("same"),
                             F.col("node").alias("sibling"))
    siblings = edges.join(following, "place").where("parent = same").select("node", "sibling")
    children = edges.groupBy(F.col("parent").alias("node")).agg(
        F.min("node").alias("child"), F.count("*").alias("n_children"))
    return (nodes.join(children, "node", "left").join(siblings, "node", "left")
            .fillna(0, ["n_children"])
            .withColumn("after_in", F.coalesce(F.col("child") * 2, F.col("node") * 2 + 1))
            .withColumn("after_out", F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1)))


def _followed(block: pd.DataFrame) -> pd.DataFrame:
    """For both arcs of the block's nodes, the arc by which the tour next leaves
    the block, and the sums on the way there."""
    block = block.sort_values("node")
    node, first = block["node"].to_numpy(), 2 * int(block["node"].min())
    arcs = np.column_stack([2 * node, 2 * node + 1]).ravel() - first
    after = block[["after_in", "after_out"]].fillna(-1).to_numpy(np.int64).ravel()
    own = np.zeros((len(arcs), 3), np.int64)
    own[:, 0] = 1
    own[::2, 1:] = block[["leaf", "own_saved"]].to_numpy(np.int64)
    here = (after >= first) & (after - first < len(arcs))
    # Arcs that lead out of the block end the way: they follow themselves.
    nxt = np.where(here, after - first, arcs)
    sums = np.where(here[:, None], own, 0)
    while (nxt[nxt] != nxt).any():
        sums = sums + sums[nxt]
        nxt = nxt[nxt]
    sums += own[nxt]
    out = {"node": node}
    for side, rows in (("in", slice(0, None, 2)), ("out", slice(1, None, 2))):
        to = after[nxt[rows]]
        out[f"{side}_to"] = pd.arrays.IntegerArray(to, to < 0)
        out |= {f"{side}_{s}": sums[rows, i] for i, s in enumerate(SUMS)}
    return pd.DataFrame(out)


def _to_the_end(ways: DataFrame) -> DataFrame:
    """Sums from each arc that enters a block to the end of the tour."""
    sides = [F.struct((F.col("node") * 2 + i).alias("arc"), F.col(f"{side}_to").alias("to"),
                      *[F.col(f"{side}_{s}").alias(s) for s in SUMS])
             for i, side in enumerate(("in", "out"))]
    entered = ways.select(F.explode(F.array("in_to", "out_to")).alias("arc")).distinct()
    reach = ways.select(F.inline(F.array(*sides))).join(entered, "arc", "left_semi").checkpoint()
    while reach.where("to IS NOT NULL").limit(1).count():
        beyond = reach.select(F.col("arc").alias("to"), F.col("to").alias("next"),
                              *[F.col(s).alias(f"more_{s}") for s in SUMS])
        reach = reach.join(beyond, "to", "left").select(
            "arc", F.col("next").alias("to"),
            *[(F.col(s) + F.coalesce(f"more_{s}", F.lit(0))).alias(s) for s in SUMS]).checkpoint()
    return reach.drop("to")


def _subtree_sums(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Leaves and savings of each node's subtree, and its place on the tour."""
    schema = "node long, " + ", ".join(f"{side}_{c} long" for side in ("in", "out")
                                       for c in ("to", *SUMS))
    ways = (nodes.groupBy(F.floor((F.col("node") - 1) / block_nodes))
            .applyInPandas(_followed, schema).checkpoint())
    reach = _to_the_end(ways)
    for side in ("in", "out"):
        rest = reach.select(F.col("arc").alias(f"{side}_to"),
                            *[F.col(s).alias(f"rest_{side}_{s}") for s in SUMS])
        ways = ways.join(rest, f"{side}_to", "left")
    sums = {(side, s): F.col(f"{side}_{s}") + F.coalesce(f"rest_{side}_{s}", F.lit(0))
            for side in ("in", "out") for s in SUMS}
    return ways.select("node", sums["in", "arcs"].alias("arcs_left"),
                       (sums["in", "leaves"] - sums["out", "leaves"]).alias("n_leaves"),
                       (sums["in", "saved"] - sums["out", "saved"]).alias("saved_tokens"))


# --- the trie -------------------------------------------------------------------

def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      block_nodes: int = 20_000) -> DataFrame:
    """The distinct openings of conversations, as nodes of a trie.

    ``turns`` has conv_id, turn, role and text. ``conversations`` may list ids
    (conv_id) of which some have no turns. Turns come in order of ``turn``, null
    first, and if that is equal in order of role and then in one that depends on
    the text only. A null role or text is an empty one; rows without a conv_id
    belong to no conversation. Without conversations there is no node.

    Returns per node: conv_id, the smallest member, and ``depth``, which
    together name it; parent_conv_id; n_convs, the conversations that begin so;
    n_children; n_leaves and saved_tokens over its subtree (the words of turns
    that need not be read again for each further member); ends_sha256, the
    SHA-256 of the ids that end there; and ``place`` in depth-first order.
    """
    prefixes = _prefixes(turns).checkpoint()
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    ids = ids.where(F.col("conv_id").isNotNull()).distinct()
    zero = F.lit(0).cast("long")
    at_root = {k: zero for k in KEY}
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                   *[F.lit(None).cast("long").alias(c) for c in ("parent_a", "parent_b")],
                   zero.alias("words")).where("n_convs > 0").withColumns(at_root)
    nodes = prefixes.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("parent_a", "parent_b", "words")]).unionByName(root)
    nodes, _ = with_dense_ids(nodes, ["conv_id", "depth"], "node")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"),
                           F.col("key_b").alias("parent_b"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = _with_next_arcs(nodes.join(parents, ["depth", "parent_a", "parent_b"], "left")) \
        .withColumn("leaf", (F.col("n_children") == 0).cast("long")) \
        .withColumn("own_saved", (F.col("n_convs") - 1) * F.col("words")).checkpoint()
    sums = _subtree_sums(nodes.select("node", "after_in", "after_out", "leaf", "own_saved"),
                         block_nodes)
    silent = ids.join(prefixes.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    ends = _digests_of_ends(prefixes.where("ends").select("conv_id", *KEY).unionByName(
        silent.withColumns(at_root)))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    arcs = F.lit(2 * nodes.count())
    return nodes.join(sums, "node").join(ends, KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"),
        (arcs - F.col("arcs_left")).alias("place"))
