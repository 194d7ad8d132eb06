"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per group, and the roots of the groups are the
leaves of a last tree. The digests of every third row or node are hashed
together, level by level. Of these levels only every fourth is stored. A proof
needs the nodes in between, too: each aligned subtree regenerates them from its
stored digests, emits the siblings along the path of every member, and drops
them again. A subtree has at most 81 members, so no group is too large.

A path is an array with one entry per level, from leaf to root: ``left`` and
``right`` are the joined digests that stand before and after the node in its run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcalens.llm.tables import written
from lcalens.operators.ordering import number_rows

FAN_OUT = 3
# Levels from one stored level to the next, and the nodes below one node that far up.
STORED_EVERY = 4
SUBTREE = FAN_OUT ** STORED_EVERY

PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in turn, each as its length in bytes, a colon and its text, or ``-`` if null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(v) for v in values]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from leaf to root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


@dataclass(frozen=True)
class Tree:
    """Stored levels of one tree per ``_group``, from the leaves up; the last has one node in each group."""

    levels: list[DataFrame]

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1].select("_group", F.col("digest").alias("_root"))


def _run_digests(nodes: Column) -> Column:
    """The digest of each run of nodes."""
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / FAN_OUT).cast("int") - 1)
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * FAN_OUT + 1, FAN_OUT), ""), 256))


def _subtrees(level: DataFrame, member: Column) -> DataFrame:
    """Each aligned subtree with its ``members`` in order and ``level0`` to ``level4``, the digests of its levels."""
    blocks = level.groupBy("_group", F.floor(F.col("_pos") / SUBTREE).alias("_block")).agg(
        F.sort_array(F.collect_list(F.struct("_pos", member.alias("member")))).alias("members"), F.max("_nodes").alias("_nodes")
    )
    blocks = blocks.withColumn("level0", F.transform("members", lambda m: m["member"]["digest"]))
    for i in range(STORED_EVERY):
        below = F.col(f"level{i}")
        # A level of one node is the root.
        blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("_nodes") > FAN_OUT ** i, _run_digests(below)).otherwise(below))
    return blocks


def _grow(leaves: DataFrame) -> Tree:
    levels = [leaves]
    most = leaves.agg(F.max("_nodes")).first()[0] or 0
    while most > 1:
        above = _subtrees(levels[-1], F.struct("digest")).select(
            "_group", F.col("_block").alias("_pos"), F.ceil(F.col("_nodes") / SUBTREE).alias("_nodes"),
            F.get(f"level{STORED_EVERY}", F.lit(0)).alias("digest"),
        )
        levels.append(written(above, "manifest-level"))
        most = -(-most // SUBTREE)
    return Tree(levels)


def _steps(place: Column) -> Column:
    """The part of a member's path that lies in its subtree."""
    steps = []
    for i in range(STORED_EVERY):
        node = F.floor(place / FAN_OUT ** i).cast("int")
        at = node % FAN_OUT
        left = F.array_join(F.slice(f"level{i}", node - at + 1, at), "")
        right = F.array_join(F.slice(f"level{i}", node + 2, FAN_OUT - 1 - at), "")
        steps.append(F.struct((F.col("_nodes") > FAN_OUT ** i).alias("real"), left.alias("left"), right.alias("right")))
    return F.transform(F.filter(F.array(*steps), lambda s: s["real"]), lambda s: F.struct(s["left"], s["right"]))


def _paths(tree: Tree, above: DataFrame) -> DataFrame:
    """All columns of the leaves, with ``path`` and what ``above`` adds to each ``_group``: the rest of its path, and more."""
    more = [c for c in above.columns if c not in ("_group", "path")]
    top = tree.levels[-1].join(above, "_group")
    for level in reversed(tree.levels[:-1]):
        parents = top.select("_group", F.col("_pos").alias("_block"), F.col("path").alias("_above"), *more)
        carried = [c for c in level.columns if c not in ("_group", "_pos", "_nodes")]
        members = F.transform("members", lambda m, i: F.struct(m["_pos"].alias("_pos"), m["member"].alias("member"), _steps(i).alias("steps")))
        top = (
            _subtrees(level, F.struct(*carried)).join(parents, ["_group", "_block"])
            .select("_group", "_above", *more, F.explode(members).alias("_m"))
            .select("_group", "_m._pos", "_m.member.*", F.concat("_m.steps", "_above").alias("path"), *more)
        )
    return top


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``_pos``, their place in their ``_group``, and ``_nodes``, the group's size."""
    placed = number_rows(rows, [F.col("_group"), *order], "_place")
    # Written, so that its size decides how it is joined.
    groups = written(placed.groupBy("_group").agg(F.min("_place").alias("_first"), F.count("*").alias("_nodes")), "manifest-groups")
    return placed.join(groups, "_group").withColumn("_pos", F.col("_place") - F.col("_first")).drop("_place", "_first")


def prove_rows(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, replacing columns of those names.

    ``digest`` is the row's own (see ``row_digest``). A group's rows are its
    leaves, in the order of the column ``order``, null first, then of their
    digests; so the manifest doesn't depend on how the table is stored.
    Groups stand in the order of their names' bytes, null first. Rows that
    repeat are leaves of their own. An empty table gives an empty result. The
    rows are sorted and exchanged, so leave texts out.
    """
    rows = rows.drop("subroot", "root", "path")
    # Sorts as the groups do, and is never null.
    name = F.concat(F.when(F.col(group).isNull(), "0").otherwise("1"), F.coalesce(F.col(group).cast("string"), F.lit("")))
    held = rows.select(name.alias("_group"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("_row"))
    leaves = _numbered(written(held, "manifest-leaves"), [F.col(f"_row.`{order}`").asc_nulls_first(), F.col("digest"), F.xxhash64("_row")])
    groups = _grow(leaves)
    subroots = groups.roots.select(F.lit("").alias("_group"), F.col("_root").alias("digest"), F.col("_group").alias("_name"))
    last = _grow(_numbered(subroots, [F.col("_name")]))
    above = _paths(last, last.roots.withColumn("path", F.array().cast(PATH)))
    above = written(above.select(F.col("_name").alias("_group"), "path", "_root", F.col("digest").alias("_subroot")), "manifest-groups")
    return _paths(groups, above).select("_row.*", F.col("_subroot").alias("subroot"), F.col("_root").alias("root"), "path")
