"""Link documents whose sets of word shingles have a high Jaccard similarity.

PartEnum signatures. Sets are banded by size. Within a band, similar sets
differ in at most k shingles. The shingle domain is split into groups of parts,
so many groups that in one of them at most one part differs; each subset of the
other parts gives a signature. Similar sets therefore share a signature.

Sets with a common signature are each compared with one hub of that signature.
Those that a hub does not link are compared among themselves by their few
differences from the hub, in blocks of bounded size. No pair is stored unless
it joins two groups, and no candidate is dropped, so no link is lost. Shingles
are compared by 32-bit hashes: two different ones that agree by chance, less
than one in a million, could only matter to a pair exactly at the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lcalens.llm.components import connected_components
from lcalens.llm.tables import written
from lcalens.llm.words import mix, shingles, word_chunks

LAST = (1 << 63) - 1
# Parts in a group, and how many of them may differ when the group still gives a signature.
PARTS, DIFFERING = 4, 1
# Fewest shingles behind a signature; passages that many documents share would match on less.
LEAST_SHINGLES = 2
# Groups beyond those that differences can spoil, as a share of these.
SPARE_GROUPS = 1 / 16
# Shingle differences held at once when the members of one hub are compared.
BLOCK_ELEMENTS = 1 << 19


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    A document's set holds its distinct runs of ``width`` words, A-Z taken as
    a-z; with fewer words, its whole word sequence is the only member. Two
    documents link when ``100 * |A and B| >= percent * |A or B|``, with
    ``percent`` at least 50. ``component_id`` is the smallest id reachable by
    links, the document's own included.

    Null, empty and blank texts have no shingles and link with nothing. Rows
    without an id may link but name no component; a component of such rows
    alone, or such a row by itself, has a null ``component_id``.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("rank"), F.col(text_col).alias("text"))
    prints = written(
        rows.mapInArrow(lambda b: _print_batches(b, width), "rank long, n_shingles long, node long"), "shingle-prints"
    )
    sets = prints.filter("node is not null").groupBy("node").agg(F.min("rank").alias("rank"))
    stars = written(
        rows.select("text").mapInArrow(
            lambda b: _signature_batches(b, width, percent, buckets),
            "bucket int, signature array<int>, more array<short>, node array<long>, length array<int>",
        ).groupBy("bucket").applyInArrow(_stars, "member long, hub long").distinct(),
        "candidates",
    )
    links = _links(rows, sets, stars, width, percent)
    roots = connected_components(links)
    named = sets.join(roots, "node", "left").select("node", "rank", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("rank").alias("component"))
    components = named.join(smallest, "root").select("node", "component")
    id_type = docs.schema[id_col].dataType
    known = lambda c: F.when(F.col(c) != LAST, F.col(c)).cast(id_type)
    return (
        prints.join(components, "node", "left").withColumn("component", F.coalesce("component", "rank"))
        .select(known("rank").alias(id_col), "n_shingles", known("component").alias("component_id"))
    )


def _links(rows: DataFrame, sets: DataFrame, stars: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between sets that join every component."""
    needed = stars.select(F.explode(F.array("member", "hub")).alias("node")).distinct().join(sets, "node")
    needed = needed.groupBy("rank").agg(F.collect_list("node").alias("nodes"))
    members = rows.join(needed, "rank").mapInArrow(lambda b: _set_batches(b, width), "node long, size int, shingles array<int>")
    members = members.dropDuplicates(["node"])
    compared = written(
        stars.join(members.select(F.col("node").alias("member"), "size", F.col("shingles").alias("own")), "member")
        .join(members.select(F.col("node").alias("hub"), F.col("size").alias("hub_size"), F.col("shingles").alias("center")), "hub")
        .mapInArrow(
            lambda b: _compare_batches(b, percent), "hub long, member long, linked boolean, size int, differences array<int>"
        ),
        "compared",
    )
    # Members that their hub does not link may still link with each other or with its other members.
    open_hubs = (
        compared.groupBy("hub")
        .agg(F.count("*").alias("n"), F.sum(F.size("differences").cast("long")).alias("total"), F.every("linked").alias("done"))
        .filter("n > 1 and not done").select("hub", F.ceil(F.col("total") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    )
    blocked = (
        compared.join(open_hubs, "hub")
        .withColumn("own_block", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int"))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("hub", "member", "linked", "size", "differences",
                F.least("own_block", "other_block").alias("low"), F.greatest("own_block", "other_block").alias("high"))
    )
    rest = blocked.groupBy("hub", "low", "high").applyInArrow(lambda t: _link_members(t, percent), "a long, b long")
    return compared.filter("linked").select(F.col("member").alias("a"), F.col("hub").alias("b")).union(rest)


def _rows_of(words, width: int):
    """Per row with shingles: row, set size, set fingerprint; and (row index, hash) of each shingle."""
    row, h = shingles(words, words.hashes(fold_case=True), width)
    rows, first, at, size = np.unique(row, return_index=True, return_inverse=True, return_counts=True)
    total = np.add.reduceat(mix(h, 4), first) if len(h) else h
    return rows, size, mix(total + size.astype(np.uint64), 5).view(np.int64), at, h


def _print_batches(batches: Iterator[pa.RecordBatch], width: int):
    for batch in batches:
        for words in word_chunks(batch.column("text")):
            rows, size, node, _, _ = _rows_of(words, width)
            n, nodes, known = np.zeros(len(words.counts), np.int64), np.zeros(len(words.counts), np.int64), np.zeros(len(words.counts), bool)
            n[rows], nodes[rows], known[rows] = size, node, True
            yield pa.RecordBatch.from_arrays(
                [batch.column("rank").slice(words.first_row, len(n)), pa.array(n), pa.array(nodes, mask=~known)],
                ["rank", "n_shingles", "node"],
            )


def signatures(size: np.ndarray, at: np.ndarray, h: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set index, signature) of sets given by their sizes and their members (set index, hash).

    Size bands end at powers of two. A set also signs for the next band when a
    partner that large could still be similar. Signatures of parts in which a
    set has no member are left out; a set for which too few groups remain
    signs with its smallest members instead, enough that any partner has one.
    """
    owners, values = [], []
    band = np.floor(np.log2(size)).astype(np.int64)
    for up in (0, 1):
        chosen = np.ones(len(size), bool) if up == 0 else size * 100 // percent >= 2 << band
        top = (2 << (band + up)) - 1
        differing = (100 - percent) * 2 * top // (100 + percent)
        chosen &= differing > 0
        sets = np.flatnonzero(chosen)
        if not len(sets):
            continue
        broken = differing[sets] // (DIFFERING + 1)
        groups = broken + 2 + (broken * SPARE_GROUPS).astype(np.int64)
        inside = chosen[at]
        own = (np.cumsum(chosen) - 1)[at[inside]]
        element = h[inside]
        base = np.cumsum(groups) - groups
        spread = mix(element, 6)
        group = (spread >> np.uint64(16)) % groups[own].astype(np.uint64)
        cell = (base[own] + group.astype(np.int64)) * PARTS + ((spread & np.uint64(0xFFFF)) % np.uint64(PARTS)).astype(np.int64)
        content = np.zeros(groups.sum() * PARTS, np.uint64)
        np.add.at(content, cell, mix(element, 7))
        filled = np.bincount(cell, minlength=len(content)).reshape(-1, PARTS)
        content = content.reshape(-1, PARTS)
        owner = np.repeat(np.arange(len(sets)), groups)
        label = (np.arange(len(owner)) - base[owner]).astype(np.uint64) + (top[sets][owner].astype(np.uint64) << np.uint64(24))
        empty_groups = np.zeros(len(sets), np.int64)
        some_empty = np.zeros(len(owner), bool)
        for j, kept in enumerate(combinations(range(PARTS), PARTS - DIFFERING)):
            kept = list(kept)
            full = filled[:, kept].sum(axis=1) >= LEAST_SHINGLES
            some_empty |= ~full
            owners.append(sets[owner[full]])
            values.append(mix(content[:, kept].sum(axis=1)[full] + mix(label[full], 8 + j), 9))
        np.add.at(empty_groups, owner, some_empty)
        short = np.zeros(len(size), bool)
        # No similar partner differs in more than this, which is less than the band allows for all but its largest sets.
        own_size = size[sets]
        own_differing = (100 - percent) * (own_size + np.minimum(own_size * 100 // percent, top[sets])) // (100 + percent)
        short[sets] = groups - own_differing // (DIFFERING + 1) <= empty_groups
        if short.any():
            own, element = at[short[at]], mix(h[short[at]], 10)
            order = np.lexsort((element, own))
            own, element = own[order], element[order]
            place = np.arange(len(own)) - np.searchsorted(own, own)
            prefix = place <= size[own] - -(-size[own] * percent // 100)
            owners.append(own[prefix])
            values.append(mix(element[prefix] + top[own[prefix]].astype(np.uint64), 11))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(owners), np.concatenate(values)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _signature_batches(batches: Iterator[pa.RecordBatch], width: int, percent: int, buckets: int):
    for batch in batches:
        nodes, found = [], []
        seen: set[int] = set()
        for words in word_chunks(batch.column("text")):
            _, size, node, at, h = _rows_of(words, width)
            # Copies of a set that this task has met need no second signing.
            fresh = np.zeros(len(node), bool)
            fresh[np.unique(node, return_index=True)[1]] = True
            fresh &= ~np.isin(node, np.fromiter(seen, np.int64, len(seen)))
            seen.update(node[fresh].tolist())
            inside = fresh[at]
            owner, signature = signatures(size[fresh], (np.cumsum(fresh) - 1)[at[inside]], h[inside], percent)
            nodes.append(node[fresh][owner])
            found.append(signature)
        if not found:
            continue
        node, signature = np.concatenate(nodes), np.concatenate(found)
        bucket = (signature % np.uint64(buckets)).astype(np.int32)
        order = np.lexsort((node, bucket))
        node, signature, bucket = node[order], signature[order], bucket[order]
        bounds = np.searchsorted(bucket, np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[b], bounds[b + 1])
            names, length = np.unique(node[part], return_counts=True)
            # With the bucket, 48 bits of a signature tell apart all that meet in it.
            low, more = (signature[part] >> np.uint64(32)).astype(np.uint32), (signature[part] >> np.uint64(16)).astype(np.uint16)
            lists = [low.view(np.int32), more.view(np.int16), names, length.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b], pa.int32()), *[_lists(x, np.array([0, len(x)])) for x in lists]],
                ["bucket", "signature", "more", "node", "length"],
            )


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in table.column(column).chunks])


def _stars(table: pa.Table) -> pa.Table:
    """For each signature of several sets: its hub, the set met most often, with every other set."""
    signature = _flat(table, "signature").astype(np.int64) << 16 | _flat(table, "more").view(np.uint16)
    node = np.repeat(_flat(table, "node"), _flat(table, "length"))
    order = np.lexsort((node, signature))
    signature, node = signature[order], node[order]
    new = np.ones(len(node), bool)
    new[1:] = (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(node)))
    signature, node = signature[first], node[first]
    order = np.lexsort((node, -times, signature))
    signature, node = signature[order], node[order]
    start = np.ones(len(node), bool)
    start[1:] = signature[1:] != signature[:-1]
    hub = node[np.flatnonzero(start)[np.cumsum(start) - 1]] if len(node) else node
    pairs = np.stack([node[~start], hub[~start]], axis=1)
    pairs = np.unique(pairs, axis=0) if len(pairs) else pairs
    return pa.table({"member": pairs[:, 0], "hub": pairs[:, 1]})


def _set_batches(batches: Iterator[pa.RecordBatch], width: int):
    for batch in batches:
        wanted = batch.column("nodes")
        for words in word_chunks(batch.column("text")):
            rows, size, node, _, h = _rows_of(words, width)
            bounds = np.append(0, np.cumsum(size))
            for row, name, a, b in zip(rows.tolist(), node.tolist(), bounds[:-1], bounds[1:]):
                if name in wanted[words.first_row + row].as_py():
                    short = np.unique((h[a:b] >> np.uint64(32)).astype(np.uint32)).view(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name]), pa.array([b - a], pa.int32()), _lists(short, np.array([0, len(short)]))],
                        ["node", "size", "shingles"],
                    )


def _similar(size_a, size_b, differing, percent: int):
    """100 * |A and B| >= percent * |A or B|, from the sizes and the number of differences."""
    return 100 * (size_a + size_b - differing) >= percent * (size_a + size_b + differing)


def _compare_batches(batches: Iterator[pa.RecordBatch], percent: int):
    for batch in batches:
        differences = [
            np.setxor1d(own.values.to_numpy(), center.values.to_numpy(), assume_unique=True)
            for own, center in zip(batch.column("own"), batch.column("center"))
        ]
        size, hub_size = (batch.column(c).to_numpy().astype(np.int64) for c in ("size", "hub_size"))
        linked = _similar(size, hub_size, np.array([len(d) for d in differences], np.int64), percent)
        bounds = np.append(0, np.cumsum([len(d) for d in differences]))
        flat = np.concatenate(differences) if differences else np.zeros(0, np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("hub"), batch.column("member"), pa.array(linked, pa.bool_()), batch.column("size"), _lists(flat, bounds)],
            ["hub", "member", "linked", "size", "differences"],
        )


def _link_members(table: pa.Table, percent: int) -> pa.Table:
    """Links that join members of one hub, found from their differences from it."""
    node, linked, size = (table.column(c).to_numpy() for c in ("member", "linked", "size"))
    length = np.concatenate([c.value_lengths().to_numpy() for c in table.column("differences").chunks])
    element, owner = _flat(table, "differences"), np.repeat(np.arange(len(node)), length)
    _, element, times = np.unique(element, return_inverse=True, return_counts=True)
    order = np.argsort(element, kind="stable")
    postings, begin = owner[order], np.cumsum(times) - times
    own_begin = np.cumsum(length) - length
    group = np.where(linked, -1, np.arange(len(node)))
    for a in np.flatnonzero(~linked):
        mine = element[own_begin[a]: own_begin[a] + length[a]]
        mine = mine[times[mine] > 1]
        n = times[mine]
        at = np.repeat(begin[mine] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(postings[at], minlength=len(node))
        near = _similar(size[a], size, length[a] + length - 2 * common, percent)
        near[a] = True
        groups = np.unique(group[near])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    _, first, at = np.unique(group, return_index=True, return_inverse=True)
    joined = (first[at] != np.arange(len(node))) & ~linked
    return pa.table({"a": node[joined], "b": node[first[at][joined]]})
