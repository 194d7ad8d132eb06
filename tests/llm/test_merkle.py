"""The manifest against one built with plain lists, on documents that the test makes up."""

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from lcalens.llm.merkle import fold, prove_rows, row_digest
from lcalens.llm.queries import document_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars) -> str:
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each node its siblings before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i: i + 3] for i in range(0, len(nodes), 3)]
        for leaf, place in enumerate(at):
            run, k = runs[place // 3], place % 3
            paths[leaf].append((run[:k], run[k + 1:]))
        nodes, at = [sha(*run) for run in runs], [place // 3 for place in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(*r))):
        groups.setdefault(row[3], []).append(row)
    trees = {name: climb([leaf_of(*r) for r in members]) for name, members in groups.items()}
    root, above = climb([tree[0] for tree in trees.values()])
    out = {}
    for (name, members), top in zip(groups.items(), above):
        for row, path in zip(members, trees[name][1]):
            steps = path + top
            text = row[1]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and text is not None:
                text = text.replace("\n", "")
            node = leaf_of(row[0], text, *row[2:])
            for before, after in steps:
                node = sha(*before, node, *after)
            proof = sha(*(d for before, after in steps for d in before + after))
            out.setdefault((row[0], leaf_of(*row)), []).append((trees[name][0], root, proof, node, node == root))
    return {key: sorted(found) for key, found in out.items()}


def documents() -> list[tuple]:
    # 300 documents of one source pass a stored level; the others end below, at and just above one.
    sizes = {"big": 300, None: 81, "Ä": 82, "z": 3, "one": 1, "": 10}
    names = [name for name, n in sizes.items() for _ in range(n)]
    rows = [(i * 7 % 1000, f"line {i}\nline é\n" if i % 3 else f"no break {i}", "xx", s, i) for i, s in enumerate(names)]
    return rows + [(5000, None, None, "z", None), (5001, "", "", "z", 0)]


@pytest.mark.parametrize("rows", [documents(), documents()[:1], documents()[:2]], ids=["many", "one", "two"])
def test_proofs_agree_with_plain_trees(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(os.path.join(scratch, "documents.parquet"))
    found = document_proofs(spark, scratch)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {(r[0], r[1]): [tuple(r[2:])] for r in found.collect()} == expected(rows)


def test_repeated_rows_null_ids_and_clashing_names(spark):
    rows = [(1, "a", "xx", "s", 1)] * 3 + [(None, "b", "xx", "s", 1), (1, "c", "xx", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"path": F.lit(1), "root": F.lit(2), "digest": F.lit(3), "member": F.lit(4)})
    docs = docs.withColumn("leaf", row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]))
    proven = prove_rows(docs, "leaf", group="source", order="doc_id")
    found = proven.select("doc_id", "leaf", "root", fold(F.col("leaf"), F.col("path")).alias("folded"), "digest", "member").collect()
    assert len(found) == 5
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {expected(rows)[(None, leaf_of(*rows[3]))][0][1]}
    assert {(r["digest"], r["member"]) for r in found} == {(3, 4)}


def test_an_empty_table_has_no_proofs(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    assert document_proofs(spark, scratch).collect() == []
