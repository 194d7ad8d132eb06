"""Pick the version that represents each case.

A case is refiled in later quarterly files, so one ``case_number`` has several
raw rows. Recency of a row is its decision date, else its received date. By
default the winner is an undated row if the case has one (undated rows sort
after dated ones and the last row in that order represents the case), else
the most recent; ties go to the later file in the load list, then the later row.
Rows without a case number form one group. The strict variant lets dated rows
win and drops rows without a case number.

The per-case summary is an aggregate with map-side combine. The full-row
winner comes in two forms. ``latest_versions`` reads its input once and uses a
ranking window whose ``rank = 1`` filter Catalyst turns into a partial group
limit before the shuffle, so even a case number holding a large share of all
rows reaches the final task as one row per map task; whole rows are sorted for
it. ``latest_stored_versions`` is for tables that can be read twice: only keys
are sorted, and whole rows are moved once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def recency() -> Column:
    """Decision date, else received date."""
    return F.coalesce(F.col("decision_date"), F.col("received_date"))


def _order(strict: bool) -> list[Column]:
    r = F.col("_recency")
    head = [r.desc_nulls_last()] if strict else [r.isNull().desc(), r.desc()]
    return head + [F.col("load_order").desc(), F.col("row_id").desc()]


def _rank_key(strict: bool, r: Column | None = None) -> Column:
    # Struct compared field by field; the greatest struct is the winner.
    r = F.col("_recency") if r is None else r
    flag = r.isNotNull() if strict else r.isNull()
    return F.struct(flag.alias("f"), r.alias("r"), F.col("load_order").alias("l"), F.col("row_id").alias("i"))


def _prepare(rows: DataFrame, strict: bool) -> DataFrame:
    rows = rows.withColumn("_recency", recency())
    if strict:
        rows = rows.where(F.col("case_number").isNotNull())
    return rows


def latest_versions(rows: DataFrame, strict: bool = False) -> DataFrame:
    """The winning row of every case, with all of its columns.

    ``rows`` must carry ``case_number``, ``decision_date``, ``received_date``,
    ``load_order`` and ``row_id``.
    """
    w = Window.partitionBy("case_number").orderBy(*_order(strict))
    return (
        _prepare(rows, strict)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank", "_recency")
    )


def with_rank(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a value that orders the versions of a case; the one with the greatest represents it."""
    return _prepare(rows, strict=False).withColumn(name, _rank_key(strict=False)).drop("_recency")


def best_ranks(ranked: DataFrame) -> DataFrame:
    """``case_number`` and the greatest ``_rank`` of its versions."""
    return ranked.groupBy("case_number").agg(F.max("_rank").alias("_rank"))


def pick_versions(rows: DataFrame, picked: DataFrame) -> DataFrame:
    """The rows whose case and rank are in ``picked`` (``case_number``, ``_rank``), with its other columns.

    A rank holds the row's own id, so a case with very many versions is spread
    over all tasks. Only ``picked`` is held in memory; rows are not sorted.
    """
    key = F.struct(F.col("case_number"), _rank_key(False, recency()).alias("_rank"))
    others = [c for c in picked.columns if c not in ("case_number", "_rank")]
    wanted = picked.select(F.struct("case_number", "_rank").alias("_key"), *others).hint("shuffle_hash")
    return rows.join(wanted, key == F.col("_key")).drop("_key")


def latest_stored_versions(rows: DataFrame) -> DataFrame:
    """``latest_versions`` of a table that is cheap to read twice and holds no ``row_id`` twice in a file."""
    return pick_versions(rows, best_ranks(with_rank(rows, "_rank")))


def version_summary(rows: DataFrame, strict: bool = False) -> DataFrame:
    """One row per case: ``case_number``, winner ``row_id`` and ``source_tag``, ``versions``."""
    key = _rank_key(strict)
    best = F.max(F.struct(key.alias("k"), F.col("source").alias("source_tag")))
    return (
        _prepare(rows, strict)
        .groupBy("case_number")
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("versions"))
        .select(
            "case_number",
            F.col("_best.k.i").alias("row_id"),
            F.col("_best.source_tag").alias("source_tag"),
            "versions",
        )
    )


def superseded(rows: DataFrame) -> DataFrame:
    """Every row that loses to another version of its case, with the row that replaced it.

    The per-case winners are aggregated first (one row per case) and joined
    back null-safely on ``case_number``; adaptive execution splits a hot case
    on the raw side of that join.
    """
    winners = version_summary(rows).select(
        F.col("case_number").alias("_case"),
        F.col("row_id").alias("winner_row_id"),
        F.col("source_tag").alias("winner_source_tag"),
    )
    prepared = _prepare(rows, strict=False)
    return (
        prepared.join(winners, prepared["case_number"].eqNullSafe(winners["_case"]))
        .where(F.col("row_id") != F.col("winner_row_id"))
        .select(
            "row_id",
            F.col("source").alias("source_tag"),
            "case_number",
            "winner_row_id",
            "winner_source_tag",
            F.col("_recency").cast("timestamp_ntz").alias("recency"),
        )
    )


def revision_history(rows: DataFrame) -> DataFrame:
    """Summary of every case filed more than once (the null-key group included)."""
    key = _rank_key(strict=False)
    best = F.max(F.struct(key.alias("k"), F.col("source").alias("s"), F.col("case_status").alias("st")))
    order = F.struct(F.col("load_order"), F.col("source"))
    return (
        _prepare(rows, strict=False)
        .groupBy("case_number")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.size(F.collect_set("source")).cast("long").alias("files"),
            F.min(order).alias("_first"),
            F.max(order).alias("_last"),
            best.alias("_best"),
            F.array_sort(F.collect_set("case_status")).alias("statuses"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "case_number",
            "versions",
            "files",
            F.col("_first.source").alias("first_source"),
            F.col("_last.source").alias("last_source"),
            F.col("_best.s").alias("winner_source"),
            F.col("_best.st").alias("winner_status"),
            "statuses",
        )
    )


def release_changes(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Cases that each file adds or revises when files are loaded one by one, with the fields that change.

    Each file's best version of a case is found first, so a case has at most
    one row per file when its versions are put in order. A file that only
    repeats what is known gives no row.
    """
    best = F.max(F.struct("_rank", *fields)).alias("_best")
    per_file = with_rank(rows, "_rank").groupBy("case_number", "source", "load_order").agg(best)
    files = Window.partitionBy("case_number").orderBy("load_order", "source")
    shown = per_file.select(
        "case_number", "source", "load_order",
        F.max("_best").over(files.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.max("_best").over(files.rowsBetween(Window.unboundedPreceding, 0)).alias("_after"),
    )
    added = F.col("_before").isNull()
    changed = F.array_compact(F.array(*[
        F.when(~added & ~F.col(f"_before.{f}").eqNullSafe(F.col(f"_after.{f}")), F.lit(f)) for f in sorted(fields)
    ]))
    return shown.select(
        F.col("source").alias("source_tag"), "load_order", "case_number",
        F.when(added, "added").otherwise("revised").alias("change"), changed.alias("changed_fields"),
    ).where((F.col("change") == "added") | (F.size("changed_fields") > 0))
