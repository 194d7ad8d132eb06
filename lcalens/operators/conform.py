"""Conform raw disclosure rows to the typed filing schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcalens.functions.parsing import null_tokens_to_null, parse_date, parse_number
from lcalens.schema import DATE_FIELDS, NUMBER_FIELDS, TARGET_FIELDS


def typed_field(name: str, c: Column | None = None) -> Column:
    """One filing field at its declared type, parsed leniently from cell text."""
    src = F.col(name) if c is None else c
    if name in DATE_FIELDS:
        return parse_date(src).alias(name)
    if name in NUMBER_FIELDS:
        return parse_number(src).alias(name)
    return null_tokens_to_null(src).alias(name)


def typed_fields(df: DataFrame, keep: list[str], fields: list[str]) -> DataFrame:
    """Project ``keep`` and ``fields`` typed."""
    return df.select(*keep, *[typed_field(f) for f in fields])


def parsed_dates(raw: DataFrame) -> DataFrame:
    """``row_id`` and the five date fields parsed into ``timestamp_ntz``."""
    return typed_fields(raw, ["row_id"], DATE_FIELDS)


def parsed_numbers(raw: DataFrame) -> DataFrame:
    """``row_id`` and the eleven numeric fields parsed into doubles."""
    return typed_fields(raw, ["row_id"], NUMBER_FIELDS)


def load_order_table(sources: DataFrame) -> DataFrame:
    """``source_tag`` and ``load_order`` of the load list."""
    return sources.select("source_tag", F.col("load_order").cast("int").alias("load_order"))


def with_load_order(raw: DataFrame, sources: DataFrame, order: DataFrame | None = None) -> DataFrame:
    """Attach each row's file position from the load list.

    The load list has one row per quarterly file, so Spark sends it to every
    task as long as its files are small, and the raw rows are not shuffled.
    ``order`` from ``load_order_table`` may be reused. Rows of a file missing
    from the list stay, with a null position, which loses ties to listed files.
    """
    return raw.join(order if order is not None else load_order_table(sources), "source_tag", "left")


def conform_rows(raw: DataFrame, sources: DataFrame, order: DataFrame | None = None) -> DataFrame:
    """Every raw row conformed and tagged, duplicates kept.

    Columns: ``row_id``, ``source`` (file tag), ``load_order`` and the 38
    filing fields typed: text as written with null tokens made null, dates and
    numbers parsed. Extra fields are dropped.
    """
    tagged = with_load_order(raw, sources, order).withColumnRenamed("source_tag", "source")
    return typed_fields(tagged, ["row_id", "source", "load_order"], TARGET_FIELDS)


# Fields the version ranking reads; every other field can stay text until a row has won.
RANKING_FIELDS = ["case_number", "decision_date", "received_date"]


def conform_for_ranking(raw: DataFrame, sources: DataFrame, order: DataFrame | None = None) -> DataFrame:
    """Tagged rows with the ranking fields typed and every other filing field still as text.

    Parsing the remaining fields after deduplication (``conform_rest``) skips
    the rows that lose and keeps the stage before the shuffle small.
    """
    return type_ranking_fields(with_load_order(raw, sources, order))


def type_ranking_fields(rows: DataFrame) -> DataFrame:
    """``conform_for_ranking`` for rows that carry their ``load_order`` already."""
    tagged = rows.withColumnRenamed("source_tag", "source")
    rest = [f for f in TARGET_FIELDS if f not in RANKING_FIELDS]
    return typed_fields(tagged, ["row_id", "source", "load_order", *rest], RANKING_FIELDS)


def conform_rest(rows: DataFrame) -> DataFrame:
    """Type the filing fields that ``conform_for_ranking`` left as text."""
    rest = [f for f in TARGET_FIELDS if f not in RANKING_FIELDS]
    keep = [c for c in rows.columns if c not in rest]
    return typed_fields(rows, keep, rest)
