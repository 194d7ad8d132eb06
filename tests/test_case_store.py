"""The case store after each file, against cleaning all rows that arrived so far at once."""

from pyspark.sql import functions as F

from lcalens.operators.conform import conform_rows
from lcalens.operators.dedup import latest_versions
from lcalens.operators.enrich import to_clean
from lcalens.plans.audit import quarantine_of
from lcalens.sources.tables import read_disclosures, read_sources
from lcalens.streaming.upsert import CaseStore, _key_figures, in_enough_parts
from tests.compare import rows_of_spark


def rows(frame):
    return sorted(rows_of_spark(frame), key=repr)


def test_store_equals_cleaning_everything_at_once(spark, sf0001, scratch):
    raw = read_disclosures(spark, sf0001, extra=True)
    # One file is missing from the load list.
    sources = read_sources(spark, sf0001).where("load_order != 7")
    # Parts of all files, so that most cases meet an earlier version; the last part is small.
    part = F.when(F.col("row_id") % 50 == 0, 3).otherwise(F.pmod(F.hash("row_id"), F.lit(3)))
    store = CaseStore(spark, scratch, sources)
    for batch in range(4):
        store.apply(raw.where(part == batch), batch)
    # The second part doubled the store, which called for a full copy; the others only add to it.
    commit = store.last_commit()
    assert commit.full == 1 and list(commit.since) == [2, 3] and 0 < commit.replaced < commit.pending
    expected = rows(to_clean(latest_versions(conform_rows(raw.drop("secondary_entity", "agent_firm_name"), sources))))
    assert rows(store.clean()) == expected and commit.cases == len(expected)
    # A batch that failed before its commit, or that runs twice, leaves the same store.
    store.apply(raw.where(part == 3), 3)
    again = CaseStore(spark, scratch, sources)
    assert again.last_commit() == commit and rows(again.clean()) == expected


def test_a_file_in_one_part_is_dealt_over_all_cores(spark, sf0001, scratch):
    raw = read_disclosures(spark, sf0001, extra=True).coalesce(1)
    dealt = in_enough_parts(raw, f"{scratch}/raw")
    assert dealt.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert rows(dealt) == rows(raw)


def test_cells_that_do_not_parse_are_kept_as_written(spark, sf0001, scratch):
    raw = read_disclosures(spark, sf0001, extra=True)
    store = CaseStore(spark, scratch, read_sources(spark, sf0001))
    store.apply(raw, 0)
    assert rows(store.quarantine()) == rows(quarantine_of(raw)) != []


def test_versions_are_stored_with_their_key_figures(spark, sf0001, scratch):
    raw = read_disclosures(spark, sf0001, extra=True)
    store = CaseStore(spark, scratch, read_sources(spark, sf0001))
    for batch in range(2):
        store.apply(raw.where(F.pmod(F.hash("row_id"), F.lit(2)) == batch), batch)
    for table in ("changes", "cases"):
        stored = spark.read.parquet(f"{scratch}/{table}")
        assert stored.count() > 0 and stored.where(~F.col("figures").eqNullSafe(_key_figures())).count() == 0
    assert "figures" not in store.state().columns
