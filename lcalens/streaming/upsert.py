"""Incremental ingest of quarterly files as they are released.

Releases arrive as a Structured Streaming source: one small row per quarterly
file, which names the folder of its raw rows. Each micro-batch merges one file
into a case store:

* its cells are parsed once, by all tasks, however few parts the file has;
* the file's unparseable cells and its audit row are written first;
* its rows are ranked with the stored versions of the same cases by the rule
  of the batch ingest, and only cases that the file adds or changes are
  written, each with its key figures and those of the version it replaces, so
  that stored versions need not be worked out again for every later file;
* these changes are turned into count changes for the monthly trend and the
  yearly figures;
* a one-row commit record is written last.

The current table is the last full copy and the changes since. When those
changes reach half of the stored cases, they are folded into a new full copy,
so the work of writing stays in proportion to the rows that arrive.

Every write of batch ``b`` goes to a folder keyed by ``b`` and is
overwritten when Spark re-runs that batch after a failure, and each batch
reads what the last committed batch before it names, so a restart resumes
after the last finished file without losing or doubling rows. A file that
arrives again changes nothing: its rows either already won or lose again. The
winner rule is a total order, so the result does not depend on the order in
which files arrive and equals the batch ingest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lcalens.functions import calendar as cal
from lcalens.functions.text import norm_text
from lcalens.functions.wages import annualize_wage
from lcalens.operators.conform import load_order_table, with_load_order
from lcalens.operators.dedup import best_ranks, latest_stored_versions, pick_versions, with_rank
from lcalens.operators.enrich import to_clean
from lcalens.operators.stats import medians_of_counts
from lcalens.plans.audit import checked_rows, file_counts_of, quarantined_cells
from lcalens.runtime import scratch_dir
from lcalens.schema import EXTRA_RAW_FIELDS, PRIMARY_DATE_ORDER, RAW_SCHEMA, TARGET_FIELDS
from lcalens.sources.files import drop_staging

RELEASE_SCHEMA = "path string"
_ROWS_SCHEMA = T.StructType([T.StructField(f.name, f.dataType) for f in RAW_SCHEMA.fields])
# ``full`` is the batch of the last full copy, ``since`` the batches whose changes apply to it, ``pending`` their rows.
_COMMIT_SCHEMA = (
    "batch_id long, sources array<string>, incoming long, inserted long, replaced long, cases long, "
    "full long, since array<long>, pending long"
)


class CaseStore:
    """A folder holding the case store and the tables kept current beside it."""

    def __init__(self, spark: SparkSession, root: str, sources: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sources = sources
        self._order = load_order_table(sources)

    # ---- layout ----------------------------------------------------------------

    def _path(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if batch_id is None else f"{base}/batch={batch_id:08d}"

    def commits(self) -> DataFrame:
        """One row per committed batch: tags, incoming rows, inserted and replaced cases, stored cases."""
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._path("commits"))
        except AnalysisException as err:
            # No batch has committed yet.
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], _COMMIT_SCHEMA)
            raise

    def last_commit(self, before: int | None = None) -> Row | None:
        """The record of the last committed batch (optionally strictly before ``before``)."""
        found = self.commits() if before is None else self.commits().where(F.col("batch_id") < before)
        return found.orderBy(F.col("batch_id").desc()).first()

    def _current(self) -> Row:
        commit = self.last_commit()
        if commit is None:
            raise RuntimeError(f"no committed batch in {self.root}")
        return commit

    def _parts(self, full_table: str, change_table: str, commit: Row) -> DataFrame:
        """Rows of the full copy and of all changes since."""
        paths = [self._path(change_table, b) for b in commit.since]
        changes = self.spark.read.parquet(*paths) if paths else None
        if commit.full is None:
            return changes
        full = self.spark.read.parquet(self._path(full_table, commit.full))
        return full if changes is None else full.unionByName(changes.select(*full.columns))

    # ---- reading the current tables ------------------------------------------

    def _state(self, commit: Row) -> DataFrame:
        return latest_stored_versions(self._parts("cases", "changes", commit)).drop("figures", "replaced")

    def _totals(self, commit: Row) -> DataFrame:
        parts = self._parts("totals", "count_changes", commit)
        return parts.groupBy(*[c for c in parts.columns if c != "n"]).agg(F.sum("n").alias("n")).where("n != 0")

    def state(self) -> DataFrame:
        """Current winning raw rows (conformed), one per case."""
        return self._state(self._current())

    def clean(self) -> DataFrame:
        """The current clean table, with the columns of the batch ingest."""
        return to_clean(self.state())

    def _counts(self, kind: str) -> DataFrame:
        return self._totals(self._current()).where(F.col("kind") == kind)

    def monthly_trend(self) -> DataFrame:
        return (
            self._counts("trend")
            .select("received_month", cal.month_start("received_month").alias("month_start"),
                    F.col("n").cast("long").alias("filings"))
            .orderBy("month_start")
        )

    def year_kpis(self) -> DataFrame:
        """Filings, distinct employers and exact median wage per (mode, year), from the count tables."""
        filings = self._counts("year_filings")
        employers = self._counts("year_employers").groupBy("mode", "year").agg(F.count(F.lit(1)).alias("employers"))
        medians = medians_of_counts(self._counts("year_wages"), ["mode", "year"], "wage")
        return (
            filings.join(employers, ["mode", "year"], "left").join(medians, ["mode", "year"], "left")
            .select("mode", F.col("year").cast("int"), F.col("n").cast("long").alias("filings"),
                    F.coalesce(F.col("employers"), F.lit(0)).cast("long").alias("employers"),
                    F.col("median").alias("median_wage"), F.col("median").cast("long").alias("median_wage_whole"))
        )

    def source_audit(self) -> DataFrame:
        """Per-file audit rows as written on arrival, with ``won`` from the current store."""
        audit = self.spark.read.parquet(self._path("audit"))
        latest = Window.partitionBy("source_tag").orderBy(F.col("batch_id").desc())
        per_file = audit.withColumn("_r", F.row_number().over(latest)).where("_r = 1")
        won = self.state().groupBy(F.col("source").alias("source_tag")).agg(F.count(F.lit(1)).alias("won_now"))
        files = self.sources.select("source_tag", F.col("load_order").cast("int").alias("load_order"))
        counts = ["rows", "null_keys", "distinct_keys", "repeated_rows", "bad_dates", "bad_wages"]
        return (
            files.join(per_file.drop("load_order"), "source_tag", "left").join(won, "source_tag", "left")
            .select("source_tag", "load_order",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce(F.col("won_now"), F.lit(0)).cast("long").alias("won"))
        )

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self._path("quarantine")).drop("batch")

    # ---- merging one batch -----------------------------------------------------

    def apply_release(self, releases: DataFrame, batch_id: int) -> None:
        """Merge the files that a micro-batch of releases names."""
        paths = [r.path for r in releases.select("path").distinct().collect()]
        self.apply(self.spark.read.schema(_ROWS_SCHEMA).parquet(*paths), batch_id)

    def apply(self, raw: DataFrame, batch_id: int) -> None:
        """Merge raw rows into the store; ``raw`` is read several times. Running a batch again gives the same store."""
        raw = raw.select("row_id", "source_tag", *TARGET_FIELDS, *EXTRA_RAW_FIELDS)
        staging = scratch_dir(self.spark, "arrived")
        raw = in_enough_parts(raw, f"{staging}/raw")
        checked_rows(raw).write.parquet(f"{staging}/checked")
        checked = self.spark.read.parquet(f"{staging}/checked")

        # 1. quarantine and audit of the file, before it is merged
        quarantined_cells(checked).write.mode("overwrite").parquet(self._path("quarantine", batch_id))
        file_counts_of(raw, checked).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            self._path("audit", batch_id))

        # 2. cases that the file adds or changes
        before = self.last_commit(before=batch_id)
        self._changes(checked, before).write.mode("overwrite").parquet(self._path("changes", batch_id))
        changes = self.spark.read.parquet(self._path("changes", batch_id))
        _count_changes(changes).write.mode("overwrite").parquet(self._path("count_changes", batch_id))

        # 3. a new full copy, once the changes since the last one are half of the store
        arrived = self.spark.read.parquet(self._path("audit", batch_id)).select("source_tag", "rows").collect()
        inserted, replaced = changes.agg(F.count_if(F.col("replaced").isNull()), F.count("replaced")).first()
        commit = Row(
            batch_id=batch_id, sources=sorted(a.source_tag for a in arrived if a.source_tag is not None),
            incoming=sum(a.rows for a in arrived), inserted=inserted, replaced=replaced,
            cases=inserted + (before.cases if before else 0), full=before.full if before else None,
            since=[*(before.since if before else []), batch_id], pending=inserted + replaced + (before.pending if before else 0),
        )
        if before is not None and 2 * commit.pending >= commit.cases:
            latest_stored_versions(self._parts("cases", "changes", commit)).drop("replaced").write.mode("overwrite").parquet(
                self._path("cases", batch_id))
            self._totals(commit).write.mode("overwrite").parquet(self._path("totals", batch_id))
            commit = Row(**{**commit.asDict(), "full": batch_id, "since": [], "pending": 0})

        # 4. commit record, written last
        self.spark.createDataFrame([commit], _COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self._path("commits", batch_id))
        drop_staging(self.spark, staging)

    def _changes(self, checked: DataFrame, before: Row | None) -> DataFrame:
        """The file's winning rows that beat the stored version of their case, with ``figures`` and, of that version, ``replaced``."""
        arrived = with_load_order(checked, self.sources, self._order).select(
            "row_id", F.col("source_tag").alias("source"), "load_order", *TARGET_FIELDS)
        best = best_ranks(with_rank(arrived, "_rank"))
        if before is None:
            return pick_versions(arrived, best).withColumn("figures", _key_figures()).withColumn("replaced", F.when(F.lit(False), F.col("figures")))
        # Only keys and key figures of the stored versions are moved to the arriving cases.
        stored = with_rank(self._parts("cases", "changes", before), "_rank").select(
            F.col("case_number").alias("_case"), F.struct("_rank", "figures").alias("_stored"))
        met = best.hint("shuffle_hash").join(stored, best["case_number"].eqNullSafe(stored["_case"]), "left").groupBy("case_number", "_rank").agg(
            F.max("_stored").alias("_stored"))
        newer = met.where(F.col("_stored").isNull() | (F.col("_rank") > F.col("_stored._rank")))
        return pick_versions(arrived, newer.select("case_number", "_rank", F.col("_stored.figures").alias("replaced"))).withColumn(
            "figures", _key_figures())


def in_enough_parts(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` in a part for every core at least; those in fewer parts, which would leave cores idle, are stored anew in ``path``."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= cores:
        return rows
    rows.repartition(cores, "row_id").write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _key_figures() -> Column:
    """What the monthly trend and the yearly figures count of a filing."""
    date = cal.primary_date(*PRIMARY_DATE_ORDER)
    return F.struct(
        cal.month_key(date).alias("month"),
        cal.calendar_year(date).cast("int").alias("calendar"),
        cal.fiscal_year(date).cast("int").alias("fiscal"),
        norm_text("employer_name").alias("employer"),
        annualize_wage("wage_rate_of_pay_from", "wage_unit_of_pay").alias("wage"),
    )


def _count_changes(changes: DataFrame) -> DataFrame:
    """Count changes of every kind: +1 for the figures of each new version, -1 for those of the one it replaces.

    All kinds share the columns kind, received_month, mode, year,
    employer_name_norm, wage and n, so that one table holds them.
    """
    def entry(kind: str, month=None, mode=None, year=None, employer=None, wage=None) -> Column:
        typed = {
            "kind": (F.lit(kind), "string"), "received_month": (month, "string"), "mode": (F.lit(mode), "string"),
            "year": (year, "int"), "employer_name_norm": (employer, "string"), "wage": (wage, "double"),
        }
        return F.struct(*[(F.lit(None) if c is None else c).cast(t).alias(name) for name, (c, t) in typed.items()])

    signed = changes.select(F.explode(F.array(
        F.struct(F.lit(1).cast("long").alias("n"), F.col("figures").alias("of")),
        F.struct(F.lit(-1).cast("long").alias("n"), F.col("replaced").alias("of")),
    )).alias("side")).select("side.n", "side.of").where("of is not null")
    entries = [entry("trend", month=F.col("of.month"))]
    for mode in ("calendar", "fiscal"):
        year = F.col(f"of.{mode}")
        entries += [
            entry("year_filings", mode=mode, year=year),
            entry("year_employers", mode=mode, year=year, employer=F.col("of.employer")),
            entry("year_wages", mode=mode, year=year, wage=F.col("of.wage")),
        ]
    counted = signed.select("n", F.explode(F.array(*entries)).alias("entry")).select("entry.*", "n").where(
        "if(kind = 'trend', received_month is not null, year is not null) and (kind != 'year_wages' or wage is not null)")
    return counted.groupBy(*[c for c in counted.columns if c != "n"]).agg(F.sum("n").alias("n")).where("n != 0")


def start_release_stream(releases: DataFrame, store: CaseStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that merges every released file into ``store``.

    ``releases`` has one row per file, with the ``path`` of the folder that
    holds its raw rows; read it one row per trigger to merge file by file.
    """
    writer = releases.writeStream.foreachBatch(store.apply_release).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
