"""Exact medians against Spark's own on groups of every kind, and that no group is put in order as a whole."""

import random
import statistics

from pyspark.sql import functions as F

from lcalens.operators.stats import counts_below, grouped_medians, medians_of_counts, value_counts, value_range


def test_medians_equal_plain_medians(spark):
    draw = random.Random(4)
    groups = {
        "odd": [draw.lognormvariate(11, 0.5) for _ in range(1001)],
        "even": [draw.lognormvariate(11, 0.5) for _ in range(1000)],
        "one": [5.0], "two": [1.0, 4.0], "none": [], None: [3.0, 3.0, 9.0],
        # The two middle values lie in ranges far apart, with an empty stretch between.
        "gap": [1.0] * 50 + [1e9] * 50,
        "signs": [-1e6, -0.25, 0.0, 0.25, 1e6, -3.0], "absurd": [0.0, 1.0, 12345678.0 * 2080, 70000.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    found = {r["g"]: r for r in grouped_medians(df, ["g"], "v", "m", {"high": F.col("v") > 10}).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert (found[g]["rows"], found[g]["values"]) == (len(values) + 1, len(values))
        assert found[g]["m"] == (statistics.median(values) if values else None)
        assert found[g]["high"] == sum(v > 10 for v in values)
    assert grouped_medians(df.limit(0), ["g"], "v").collect() == []


def test_ranges_follow_the_order_of_values_and_are_narrow(spark):
    values = [-1e12, -5.0, -1e-9, 0.0, 1e-9, 0.5, 1.0, *[60_000 + i / 4 for i in range(40_000)], 1e12]
    ranges = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(value_range(F.col("v"))).collect()]
    assert ranges == sorted(ranges)
    widest = max(ranges.count(r) for r in set(ranges[7:-1]))
    assert widest <= 40_000 * 0.02


def test_no_window_covers_all_values_of_a_group(spark):
    df = spark.range(100).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
    plan = grouped_medians(df, ["g"], "v")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # Windows over a whole group see one row per range; the one over values sees a single range.
    assert windows and all("v#" not in w or "_range#" in w.split("windowspecdefinition")[1] for w in windows), windows


def test_smaller_values_are_counted_across_and_inside_ranges(spark):
    draw = random.Random(5)
    groups = {"close": [50_000 + draw.randrange(200) / 4 for _ in range(500)], "far": [draw.choice([-1e6, -2.0, 0.0, 3.5, 1e9]) for _ in range(60)], None: [1.0]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    got = {(r.g, r.v): (r.n, r.below) for r in counts_below(value_counts(df, ["g"], "v"), ["g"], "v").collect()}
    assert got == {(g, v): (values.count(v), sum(x < v for x in values)) for g, values in groups.items() for v in values}


def test_counts_of_values_are_not_sent_to_every_task(spark, capsys):
    counts = value_counts(spark.range(10).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("v")), ["g"], "v")
    for found in (counts_below(counts, ["g"], "v"), medians_of_counts(counts, ["g"], "v")):
        found.explain()
        assert "ShuffledHashJoin" in capsys.readouterr().out
