"""One key with a third of all rows: the work is spread over tasks and the results stay the same."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import changelog, quality
from tessera.operators.sequences import in_ranges, until_first
from tests.compare import spark_rows
from tests.test_bruteforce import python_apply

HOT_JOINS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
}


@pytest.fixture
def no_broadcasts(spark):
    before = {k: spark.conf.get(k, None) for k in HOT_JOINS}
    for k, v in HOT_JOINS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def orders(spark):
    # Key 7 holds a third of the rows and is on file; key 8 holds many and isn't.
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 10 == 1, 8).otherwise(F.col("id") % 5000)
    return spark.range(0, 60000, 1, 8).select("id", key.alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("filler"))


def test_foreign_keys_split_a_hot_key(spark, orders, no_broadcasts):
    parents = spark.range(5000).where("id != 8").select(F.col("id").alias("k"))
    rule = quality.ForeignKeyRule("known", "k", parents, "k")
    tagged = quality.failed_rules(orders, [rule])
    assert "skew=true" in final_plan(tagged)
    assert tagged.where(F.size("failed_rules") > 0).count() == orders.where("k = 8").count()
    missing = quality.dangling_references(orders, "id", [("k", parents, "k")])
    assert missing.count() == orders.where("k = 8").count()


def test_unique_rule_splits_a_hot_key(orders, no_broadcasts):
    tagged = quality.failed_rules(orders, [quality.UniqueRule("once", ("k",))])
    assert "skew=true" in final_plan(tagged)
    counts = Counter(r["k"] for r in orders.select("k").collect())
    assert tagged.where(F.size("failed_rules") > 0).count() == sum(n for n in counts.values() if n > 1)


def test_ranges_hold_about_as_many_rows_despite_a_stray_date(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [(i, day + dt.timedelta(seconds=i)) for i in range(4000)] + [(-1, dt.datetime(1899, 12, 31)), (-2, dt.datetime(9999, 1, 1))]
    sizes = in_ranges(spark.createDataFrame(rows, "id long, at timestamp_ntz"), ["at", "id"], 8).groupBy("_range").count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 4000 / 3


def test_changes_of_a_hot_employee_are_summed_up_by_range(spark):
    ops = ["INSERT", "UPDATE", "UPDATE", "DELETE", "INSERT", "UPDATE"]
    pick = lambda i, n: hash((i * 2654435761) % 1000003) % n
    rows = [(i, 1 if i % 3 == 0 else pick(i, 40), ops[pick(i * 7, 6)], None if i % 11 == 0 else i) for i in range(1500)]
    changes = spark.createDataFrame(rows, "seq long, employee_id long, op string, salary long")
    base = spark.createDataFrame([(k, f"name {k}", k) for k in range(0, 60, 2)], "employee_id long, name string, salary long")
    want = python_apply([r.asDict() for r in base.collect()], [r.asDict() for r in changes.collect()], base.columns)
    parts = changelog.changes_by_range(changes, ranges=6).where("employee_id = 1").count()
    assert parts == 6
    for ranges in (1, 6, 700):
        effects = changelog.change_effects(changes, ranges=ranges)
        assert effects.count() == len({k for _, k, _, _ in rows})
        if ranges == 1:
            first = Counter(spark_rows(effects)[1])
        assert Counter(spark_rows(effects)[1]) == first
    assert Counter(spark_rows(changelog.apply_changes(base, changes))[1]) == Counter(want)


@pytest.mark.parametrize("ranges", [1, 5, 90])
def test_totals_until_first_match(spark, ranges):
    rows = [(None if i % 9 == 0 else i % 4, i, None if i % 5 == 0 else i, i % 4 == 1 and i > 30 or i % 4 == 2 and i == 2) for i in range(90)]
    got = until_first(spark.createDataFrame(rows, "k long, at long, v long, hit boolean"), ["k"], ["at"], F.col("hit"),
                      {"n": F.lit(1), "total": F.col("v")}, ranges)
    want = {}
    for k in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == k]
        first = next((r[1] for r in own if r[3]), None)
        before = [r for r in own if first is None or r[1] < first]
        want[k] = (first, len(before), sum(r[2] or 0 for r in before))
    assert {r["k"]: (r["first"] and r["first"]["at"], r["n"], r["total"]) for r in got.collect()} == want
