"""Streaming jobs: after the whole source is read they equal the batch jobs, also when the
source arrives as several files in received_at order with late rows and redeliveries,
and when the stream is stopped and restarted."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.changelog import apply_changes, partial_undo
from tessera.operators.ledger import post_entries
from tessera.plans import streams
from tessera.sources.tables import read_table
from tessera.streaming.changelog import run_changelog_stream
from tessera.streaming.ledger import run_ledger_stream
from tessera.streaming.requests import run_request_audit_stream
from tests.compare import assert_same, rows_match, spark_rows


def _landing(spark, df, folder, order_col, parts):
    """Split a table into ``parts`` files by arrival time so a stream sees several micro-batches."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return os.path.join(folder, "part*")


def _same(a, b):
    _, ra = spark_rows(a)
    _, rb = spark_rows(b)
    assert rows_match(ra, rb), f"{len(ra)} vs {len(rb)}"


def test_ledger_stream_equals_batch_posting(spark, odd_dir, scratch):
    entries = read_table(spark, odd_dir, "ledger_entries")
    accounts = read_table(spark, odd_dir, "accounts")
    source = _landing(spark, entries, os.path.join(scratch, "ledger_landing"), "received_at", 4)
    work = os.path.join(scratch, "ledger_work")
    got = run_ledger_stream(spark, source, accounts, work, max_files_per_trigger=1)
    posted = post_entries(entries, accounts).join(entries.dropDuplicates(["entry_id"]).select("entry_id", "entry_ts"), "entry_id")
    expected = posted.groupBy("account_id").agg(
        F.max_by("balance_after", F.struct("entry_ts", "entry_id")).alias("balance"),
        F.count_if("accepted").alias("accepted_count"),
        F.count_if(~F.col("accepted")).alias("rejected_count"),
    )
    _same(got, expected)
    # A restart with nothing new changes nothing and posts nothing twice.
    again = run_ledger_stream(spark, source, accounts, work, max_files_per_trigger=1)
    _same(again, expected)


def test_changelog_stream_equals_batch_apply(spark, odd_dir, scratch):
    log = read_table(spark, odd_dir, "emp_changes")
    base = read_table(spark, odd_dir, "employees")
    source = _landing(spark, log, os.path.join(scratch, "log_landing"), "received_at", 3)
    got = run_changelog_stream(spark, source, base, os.path.join(scratch, "log_work"), max_files_per_trigger=1)
    _same(got, apply_changes(base, partial_undo(log)))


def test_request_stream_counts(spark, small_dir, scratch):
    requests = read_table(spark, small_dir, "access_requests")
    source = _landing(spark, requests, os.path.join(scratch, "req_landing"), "requested_at", 3)
    got = run_request_audit_stream(spark, source, os.path.join(scratch, "req_work"), max_files_per_trigger=1)
    assert_same(got, small_dir, streams.REQUEST_AUDIT_STREAM_SQL)


def test_registered_stream_jobs_run_on_table_files(spark, small_dir):
    assert_same(streams.request_audit_stream(spark, small_dir), small_dir, streams.REQUEST_AUDIT_STREAM_SQL)
    assert streams.ledger_stream_balances(spark, small_dir).count() > 0
    assert streams.changelog_stream_apply(spark, small_dir).count() > 0


def test_streams_go_on_with_new_files_after_a_stop(spark, odd_dir, scratch):
    """Half of the files are read, the stream ends, the rest arrives, and the restarted stream sees all."""
    tables = {t: read_table(spark, odd_dir, t) for t in ("emp_changes", "employees", "ledger_entries", "accounts", "access_requests")}
    runs = {
        "emp_changes": lambda source, work: run_changelog_stream(spark, source, tables["employees"], work),
        "ledger_entries": lambda source, work: run_ledger_stream(spark, source, tables["accounts"], work),
        "access_requests": lambda source, work: run_request_audit_stream(spark, source, work),
    }
    for name, run in runs.items():
        folder, work = os.path.join(scratch, f"stop_{name}"), os.path.join(scratch, f"stop_{name}_work")
        late = F.col("received_at" if "received_at" in tables[name].columns else "requested_at") > F.lit("2025-01-01").cast("timestamp_ntz")
        tables[name].where(~late).write.parquet(os.path.join(folder, "part1"))
        run(os.path.join(folder, "part*"), work)
        tables[name].where(late).write.parquet(os.path.join(folder, "part2"))
        whole = run(os.path.join(folder, "part*"), work)
        _same(whole, run(os.path.join(folder, "part*"), os.path.join(scratch, f"whole_{name}_work")))
    # The change log's sink holds one finished table per run.
    assert len(os.listdir(os.path.join(scratch, "stop_emp_changes_work", "table"))) == 2


def test_stream_source_leaves_out_neighbours(spark, small_dir, scratch):
    folder = os.path.join(scratch, "neighbours")
    rows = spark.range(3)
    rows.write.parquet(folder + "/log.parquet")
    rows.write.parquet(folder + "/log.parquet_old")
    assert spark.read.parquet(streams.stream_source(folder, "log")).count() == 3
