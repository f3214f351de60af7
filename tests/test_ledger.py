"""Ledger posting against a plain sequential loop, including the chunked parallel path."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators.ledger import post_prepared, prepare_entries
from tessera.plans import accounts as jobs
from tessera.sources.tables import LEDGER_SCHEMA
from tests.compare import assert_same


def _made_up_ledger(spark, seed):
    """Made-up accounts: one near zero (many rejections), one well funded, one tiny."""
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    rows, eid = [], 0
    plan = {"AC_LOW": (1500, 0.52), "AC_RICH": (700, 0.3), "AC_TINY": (12, 0.5)}
    for acct, (n, p_withdraw) in plan.items():
        for i in range(n):
            eid += 1
            kind = rnd.choices(["deposit", "withdraw", "Withdraw ", "fee"], [1 - p_withdraw, p_withdraw * 0.9, p_withdraw * 0.1, 0.03])[0]
            amount = rnd.choice([None, Decimal("0.00"), Decimal("-5.00")] + [Decimal(rnd.randint(1, 40000)) / 100] * 20)
            ts = t0 + dt.timedelta(seconds=rnd.randint(0, 10_000_000))
            rows.append((eid, acct, ts, kind, amount, ts))
    entries = spark.createDataFrame(rows, LEDGER_SCHEMA)
    accounts = spark.createDataFrame([("AC_LOW", Decimal("10.00")), ("AC_RICH", Decimal("50000.00"))],
                                     "account_id string, opening_balance decimal(14,2)")
    return rows, entries, accounts


def _python_post(rows, openings):
    out = {}
    by_acct = {}
    for r in rows:
        by_acct.setdefault(r[1], []).append(r)
    for acct, rs in by_acct.items():
        bal = int(openings.get(acct, 0) * 100)
        for eid, _, ts, kind, amount, _ in sorted(rs, key=lambda r: (r[2], r[0])):
            k = kind.strip().lower()
            cents = None if amount is None else int(amount * 100)
            if k not in ("deposit", "withdraw"):
                out[eid] = (False, "unknown_kind", bal)
            elif cents is None or cents <= 0:
                out[eid] = (False, "non_positive", bal)
            elif k == "withdraw" and cents > bal:
                out[eid] = (False, "insufficient", bal)
            else:
                bal += cents if k == "deposit" else -cents
                out[eid] = (True, "ok", bal)
    return out


@pytest.mark.parametrize("ranges", [None, 2, 9])
def test_post_prepared_matches_sequential_loop(spark, ranges):
    rows, entries, accounts = _made_up_ledger(spark, 7)
    expected = _python_post(rows, {"AC_LOW": Decimal("10.00"), "AC_RICH": Decimal("50000.00")})
    posted = post_prepared(prepare_entries(entries, accounts), ranges=ranges)
    got = {r["entry_id"]: (r["accepted"], r["reason"], r["balance_cents"]) for r in posted.collect()}
    assert got == expected
    rejected = sum(1 for v in expected.values() if v[1] == "insufficient")
    assert rejected > 20


def test_an_account_that_often_runs_dry_is_posted_in_many_tasks(spark):
    _, entries, accounts = _made_up_ledger(spark, 11)
    posted = post_prepared(prepare_entries(entries.where("account_id = 'AC_LOW'"), accounts), ranges=8)
    shares = posted.groupBy(F.spark_partition_id()).count().collect()
    assert len(shares) == 8 and max(r["count"] for r in shares) < 2 * entries.where("account_id = 'AC_LOW'").count() / 8


def test_no_entries_give_no_rows(spark):
    _, entries, accounts = _made_up_ledger(spark, 3)
    assert post_prepared(prepare_entries(entries.where("entry_id < 0"), accounts)).isEmpty()


@pytest.mark.parametrize("job,sql", [
    (jobs.account_ledger, jobs.ACCOUNT_LEDGER_SQL),
    (jobs.ledger_monthly_statement, jobs.LEDGER_MONTHLY_STATEMENT_SQL),
    (jobs.daily_balance_interest, jobs.DAILY_BALANCE_INTEREST_SQL),
], ids=["ledger", "statement", "interest"])
def test_ledger_jobs_match_reference_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def test_a_deposit_on_the_last_day_counts_for_one_day(spark):
    """A made-up account: 1000 all year, 365 more on 31 December."""
    day = dt.datetime(2025, 12, 31, 18)
    entries = spark.createDataFrame([(1, "A", day, "deposit", Decimal(365), day)], LEDGER_SCHEMA)
    accounts = spark.createDataFrame(
        [("A", Decimal(1000), Decimal(10)), ("IDLE", None, Decimal(5)), ("NO_RATE", Decimal(7), None)],
        "account_id string, opening_balance decimal(14,2), rate_pct decimal(5,2)")
    rows = {r["account_id"]: (r["average_balance"], r["interest"]) for r in jobs.interest_on_daily_balances(entries, accounts, 2025).collect()}
    assert rows == {"A": (1001.0, pytest.approx(100.1)), "IDLE": (0.0, 0.0)}
