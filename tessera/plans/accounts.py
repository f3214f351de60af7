"""Bank-account jobs: interest, daily balances, loan decisions, amount features, deposits, ledger posting,
and a nested region/branch layout of the accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import trim_ws
from tessera.operators.ledger import cents_to_money, post_entries, post_prepared, prepare_entries
from tessera.operators.quality import splittable
from tessera.operators.sequences import running_sums
from tessera.sources.tables import read_table


def _accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accounts")


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_entries")


def interest_accrual_of(accounts: DataFrame) -> DataFrame:
    """Simple interest P*R*T/100 and the compound final amount P*(1+R/100)^T, as doubles."""
    p, r, t = F.col("opening_balance"), F.col("rate_pct"), F.col("term_years")
    simple = (p * r * t / F.lit(100)).cast("double")
    compound = p.cast("double") * F.pow(F.lit(1.0) + r.cast("double") / 100, t.cast("double"))
    return accounts.select("account_id", simple.alias("simple_interest"), compound.alias("compound_amount"))


def interest_accrual(spark, root):
    """Simple interest and compound final amount per account."""
    return interest_accrual_of(_accounts(spark, root))


INTEREST_ACCRUAL_SQL = """
SELECT account_id, CAST(opening_balance * rate_pct * term_years / 100 AS DOUBLE) AS simple_interest,
       CAST(opening_balance AS DOUBLE) * pow(1.0 + CAST(rate_pct AS DOUBLE) / 100, CAST(term_years AS DOUBLE)) AS compound_amount
FROM accounts
"""

# Loan rules in order; the first that fires decides.
MIN_CREDIT_SCORE = 700
MIN_ANNUAL_INCOME = 50000


def loan_decisions_of(accounts: DataFrame) -> DataFrame:
    """Loan decision per account: the first failing rule or approval."""
    s, i = F.col("credit_score"), F.col("annual_income")
    decision = (
        F.when(s.isNull() | i.isNull(), "Incomplete")
        .when(s < MIN_CREDIT_SCORE, "Credit score too low")
        .when(i < MIN_ANNUAL_INCOME, "Income too low")
        .otherwise("Loan approved")
    )
    return accounts.select("account_id", "credit_score", "annual_income", decision.alias("decision"))


def loan_decisions(spark, root):
    """Loan decision per account holder with the first failing reason."""
    return loan_decisions_of(_accounts(spark, root))


LOAN_DECISIONS_SQL = """
SELECT account_id, credit_score, annual_income,
       CASE WHEN credit_score IS NULL OR annual_income IS NULL THEN 'Incomplete'
            WHEN credit_score < 700 THEN 'Credit score too low'
            WHEN annual_income < 50000 THEN 'Income too low' ELSE 'Loan approved' END AS decision
FROM accounts
"""


def amount_features_of(entries: DataFrame, divisor: int = 7) -> DataFrame:
    """Root, logarithms, half-even rounding and floor division of each distinct entry's amount."""
    a = F.col("amount").cast("double")
    q = F.floor(a / divisor).cast("bigint")
    return entries.dropDuplicates(["entry_id"]).select(
        "entry_id",
        F.when(a >= 0, F.sqrt(a)).alias("sqrt_amount"),
        F.when(a > 0, F.ln(a)).alias("ln_amount"),
        F.when(a > 0, F.log10(a)).alias("log10_amount"),
        F.bround(a, 0).alias("rounded"),
        q.alias("floor_div"),
        (a - F.lit(divisor) * q).alias("remainder"),
    )


def amount_features(spark, root):
    """Root, logarithms, rounding and floor division of each ledger amount."""
    return amount_features_of(_entries(spark, root))


AMOUNT_FEATURES_SQL = """
SELECT entry_id, CASE WHEN a >= 0 THEN sqrt(a) END AS sqrt_amount, CASE WHEN a > 0 THEN ln(a) END AS ln_amount,
       CASE WHEN a > 0 THEN log10(a) END AS log10_amount, round_even(a, 0) AS rounded,
       CAST(floor(a / 7) AS BIGINT) AS floor_div, a - 7 * floor(a / 7) AS remainder
FROM (SELECT DISTINCT ON (entry_id) entry_id, CAST(amount AS DOUBLE) AS a FROM ledger_entries ORDER BY entry_id) t
"""

POSTING_ORDER = ["entry_ts", "entry_id"]


def running_deposits_of(entries: DataFrame) -> DataFrame:
    """Running total and count of positive deposits per account in posting order (skew-safe prefix sums)."""
    distinct = entries.dropDuplicates(["entry_id"])
    counted = (F.lower(trim_ws("kind")) == "deposit") & (F.col("amount") > 0)
    sums = running_sums(
        distinct, ["account_id"], POSTING_ORDER,
        {"running_deposits": F.when(counted, F.col("amount")), "running_count": F.when(counted, F.lit(1)).otherwise(F.lit(0))},
    )
    return sums.select(
        "entry_id", "account_id",
        F.col("running_deposits").cast("decimal(24,2)").alias("running_deposits"),
        F.col("running_count").cast("bigint").alias("running_count"),
    )


def running_deposits(spark, root):
    """Running deposit total and count per account in posting order."""
    return running_deposits_of(_entries(spark, root))


RUNNING_DEPOSITS_SQL = """
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM ledger_entries ORDER BY entry_id),
c AS (SELECT entry_id, account_id, entry_ts,
             lower(trim(kind, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 'deposit' AND amount > 0 AS counted, amount FROM e)
SELECT entry_id, account_id,
       CAST(coalesce(sum(CASE WHEN counted THEN amount ELSE 0 END) OVER w, 0) AS DECIMAL(24,2)) AS running_deposits,
       CAST(sum(CASE WHEN counted THEN 1 ELSE 0 END) OVER w AS BIGINT) AS running_count
FROM c WINDOW w AS (PARTITION BY account_id ORDER BY entry_ts, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def account_ledger(spark, root):
    """Post every distinct entry in (entry_ts, entry_id) order per account, with rejections."""
    return post_entries(_entries(spark, root), _accounts(spark, root))


ACCOUNT_LEDGER_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT ON (entry_id) entry_id, account_id, entry_ts,
         lower(trim(kind, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS k, amount
  FROM ledger_entries ORDER BY entry_id),
n AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.account_id ORDER BY e.entry_ts, e.entry_id) AS rn,
         CAST(coalesce(a.opening_balance, 0) AS DECIMAL(20,2)) AS ob
  FROM e LEFT JOIN accounts a ON e.account_id = a.account_id),
s AS (
  SELECT n.*, CASE WHEN k NOT IN ('deposit', 'withdraw') THEN 'unknown_kind'
                   WHEN amount IS NULL OR amount <= 0 THEN 'non_positive'
                   WHEN k = 'withdraw' AND amount > ob THEN 'insufficient' ELSE 'ok' END AS reason
  FROM n WHERE rn = 1),
p AS (
  SELECT account_id, rn, entry_id, reason,
         CAST(CASE WHEN reason = 'ok' AND k = 'deposit' THEN ob + amount
                   WHEN reason = 'ok' THEN ob - amount ELSE ob END AS DECIMAL(20,2)) AS bal
  FROM s
  UNION ALL
  SELECT n.account_id, n.rn, n.entry_id, r.reason,
         CAST(CASE WHEN r.reason = 'ok' AND n.k = 'deposit' THEN p.bal + n.amount
                   WHEN r.reason = 'ok' THEN p.bal - n.amount ELSE p.bal END AS DECIMAL(20,2))
  FROM p JOIN n ON n.account_id = p.account_id AND n.rn = p.rn + 1,
  LATERAL (SELECT CASE WHEN n.k NOT IN ('deposit', 'withdraw') THEN 'unknown_kind'
                       WHEN n.amount IS NULL OR n.amount <= 0 THEN 'non_positive'
                       WHEN n.k = 'withdraw' AND n.amount > p.bal THEN 'insufficient' ELSE 'ok' END AS reason) r
)
SELECT entry_id, account_id, reason = 'ok' AS accepted, reason, bal AS balance_after FROM p
"""


def monthly_statements(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and month with entries: opening balance, accepted sums, rejections and closing balance.

    The balance before a month's first entry follows from the closing balance and the sums,
    so no month has to wait for the one before it."""
    moved = F.col("moved_cents")
    months = post_prepared(prepare_entries(entries, accounts)).groupBy("account_id", F.trunc("entry_ts", "month").alias("month")).agg(
        F.sum(F.greatest(moved, F.lit(0))).alias("in"), F.sum(F.greatest(-moved, F.lit(0))).alias("out"),
        F.count_if(~F.col("accepted")).alias("rejected_count"), F.max_by("balance_cents", F.struct(*POSTING_ORDER)).alias("end"))
    return months.withColumn("start", F.expr("end - in + out")).select(
        "account_id", "month", cents_to_money("start").alias("opening_balance"), cents_to_money("in").alias("deposits"),
        cents_to_money("out").alias("withdrawals"), "rejected_count", cents_to_money("end").alias("closing_balance"))


def ledger_monthly_statement(spark, root):
    """Monthly statement of every account."""
    return monthly_statements(_entries(spark, root), _accounts(spark, root))


LEDGER_MONTHLY_STATEMENT_SQL = ACCOUNT_LEDGER_SQL.replace(
    "SELECT entry_id, account_id, reason = 'ok' AS accepted, reason, bal AS balance_after FROM p", """
, m AS (SELECT p.*, n.k, n.amount, n.ob, CAST(date_trunc('month', n.entry_ts) AS DATE) AS month,
          lag(p.bal, 1, n.ob) OVER (PARTITION BY p.account_id ORDER BY p.rn) AS before
        FROM p JOIN n ON n.account_id = p.account_id AND n.rn = p.rn)
SELECT account_id, month, arg_min(before, rn) AS opening_balance,
       CAST(coalesce(sum(amount) FILTER (WHERE reason = 'ok' AND k = 'deposit'), 0) AS DECIMAL(20,2)) AS deposits,
       CAST(coalesce(sum(amount) FILTER (WHERE reason = 'ok' AND k = 'withdraw'), 0) AS DECIMAL(20,2)) AS withdrawals,
       count(*) FILTER (WHERE reason <> 'ok') AS rejected_count, arg_max(bal, rn) AS closing_balance
FROM m GROUP BY account_id, month""")


def interest_on_daily_balances(entries: DataFrame, accounts: DataFrame, year: int) -> DataFrame:
    """Per account with a rate: the mean of the year's end-of-day balances and one year's simple interest on it.

    What an entry adds to the balance counts for the days from its own to the year's end, so the
    mean is a plain sum over the entries and no day needs a row of its own.
    """
    end, days = dt.date(year + 1, 1, 1), (dt.date(year + 1, 1, 1) - dt.date(year, 1, 1)).days
    counted = F.greatest(F.lit(0), F.least(F.lit(days), F.datediff(F.lit(end), "entry_ts")))
    moved = post_prepared(prepare_entries(entries, accounts)).groupBy("account_id").agg(
        F.sum(F.col("moved_cents").cast("decimal(20,0)") * counted).alias("cent_days"))
    opening = F.coalesce("opening_balance", F.lit(0)).cast("double")
    average = opening + F.coalesce("cent_days", F.lit(0)).cast("double") / F.lit(100.0 * days)
    return accounts.where("rate_pct is not null").join(moved, "account_id", "left").select(
        "account_id", average.alias("average_balance"), (average * F.col("rate_pct").cast("double") / 100).alias("interest"))


def daily_balance_interest(spark, root, year=2025):
    """Interest each account earns or owes for a year on its daily balances, after posting the whole ledger."""
    return interest_on_daily_balances(_entries(spark, root), _accounts(spark, root), year)


DAILY_BALANCE_INTEREST_SQL = ACCOUNT_LEDGER_SQL.replace(
    "SELECT entry_id, account_id, reason = 'ok' AS accepted, reason, bal AS balance_after FROM p", """
, m AS (SELECT p.account_id, n.entry_ts, arg_max(p.bal, p.rn) AS bal
        FROM p JOIN n ON n.account_id = p.account_id AND n.rn = p.rn GROUP BY p.account_id, n.entry_ts),
d AS (SELECT a.account_id, a.rate_pct, coalesce(a.opening_balance, 0) AS ob, day + INTERVAL 1 DAY AS day_end
      FROM accounts a, generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) s(day)
      WHERE a.rate_pct IS NOT NULL)
SELECT d.account_id, avg(CAST(coalesce(m.bal, d.ob) AS DOUBLE)) AS average_balance,
       avg(CAST(coalesce(m.bal, d.ob) AS DOUBLE)) * CAST(any_value(d.rate_pct) AS DOUBLE) / 100 AS interest
FROM d ASOF LEFT JOIN m ON m.account_id = d.account_id AND m.entry_ts < d.day_end
GROUP BY d.account_id""")


def nested_layout(accounts: DataFrame, block_size: int = 1000) -> DataFrame:
    """Accounts as nested lists: per region and block a list of branches, each with its list of accounts.

    A region is dealt into blocks of about ``block_size`` accounts, so no row or task ever holds
    a whole region.  Branches are sorted by number, their accounts by id.
    """
    counts = splittable(accounts.groupBy("region_no").agg(F.ceil(F.count(F.lit(1)) / block_size).alias("_blocks")))
    keyed = accounts.join(counts, "region_no").withColumn("block", F.pmod(F.xxhash64("account_id"), "_blocks").cast("int"))
    record = F.struct("account_id", "holder_name", F.trim(F.col("account_type")).alias("account_type"), "opening_balance")
    branches = keyed.groupBy("region_no", "block", "branch_no").agg(F.array_sort(F.collect_list(record)).alias("accounts"))
    return branches.groupBy("region_no", "block").agg(F.array_sort(F.collect_list(F.struct("branch_no", "accounts"))).alias("branches"))


def flatten_layout(nested: DataFrame) -> DataFrame:
    """Back from the nested layout to one row per account, other columns kept."""
    kept = [c for c in nested.columns if c != "branches"]
    return nested.select(*kept, F.inline("branches")).select(*kept, "branch_no", F.inline("accounts"))


def bank_nested_layout(spark, root):
    """Accounts held as nested lists and flattened back, each with what single paths read in its block:
    the number of branches and the first account of the first branch."""
    nested = nested_layout(_accounts(spark, root))
    first = F.col("branches")[0]["accounts"][0]["account_id"]
    return flatten_layout(nested.select("*", F.size("branches").alias("block_branches"), first.alias("block_first_account_id")))
