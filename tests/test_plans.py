"""Plan shape: jobs stay in the JVM and never pair rows blindly.

Physical plans of the jobs must not evaluate Python per row or per batch (the ledger
poster's MapInPandas is the one allowed Python step) and must contain no cartesian
product or nested-loop join.
"""

import pytest

from tessera.plans import accounts, hr_reports

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_uses_python_only_for_posting(spark, small_dir):
    plan = _physical(accounts.account_ledger(spark, small_dir))
    assert "MapInPandas" in plan
    for op in FORBIDDEN:
        assert op not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _physical(hr_reports.department_payroll(spark, small_dir))
    assert "ReadSchema: struct<salary:decimal(8,2),department_id:bigint>" in plan
