"""Small DataFrames built by the tests.  All names, ids and amounts are made up."""

import datetime as dt
from decimal import Decimal

from tessera.sources.tables import EMPLOYEES_SCHEMA, EMP_CHANGES_SCHEMA, LEDGER_SCHEMA


def employees(spark, rows):
    """Employees rows from partial dicts; missing columns are NULL."""
    names = EMPLOYEES_SCHEMA.fieldNames()
    full = []
    for r in rows:
        r = dict(r)
        if r.get("salary") is not None:
            r["salary"] = Decimal(str(r["salary"]))
        if r.get("commission_pct") is not None:
            r["commission_pct"] = Decimal(str(r["commission_pct"]))
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, EMPLOYEES_SCHEMA)


def change_log(spark, rows):
    """(seq, session_id, op, savepoint, employee_id, salary) tuples; times derived from seq."""
    t0 = dt.datetime(2024, 1, 1)
    full = [
        (seq, sess, op, sp, eid, None if sal is None else Decimal(str(sal)),
         t0 + dt.timedelta(seconds=seq), t0 + dt.timedelta(seconds=seq, milliseconds=5))
        for seq, sess, op, sp, eid, sal in rows
    ]
    return spark.createDataFrame(full, EMP_CHANGES_SCHEMA)


def ledger(spark, rows):
    """(entry_id, account_id, seconds, kind, amount) tuples."""
    t0 = dt.datetime(2024, 1, 1)
    full = [
        (eid, acct, t0 + dt.timedelta(seconds=s), kind, None if amt is None else Decimal(str(amt)), t0 + dt.timedelta(seconds=s + 1))
        for eid, acct, s, kind, amt in rows
    ]
    return spark.createDataFrame(full, LEDGER_SCHEMA)
