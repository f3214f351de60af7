"""Worked examples with known answers, on rows the tests build."""

import datetime as dt
from decimal import Decimal

from tessera.functions.access import decision
from tessera.functions.text import format_phone
from tessera.operators.changelog import apply_changes, partial_undo
from tessera.operators.ledger import post_entries
from tessera.plans import row_changes
from tessera.plans.hr_reports import department_report_of, payroll_net_of
from tessera.plans.marks import marks_report_of
from tessera.plans.people import salary_expense_of
from tests import fixtures

LINES_SCHEMA = ("invoice_id bigint, line_no int, customer_name string, product_code string, "
                "unit_price decimal(10,2), quantity int, ordered_at timestamp_ntz")


def _lines(spark, rows):
    t = dt.datetime(2024, 5, 1)
    return spark.createDataFrame(
        [(inv, no, cust, code, Decimal(str(p)) if p is not None else None, q, t) for inv, no, cust, code, p, q in rows],
        LINES_SCHEMA,
    )


def test_payroll_net_example(spark):
    emp = fixtures.employees(spark, [{"employee_id": 1, "salary": 70000}, {"employee_id": 2, "salary": None}])
    got = {r["employee_id"]: r for r in payroll_net_of(emp).collect()}
    assert (got[1]["gross"], got[1]["tax"], got[1]["net"]) == (Decimal("70000.00"), Decimal("7000.00"), Decimal("63000.00"))
    assert got[2]["gross"] is None


def test_marks_report_example(spark):
    t = dt.datetime(2024, 3, 1)
    marks = spark.createDataFrame(
        [(1, "Maths", "2024-T1", m, t + dt.timedelta(days=i)) for i, m in enumerate([80, 75, 90, 65])]
        + [(2, "Maths", "2024-T1", None, t)],
        "student_id bigint, subject string, term string, mark int, recorded_at timestamp_ntz",
    )
    got = {r["student_id"]: r for r in marks_report_of(marks).collect()}
    assert (got[1]["total"], got[1]["mean"], got[1]["passed"]) == (310, 77.5, True)
    assert (got[2]["total"], got[2]["mean"], got[2]["n_marks"], got[2]["passed"]) == (0, 0.0, 0, True)


def test_access_decisions_example(spark):
    df = spark.createDataFrame([("editor", "read"), (" Editor", "update "), ("editor", "delete"), (None, "read"),
                                ("auditor", "read"), ("admin", None)], "role string, action string")
    assert [r[0] for r in df.select(decision("role", "action")).collect()] == [
        "ALLOWED", "ALLOWED", "DENIED", "ALLOWED", "DENIED", "DENIED"]


def test_format_phone_example(spark):
    df = spark.createDataFrame([("9876543210",), ("555.000.1234",), (None,)], "p string")
    assert [r[0] for r in df.select(format_phone("p")).collect()] == ["987-654-3210", "invalid", None]


def test_partial_undo_example(spark):
    log = fixtures.change_log(spark, [
        (1, 7, "UPDATE", None, 100, 50), (2, 7, "SAVEPOINT", "sp1", None, None), (3, 7, "UPDATE", None, 100, 60),
        (4, 7, "ROLLBACK_TO", "SP1", None, None), (5, 7, "UPDATE", None, 100, 70), (6, 7, "COMMIT", None, None, None),
    ])
    assert sorted(r["salary"] for r in partial_undo(log).collect()) == [Decimal("50.00"), Decimal("70.00")]


def test_apply_two_inserts_and_undone_delete(spark):
    base = fixtures.employees(spark, [{"employee_id": 1, "salary": 10}])
    log = fixtures.change_log(spark, [
        (1, 3, "INSERT", None, 900001, 5000), (2, 3, "INSERT", None, 900002, 6000),
        (3, 3, "SAVEPOINT", "a", None, None), (4, 3, "DELETE", None, 900001, None),
        (5, 3, "ROLLBACK_TO", "a", None, None), (6, 3, "COMMIT", None, None, None),
    ])
    got = {r["employee_id"] for r in apply_changes(base, partial_undo(log)).collect()}
    assert got == {1, 900001, 900002}


def test_ledger_example(spark):
    accounts = spark.createDataFrame([("AC1", Decimal("1000.00"))], "account_id string, opening_balance decimal(14,2)")
    entries = fixtures.ledger(spark, [(1, "AC1", 1, "deposit", 500), (2, "AC1", 2, "Withdraw ", 300),
                                      (3, "AC1", 3, "withdraw", 5000), (4, "AC1", 4, "fee", 10)])
    got = {r["entry_id"]: r for r in post_entries(entries, accounts).collect()}
    assert got[2]["balance_after"] == Decimal("1200.00")
    assert (got[3]["accepted"], got[3]["reason"], got[3]["balance_after"]) == (False, "insufficient", Decimal("1200.00"))
    assert got[4]["reason"] == "unknown_kind"


PERFORMANCE = [  # a worked example: (id, department id, salary, score)
    (101, 60, 60000, 88), (102, 40, 45000, 72), (103, 60, 75000, 94), (104, 100, 55000, 81), (105, 60, 40000, 65),
]


def _performance(spark):
    return fixtures.employees(spark, [
        {"employee_id": i, "department_id": d, "salary": s, "performance_score": p} for i, d, s, p in PERFORMANCE
    ])


def test_salary_expense_example(spark):
    r = salary_expense_of(_performance(spark)).first()
    assert (r["current_total"], r["revised_total"], r["additional"]) == (
        Decimal("275000.00"), Decimal("300000.00"), Decimal("25000.00"))


def test_department_report_example(spark):
    depts = spark.createDataFrame([(60, "IT", None, 1), (250, "Empty", None, 1)],
                                  "department_id bigint, department_name string, manager_id bigint, location_id bigint")
    got = {r["department_id"]: r for r in department_report_of(_performance(spark), depts, "Acme").collect()}
    it = got[60]
    assert it["title"] == "Acme - IT Department Report"
    assert (it["employee_count"], it["total_salary"], it["average_salary"], it["average_score"]) == (
        3, Decimal("175000.00"), 58333.33, 82.33)
    assert (got[250]["employee_count"], got[250]["average_salary"], got[250]["average_score"]) == (0, 0.0, 0.0)


def test_guarded_update_by_hand(spark):
    staff = fixtures.employees(spark, [
        {"employee_id": 1, "department_id": 10, "salary": "100.01"}, {"employee_id": 2, "department_id": 10},
        {"employee_id": 3, "department_id": 20, "salary": 50}, {"employee_id": 4, "salary": 7}])
    rows = lambda limit: {r[0]: (r[1], r[2], r[3]) for r in row_changes.guarded_update_of(staff, limit=limit).collect()}
    assert rows(2) == {1: (Decimal("150.02"), 2, True), 2: (None, 2, True), 3: (Decimal(50), 2, True), 4: (Decimal(7), 2, True)}
    assert rows(1) == {1: (Decimal("100.01"), 2, False), 2: (None, 2, False), 3: (Decimal(50), 2, False), 4: (Decimal(7), 2, False)}
