"""New managers for those whose manager has left, against a walk up the chain."""

import pytest

from tessera.operators.changelog import apply_changes, partial_undo
from tessera.plans import hierarchy
from tessera.sources.tables import read_table


def _walk(manager_of, present, employee):
    seen, at = set(), manager_of[employee]
    while at is not None and at not in present and at in manager_of and at not in seen:
        seen.add(at)
        at = manager_of[at]
    return at if at in present and at != employee else None


def _new_managers(rows):
    return {r["employee_id"]: (r["old_manager_id"], r["new_manager_id"]) for r in rows}


def test_small_chains_circles_and_strangers(spark):
    manager_of = {1: None, 2: 1, 3: 2, 4: 3, 5: 6, 6: 7, 7: 6, 8: 99, 9: 9, 10: 11, 11: 10, 12: 50, **{i: i - 1 for i in range(101, 140)}, 100: 1}
    present = {1, 4, 5, 8, 9, 10, 12, 50, 139}
    employees = spark.createDataFrame(list(manager_of.items()), "employee_id bigint, manager_id bigint")
    ids = spark.createDataFrame([(i,) for i in [*present, None]], "employee_id bigint")
    found = _new_managers(hierarchy.managers_among(employees, ids).collect())
    assert found == {e: (manager_of[e], _walk(manager_of, present, e)) for e in present if e in manager_of}
    assert found[4] == (3, 1) and found[139] == (138, 1) and found[12] == (50, 50)
    assert [found[e][1] for e in (5, 8, 9, 10)] == [None] * 4


@pytest.mark.parametrize("which", ["small", "odd"])
def test_managers_after_the_change_log(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    employees, log = read_table(spark, folder, "employees"), read_table(spark, folder, "emp_changes")
    present = {r[0] for r in apply_changes(employees, partial_undo(log)).select("employee_id").collect()}
    if employees.count() != employees.select("employee_id").distinct().count():
        pytest.skip("chains are defined for unique employee ids")
    manager_of = {r[0]: r[1] for r in employees.select("employee_id", "manager_id").collect()}
    found = _new_managers(hierarchy.managers_after_departures(spark, folder).collect())
    assert found == {e: (m, _walk(manager_of, present, e)) for e, m in manager_of.items() if e in present}
