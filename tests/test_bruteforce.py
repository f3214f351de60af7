"""Jobs without reference SQL, checked against plain-Python implementations of their rules
on the small tables, the odd tables and rows the tests build."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.changelog import apply_changes, partial_undo
from tessera.operators.sequences import running_sums
from tessera.plans import accounts as acct
from tessera.plans import changelog as clg
from tessera.plans import hierarchy, notes_text, people
from tessera.session import write_parquet
from tessera.sources.tables import read_table
from tests.compare import spark_rows

DATA_OPS = {"INSERT", "UPDATE", "DELETE"}
WS = " \t\n\r\f\v"


def python_survivors(rows):
    by_seq = {r["seq"]: r for r in rows}
    sessions = defaultdict(list)
    for r in sorted(by_seq.values(), key=lambda r: r["seq"]):
        sessions[r["session_id"]].append(r)
    out = []
    for rs in sessions.values():
        txn = []
        for r in rs:
            txn.append(r)
            if r["op"] in ("COMMIT", "ROLLBACK"):
                if r["op"] == "COMMIT":
                    undone = set()
                    for i, x in enumerate(txn):
                        if x["op"] != "ROLLBACK_TO" or x["savepoint"] is None:
                            continue
                        p = None
                        for y in txn[:i]:
                            if y["op"] == "SAVEPOINT" and y["savepoint"] is not None and y["savepoint"].lower() == x["savepoint"].lower():
                                p = y["seq"]
                        if p is not None:
                            undone |= {d["seq"] for d in txn if d["op"] in DATA_OPS and p < d["seq"] < x["seq"]}
                    out += [d for d in txn if d["op"] in DATA_OPS and d["seq"] not in undone]
                txn = []
    return out


def python_apply(base_rows, survivors, columns):
    table = {r["employee_id"]: dict(r) for r in base_rows}
    for d in sorted(survivors, key=lambda r: r["seq"]):
        k = d["employee_id"]
        if k is None:
            continue
        if d["op"] == "INSERT" and k not in table:
            table[k] = {c: None for c in columns} | {"employee_id": k, "salary": d["salary"]}
        elif d["op"] == "UPDATE" and k in table:
            table[k]["salary"] = d["salary"]
        elif d["op"] == "DELETE":
            table.pop(k, None)
    return [tuple(r[c] for c in columns) for r in table.values()]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_changelog_apply_matches_python_replay(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    log_rows = [r.asDict() for r in read_table(spark, d, "emp_changes").collect()]
    base = read_table(spark, d, "employees")
    expected = python_apply([r.asDict() for r in base.collect()], python_survivors(log_rows), base.columns)
    got = clg.changelog_apply(spark, d)
    _, rows = spark_rows(got)
    assert Counter(rows) == Counter(expected)


def test_changelog_apply_is_idempotent_and_resumable(spark, small_dir, scratch):
    base = read_table(spark, small_dir, "employees")
    log = read_table(spark, small_dir, "emp_changes")
    out = scratch + "/apply_resume"
    first = clg.apply_log_to_snapshot(spark, base, log, out)
    second = clg.apply_log_to_snapshot(spark, base, log, out)
    assert Counter(spark_rows(first)[1]) == Counter(spark_rows(second)[1])
    assert spark.read.json(out + "/_state").count() == 1
    # A row that arrives late, with an old seq, is applied by the next run.
    held = log.where("op = 'UPDATE' AND employee_id IS NOT NULL").join(base, "employee_id", "left_semi").agg(F.min("seq")).first()[0]
    late = scratch + "/apply_late"
    clg.apply_log_to_snapshot(spark, base, log.where(F.col("seq") != held), late)
    assert Counter(spark_rows(clg.apply_log_to_snapshot(spark, base, log, late))[1]) == Counter(spark_rows(first)[1])
    # A run that ended before its state record is repeated in full.
    write_parquet(base, scratch + "/apply_stopped/snapshot/unfinished")
    assert Counter(spark_rows(clg.apply_log_to_snapshot(spark, base, log, scratch + "/apply_stopped"))[1]) == Counter(spark_rows(first)[1])
    # Applying the same surviving changes twice from the original snapshot gives the same table.
    surv = partial_undo(log)
    assert Counter(spark_rows(apply_changes(base, surv))[1]) == Counter(spark_rows(first)[1])


def python_depths(rows):
    parent = {r["employee_id"]: r["manager_id"] for r in rows}
    out = {}
    for e in parent:
        seen, cur, steps = {e}, e, 0
        while True:
            m = parent[cur]
            if m is None:
                out[e] = (steps, cur, False)
                break
            if m not in parent or m in seen:
                out[e] = (None, None, True)
                break
            seen.add(m)
            cur, steps = m, steps + 1
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_org_depth_matches_python_walk(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    rows = [r.asDict() for r in read_table(spark, d, "employees").select("employee_id", "manager_id").collect()]
    expected = python_depths(rows)
    got = {r["employee_id"]: (r["depth"], r["top_id"], r["broken"]) for r in hierarchy.org_depth(spark, d).collect()}
    assert got == expected


def test_running_sums_chunked_equals_window(spark, odd_dir):
    entries = read_table(spark, odd_dir, "ledger_entries").dropDuplicates(["entry_id"])
    chunked = running_sums(entries, ["account_id"], ["entry_ts", "entry_id"], {"s": F.col("amount")}, ranges=5)
    w = Window.partitionBy("account_id").orderBy("entry_ts", "entry_id").rowsBetween(Window.unboundedPreceding, 0)
    plain = entries.withColumn("s", F.sum(F.coalesce("amount", F.lit(0))).over(w))
    cols = ["entry_id", "s"]
    assert Counter(spark_rows(chunked.select(*cols))[1]) == Counter(spark_rows(plain.select(*cols))[1])


def _python_title(s):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), s)


def python_clean(s):
    if s is None:
        return None
    s = re.sub(f"[{re.escape(WS)}]+", " ", s.strip(WS))
    s = _python_title(s)
    return s or None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_clean_names_matches_python(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    emp = read_table(spark, d, "employees").select("employee_id", "first_name", "last_name").collect()
    expected = {}
    for r in emp:
        f, l = python_clean(r["first_name"]), python_clean(r["last_name"])
        full = " ".join(x for x in (f, l) if x is not None) if (f is not None or l is not None) else None
        expected[r["employee_id"]] = (f, l, full)
    got = {r[0]: tuple(r[1:]) for r in people.clean_names(spark, d).collect()}
    assert got == expected
    # Cleaning twice changes nothing.
    again = people.clean_names_of(people.clean_names(spark, d).withColumnRenamed("full_name", "x"))
    assert {r[0]: tuple(r[1:]) for r in again.collect()} == got


def test_clean_names_examples(spark):
    # made-up names
    df = spark.createDataFrame([(1, "  o'DALLAN ", "mac  aoidh"), (2, "\t ", None), (3, "ÉLODIE", "VAN\tDER  BERG")],
                               "employee_id bigint, first_name string, last_name string")
    got = {r[0]: tuple(r[1:]) for r in people.clean_names_of(df).collect()}
    assert got == {1: ("O'Dallan", "Mac Aoidh", "O'Dallan Mac Aoidh"), 2: (None, None, None),
                   3: ("Élodie", "Van Der Berg", "Élodie Van Der Berg")}


def python_palindromes(text):
    out = Counter()
    for w in re.split(f"[{re.escape(WS)}]+", text or ""):
        if not w:
            continue
        w = re.sub(r"^[\W_]+|[\W_]+$", "", w).lower()
        if len(w) >= 2 and w == w[::-1]:
            out[w] += 1
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_token_palindromes_match_python(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    expected = Counter()
    for r in read_table(spark, d, "intake_forms").select("form_id", "notes").collect():
        for w, n in python_palindromes(r["notes"]).items():
            expected[(r["form_id"], w)] = n
    got = {(r["form_id"], r["word"]): r["occurrences"] for r in notes_text.token_palindromes(spark, d).collect()}
    assert got == dict(expected)


def test_nested_layout_round_trip(spark, odd_dir):
    accounts = read_table(spark, odd_dir, "accounts")
    nested = acct.nested_layout(accounts, block_size=50)
    held = F.aggregate("branches", F.lit(0), lambda n, b: n + F.size(b["accounts"]))
    assert nested.agg(F.max(held)).first()[0] <= 200
    flat = acct.flatten_layout(nested).select("account_id", "region_no", "branch_no")
    assert Counter(spark_rows(flat)[1]) == Counter(spark_rows(accounts.select("account_id", "region_no", "branch_no"))[1])
    report = acct.bank_nested_layout(spark, odd_dir)
    assert report.count() == accounts.count() and report.where("block_first_account_id is null").count() == 0
