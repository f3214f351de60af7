"""Posting of account entries with rejections.

A withdrawal is accepted only if it does not overdraw the balance *as it stands after
earlier rejections*, so no window sum can compute it.  All entries, sorted by account and
posting order, are cut into ranges of about equal row count, and every range is posted in
its own task, however many entries one account has.

Only an account that goes on from one range into the next needs to know its balance there.
Its entries are summed up in blocks of ``BLOCK``: the block's net movement, and the least
balance that covers all its withdrawals.  One pass over an account's blocks carries the
balance along; it looks at single entries only in blocks that the balance does not cover.

Posting streams through Arrow batches, so memory stays bounded.  Within a batch the work is
vectorised: a running sum gives every balance directly, and a Python loop runs only inside
the sub-chunk of 2048 entries where an overdraft can occur, from that entry on.  Amounts
travel as integer cents, so posting is exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import trim_ws
from tessera.operators.sequences import in_ranges
from tessera.session import cut_lineage

# The poster runs in Python workers; shipping this module's functions by value means
# executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KNOWN_KINDS = ("deposit", "withdraw")

POSTED_SCHEMA = "entry_id bigint, account_id string, entry_ts timestamp_ntz, accepted boolean, reason string, balance_cents bigint, moved_cents bigint"

REASON_OK = "ok"
REASON_UNKNOWN = "unknown_kind"
REASON_NON_POSITIVE = "non_positive"
REASON_INSUFFICIENT = "insufficient"

SUB_CHUNK = 2048

# Entries summed up in one row where an account goes on into another range.
BLOCK = 512
BLOCK_SCHEMA = "account_id string, _range int, place long, opening_cents long, net long, need long, moves binary"
START_SCHEMA = "account_id string, _range int, start_cents long"
NEEDS_NOTHING = np.iinfo(np.int64).min


def _post_run(kind: np.ndarray, cents: np.ndarray, valid: np.ndarray, start: int):
    """Post consecutive entries of one account from balance ``start``; returns (accepted, reasons, balances).

    A running sum gives every balance at once; only from the first withdrawal that could
    overdraw does a Python loop take over, and only until the end of this run.
    """
    n = len(kind)
    is_dep = kind == "deposit"
    is_wd = kind == "withdraw"
    signed = np.where(valid & is_dep, cents, np.where(valid & is_wd, -cents, 0))
    balances = start + np.cumsum(signed)
    before = balances - signed
    over = valid & is_wd & (cents > before)
    accepted = valid.copy()
    reasons = np.where(~(is_dep | is_wd), REASON_UNKNOWN, np.where(valid, REASON_OK, REASON_NON_POSITIVE)).astype(object)
    if over.any():
        first = int(np.argmax(over))
        bal = int(before[first])
        for i in range(first, n):
            if valid[i]:
                if is_dep[i]:
                    bal += int(cents[i])
                elif cents[i] > bal:
                    accepted[i] = False
                    reasons[i] = REASON_INSUFFICIENT
                else:
                    bal -= int(cents[i])
            balances[i] = bal
    return accepted, reasons, balances


def _post_block(kind: np.ndarray, cents: np.ndarray, valid: np.ndarray, start: int):
    """Post one account's consecutive entries in sub-chunks, so an overdraft only sends its
    own sub-chunk through the loop."""
    if len(kind) <= SUB_CHUNK:
        return _post_run(kind, cents, valid, start)
    acc, rea, bal = [], [], []
    balance = start
    for i in range(0, len(kind), SUB_CHUNK):
        a, r, b = _post_run(kind[i:i + SUB_CHUNK], cents[i:i + SUB_CHUNK], valid[i:i + SUB_CHUNK], balance)
        acc.append(a)
        rea.append(r)
        bal.append(b)
        balance = int(b[-1])
    return np.concatenate(acc), np.concatenate(rea), np.concatenate(bal)


def _runs(accounts: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of each run of equal account ids."""
    cuts = np.flatnonzero(accounts[1:] != accounts[:-1]) + 1
    return list(zip([0, *cuts], [*cuts, len(accounts)]))


def _amounts(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kinds, amounts in cents (NULL as 0) and whether each entry may count."""
    kinds = pdf["kind"].to_numpy()
    cents = pdf["amount_cents"].fillna(0).to_numpy(dtype=np.int64)
    return kinds, cents, (cents > 0) & np.isin(kinds, KNOWN_KINDS)


def _poster(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Post one range, sorted by account and posting order; every account starts from ``start_cents``."""
    current, balance = None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        accounts = pdf["account_id"].to_numpy()
        kinds, cents, valid = _amounts(pdf)
        starts = pdf["start_cents"].to_numpy(dtype=np.int64)
        posted = []
        for s, e in _runs(accounts):
            if accounts[s] != current:
                current, balance = accounts[s], int(starts[s])
            posted.append(_post_block(kinds[s:e], cents[s:e], valid[s:e], balance))
            balance = int(posted[-1][2][-1])
        accepted, reasons, balances = (np.concatenate(part) for part in zip(*posted))
        signed = np.where(kinds == "deposit", cents, -cents)
        yield pd.DataFrame({
            "entry_id": pdf["entry_id"].to_numpy(),
            "account_id": accounts,
            "entry_ts": pdf["entry_ts"].to_numpy(),
            "accepted": accepted,
            "reason": reasons,
            "balance_cents": balances,
            "moved_cents": np.where(accepted, signed, 0),
        })


def _sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per block of an account's entries in a range; ``moves`` holds their signed amounts."""
    place = 0
    for pdf in batches:
        if pdf.empty:
            continue
        accounts = pdf["account_id"].to_numpy()
        kinds, cents, valid = _amounts(pdf)
        signed = np.where(kinds == "deposit", cents, -cents)
        blocks = []
        for start, end in _runs(accounts):
            for s in range(start, end, BLOCK):
                e = min(s + BLOCK, end)
                moves = signed[s:e][valid[s:e]]
                after_withdrawals = np.cumsum(moves)[moves < 0]
                need = -int(after_withdrawals.min()) if len(after_withdrawals) else NEEDS_NOTHING
                blocks.append((accounts[s], pdf["_range"].iat[s], place, pdf["opening_cents"].iat[s],
                               int(moves.sum()), need, moves.astype("<i8").tobytes()))
                place += 1
        yield pd.DataFrame(blocks, columns=["account_id", "_range", "place", "opening_cents", "net", "need", "moves"])


def _carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The balance with which an account enters each of its ranges, from its blocks in order."""
    account, entered, balance = None, None, 0
    for pdf in batches:
        starts = []
        for block in pdf.itertuples(index=False, name=None):
            block_account, block_range, _, opening, net, need, moves = block
            if block_account != account:
                account, entered, balance = block_account, None, opening
            if block_range != entered:
                entered = block_range
                starts.append((account, entered, balance))
            if balance >= need:
                balance += net
                continue
            for move in np.frombuffer(moves, "<i8").tolist():
                if move > 0 or balance + move >= 0:
                    balance += move
        yield pd.DataFrame(starts, columns=["account_id", "_range", "start_cents"])


def prepare_entries(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct entries with normalised kind, amount in cents and the account's opening balance in cents."""
    opening = accounts.select("account_id", (F.col("opening_balance") * 100).cast("bigint").alias("opening_cents"))
    return (
        entries.dropDuplicates(["entry_id"])
        .join(opening, "account_id", "left")
        .select(
            "account_id", "entry_ts", "entry_id",
            F.lower(trim_ws("kind")).alias("kind"),
            (F.col("amount") * 100).cast("bigint").alias("amount_cents"),
            F.coalesce("opening_cents", F.lit(0)).alias("opening_cents"),
        )
    )


def post_prepared(prepared: DataFrame, ranges: int | None = None) -> DataFrame:
    """Post prepared entries (see ``prepare_entries``); one row per entry with the balance after it and
    what it added to the balance, in cents.

    Spark sets the number of ranges by the size of the data unless ``ranges`` is given.  At most
    one account goes on across each cut, so the accounts and balances that are broadcast are
    fewer than the ranges.
    """
    order = ["account_id", "entry_ts", "entry_id"]
    rows = cut_lineage(in_ranges(prepared, order, ranges))
    n = (rows.agg(F.max("_range")).first()[0] or 0) + 1

    def in_order(entries: DataFrame) -> DataFrame:
        return entries.repartitionById(n, F.col("_range")).sortWithinPartitions(*order)

    going_on = rows.groupBy("account_id").agg(F.min("_range").alias("low"), F.max("_range").alias("high")).where("low < high")
    blocks = in_order(rows.join(F.broadcast(going_on.select("account_id")), "account_id", "left_semi")).mapInPandas(_sum_up, BLOCK_SCHEMA)
    starts = blocks.repartition("account_id").sortWithinPartitions("account_id", "_range", "place").mapInPandas(_carry, START_SCHEMA)
    entered = rows.join(F.broadcast(starts), ["account_id", "_range"], "left")
    return in_order(entered.withColumn("start_cents", F.coalesce("start_cents", "opening_cents"))).mapInPandas(_poster, POSTED_SCHEMA)


def cents_to_money(c, precision: int = 20):
    """Integer cents column as a decimal amount with two places."""
    return (F.col(c).cast(f"decimal({precision},0)") / F.lit(100)).cast(f"decimal({precision},2)")


def post_entries(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """entry_id, account_id, accepted, reason and balance_after (decimal) for every distinct entry."""
    posted = post_prepared(prepare_entries(entries, accounts))
    return posted.select("entry_id", "account_id", "accepted", "reason", cents_to_money("balance_cents").alias("balance_after"))
