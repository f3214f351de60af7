"""Streaming jobs: each reads its table as a stream until caught up and returns the result.

A job keeps its checkpoint and tables in the folder that ``session.work_dir`` names, so with
``spark.tessera.workDir`` set it goes on where the last run ended."""

from __future__ import annotations

from tessera.session import work_dir
from tessera.sources.tables import read_table, table_path
from tessera.streaming.changelog import run_changelog_stream
from tessera.streaming.ledger import run_ledger_stream
from tessera.streaming.requests import run_request_audit_stream


def stream_source(root: str, name: str) -> str:
    """A path pattern that only this table matches, stored as one file or as a folder of files."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def ledger_stream_balances(spark, root):
    """Account balances maintained from the ledger read as a stream."""
    work = work_dir(spark, "ledger_stream_balances")
    return run_ledger_stream(spark, stream_source(root, "ledger_entries"), read_table(spark, root, "accounts"), work)


def changelog_stream_apply(spark, root):
    """The employees table kept current from the change log read as a stream."""
    work = work_dir(spark, "changelog_stream_apply")
    return run_changelog_stream(spark, stream_source(root, "emp_changes"), read_table(spark, root, "employees"), work)


def request_audit_stream(spark, root):
    """Allowed and denied request counts per user, maintained from a stream."""
    work = work_dir(spark, "request_audit_stream")
    return run_request_audit_stream(spark, stream_source(root, "access_requests"), work)


REQUEST_AUDIT_STREAM_SQL = """
SELECT username,
       count(*) FILTER (WHERE decision = 'ALLOWED') AS allowed, count(*) FILTER (WHERE decision = 'DENIED') AS denied,
       max(requested_at) AS last_request_at
FROM (SELECT username, requested_at,
        CASE WHEN coalesce(lower(trim(role, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), 'viewer') = 'admin'
               AND lower(trim(action, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('read', 'write', 'update', 'delete') THEN 'ALLOWED'
             WHEN coalesce(lower(trim(role, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), 'viewer') = 'editor'
               AND lower(trim(action, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('read', 'write', 'update') THEN 'ALLOWED'
             WHEN coalesce(lower(trim(role, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), 'viewer') = 'viewer'
               AND lower(trim(action, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 'read' THEN 'ALLOWED'
             ELSE 'DENIED' END AS decision
      FROM access_requests) t
GROUP BY username
"""
