"""Access-request audits: label requests and follow each user's request history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.access import decision, effective_role, is_allowed, normalised_action
from tessera.operators.sequences import first_n, until_first
from tessera.sources.tables import read_table

REQUEST_ORDER = ["requested_at", "request_id"]


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_requests")


def audit_requests(requests: DataFrame) -> DataFrame:
    """ALLOWED or DENIED per request from the requester's (normalised) role and action."""
    return requests.select(
        "request_id", "username",
        effective_role("role").alias("effective_role"),
        normalised_action("action").alias("action"),
        decision("role", "action").alias("decision"),
    )


def access_audit(spark, root):
    """Each access request labelled ALLOWED or DENIED by the requester's role."""
    return audit_requests(_requests(spark, root))


_DECISION_SQL = """CASE WHEN coalesce(lower(trim(role, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), 'viewer') = 'admin'
              AND lower(trim(action, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('read', 'write', 'update', 'delete') THEN 'ALLOWED'
            WHEN coalesce(lower(trim(role, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), 'viewer') = 'editor'
              AND lower(trim(action, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('read', 'write', 'update') THEN 'ALLOWED'
            WHEN coalesce(lower(trim(role, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), 'viewer') = 'viewer'
              AND lower(trim(action, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 'read' THEN 'ALLOWED'
            ELSE 'DENIED' END"""

ACCESS_AUDIT_SQL = f"""
SELECT request_id, username,
       coalesce(lower(trim(role, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), 'viewer') AS effective_role,
       lower(trim(action, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS action,
       {_DECISION_SQL} AS decision
FROM access_requests
"""


def first_denied_of(requests: DataFrame) -> DataFrame:
    """Per user: the first DENIED request in (requested_at, request_id) order and its 0-based place."""
    named = requests.where(F.col("username").isNotNull())
    found = until_first(named, ["username"], REQUEST_ORDER, ~is_allowed("role", "action"), {"before": F.lit(1)})
    return found.select(
        "username",
        F.col("first.request_id").alias("first_denied_id"),
        F.when(F.col("first").isNull(), -1).otherwise(F.col("before")).cast("bigint").alias("position_idx"),
    )


def first_denied_request(spark, root):
    """Per user, the first denied request and its place in the user's history."""
    return first_denied_of(_requests(spark, root))


FIRST_DENIED_REQUEST_SQL = f"""
WITH r AS (
  SELECT username, request_id, {_DECISION_SQL} AS decision,
         row_number() OVER (PARTITION BY username ORDER BY requested_at, request_id) - 1 AS pos
  FROM access_requests WHERE username IS NOT NULL
)
SELECT username, arg_min(request_id, pos) FILTER (WHERE decision = 'DENIED') AS first_denied_id,
       coalesce(min(pos) FILTER (WHERE decision = 'DENIED'), -1) AS position_idx
FROM r GROUP BY username
"""


def success_within_of(requests: DataFrame, n: int = 3) -> DataFrame:
    """Whether a user's first ``n`` requests include an ALLOWED one, and its 1-based attempt."""
    named = requests.where(F.col("username").isNotNull()).withColumn("_ok", is_allowed("role", "action"))
    head = first_n(named, ["username"], REQUEST_ORDER, n, "attempt_no")
    return head.groupBy("username").agg(
        F.bool_or("_ok").alias("succeeded"),
        F.min(F.when(F.col("_ok"), F.col("attempt_no"))).cast("int").alias("attempt"),
    )


def success_within_attempts(spark, root):
    """Whether each user gets a request allowed within the first three, and when."""
    return success_within_of(_requests(spark, root), 3)


SUCCESS_WITHIN_ATTEMPTS_SQL = f"""
WITH r AS (
  SELECT username, {_DECISION_SQL} AS decision,
         row_number() OVER (PARTITION BY username ORDER BY requested_at, request_id) AS attempt_no
  FROM access_requests WHERE username IS NOT NULL
)
SELECT username, bool_or(decision = 'ALLOWED') AS succeeded,
       CAST(min(attempt_no) FILTER (WHERE decision = 'ALLOWED') AS INTEGER) AS attempt
FROM r WHERE attempt_no <= 3 GROUP BY username
"""
