"""Access decisions: which normalised role may perform which normalised action."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_of, trim_ws

# Role -> actions it may perform.  A NULL role is treated as viewer; other roles may do nothing.
PERMISSIONS = {
    "admin": ["read", "write", "update", "delete"],
    "editor": ["read", "write", "update"],
    "viewer": ["read"],
}
DEFAULT_ROLE = "viewer"


def effective_role(role: Column | str) -> Column:
    """Role trimmed and lower-cased; NULL means viewer."""
    return F.coalesce(F.lower(trim_ws(col_of(role))), F.lit(DEFAULT_ROLE))


def normalised_action(action: Column | str) -> Column:
    """Action trimmed and lower-cased; NULL stays NULL."""
    return F.lower(trim_ws(col_of(action)))


def is_allowed(role: Column | str, action: Column | str, permissions: dict | None = None) -> Column:
    """True when the role's permission list holds the action; unknown roles and NULL actions are False."""
    perms = permissions or PERMISSIONS
    table = F.create_map(*[x for r, acts in perms.items() for x in (F.lit(r), F.array(*[F.lit(a) for a in acts]))])
    allowed = F.try_element_at(table, effective_role(role))
    return F.coalesce(F.array_contains(allowed, normalised_action(action)), F.lit(False))


def decision(role: Column | str, action: Column | str, permissions: dict | None = None) -> Column:
    """'ALLOWED' when the role may perform the action, else 'DENIED'."""
    return F.when(is_allowed(role, action, permissions), F.lit("ALLOWED")).otherwise(F.lit("DENIED"))
