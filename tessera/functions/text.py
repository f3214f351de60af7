"""Text expressions: white space, tokens, names, e-mail and phone rules.

White space throughout means exactly space, tab, new line, carriage return, form feed
and vertical tab (the class below), not Unicode spaces such as U+00A0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six white-space characters: space, tab, new line, carriage return, form feed, vertical tab.
WS_CLASS = "[ \\t\\n\\r\\f\\x0B]"
NON_WS_RUN = "[^ \\t\\n\\r\\f\\x0B]+"


def col_of(c: Column | str) -> Column:
    """A Column for a column name, or the Column itself."""
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col_of(c), f"^{WS_CLASS}+|{WS_CLASS}+\\z", "")


def collapse_ws(c: Column | str) -> Column:
    """Trim, then replace each inner run of white space by one space."""
    return F.regexp_replace(trim_ws(c), f"{WS_CLASS}+", " ")


def norm_key(c: Column | str) -> Column:
    """Comparison key for names and codes: trimmed and case-folded."""
    return F.lower(trim_ws(c))


def tokens(c: Column | str) -> Column:
    """Words: maximal runs of non-white-space characters, in text order (empty array for no words)."""
    return F.regexp_extract_all(col_of(c), F.lit(NON_WS_RUN), F.lit(0))


def title_case_runs(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of Unicode letters, lower-case the rest.

    The text is cut into alternating letter and non-letter runs; letter runs are recased
    and all runs are glued back, so punctuation and digits stay where they were
    (O'DALLAN becomes O'Dallan).
    """
    runs = F.regexp_extract_all(col_of(c), F.lit("\\p{L}+|[^\\p{L}]+"), F.lit(0))
    recased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike("^\\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substr(r, F.lit(2)))),
        ).otherwise(r),
    )
    return F.array_join(recased, "")


def clean_name(c: Column | str) -> Column:
    """Trim, collapse inner white space, title-case letter runs; empty text becomes NULL."""
    cleaned = title_case_runs(collapse_ws(c))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def join_names(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, a NULL part skipped; NULL when both are NULL."""
    first, last = col_of(first), col_of(last)
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(" ", first, last))


def mask_email(c: Column | str) -> Column:
    """Keep the first character of the user part and the domain, star the rest.

    Text without '@' is unchanged; two or more '@' or an empty user part give NULL.
    The result has as many characters as the input.
    """
    e = col_of(c)
    n_at = F.length(e) - F.length(F.regexp_replace(e, "@", ""))
    user = F.substring_index(e, "@", 1)
    domain = F.substring_index(e, "@", -1)
    masked = F.concat(F.substring(user, 1, 1), F.repeat(F.lit("*"), F.length(user) - 1), F.lit("@"), domain)
    return (
        F.when(e.isNull(), F.lit(None).cast("string"))
        .when(n_at == 0, e)
        .when((n_at == 1) & (F.length(user) > 0), masked)
        .otherwise(F.lit(None).cast("string"))
    )


def is_valid_email(c: Column | str) -> Column:
    """Exactly one '@', at least one character before it and a '.' after it (NULL is not valid)."""
    return F.coalesce(col_of(c).rlike("^[^@]+@[^@]*\\.[^@]*\\z"), F.lit(False))


def format_phone(c: Column | str) -> Column:
    """Exactly ten ASCII digits become ddd-ddd-dddd; other text 'invalid'; NULL stays NULL."""
    p = col_of(c)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p.rlike("^[0-9]{10}\\z"), F.regexp_replace(p, "^([0-9]{3})([0-9]{3})([0-9]{4})\\z", "$1-$2-$3"))
        .otherwise(F.lit("invalid"))
    )
