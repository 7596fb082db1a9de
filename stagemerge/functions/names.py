"""Column-name handling for table descriptions.

Table descriptions name columns as free text: names may carry spaces, a
pair of outer double quotes (``"result"``) or another case than the table
(``ID, Client_Id``).  These helpers turn such text into the lower-case names
the engine compares, and turn names back into Spark column references that
never read a quoted name as a string literal.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_QUOTES = re.compile(r'^"(.*)"$', re.DOTALL)


def clean_name(raw: str) -> str:
    """Trim, drop one pair of outer double quotes and lower-case a name."""
    name = raw.strip()
    match = _OUTER_QUOTES.match(name)
    if match:
        name = match.group(1)
    return name.lower()


def split_names(raw: str | None) -> list[str]:
    """Split a comma-separated name list, keeping order and repeats.

    Blank entries (``"a,,b"`` or an all-blank setting) are dropped.
    """
    if raw is None:
        return []
    names = [clean_name(part) for part in raw.split(",")]
    return [n for n in names if n]


def is_blank(raw: str | None) -> bool:
    return raw is None or raw.strip() == ""


def quote(name: str) -> str:
    """Backtick-quote a name for use in Spark SQL text or ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference by exact name, safe for any character."""
    return F.col(quote(name))


def lookup(names: Iterable[str]) -> dict[str, str]:
    """Map lower-cased names to the names as a schema spells them."""
    return {n.lower(): n for n in names}


def clean_name_expr(c: Column) -> Column:
    """SQL twin of :func:`clean_name` for name text stored in a table."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r'^"(.*)"$', "$1"))


def split_names_expr(c: Column) -> Column:
    """SQL twin of :func:`split_names`: an array, empty for NULL or blank."""
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), ","), clean_name_expr)
    return F.filter(parts, lambda x: x != F.lit(""))
