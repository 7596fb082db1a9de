"""Operation codes of change rows.

A change row carries the code of the change it describes.  Only three codes
are recognised, compared exactly (case and white space count): anything
else, NULL included, is archived but never applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The recognised operation codes: insert, update (both upsert) and delete.
INSERT_OP = "+I"
UPDATE_OP = "+U"
DELETE_OP = "-D"
UPSERT_OPS = (INSERT_OP, UPDATE_OP)
CHANGE_OPS = (INSERT_OP, UPDATE_OP, DELETE_OP)


def is_change_op(op: Column) -> Column:
    """True for a recognised code; never NULL."""
    return F.coalesce(op.isin(*CHANGE_OPS), F.lit(False))


def is_upsert_op(op: Column) -> Column:
    """True for '+I' or '+U'; never NULL."""
    return F.coalesce(op.isin(*UPSERT_OPS), F.lit(False))
