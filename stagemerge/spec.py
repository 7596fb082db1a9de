"""Table descriptions for apply runs.

A :class:`MergeSpec` says which table family a run works on and how: the
listed columns copied out of staging, the match keys, the column that orders
changes (NULL meaning "unversioned"), the created timestamp carried to the
archive and the modified timestamp stamped on updates.  Two choices the
classic stored procedure hard-codes are explicit here:

* ``dedupe_keys`` - the columns a batch is compacted on.  The default is
  ``id`` (when listed), which is what the procedure does even when the match
  keys are composite; pass the match keys to compact per full key instead.
* ``tie_breakers`` - columns that order changes with the same source time,
  newest first.  Without them the winner of a tie is arbitrary.

All names are cleaned as described in :mod:`stagemerge.functions.names`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from stagemerge.functions.names import clean_name, is_blank, split_names

DEFAULT_SOURCE_TS = "source_timestamp_ms"
DEFAULT_CREATED_TS = "dw_created_timestamp_ms"
DEFAULT_MODIFIED_TS = "dw_last_modified_timestamp_ms"
OP_COLUMN = "op"
BATCH_COLUMN = "batch_no"

# Prefix of helper columns the engine adds while it works; tables may not use it.
HELPER_PREFIX = "__sm_"


class SpecError(ValueError):
    """A table description that cannot drive an apply run."""


def _clean_all(names: Iterable[str]) -> tuple[str, ...]:
    return tuple(clean_name(n) for n in names)


@dataclass(frozen=True)
class MergeSpec:
    name: str
    columns: Sequence[str]
    keys: Sequence[str]
    namespace: str = ""
    table: str = ""
    source_ts: str = DEFAULT_SOURCE_TS
    created_ts: str = DEFAULT_CREATED_TS
    modified_ts: str = DEFAULT_MODIFIED_TS
    dedupe_keys: Sequence[str] | None = None
    tie_breakers: Sequence[str] = field(default_factory=tuple)
    op_column: str = OP_COLUMN
    batch_column: str = BATCH_COLUMN

    def __post_init__(self) -> None:
        setter = object.__setattr__
        setter(self, "columns", _clean_all(self.columns))
        setter(self, "keys", _clean_all(self.keys))
        for attr in ("source_ts", "created_ts", "modified_ts", "op_column", "batch_column"):
            setter(self, attr, clean_name(getattr(self, attr)))
        setter(self, "namespace", clean_name(self.namespace or ""))
        setter(self, "table", clean_name(self.table or ""))
        setter(self, "tie_breakers", _clean_all(self.tie_breakers))
        if self.dedupe_keys is None:
            dedupe = ("id",) if "id" in self.columns else self.keys
        else:
            dedupe = _clean_all(self.dedupe_keys)
        setter(self, "dedupe_keys", tuple(dedupe))
        problems = self.problems()
        if problems:
            raise SpecError(f"Error in {self.name}: " + "; ".join(problems))

    # -- derived names -------------------------------------------------
    @property
    def update_columns(self) -> tuple[str, ...]:
        """Listed columns an update overwrites: all but the match keys."""
        keys = set(self.keys)
        return tuple(c for c in self.columns if c not in keys)

    @property
    def change_order(self) -> tuple[str, ...]:
        """Columns ordering a key's changes, newest first, all descending."""
        return (self.source_ts, *self.tie_breakers)

    @property
    def dedupe_within_keys(self) -> bool:
        """True when each match key can receive at most one latest change."""
        return set(self.dedupe_keys) <= set(self.keys)

    def problems(self) -> list[str]:
        out = []
        if not self.columns:
            out.append("no listed columns")
        if not self.keys:
            out.append("no unit keys")
        listed = set(self.columns)
        missing = [k for k in self.keys if k not in listed]
        if missing:
            out.append("unit keys not among the listed columns: " + ", ".join(missing))
        audit = [c for c in (self.created_ts, self.modified_ts) if c in listed]
        if audit:
            out.append("audit columns among the listed columns: " + ", ".join(audit))
        every = [*self.columns, *self.keys, *self.dedupe_keys, *self.tie_breakers,
                 self.source_ts, self.created_ts, self.modified_ts]
        helpers = sorted({c for c in every if c.startswith(HELPER_PREFIX)})
        if helpers:
            out.append("names may not start with " + HELPER_PREFIX + ": " + ", ".join(helpers))
        return out

    # -- schema checks -------------------------------------------------
    def staging_needs(self) -> list[str]:
        return _unique([*self.columns, *self.keys, *self.dedupe_keys, self.op_column,
                        self.source_ts, *self.tie_breakers, self.created_ts])

    def destination_needs(self) -> list[str]:
        return _unique([*self.columns, *self.keys, self.modified_ts])

    def check_schemas(self, staging: StructType, destination: StructType) -> None:
        """Raise before any Spark job if a needed column is absent."""
        gaps = []
        for side, schema, needs in (("staging", staging, self.staging_needs()),
                                    ("destination", destination, self.destination_needs())):
            have = {f.name.lower() for f in schema.fields}
            absent = [c for c in needs if c not in have]
            if absent:
                gaps.append(f"{side} lacks " + ", ".join(absent))
        if gaps:
            raise SpecError(f"Error in {self.name}: " + "; ".join(gaps))

    def with_options(self, **changes) -> MergeSpec:
        values = {f: getattr(self, f) for f in self.__dataclass_fields__}
        values.update(changes)
        return MergeSpec(**values)

    # -- from a settings row -------------------------------------------
    @classmethod
    def from_settings(cls, row: dict, *, tie_breakers: Sequence[str] = (),
                      dedupe_keys: Sequence[str] | None = None) -> MergeSpec:
        """Build a spec from one settings row (a mapping of setting -> text)."""
        required = ("file_name", "schema_name", "table_name", "columns", "unit_keys")
        missing = [k for k in required if is_blank(row.get(k))]
        if missing:
            name = row.get("file_name") or "<unnamed>"
            raise SpecError(f"Error in {name}: missing settings: " + ", ".join(missing))

        def optional(key: str, default: str) -> str:
            value = row.get(key)
            return default if is_blank(value) else clean_name(value)

        return cls(
            name=row["file_name"].strip(),
            namespace=row["schema_name"],
            table=row["table_name"],
            columns=split_names(row["columns"]),
            keys=split_names(row["unit_keys"]),
            source_ts=optional("source_timestamps", DEFAULT_SOURCE_TS),
            created_ts=optional("created_timestamps", DEFAULT_CREATED_TS),
            modified_ts=optional("last_modified_timestamps", DEFAULT_MODIFIED_TS),
            tie_breakers=tie_breakers,
            dedupe_keys=dedupe_keys,
        )


def _unique(names: Iterable[str]) -> list[str]:
    seen: dict[str, None] = {}
    for n in names:
        seen.setdefault(n, None)
    return list(seen)
