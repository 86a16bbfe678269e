"""What makes two snapshots of a dataset comparable.

A :class:`DatasetSpec` names the key columns, the columns whose change counts
as CHANGED, the guard a row must pass to take part in a diff at all, and the
comparison rules. The known-issues list and the roadmap are two specs of the
same code path.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaptrail.sources.tables import ISSUES_RAW, ROADMAP_RAW

TS = "fetch_timestamp"


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    schema: StructType
    keys: tuple[str, ...]
    compare: tuple[str, ...]
    # keys must all be non-NULL to take part (a NULL issue id names nothing);
    # when False, NULL is a key value like any other (a NULL roadmap title).
    keys_not_null: bool = True
    # True: NULL equals NULL when comparing values; False: the legacy rule where
    # any comparison with a NULL counts as a difference.
    null_safe: bool = True
    # Extra condition the *current* row must meet to be reported CHANGED
    # (the legacy issues job required a URL).
    require_changed: str | None = None
    # Columns in which a key's rows must agree within a snapshot (the compared
    # ones if unset); a key whose rows don't sits out.
    agree: tuple[str, ...] | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.schema.fieldNames())

    @property
    def values(self) -> tuple[str, ...]:
        """Non-key columns carried through a diff."""
        return tuple(c for c in self.columns if c not in self.keys)

    def guard(self) -> Column:
        cond = F.lit(True)
        if self.keys_not_null:
            for k in self.keys:
                cond = cond & F.col(k).isNotNull()
        return cond

    def with_(self, **changes) -> "DatasetSpec":
        return replace(self, **changes)


ISSUES = DatasetSpec(
    name="known_issues",
    schema=ISSUES_RAW,
    keys=("issue_id",),
    compare=("issue_published_date", "status", "fixed_date", "title", "description",
             "url", "product_name"),
)

ROADMAP = DatasetSpec(
    name="roadmap",
    schema=ROADMAP_RAW,
    keys=("title", "area"),
    compare=("deadline",),
    keys_not_null=False,
)

# The old issues job: plain equality, no fixed_date, CHANGED needs a URL.
ISSUES_LEGACY = ISSUES.with_(
    compare=("issue_published_date", "status", "title", "description", "url", "product_name"),
    null_safe=False,
    require_changed="url IS NOT NULL",
    agree=ISSUES.compare,
)
