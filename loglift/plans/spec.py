"""Table specs: the declarative description of one event-to-table load.

Every load differs only in data: which event type to keep, which nested
fields to lift under which names, how to turn its time field into date and time
text, and which column partitions the target.  ``TableSpec`` holds exactly
that, and ``apply_spec`` turns it into one ``where`` plus one ``select`` over a
batch or a streaming ``DataFrame``.  The result has no shuffle and no Python,
so Catalyst pushes the tag filter into the scan, prunes nested columns, and
compiles the projection into one whole-stage-codegen stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class OutputColumn:
    """One column of a target table: its name, type, and the expression computing it.

    ``source`` is either a dotted path into the raw row (copied unchanged) or a
    function of nothing returning a ``Column`` (computed).
    """

    name: str
    type: str
    source: object

    def expr(self) -> Column:
        src = self.source
        col = F.col(src) if isinstance(src, str) else src()
        return col.cast(self.type).alias(self.name)


@dataclass(frozen=True)
class TableSpec:
    """What one load keeps, computes, and where the result lands."""

    name: str
    tag_column: str | None
    tag_value: str | None
    columns: tuple[OutputColumn, ...]
    partition_by: tuple[str, ...] = ()
    extra_filter: object = None
    description: str = ""

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        """Column list for ``CREATE TABLE``."""
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)

    def keep(self) -> Column:
        """The row filter: exact, case-sensitive tag equality (NULL tags drop out)."""
        cond = F.lit(True)
        if self.tag_column is not None:
            cond = F.col(self.tag_column) == F.lit(self.tag_value)
        if self.extra_filter is not None:
            cond = cond & self.extra_filter()
        return cond

    def projection(self) -> list[Column]:
        return [c.expr() for c in self.columns]


def keep_event(df: DataFrame, tag_column: str, value: str) -> DataFrame:
    """Rows whose tag equals ``value`` exactly; case and spaces count, NULL drops out."""
    return df.where(F.col(tag_column) == F.lit(value))


def field(path: str) -> Column:
    """A nested leaf lifted to the top level; a NULL parent gives NULL."""
    return F.col(path)


def project(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Select, rename and order columns in one projection."""
    return df.select([c.alias(n) for n, c in columns.items()])


def derive(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add computed columns."""
    return df.withColumns(columns)


def apply_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The target rows of ``spec`` from raw rows: one filter, one projection."""
    return df.where(spec.keep()).select(spec.projection())


def conform(frames: list[DataFrame]) -> DataFrame:
    """Stack frames shaped to the same columns (UNION ALL, repeats kept, matched by name)."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; ordered by ``order_by`` when given, otherwise any ``n`` rows."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
