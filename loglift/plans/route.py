"""Split one mixed feed into several tables from a single scan.

Each spec's projection is computed once into its own struct column of a "wide"
frame that keeps only rows some spec accepts.  The wide frame is persisted, so
writing N tables reads the input once; each table is then a ``where`` and a
struct expansion over the cached rows.  Routes may overlap: one input row can
feed several tables (the two gameplay tables share their event type).

The cache holds only the projected columns of accepted rows, not the raw
nested input, so it stays a fraction of the feed's size.  If an executor is
lost, Spark recomputes the missing cache blocks from the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglift.plans.spec import TableSpec


class Routed:
    """The persisted wide frame and one lazily expanded frame per spec."""

    def __init__(self, raw: DataFrame, specs: tuple[TableSpec, ...] | list[TableSpec], persist: bool = True,
                 extra: list | None = None, keep_all: bool = False):
        """``extra`` columns are carried along (e.g. a routing label); ``keep_all`` keeps rows no spec takes."""
        self.specs = list(specs)
        accept = reduce(lambda a, b: a | b, [s.keep() for s in self.specs])
        cols = [F.when(s.keep(), F.struct(*s.projection())).alias(s.name) for s in self.specs]
        rows = raw if keep_all else raw.where(accept)
        self.wide = rows.select(*cols, *(extra or []))
        self._persisted = persist
        if persist:
            self.wide = self.wide.persist(StorageLevel.MEMORY_AND_DISK)

    def table(self, name: str) -> DataFrame:
        return self.wide.where(F.col(name).isNotNull()).select(f"{name}.*")

    def tables(self) -> dict[str, DataFrame]:
        return {s.name: self.table(s.name) for s in self.specs}

    def counts(self) -> DataFrame:
        """Rows per target in one aggregation over the cached rows: (target, rows)."""
        sums = [F.count(F.col(s.name)).alias(s.name) for s in self.specs]
        stacked = ", ".join(f"'{s.name}', `{s.name}`" for s in self.specs)
        return (self.wide.agg(*sums)
                .selectExpr(f"stack({len(self.specs)}, {stacked}) AS (target, rows)"))

    def release(self) -> None:
        if self._persisted:
            self.wide.unpersist()


def route(raw: DataFrame, specs) -> Routed:
    """Route ``raw`` to every spec in ``specs`` with one scan."""
    return Routed(raw, specs)
