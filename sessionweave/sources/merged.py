"""A merge-on-read table whose upsert cost scales with the changed rows rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionweave.sources.journal import Change
from sessionweave.sources.tables import DATA_SUFFIX, Table

_BASE, _DELTA = "layer=base", "layer=delta"
_MAX_DELTA_FILES = 1_000


class MergeOnReadTable(Table):
    """A table with one row per ``key``. Upserts are appended as deltas and merged with the base at read time.

    ``merge_exprs`` has one aggregate per non-key column, and each must be associative and commutative.
    Deltas are compacted into the base when they exceed its size, at an amortized cost no higher than writing them, or
    when there are too many delta files. Filters on the key are still pushed down to the sorted files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: list[str],
        merge_exprs: Sequence[Column],
    ):
        super().__init__(spark, path, schema, {"layer": F.lit("delta")}, sort_by=key)
        self._base = Table(spark, path, schema, {"layer": F.lit("base")}, sort_by=key)
        self._key, self._merge = key, merge_exprs

    def current(self) -> DataFrame:
        """Return the current merged row for each key."""
        df = self.read()
        return (
            df.groupBy(self._key).agg(*self._merge) if _DELTA in self.folders() else df
        )

    def stage_merge(self, updates: DataFrame) -> Change:
        """Stage an upsert and return the change to commit. ``updates`` must have at most one row per key."""
        base_sizes = self._file_sizes(_BASE)
        delta_sizes = self._file_sizes(_DELTA)
        if not base_sizes and not delta_sizes:
            return self._base.stage(updates)
        change = self.stage(updates)
        if sum(delta_sizes) > sum(base_sizes) or len(delta_sizes) > max(
            len(base_sizes), _MAX_DELTA_FILES
        ):
            change += self.retire([_BASE, _DELTA]) + self._base.stage(self.current())
        return change

    def _file_sizes(self, partition: str) -> list[int]:
        return [
            file.size_bytes
            for file in self.fs.glob(self.path, f"{partition}/*{DATA_SUFFIX}")
        ]
