"""Exactly-once micro-batch sinks whose cost scales with the batch size rather than the table's history.

Every part is labelled with its batch ID, so a batch replayed after a restart is detected. Each table also stores its
stream's state, so no Spark state store is needed and nothing expires. Event tables are partitioned by day, and a batch
reads only the partitions it has rows for.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from venuelens.session import checkpointed
from venuelens.sources.literals import create_literal_df
from venuelens.sources.tables import (
    APPENDED,
    FOLDER_COLUMN,
    Database,
    Part,
    upsert_kind,
)
from venuelens.streaming.feeds import Pace


class Sink:
    """An output table with a declared schema. Reads return an empty DataFrame until the first batch is written.

    If ``dated_by`` is set, rows are partitioned by the date of that column, which need not be in the stored schema.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: str,
        trigger: Pace,
        dated_by: str | None = None,
    ):
        self.table = database.table(name, remember=True)
        self.schema = schema
        self.pace = trigger
        self.dated_by = dated_by
        self.columns = StructType.fromDDL(schema).names

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        if not self.table.exists():
            return create_literal_df(self.table.spark, [], self.schema)
        return self.table.read(self.schema, days)

    def days_of(self, df: DataFrame) -> set[str] | None:
        """Return the partition values for ``df`` as days since the Unix epoch, or None for an unpartitioned table."""
        return (
            {day for (day,) in df.select(self._day()).distinct().collect()}
            if self.dated_by
            else None
        )

    def part_of(self, batch_id: int) -> Part | None:
        return next(
            (
                part
                for part in self.table.live_parts()
                if part.label == f"batch{batch_id}"
            ),
            None,
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its rows. A replayed batch returns the rows originally written."""
        return self._write_once(self._filed(df), APPENDED, batch_id)

    def unseen(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the distinct rows whose key is not yet in the table. Deduplication has no time limit."""
        if not self.table.exists():
            return events.distinct()
        events = checkpointed(events.distinct())
        return events.join(self.read(self.days_of(events)), list(keys), "left_anti")

    def replace(
        self, df: DataFrame, batch_id: int, keys: Sequence[str], deletes: DataFrame
    ) -> None:
        """Upsert ``df`` by key and delete the rows whose keys appear in ``deletes``."""
        tombstones = self._filed(deletes).drop(*set(self.columns) - set(keys))
        changes = self._filed(df).unionByName(tombstones, allowMissingColumns=True)
        self._write_once(changes, upsert_kind(*keys, deleting=True), batch_id)

    def offer(
        self,
        df: DataFrame,
        batch_id: int,
        keys: Sequence[str],
        version_cols: Sequence[str],
    ) -> None:
        """Write one version per key in ``df`` without reading the table. Reads return each key's highest version."""
        self._write_once(
            self._filed(df), upsert_kind(*keys, version=version_cols), batch_id
        )

    def merge(
        self,
        df: DataFrame,
        batch_id: int,
        keys: list[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``df`` with the stored rows that match on ``keys``. ``combine`` must aggregate to one row per key."""
        combined = combine(df).select(*self.columns)
        if self.table.exists():
            batch = checkpointed(combined)
            combined = combine(
                batch.unionByName(
                    self.read(self.days_of(batch)).join(batch, keys, "left_semi")
                )
            )
        self._write_once(self._filed(combined), upsert_kind(*keys), batch_id)

    def _day(self) -> Column:
        return (
            F.zeroifnull(F.unix_date(F.col(self.dated_by).cast("date")))
            .cast("string")
            .alias(FOLDER_COLUMN)
        )

    def _filed(self, df: DataFrame) -> DataFrame:
        return (
            df.select(*self.columns, self._day())
            if self.dated_by
            else df.select(*self.columns)
        )

    def _write_once(self, df: DataFrame, kind: str, batch_id: int) -> DataFrame:
        if part := self.part_of(batch_id):
            return self.table.read_parts([part], self.schema)
        # Compaction only touches earlier batches, which are never replayed.
        self.table.compact(self.pace.compact_every, self.schema)
        return self.table.write(
            df.hint("rebalance", FOLDER_COLUMN) if self.dated_by else df,
            kind,
            f"batch{batch_id}",
        )
