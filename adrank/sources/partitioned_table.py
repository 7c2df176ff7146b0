"""A keyed Parquet table that is updated by overwriting only the affected partitions.

Spark's dynamic overwrite deletes a partition before it moves the new one in, so a crash in between
would lose data. New rows are therefore staged first and recorded in a commit marker. Until they are
published, readers use the staged copy, and the next writer completes the commit.

Only one writer may run at a time, and a DataFrame read before a change must be re-read after it.
"""

import copy
import json
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, assert_true, col, lit, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from adrank.monitoring import logged_write
from adrank.operators.upsert import upsert
from adrank.schemas import KEY
from adrank.session import scratch_table
from adrank.sources.files import SCRATCH_PARQUET_OPTIONS, Location
from adrank.sources.tables import empty_table, overwrite_partitions, parquet_writer

Partitions = Collection[date | int | str]


class PendingChange(NamedTuple):
    """A committed change whose staged rows will replace ``partitions``."""

    folder: str
    partitions: list[str]
    change_id: str | None


class PartitionedTable:
    """A table with one directory per value of its ``partition`` column, usually the date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = KEY,
        partition: str = "date",
    ):
        self.spark = spark
        self.schema = schema
        self.key = key
        self.partition = partition
        self._regroups = True
        self.root = Location(spark, path)
        self._note = self.root / "_pending.json"
        self._ledger = self.root / "_applied"
        # Parquet readers use this file to get the schema of a table that has no rows yet.
        self._definition = self.root / "_common_metadata"

    def create(self) -> None:
        """Create an empty table with its schema, or validate an existing one with ``open``."""
        if self._stored_schema() is None:
            buffer = pa.BufferOutputStream()
            pq.write_metadata(to_arrow_schema(self.schema.toNullable()), buffer)
            self._definition.write_bytes(buffer.getvalue().to_pybytes())
        else:
            self.open()

    def open(self) -> Self:
        """Check that the table exists and that any stored schema matches, then return it."""
        if not self.root.exists():
            raise FileNotFoundError(f"there is no table at {self.root.uri}")
        stored_schema = self._stored_schema()
        if stored_schema is not None and stored_schema != to_arrow_schema(
            self.schema.toNullable()
        ):
            raise ValueError(
                f"the table at {self.root.uri} has other columns:\n{stored_schema}"
            )
        return self

    def without_regrouping(self) -> Self:
        """Return a handle to the same table that skips the rebalance shuffle on write.

        Each task writes a file for every partition that it holds, so use this for rows that are
        already clustered by partition, such as a filtered read of this table.
        """
        table = copy.copy(self)
        table._regroups = False
        return table

    def partitions(self) -> set[str]:
        """List the partition values as strings, including pending ones, without scanning data."""
        pending = self._pending()
        return {
            *self.root.partitions(self.partition),
            *(pending.partitions if pending else ()),
        }

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, only their files are listed and read."""
        selected = self._existing(partitions)
        pending = self._pending()
        if pending is None:
            return self._read_folders(selected)
        staged_df = self._read_aside(pending.folder).where(self._lies_in(selected))
        return self._read_folders(selected - set(pending.partitions)).unionByName(
            staged_df
        )

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change with this ID has been committed."""
        pending = self._pending()
        is_pending = pending is not None and pending.change_id == change_id
        return is_pending or (self._ledger / change_id).exists()

    def upsert(
        self,
        updates_df: DataFrame,
        partitions: Partitions | None = None,
        keyed: bool = False,
    ) -> None:
        """Insert or update by key. A null or duplicate key fails before the table is modified.

        Set ``keyed`` if the keys are known to be unique and non-null, as in a ranking. Such rows
        skip the merge shuffle when none of the target partitions exist yet.
        """
        self.recover()
        if keyed and not self._existing(partitions):
            self._overwrite(self._clustered(updates_df, partitions))
        else:
            self.merge(updates_df, partial(upsert, key=self.key), partitions)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partitions: Partitions | None = None,
        change_id: str | None = None,
    ) -> None:
        """Rewrite the partitions of ``updates_df`` as ``merge_fn(existing rows, updates_df)``.

        Passing ``partitions`` avoids a scan to find them. A change with a ``change_id`` is
        applied only once, which makes additive updates idempotent.
        """
        self.recover()
        if change_id and self.has_applied(change_id):
            return
        if not change_id and not self._existing(partitions):
            # Skip staging: no existing rows are at risk, and a retry writes the same result.
            self._overwrite(
                self._clustered(merge_fn(self.read(()), updates_df), partitions)
            )
        elif partitions is not None:
            self._commit(
                merge_fn(self.read(partitions), updates_df),
                _partition_labels(partitions),
                change_id,
            )
        else:
            with scratch_table(updates_df) as df:
                self.merge(
                    df,
                    merge_fn,
                    collect_partition_values(df, self.partition),
                    change_id,
                )

    def rewrite(
        self,
        partitions: Partitions,
        transform_fn: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Replace ``partitions`` with ``transform_fn(their rows)``, which may leave some empty."""
        self.recover()
        if partitions and not (change_id and self.has_applied(change_id)):
            df = transform_fn(self.read(partitions))
            self._commit(df, _partition_labels(partitions), change_id)

    def replace(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        """Overwrite the partitions of ``df`` in a single write, without staging.

        A crash can lose their previous contents, so use this only for rows that a retry recomputes.
        """
        self.recover()
        self._overwrite(
            self._clustered(df, partitions), _partition_labels(partitions or ())
        )

    def recover(self) -> None:
        """Complete any change left pending by an interrupted run."""
        if pending := self._pending():
            self._move_in(pending)

    def _stored_schema(self) -> pa.Schema | None:
        """Return the stored schema, or None if its file is missing or was left empty by a crash."""
        content = self._definition.exists() and self._definition.read_bytes()
        return pq.read_schema(pa.BufferReader(content)) if content else None

    def _existing(self, partitions: Partitions | None) -> set[str]:
        """Return the existing partitions, restricted to ``partitions`` if given."""
        return (
            self.partitions()
            if partitions is None
            else self.partitions() & _partition_labels(partitions)
        )

    def _commit(
        self, df: DataFrame, partitions: set[str], change_id: str | None
    ) -> None:
        """Stage ``df`` and replace ``partitions``. Writing the marker is the commit point."""
        change = PendingChange(
            f"_aside/{uuid.uuid4().hex}", sorted(partitions), change_id
        )
        staging_dir = self.root / change.folder
        self._clustered(df, partitions).write.options(
            **SCRATCH_PARQUET_OPTIONS
        ).parquet(staging_dir.uri)
        self._note.write_text(json.dumps(change._asdict()))
        self._move_in(change)
        staging_dir.delete()

    def _move_in(self, change: PendingChange) -> None:
        self._overwrite(self._read_aside(change.folder), change.partitions)
        if change.change_id:
            (self._ledger / change.change_id).write_text(json.dumps(change.partitions))
        self._note.write_text("")

    def _pending(self) -> PendingChange | None:
        """Return the pending change, or None if the marker is missing, empty or truncated."""
        if not self._note.exists():
            return None
        try:
            return PendingChange(**json.loads(self._note.read_text()))
        except json.JSONDecodeError:
            return None

    def _clustered(self, df: DataFrame, partitions: Partitions | None) -> DataFrame:
        """Cast to the table schema and rebalance by partition, splitting large ones across tasks.

        A row outside ``partitions`` fails the job, since it would overwrite an unread partition.
        """
        if partitions is not None:
            error_message = "a row lies outside the partitions that are being changed"
            df = df.where(
                assert_true(self._lies_in(partitions), error_message).isNull()
            )
        typed_cols = (col(field.name).cast(field.dataType) for field in self.schema)
        if not self._regroups or (partitions is not None and len(partitions) == 1):
            return df.select(*typed_cols)
        return df.select(*typed_cols).hint("rebalance", self.partition)

    def _overwrite(self, df: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite partitions, sorting by key so an advertiser lookup skips most Parquet pages."""
        with logged_write(df, self.root.uri) as observed_df:
            sorted_df = observed_df.sortWithinPartitions(
                *dict.fromkeys([self.partition, *self.key])
            )
            overwrite_partitions(
                sorted_df, self.root, self.partition, partitions, parquet_writer
            )

    def _read_folders(self, partitions: set[str]) -> DataFrame:
        if not partitions:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root.uri)
        return reader.parquet(*map(self._folder, sorted(partitions))).select(
            *self.schema.names
        )

    def _read_aside(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            (self.root / staging_dir).uri
        )

    def _lies_in(self, partitions: Partitions) -> Column:
        values = split(lit(",".join(_partition_labels(partitions))), ",")
        array_type = ArrayType(self.schema[self.partition].dataType)
        return array_contains(values.try_cast(array_type), col(self.partition))

    def _folder(self, partition_value: str) -> str:
        return f"{self.root.uri}/{self.partition}={partition_value}"


def collect_partition_values(df: DataFrame, column: str = "date") -> set:
    """Collect a partition column's distinct values. The result is small: one per directory."""
    return {row[column] for row in df.select(column).distinct().collect()}


def _partition_labels(partitions: Partitions) -> set[str]:
    return {str(value) for value in partitions}
