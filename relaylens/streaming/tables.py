"""Parquet tables with idempotent writes, for exactly-once output from ``foreachBatch``."""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from relaylens.operators.ranking import latest_per_key
from relaylens.plans.sizing import can_broadcast
from relaylens.sources.folders import Directory, OwnedDirectory

# A reader's snapshot of a table stays valid for this many subsequent commits.
RETAINED_BATCHES = 5
_LAYERS_PER_COMPACTION = 4


class AppendOnlyTable:
    """A table with one directory per batch, rewritten on retry only if the write was incomplete."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = Directory(spark, path)
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not self._folder.has(f"batch={batch_id}/_SUCCESS"):
            writer = df.select(self._schema.names).write.mode("overwrite")
            writer.parquet(f"{self._folder.path}/batch={batch_id}")

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batch_ids is None:
            paths = [self._folder.path] if self._folder.has("batch=0") else []
        else:
            paths = [f"{self._folder.path}/batch={batch_id}" for batch_id in batch_ids]
        return (
            self._spark.read.schema(self._schema)
            .parquet(*paths)
            .select(self._schema.names)
        )


class _TransactionalTable:
    """Base class for atomic commits on plain Parquet, which does not support ``MERGE``.

    Each batch writes new directories and then publishes a small commit file listing all live
    directories. Live files are immutable, so an interrupted write leaves the table unchanged.
    Already committed batches are skipped. A directory written by this run is deleted once it has
    been unreferenced for ``retained_batches``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        retained_batches: int,
    ):
        if retained_batches < 1:
            raise ValueError(
                "A repeated batch needs the table as it was one batch earlier"
            )
        self._spark = spark
        self._path = path
        self._retained = retained_batches
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._commits = Directory(spark, f"{path}/commits")
        self._known = max(
            map(int, filter(str.isdigit, self._commits.names())), default=-1
        )
        self._written: list[OwnedDirectory] = []

    def superseded_folders(self) -> list[str]:
        """List directories that no retained commit references.

        The caller is responsible for deleting those left by earlier runs.
        """
        referenced = {entry.split("/")[0] for entry in self._retained_entries()}
        names = Directory(self._spark, self._path).names()
        return [
            f"{self._path}/{name}"
            for name in names
            if name not in {"commits", *referenced}
        ]

    def _is_committed(self, df: DataFrame, batch_id: int) -> bool:
        last_batch_id = self._last_batch()
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"{self._path} is at batch {last_batch_id}; it belongs to another checkpoint"
            )
        if batch_id == last_batch_id:
            # Stateful operators only commit their state when their output is consumed.
            df.write.format("noop").mode("overwrite").save()
        return batch_id == last_batch_id

    def _write(
        self, df: DataFrame, batch_id: int, *partition_by: str
    ) -> OwnedDirectory:
        directory = OwnedDirectory(self._spark, self._path, f"batch-{batch_id}")
        with directory.removed_on_failure():
            df.write.mode("append").partitionBy(*partition_by).parquet(directory.path)
        self._written.append(directory)
        return directory

    def _commit(self, entries: dict[str, int | str], batch_id: int) -> None:
        self._commits.publish_text(str(batch_id), json.dumps(entries))
        retained = self._retained_entries()
        expired = self._entries(before=batch_id - self._retained).keys() - retained
        owned_dirs = {directory.name: directory for directory in self._written}
        for name, _, partition_dir in (entry.partition("/") for entry in expired):
            if partition_dir and name in owned_dirs:
                owned_dirs[name].remove(partition_dir)
        for name in owned_dirs.keys() - {entry.split("/")[0] for entry in retained}:
            owned_dirs.pop(name).remove()
        self._written = list(owned_dirs.values())

    def _open(self, entries: Iterable[str]) -> DataFrame:
        paths = (f"{self._path}/{entry}" for entry in entries)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _entries(self, before: int | None = None) -> dict:
        batch_id = (
            self._last_batch()
            if before is None
            else min(self._last_batch(), before - 1)
        )
        return (
            json.loads(self._commits.read_text(str(batch_id))) if batch_id >= 0 else {}
        )

    def _retained_entries(self) -> set[str]:
        next_batch_id = self._last_batch() + 1
        commits = (
            self._entries(next_batch_id - age) for age in range(self._retained + 1)
        )
        return set().union(*commits)

    def _last_batch(self) -> int:
        """Return the last committed batch id, or -1 if there is none.

        Batches commit sequentially from 0, so the growing commit log only has to be listed once.
        """
        while self._commits.has(str(self._known + 1)):
            self._known += 1
        return self._known


class LayeredTable(_TransactionalTable):
    """A merge-on-read table: each batch writes its changes as a layer, merged with ``combine``.

    ``combine`` must give the same result whether or not some input rows were already combined. The
    newest layers are compacted into one when the oldest of them is no larger than the rest in total.
    The layer count and write amplification therefore grow logarithmically with table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        retained_batches: int = RETAINED_BATCHES,
    ):
        super().__init__(spark, path, schema, retained_batches)
        self._combine = combine

    @classmethod
    def of_latest(
        cls,
        template_df: DataFrame,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> "LayeredTable":
        """Create a table with ``template_df``'s schema, keeping each key's last row by ``order``."""
        keep_latest = partial(latest_per_key, keys=keys, order=order)
        return cls(template_df.sparkSession, path, template_df.schema, keep_latest)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``.

        If ``among`` is given, only rows matching its keys are returned.
        """
        df = self._open(self._entries(before))
        if among is not None:
            df = df.join(among.distinct(), among.columns, "left_semi").select(
                df.columns
            )
        return self._combine(df)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        if self._is_committed(changes, batch_id):
            return
        layers = self._entries() | self._layer(changes, batch_id)
        names, sizes = list(layers), list(layers.values())
        for start in range(len(names) - _LAYERS_PER_COMPACTION + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                compacted = self._layer(
                    self._combine(self._open(names[start:])), batch_id
                )
                layers = dict(zip(names[:start], sizes)) | compacted
                break
        self._commit(layers, batch_id)

    def _layer(self, df: DataFrame, batch_id: int) -> dict[str, int]:
        directory = self._write(df.select(self._schema.names), batch_id)
        return {directory.name: directory.n_bytes()}


class UpsertTable(_TransactionalTable):
    """A copy-on-write table: each batch rewrites the partitions it affects.

    Best suited to small partitions, such as daily totals. The values of ``partition_col`` must be
    numbers or dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_col: Column,
        retained_batches: int = RETAINED_BATCHES,
    ):
        super().__init__(spark, path, schema, retained_batches)
        self._partition = partition_col.cast("string").alias("part")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [row.part for row in df.select(self._partition).distinct().collect()]

    def read(
        self, partitions: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions, from the latest snapshot or the one preceding a batch."""
        entries = self._entries(before).items()
        return self._open(
            name
            for name, partition in entries
            if partitions is None or partition in partitions
        )

    def replace(
        self, partitions: Collection[str], df: DataFrame, batch_id: int
    ) -> None:
        """Overwrite ``partitions`` with the rows of ``df``."""
        if self._is_committed(df, batch_id):
            return
        partitioned = df.select("*", self._partition).hint("rebalance", "part")
        directory = self._write(partitioned, batch_id, "part")
        unchanged = {
            name: part
            for name, part in self._entries().items()
            if part not in partitions
        }
        written = {
            f"{directory.name}/part={part}": part
            for part in _list_partition_values("part", directory)
        }
        self._commit(unchanged | written, batch_id)


class SeenKeyStore:
    """Keys from earlier batches, partitioned by day, for deduplicating arbitrarily late rows.

    Streaming state would have to retain every key indefinitely. This store uses plain files, and
    each batch reads only the day partitions it affects. Duplicates must have the same day.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], day_col: str
    ):
        self._spark = spark
        self._keys = list(keys)
        self._day = day_col
        self._folder = Directory(spark, path)

    def unseen(self, df: DataFrame, days: Collection[str], batch_id: int) -> DataFrame:
        """Return the rows whose key no earlier batch recorded. All rows must fall within ``days``."""
        recorded_days = [
            day
            for day in _list_partition_values(self._day, self._folder)
            if day in days
        ]
        if not recorded_days:
            return df
        paths = [f"{self._folder.path}/{self._day}={day}" for day in recorded_days]
        schema = df.select(*self._keys, lit(0).cast("long").alias("batch")).schema
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        seen_keys = reader.parquet(*paths).filter(col("batch") < batch_id)
        if can_broadcast(batch_keys := df.select(self._keys)):
            # Broadcast a small batch's keys to prefilter the stored keys without shuffling them.
            seen_keys = seen_keys.join(broadcast(batch_keys), self._keys, "left_semi")
        return df.join(seen_keys, self._keys, "left_anti")

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Store the keys of a batch's unseen rows. A retried batch overwrites its own partitions."""
        keys = df.select(*self._keys, self._day).hint("rebalance", self._day)
        writer = keys.withColumn("batch", lit(batch_id)).write.partitionBy(
            self._day, "batch"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder.path, "overwrite"
        )


def _list_partition_values(column: str, directory: Directory) -> list[str]:
    """Return the partition values from a directory's ``column=value`` entries."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in directory.names()
        if name.startswith(prefix)
    ]
