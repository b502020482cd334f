"""Table storage layouts: date-partitioned Parquet tables and bucketed catalog tables."""

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.types import StructType

from relaylens.sources.folders import Directory, OwnedDirectory

# Readers skip directories whose names start with an underscore.
_READY, _REPLACED = "_ready", "_replaced"


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table partitioned by the ``day`` column, with each file sorted by ``time``."""

    path: str
    schema: StructType
    day: str
    time: str

    def write(self, df: DataFrame) -> None:
        """Overwrite the table. Rebalancing gives small partitions one file and splits large ones."""
        sorted_df = df.hint("rebalance", self.day).sortWithinPartitions(
            self.day, self.time
        )
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(self.day).parquet(self.path)

    def replace_day(self, df: DataFrame, day: datetime.date) -> None:
        """Overwrite the partition for ``day`` with the matching rows of ``df``.

        ``df`` must not read from this table. The new partition is staged and then swapped in, so an
        interruption loses neither version. The old one is kept under ``_replaced``. Dynamic
        partition overwrite is not used because it leaves the partition unchanged if no rows match.
        """
        day_df = df.filter(col(self.day) == day).drop(self.day)
        sorted_df = day_df.hint("rebalance").sortWithinPartitions(self.time)
        staging_dir = OwnedDirectory(df.sparkSession, self.path, "_draft")
        with staging_dir.removed_on_failure():
            sorted_df.write.mode("append").parquet(staging_dir.path)
        table_dir = Directory(df.sparkSession, self.path)
        self._swap_in_ready_days(table_dir)
        table_dir.make(_READY)
        table_dir.rename(staging_dir.name, f"{_READY}/{self.day}={day.isoformat()}")
        self._swap_in_ready_days(table_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. Filters on the day column use partition pruning.

        Any interrupted partition swap is completed first.
        """
        self._swap_in_ready_days(Directory(spark, self.path))
        return spark.read.schema(self.schema).parquet(self.path)

    def _swap_in_ready_days(self, table_dir: Directory) -> None:
        for partition in table_dir.names(_READY):
            if table_dir.has(partition):
                table_dir.make(_REPLACED)
                table_dir.rename(
                    partition, f"{_REPLACED}/{partition}-{uuid.uuid4().hex}"
                )
            table_dir.rename(f"{_READY}/{partition}", partition)


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed catalog table. Joins and aggregations on ``bucket_by`` need no shuffle."""

    name: str
    path: str
    buckets: int
    bucket_by: str
    sort_by: str

    def replace(self, df: DataFrame) -> None:
        self._save(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        self._save(df, "append")

    def _save(self, df: DataFrame, mode: str) -> None:
        # Rebalance by bucket to avoid one file per task per bucket and to split skewed buckets.
        bucket_id = pmod(F.hash(self.bucket_by), self.buckets)
        rebalanced_df = (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        writer = rebalanced_df.write.bucketBy(self.buckets, self.bucket_by).sortBy(
            self.sort_by
        )
        writer.saveAsTable(self.name, format="parquet", mode=mode, path=self.path)
