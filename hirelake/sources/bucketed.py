"""Tables written with ``bucketBy``, so that joins on the bucket key avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources.folders import Folder
from hirelake.sources.tables import Table

# Each Bloom filter is probed with thousands of keys at once, so it needs a very low false positive
# rate. That takes about 40 bits per key, which a 1 MB filter provides for a row group of this size.
_FALSE_POSITIVE_RATE = 1e-6
_ROW_GROUP_BYTES = 16 << 20


class BucketedTable(Table):
    """A table bucketed and sorted by ``looked_up_by``, with low-FPP Bloom filters on that column.

    A full write sets the bucket count to the session's number of shuffle partitions, and appends
    keep that count. To increase it, compact the table in a session with more shuffle partitions.
    """

    def save(
        self,
        df: DataFrame,
        root: str,
        write_id: str,
        existing_folders: Sequence[str],
        rebalance: bool,
    ) -> list[str]:
        spark, key = df.sparkSession, self.looked_up_by
        num_buckets = _parse_bucket_count(
            existing_folders[0]
            if existing_folders
            else spark.conf.get("spark.sql.shuffle.partitions")
        )
        folder = f"{write_id}/buckets={num_buckets}"
        path = Folder(spark, f"{root}/{self.name}/{folder}").absolute()
        # repartition and bucketBy use the same hash function, so each task writes one file.
        writer = (
            self.placed(df)
            .repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
        )
        with _temp_catalog_table(spark) as table_name:
            writer.sortBy(key).saveAsTable(
                table_name, "parquet", path=path, **self._write_options()
            )
        return [folder]

    def load(self, spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.empty(spark)
        table_path = Folder(spark, f"{root}/{self.name}").absolute()
        key = self.looked_up_by
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({self.ddl}) USING parquet
                OPTIONS (recursiveFileLookup true)
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {_parse_bucket_count(folders[0])} BUCKETS
                LOCATION :files""",
                {"files": f"{table_path}/{{{','.join(folders)}}}"},
            )
            return spark.table(table_name)

    def _write_options(self) -> dict[str, object]:
        return super()._write_options() | {
            "parquet.block.size": _ROW_GROUP_BYTES,
            f"parquet.bloom.filter.fpp#{self.looked_up_by}": _FALSE_POSITIVE_RATE,
        }


def _parse_bucket_count(folder_or_count: str) -> int:
    return int(folder_or_count.rpartition("=")[2])


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table keeps its files.
    """
    table_name = f"hirelake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
