"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storepace.session import ensure_checkpoint_dir


class Scratch:
    """Parquet tables of one job under ``spark.checkpoint.dir``.

    A table written here cuts the lineage: a lost executor costs only the
    tasks it ran, never what was written before. ``drop`` removes tables
    that this object wrote, as soon as nothing reads them any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        self.written: set[str] = set()
        self.tables: dict[str, str] = {}  # catalog tables by name

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_by(self, df: DataFrame, name: str, *keys: str) -> DataFrame:
        """Save bucketed by ``keys``, so that joins on them leave this side in place."""
        table, buckets = f"{name}_{uuid.uuid4().hex}", int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).format("parquet")
        writer.options(path=f"{self.folder}/{name}", compression="zstd").saveAsTable(table)
        self.written.add(name)
        self.tables[name] = table
        return self.spark.table(table)

    def drop(self, *names: str) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        for name in set(names) & self.written:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(conf).delete(path, True)
            if name in self.tables:
                self.spark.sql(f"DROP TABLE {self.tables.pop(name)}")
            self.written.discard(name)
