"""Cutting lineage through the folder that the whole cluster shares."""

from __future__ import annotations

import gc
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for data between steps, which all of the cluster reaches.

    It is the session's ``spark.checkpoint.dir``. Where that setting is absent,
    it is a folder inside the warehouse directory, which a cluster shares too.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints").rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder.

    What led to ``df`` is let go at once: Spark deletes
    the shuffle files of a finished step only when its driver collects garbage,
    and a long job would fill the disks with them before that.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    kept = df.checkpoint()
    del df
    _release(context)
    return kept


def stored(df: DataFrame, by: str | None = None) -> DataFrame:
    """As ``checkpointed``, but as a compressed table, for wide rows that repeat each other.

    If ``by`` is given, rows lie in buckets of that column, as many as a
    shuffle has partitions. Grouping or joining by it then leaves them in place.
    """
    spark, name = df.sparkSession, f"table_{uuid.uuid4().hex}"
    folder, schema = f"{shared_folder(spark)}/{name}", df.schema
    written = df.write.format("parquet").option("compression", "zstd")
    if by is None:
        written.save(folder)
    else:
        # Spark knows buckets from its catalog alone. The table is external, so its files stay when its name goes.
        named = f"spark_catalog.default.{name}"
        written.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), by).saveAsTable(named, path=folder)
    del df, written
    _release(spark.sparkContext)
    if by is None:
        return spark.read.schema(schema).parquet(folder)
    table = spark.table(named)
    spark.sql(f"DROP TABLE {named}")
    return table


def _release(context: SparkContext) -> None:
    gc.collect()
    context._jvm.System.gc()
