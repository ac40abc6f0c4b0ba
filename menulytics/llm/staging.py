"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulytics.session import shared_folder


def new_folder(spark: SparkSession) -> str:
    """The path of a folder to be written under ``spark.checkpoint.dir``, which
    is removed when the application ends."""
    path = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(location)
    files.deleteOnExit(location)
    return path


def staged(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet under ``spark.checkpoint.dir`` and read it
    back: later steps start from the files, so a lost executor repeats only
    the work since.  Collecting the driver's garbage then lets Spark remove the
    shuffle files of the finished steps, once its listeners have let go of them."""
    spark = frame.sparkSession
    path = f"{new_folder(spark)}/table"
    frame.write.parquet(path)
    time.sleep(0.5)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(frame.schema).parquet(path)


#: Spark's runtime filters, switched on for any size of input: ids are checked
#: against a Bloom filter (at most 8 MB) before their texts are shuffled.
RUNTIME_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
}


def staged_for_some(documents: DataFrame, some: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``staged(step(joined))`` where joined is the documents that ``some``
    names by doc_id, with its columns; texts of most others are not shuffled."""
    spark = documents.sparkSession
    named = staged(some.withColumn("named", F.lit(1))).where("named > 0").drop("named")  # the comparison marks the side to filter by
    before = {key: spark.conf.get(key) for key in RUNTIME_FILTER}
    try:
        for key, value in RUNTIME_FILTER.items():
            spark.conf.set(key, value)
        return staged(step(documents.join(named, "doc_id")))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
