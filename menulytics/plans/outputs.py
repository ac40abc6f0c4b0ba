"""Output folders of the writing jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from menulytics.session import shared_folder


def output_folder(spark: SparkSession, job: str, output_dir: str | None, source_dir: str | None = None) -> str:
    """``output_dir`` if given, else a folder named after the job and its
    source folder under the session's shared checkpoint folder, so that a
    rerun over the same source resumes and a different source starts fresh."""
    if output_dir:
        return output_dir.rstrip("/")
    tag = hashlib.sha1((source_dir or "").encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/{job}-{tag}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a dataset at ``path`` was fully written (its success marker
    exists), using the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
