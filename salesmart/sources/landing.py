"""The landing folder: writing fetched bodies as files, and picking up
only the files that no earlier run has read.

Bodies are written by the executors, each task writing its own rows with
a pyarrow filesystem (local paths, HDFS or object stores alike), so no body
passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])


def _writer(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import os
        import uuid

        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            sizes = []
            for name, body, mtime in zip(batch["file_name"], batch["body"], batch["mtime"]):
                data = body.encode("utf-8")
                target = f"{root.rstrip('/')}/{name}"
                # written under a hidden name first, so that no reader of the folder meets half a file
                part = f"{root.rstrip('/')}/.{name}.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(part) as out:
                    out.write(data)
                if mtime is not None and not pd.isna(mtime) and isinstance(filesystem, fs.LocalFileSystem):
                    stamp = pd.Timestamp(mtime).timestamp()
                    os.utime(part, (stamp, stamp))
                filesystem.move(part, target)
                sizes.append(len(data))
            yield pd.DataFrame({"file_name": batch["file_name"], "size_bytes": sizes})
    return write


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system named, as Spark itself resolves it, so
    that the tasks write to where Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return full.replace("file:/", "file:///", 1) if not full.startswith("file://") else full


def land_bodies(bodies: DataFrame, folder: str) -> DataFrame:
    """Write each ``body`` unchanged as the file ``folder/<file_name>``.

    ``bodies`` holds ``file_name``, ``body`` and optionally ``mtime`` (the
    landing time to stamp on local files). Runs as a job; returns the names
    and byte sizes written. A retried task rewrites the same bytes.
    """
    src = bodies.select(
        "file_name", "body",
        (F.col("mtime") if "mtime" in bodies.columns else F.lit(None).cast("timestamp_ntz")).alias("mtime"),
    )
    return src.mapInPandas(_writer(qualified(bodies.sparkSession, folder)), LANDED_SCHEMA)


def utc_clock(moment: Column) -> Column:
    """A moment as its date and time in UTC, whatever the session's time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(moment), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def listed(files: DataFrame) -> DataFrame:
    """Path, name, size and modification time of ``binaryFile`` rows; file
    contents are not read."""
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("length").alias("size_bytes"),
        utc_clock(F.col("modificationTime")).alias("landed_at"),
    )


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The ``*.csv`` files directly in ``folder``."""
    return listed(
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", False).load(folder))


FILE_IDENTITY = ["file_name", "size_bytes", "landed_at"]


def unread_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files whose identity (name, size, landing time) is not in the
    ledger of files already read."""
    return listing.join(ledger.select(*FILE_IDENTITY).distinct(), FILE_IDENTITY, "left_anti")


def read_unread_files(spark: SparkSession, folder: str, listing: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed lines of the listed files of ``folder`` not read before, and those files.

    Only the paths of this run's new files reach the driver, to name them
    to the CSV reader; their contents are read by the executors.
    """
    from salesmart.session import materialize
    from salesmart.sources.csv import read_landing_folder

    new = materialize(unread_files(listing, ledger), "unread")
    return read_landing_folder(spark, folder, [r[0] for r in new.select("path").collect()]), new
