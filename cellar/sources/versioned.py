"""Tables that change in place: readers see one whole version, then the next.

Rows lie in buckets by a hash of their key. A change writes the buckets it touches
anew beside the old ones and then puts a manifest, a small file that names the
folder of every bucket, in place by a rename. The newest manifest is the table:
whoever stops before the rename has changed nothing. One job at a time may change
a table. Earlier versions stay readable until somebody removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellar.session import path_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs

    def _at(self, *parts: str):
        """A Hadoop path in the table's folder, with its file system."""
        path = self._hadoop.Path("/".join([self.path, *parts]))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[str]:
        """Names of all versions, oldest first."""
        if not path_exists(self.spark, f"{self.path}/manifests"):
            return []
        folder, files = self._at("manifests")
        names = (f.getPath().getName() for f in files.listStatus(folder))
        return sorted(n for n in names if n.isdigit())

    def _manifest(self) -> dict:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no table at {self.path}: create it first")
        text = self.spark.read.text(f"{self.path}/manifests/{versions[-1]}", wholetext=True)
        return json.loads(text.first()[0])

    def _switch(self, manifest: dict) -> None:
        """Make ``manifest`` the current version by one rename."""
        draft, files = self._at("manifests", f"_draft-{uuid.uuid4().hex}")
        out = files.create(draft)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        number = int((self.versions() or ["-1"])[-1]) + 1
        target, _ = self._at("manifests", f"{number:012d}")
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"another job changed {self.path} at the same time")

    def bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _write(self, rows: DataFrame, buckets: int) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        # Few files per bucket, and a large bucket split over several tasks.
        (rows.withColumn("bucket", self.bucket(buckets)).hint("rebalance", F.col("bucket"))
         .write.partitionBy("bucket").parquet(f"{self.path}/{folder}"))
        return folder

    def create(self, rows: DataFrame, buckets: int = 64) -> None:
        """Make ``rows`` the table's first version, or replace the current one."""
        folder = self._write(rows, buckets)
        self._switch({"buckets": buckets, "schema": rows.schema.json(),
                      "folders": self._filled(folder)})

    def _filled(self, folder: str) -> dict[str, str]:
        """The buckets that ``folder`` has files for."""
        at, files = self._at(folder)
        names = [f.getPath().getName() for f in files.listStatus(at)]
        return {n.removeprefix("bucket="): folder for n in names if n.startswith("bucket=")}

    def _read(self, manifest: dict, only: set[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(json.loads(manifest["schema"]))
        paths = [f"{self.path}/{folder}/bucket={b}" for b, folder in manifest["folders"].items()
                 if only is None or b in only]
        return (self.spark.read.schema(schema).parquet(*paths) if paths
                else self.spark.createDataFrame([], schema))

    def read(self) -> DataFrame:
        """The current version."""
        return self._read(self._manifest())

    def merge(self, changes: DataFrame, apply) -> None:
        """Replace the rows of all buckets that ``changes`` touch by ``apply(rows, changes)``.

        ``changes`` have the table's key; rows without a change must come back as
        they are.
        """
        manifest = self._manifest()
        of_change = changes.select(self.bucket(manifest["buckets"]).cast("string")).distinct()
        touched = {r[0] for r in of_change.collect()}
        if not touched:
            return
        folder = self._write(apply(self._read(manifest, touched), changes), manifest["buckets"])
        folders = {b: f for b, f in manifest["folders"].items() if b not in touched}
        self._switch({**manifest, "folders": folders | self._filled(folder)})
