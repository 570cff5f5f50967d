"""Tables that are replaced by writing a new version and switching to it on success.

Layout under a root folder::

    root/version=00000003-5f0c.../part-*.parquet          (unpartitioned table)
    root/day=20260501/version=00000007-91ab.../part-*.parquet   (partitioned by ``day``)

Each version folder gets a ``_COMMITTED`` marker after Spark's write job has finished.
Readers take, per partition (or for the whole table), the committed version with the
highest number, so a failed or running write is never seen and a reader never reads a
folder that the same plan writes. A partitioned table rewrites only the partitions a
run touches; all others keep their version. Old versions are kept.

A version's name ends in a token of its run, so runs that write at once never share a
folder: readers see one complete version, of equal numbers the one with the last name. A
version can also add rows to earlier ones, which its marker then names. A run that builds on
what it read can ask to fail if another one committed meanwhile, instead of hiding its rows.

Only the folder listing and the marker files go through the driver, with pyarrow's file
system layer (local, HDFS or object stores); all data moves through Spark.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.schema import struct_of
from adlens.sources.files import filesystem as _filesystem

MARKER = "_COMMITTED"
_VERSION_DIR = re.compile(r"^version=(\d+)(-[0-9a-f]+)?$")
_SAFE_VALUE = re.compile(r"^[0-9A-Za-z_.-]+$")


class ConcurrentCommit(RuntimeError):
    """Another run committed meanwhile; nothing of this one is visible. Run it again."""


@dataclass(frozen=True)
class VersionedTable:
    """A table under ``root``, optionally partitioned by one string column."""

    root: str
    schema: str
    partition: str | None = None

    # -- listing ---------------------------------------------------------------------

    def _fs(self) -> tuple[pafs.FileSystem, str]:
        return _filesystem(self.root)

    def _children(self, fs: pafs.FileSystem, path: str) -> list[str]:
        info = fs.get_file_info(pafs.FileSelector(path, allow_not_found=True))
        return [i.base_name for i in info if i.type == pafs.FileType.Directory]

    def _versions(self, fs: pafs.FileSystem, path: str) -> list[str]:
        """All version folders under ``path``, committed or not, newest first."""
        return sorted(filter(_VERSION_DIR.match, self._children(fs, path)), reverse=True)

    def _latest_committed(self, fs: pafs.FileSystem, path: str) -> str | None:
        """Newest committed version under ``path``; markers are checked newest first, so
        this usually costs one listing and one metadata request."""
        for version in self._versions(fs, path):
            if fs.get_file_info(f"{path}/{version}/{MARKER}").type == pafs.FileType.File:
                return version
        return None

    def _live(self, fs: pafs.FileSystem, path: str) -> list[str]:
        """The folders that make up the current content under ``path``: the newest committed
        version and those that it adds to."""
        latest = self._latest_committed(fs, path)
        if latest is None:
            return []
        with fs.open_input_stream(f"{path}/{latest}/{MARKER}") as marker:
            return [latest, *marker.read().decode().split()]

    def _partition_dirs(self, fs: pafs.FileSystem, base: str,
                        values: list[str] | None = None) -> dict[str, str]:
        prefix = f"{self.partition}="
        if values is not None:
            return {v: f"{base}/{prefix}{v}" for v in values}
        return {n[len(prefix):]: f"{base}/{n}" for n in self._children(fs, base)
                if n.startswith(prefix)}

    def _places(self, fs: pafs.FileSystem, base: str,
                partitions: list[str] | None = None) -> dict[str | None, str]:
        """The folder of each partition value (key ``None`` when unpartitioned)."""
        return {None: base} if self.partition is None else self._partition_dirs(fs, base, partitions)

    def current_versions(self, partitions: list[str] | None = None) -> dict[str | None, int]:
        """Number of the latest committed version per partition value (key ``None`` when
        unpartitioned); ``partitions`` limits the listing to some values."""
        fs, base = self._fs()
        latest = {k: self._latest_committed(fs, path) for k, path in self._places(fs, base, partitions).items()}
        return {k: int(_VERSION_DIR.match(v).group(1)) for k, v in latest.items() if v is not None}

    def _new_version(self, places: dict[str | None, str]) -> str:
        """A name with a number above any version, committed or not, of the partitions written,
        and a token that no other run has."""
        fs, _ = self._fs()
        seen = [int(_VERSION_DIR.match(v).group(1)) for path in places.values() for v in self._versions(fs, path)]
        return f"version={max(seen, default=0) + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _uri(self, value: str | None, version: str) -> str:
        root = self.root.rstrip("/")
        return f"{root}/{version}" if value is None else f"{root}/{self.partition}={value}/{version}"

    # -- reading ---------------------------------------------------------------------

    def read(self, spark: SparkSession, partitions: list[str] | None = None) -> DataFrame:
        """The current table; ``partitions`` limits a partitioned table to some values."""
        schema = struct_of(self.schema)
        fs, base = self._fs()
        paths = [self._uri(value, version) for value, path in sorted(self._places(fs, base, partitions).items())
                 for version in self._live(fs, path)]
        if not paths:
            return spark.createDataFrame([], schema)
        if self.partition is None:
            return spark.read.schema(schema).parquet(*paths)
        data_schema = T.StructType([f for f in schema.fields if f.name != self.partition]
                                   + [T.StructField(self.partition, T.StringType()),
                                      T.StructField("version", T.StringType())])
        df = spark.read.schema(data_schema).option("basePath", self.root).parquet(*paths)
        return df.select(*[f.name for f in schema.fields])

    def read_over(self, spark: SparkSession, base: DataFrame) -> DataFrame:
        """The table as ``base`` overlaid with this store: partitions that have a version
        here come from it, all other partition values from ``base``."""
        if self.partition is None:
            raise ValueError("an overlay needs a partitioned table")
        columns = [f.name for f in struct_of(self.schema).fields]
        overlaid = sorted(k for k in self.current_versions() if k is not None)
        rest = base.where(~F.col(self.partition).isin(overlaid)) if overlaid else base
        return self.read(spark).unionByName(rest.select(*columns))

    def read_partition(self, spark: SparkSession, value: str,
                       base: DataFrame | None = None) -> DataFrame:
        """One partition: its current version here, else its rows in ``base`` (if any)."""
        if value in self.current_versions([value]) or base is None:
            return self.read(spark, [value])
        columns = [f.name for f in struct_of(self.schema).fields]
        return base.where(F.col(self.partition) == value).select(*columns)

    # -- writing ---------------------------------------------------------------------

    def snapshot(self, partitions: list[str] | None = None) -> dict[str | None, list[str]]:
        """The version folders that make up the current content of each partition value. Taken
        before reading, it tells :meth:`commit` what a result was computed from."""
        fs, base = self._fs()
        return {value: self._live(fs, path) for value, path in self._places(fs, base, partitions).items()}

    def commit(self, df: DataFrame, partition_values: list[str] | None = None,
               since: dict[str | None, list[str]] | None = None, add: bool = False) -> None:
        """Writes ``df`` as the next version and switches readers to it.

        ``df`` holds the complete new content, for a partitioned table that of every partition
        value it contains or ``partition_values`` names (found with a distinct query on the
        partition column when omitted); a named value without rows becomes empty. All other
        partitions are untouched. With ``add``, the rows join the content of the snapshot
        ``since``. With a snapshot, :class:`ConcurrentCommit` is raised if another run has
        committed to one of the partitions after it.
        """
        fs, base = self._fs()
        columns = [f.name for f in struct_of(self.schema).fields]
        if self.partition is not None and partition_values is None:
            partition_values = [r[0] for r in df.select(self.partition).distinct().collect()]
        for value in partition_values or []:
            if value is None or not _SAFE_VALUE.match(value):
                raise ValueError(f"unsupported {self.partition} value: {value!r}")
        places = self._places(fs, base, partition_values)
        version = self._new_version(places)
        if self.partition is None:
            df.select(*columns).write.mode("errorifexists").parquet(self._uri(None, version))
        else:
            # Overwriting only the partitions of this version replaces nothing, and lets Spark
            # collect the files in a folder of this run; appending runs would share one.
            (df.select(*columns).withColumn("version", F.lit(version.removeprefix("version=")))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.partition, "version").parquet(self.root))
        for value, path in places.items():
            fs.create_dir(f"{path}/{version}")
            with fs.open_output_stream(f"{path}/{version}/{MARKER}") as marker:
                marker.write(" ".join(since[value] if add else []).encode())
        if since is not None and any(self._others(fs, path, version, since[value]) for value, path in places.items()):
            for path in places.values():
                fs.delete_file(f"{path}/{version}/{MARKER}")
            raise ConcurrentCommit(f"another run changed {self.root}")

    def _others(self, fs: pafs.FileSystem, path: str, own: str, since: list[str]) -> list[str]:
        """Versions that other runs committed after a snapshot."""
        return [v for v in self._versions(fs, path) if v != own and v > max(since, default="")
                and fs.get_file_info(f"{path}/{v}/{MARKER}").type == pafs.FileType.File]
