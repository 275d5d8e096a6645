"""Versioned table storage with atomic writes."""

from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scorecellar.runtime import (
    run_concurrently,
    resolve_hadoop_path,
    replace_file,
    get_shared_dir,
    write_parquet,
)

VERSION_POINTER_FILE = "_CURRENT"


@dataclass(frozen=True)
class Store:
    """A directory of named Parquet tables on any Hadoop file system.

    Each write adds a numbered version, ``<root>/<name>/v<number>-<attempt>``, that is committed
    only once Spark writes its ``_SUCCESS`` marker. An interrupted job therefore leaves the previous
    version in place, and no version is ever deleted. For external readers, the text file
    ``<root>/<name>/_CURRENT`` contains the directory name of the latest version.
    """

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None) -> Self:
        """Open the store at ``output_dir``, or a new one in the cluster's shared directory."""
        return cls(spark, output_dir or f"{get_shared_dir(spark)}/output-{uuid4().hex}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str) -> Self:
        """Return a nested store rooted at the subdirectory ``name``."""
        return type(self)(self.spark, self.path(name))

    def versions(self, name: str) -> dict[int, str]:
        """Map each committed version of a table to its directory, oldest first."""
        dir_names = [parts[-1] for parts in self._complete_folders(name)]
        return {
            int(dir_name[1:].split("-")[0]): f"{self.path(name)}/{dir_name}"
            for dir_name in dir_names
        }

    def table_names(self) -> list[str]:
        """List the tables in this store and in its directly nested stores."""
        top_level = {parts[-2] for parts in self._complete_folders("*")}
        return sorted(
            top_level
            | {"/".join(parts[-3:-1]) for parts in self._complete_folders("*/*")}
        )

    def has(self, name: str) -> bool:
        return bool(self.versions(name))

    def latest_version(self, name: str) -> int:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"no complete table at {self.path(name)}")
        return max(versions)

    def next_version(self, *names: str) -> int:
        """Return the highest committed version of these tables plus one, or 0 if there is none."""
        return (
            max(
                (version for name in names for version in self.versions(name)),
                default=-1,
            )
            + 1
        )

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a committed version of a table, defaulting to the latest."""
        if version is None:
            version = self.latest_version(name)
        return self.spark.read.parquet(self.versions(name)[version])

    def read_appended(self, name: str, since: int = 0) -> DataFrame:
        """Read all versions of an append-only table from ``since`` onwards."""
        version_dirs = [
            path for version, path in self.versions(name).items() if version >= since
        ]
        return self.spark.read.parquet(*version_dirs)

    def write(
        self,
        name: str,
        df: DataFrame,
        version: int | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write the next version, with any extra Parquet ``options``, and return the stored rows.

        An already committed ``version`` is not overwritten, so replays are idempotent.
        """
        versions = self.versions(name)
        if version is None:
            version = max(versions, default=-1) + 1
        if version in versions:
            stored_df = self.spark.read.parquet(versions[version])
        else:
            versions[version] = f"{self.path(name)}/v{version:010d}-{uuid4().hex[:8]}"
            stored_df = write_parquet(df, versions[version], options)
        self._publish(versions[max(versions)])
        return stored_df

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it has a committed version; otherwise build and write it."""
        return self.read(name) if self.has(name) else self.write(name, build())

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently; pass a callable if building one also runs jobs."""

        def write_table(name: str) -> DataFrame:
            table = tables[name]
            return self.write(name, table if isinstance(table, DataFrame) else table())

        stored_dfs = run_concurrently(
            self.spark, [partial(write_table, name) for name in tables]
        )
        return dict(zip(tables, stored_dfs))

    def _publish(self, version_dir: str) -> None:
        """Update the version pointer by renaming a temporary file, so readers never see it empty."""
        table_dir, _, version = version_dir.rpartition("/")
        fs, pointer_path = resolve_hadoop_path(
            self.spark, f"{table_dir}/{VERSION_POINTER_FILE}"
        )
        temp_path = pointer_path.suffix(f".{uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(f"{version}\n".encode())
        if fs.exists(pointer_path) or not fs.rename(temp_path, pointer_path):
            replace_file(self.spark, temp_path, pointer_path)

    def _complete_folders(self, name_glob: str) -> list[list[str]]:
        """Return the path segments of each version directory that has a ``_SUCCESS`` marker."""
        fs, glob = resolve_hadoop_path(
            self.spark, f"{self.path(name_glob)}/v[0-9]*-*/_SUCCESS"
        )
        markers = fs.globStatus(glob) or ()
        return sorted(marker.getPath().toString().split("/")[:-1] for marker in markers)
