"""Named Parquet tables and exports with atomic multi-table commits.

Spark writes every version of a table to a new folder. A small versioned JSON manifest, written
last, lists the current folders. Partial writes are therefore never visible to readers, and a table
can be rewritten from its own contents. A store supports one writer at a time.
Nothing is deleted: `Store.superseded` lists the folders that a retention job can remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orgatlas.operators.columns import conform_to_schema
from orgatlas.scratch import new_scratch_path
from orgatlas.session import listing_defaults
from orgatlas.sources.files import FileSystem

_PART = "part"


class WriteVerificationError(RuntimeError):
    """The number of rows read back differs from the number written."""


class ConcurrentUpdateError(RuntimeError):
    """Another writer committed while this update was being prepared."""


class Snapshot:
    """A view of the tables as of one commit, isolated from later commits."""

    def __init__(self, spark: SparkSession, root: str, version: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self.properties: dict = manifest.get("properties", {})
        self.entries: dict[str, dict] = manifest.get("entries", {})

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders: one for each append since it was last replaced."""
        return [f"{self.root}/{folder}" for folder in self.entries[name]["folders"]]

    def export_folder(self, name: str) -> str:
        """Return the folder that holds an export's current files."""
        (folder,) = self.folders(name)
        return folder

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromJson(self.entries[name]["schema"])

    def read(self, name: str, partitions: Collection | None = None) -> DataFrame:
        """Read a whole table, or only the given `partitions` of one written by `replace_parts`."""
        folders = self.folders(name)
        if partitions is not None:
            folders = _filter_partition_folders(folders, partitions)
        with listing_defaults(self.spark):
            return self.spark.read.schema(self.schema(name)).parquet(*folders)


class Update(Snapshot):
    """An open transaction. It reads its own writes; other readers see them only after commit."""

    def create(
        self,
        name: str,
        schema: StructType | str,
        defaults: Mapping[str, object] | None = None,
    ) -> None:
        """Create an empty table, replacing any existing one. Appends apply the `defaults`."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self.entries[name] = {
            "schema": schema.toNullable().jsonValue(),
            "defaults": dict(defaults or {}),
            "folders": [],
        }

    def append(self, name: str, df: DataFrame, verify: bool = False) -> DataFrame:
        """Append rows by column name, creating the table if needed. Returns them as read back.

        With `verify`, the number of rows read back must equal the number written.
        """
        if name in self:
            df = conform_to_schema(
                df, self.schema(name), self.entries[name]["defaults"]
            )
        else:
            self.create(name, df.schema)
        folder = self._add_folder(name)
        metrics = Observation()
        (df.observe(metrics, F.count("*").alias("n")) if verify else df).write.parquet(
            folder
        )
        read_back = self.spark.read.schema(df.schema).parquet(folder)
        if verify and (n_read := read_back.count()) != metrics.get["n"]:
            raise WriteVerificationError(
                f"wrote {metrics.get['n']} rows to {name} but read back {n_read}"
            )
        return read_back

    def replace(
        self, name: str, df: DataFrame, verify: bool = False, hidden: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df`, which may derive from it. Returns the rows as read back.

        `hidden` columns apply to this run only. They are returned but left out of the table schema.
        """
        self.entries.pop(name, None)
        read_back = self.append(name, df, verify)
        if hidden:
            self.entries[name]["schema"] = read_back.drop(*hidden).schema.jsonValue()
        return read_back

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        partitions: Collection | None = None,
    ) -> DataFrame:
        """Write `df` partitioned by `partition_col`, a number or date. Returns the table.

        Overwrites the whole table, or only the given `partitions`, leaving the others unchanged.
        """
        retained_folders = []
        if partitions is not None and name in self:
            existing = self.entries[name]["folders"]
            retained_folders = set(existing).difference(
                _filter_partition_folders(existing, partitions)
            )
        self.create(name, df.schema)
        folder = self._add_folder(name)
        df.withColumn(_PART, partition_col).hint("rebalance", _PART).write.parquet(
            folder, partitionBy=_PART
        )
        written_paths = FileSystem(self.spark, folder).glob(f"{folder}/{_PART}=*")
        new_folders = ("/".join(path.split("/")[-3:]) for path in written_paths)
        self.entries[name]["folders"] = sorted([*retained_folders, *new_folders])
        return self.read(name)

    def compact(
        self, name: str, count: int, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the table's last `count` appends into one, passing their rows through `merge`."""
        df = self.spark.read.schema(self.schema(name)).parquet(
            *self.folders(name)[-count:]
        )
        del self.entries[name]["folders"][-count:]
        self.append(name, merge(df))

    def replace_export(self, name: str) -> str:
        """Return a new output folder for an export. It replaces the previous export on commit."""
        self.entries[name] = {"folders": []}
        return self._add_folder(name)

    def _add_folder(self, name: str) -> str:
        self.entries[name]["folders"].append(
            f"{name}/v{self.version:08d}-{uuid.uuid4().hex[:12]}"
        )
        return self.folders(name)[-1]


class Store:
    """The tables and exports under one root folder, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at `root`, or a new one in the cluster's shared scratch folder."""
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "store")).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._version = 0

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(self.spark, self.root, *self._last_commit())

    def read(self, name: str) -> DataFrame:
        """Read a table at the latest commit. Use `snapshot` for consistent multi-table reads."""
        return self.snapshot().read(name)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Open a multi-table transaction that commits atomically if the block succeeds."""
        version, manifest = self._last_commit()
        update = Update(self.spark, self.root, version + 1, manifest)
        yield update
        self._commit(update)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own commit. Returns it as read back."""
        with self.update() as update:
            return update.replace(name, df)

    @contextmanager
    def export(self, name: str) -> Iterator[str]:
        """Yield an output folder that replaces the previous export if the block succeeds."""
        with self.update() as update:
            yield update.replace_export(name)

    def superseded(self) -> list[str]:
        """List folders of past commits and aborted runs that the current snapshot does not use."""
        current = self.snapshot()
        referenced = (
            folder for entry in current.entries.values() for folder in entry["folders"]
        )
        in_use = {folder.partition(f"/{_PART}=")[0] for folder in referenced}
        paths = self._files.glob(f"{self.root}/*/v{'[0-9]' * 8}-*")
        return [
            f"{self.root}/{table}/{folder}"
            for table, folder in (path.rsplit("/", 2)[1:] for path in paths)
            if f"{table}/{folder}" not in in_use and int(folder[1:9]) <= current.version
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _last_commit(self) -> tuple[int, dict]:
        """Probe for the latest version and manifest. Versions have no gaps, so skip the listing."""
        stride = 1
        while stride:
            if self._files.exists(self._commit_path(self._version + stride)):
                self._version, stride = self._version + stride, stride * 2
            else:
                stride //= 2
        if self._version == 0:
            return 0, {}
        return self._version, json.loads(
            self._files.read(self._commit_path(self._version))
        )

    def _commit(self, update: Update) -> None:
        manifest = {"properties": update.properties, "entries": update.entries}
        temp_path = f"{self.root}/_commits/{uuid.uuid4().hex}.draft"
        self._files.write(temp_path, json.dumps(manifest, indent=1).encode())
        try:
            self._files.rename(temp_path, self._commit_path(update.version))
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{self.root} was changed by another writer"
            ) from error


def _filter_partition_folders(
    folders: Sequence[str], partitions: Collection
) -> list[str]:
    names = {f"{_PART}={partition}" for partition in partitions}
    return [folder for folder in folders if folder.rpartition("/")[2] in names]
