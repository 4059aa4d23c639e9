"""Result tables with atomic writes that are safe against interrupted or retried jobs.

Spark's overwrite mode deletes the old rows before the new ones exist, and its append mode
duplicates rows on a retry. Here every write goes to a new versioned subdirectory of the table,
and is committed only once Spark has written its ``_SUCCESS`` marker there. Nothing is ever
deleted or renamed, so this also works on object stores. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    desc,
    input_file_name,
    lit,
    to_date,
)
from pyspark.sql.types import StructType

from costloom.operators.joins import join_group_summary
from costloom.operators.ordering import top_n_per_group
from costloom.operators.projection import empty_dataframe, union_all
from costloom.session import checkpointed
from costloom.sources import files
from costloom.sources.csv_files import CSV_OPTIONS

_FORMAT_OPTIONS = {
    "csv": CSV_OPTIONS,
    "json": {
        "timestampFormat": CSV_OPTIONS["timestampFormat"],
        "ignoreNullFields": "false",
    },
    "text": {"wholetext": "true"},
}
_FULL = "full"
_ADDED = "added"
_CHANGED = "changed"
_LAYOUT_FILE = "_layout.json"
_DAY_PARTITION = "day"
_MAX_BROADCAST_KEYS = 500_000


class _Write(NamedTuple):
    number: int
    kind: str
    folder: str


@dataclass(frozen=True)
class StoredTable:
    """A table stored in the directory ``path``. ``keys`` identify a row for inserts and upserts.

    ``dated_by`` names a timestamp or date column used to partition the files by day, so that a
    batch can read only the partitions it affects. It is an alternative to ``partition_by``.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    dated_by: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open the existing table at ``path`` with its stored keys, format and partitioning."""
        table = cls(spark, path)
        layout = table._layout(table._required_writes()[-1])
        del layout["schema"]
        return cls(spark, path, **layout)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._completed_writes())

    def folders(self) -> list[str]:
        """Return the directories of the current snapshot. Retention rules may expire all others."""
        return [write.folder for write in self._live_writes()]

    def read(self, days_of: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only from the days present in ``days_of``.

        The result is a snapshot, so later writes don't affect it.
        """
        writes = self._required_writes()
        days = self._days(days_of)
        schema = StructType.fromJson(self._layout(writes[-1])["schema"])
        base_df = self._load(
            [write for write in writes if write.kind != _CHANGED], schema, days
        )
        upserts = [write for write in writes if write.kind == _CHANGED]
        if not upserts:
            return base_df
        upserted_df = self._load(upserts, schema, days)
        unchanged_df = join_group_summary(
            base_df, upserted_df.select(*self.keys), self.keys, "left_anti"
        )
        if len(upserts) > 1:
            # Directory names start with the write's version, so the greatest path is the latest.
            with_source_file = upserted_df.withColumn("_file", input_file_name())
            upserted_df = top_n_per_group(
                with_source_file, self.keys, [desc("_file")], 1, "_place"
            )
        return unchanged_df.unionByName(upserted_df.drop("_file", "_place"))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it doesn't exist yet."""
        return self.read() if self.exists() else empty_dataframe(self.spark, schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, and return the rows as stored."""
        return self._write(df, _FULL)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows that are known to be new, and return them as stored."""
        return self._write(df, _ADDED)

    def insert_new(self, df: DataFrame, same_day: bool = False) -> DataFrame:
        """Insert rows with new keys (see :meth:`unseen`), and return them as stored."""
        return self.append(self.unseen(df, same_day))

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or update rows by key, writing only those rows, and return them as stored."""
        return self._write(df, _CHANGED)

    def unseen(self, df: DataFrame, same_day: bool = False) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        The keys of a small batch are broadcast to avoid shuffling the table. For a large batch,
        the keys of both sides are shuffled. Set ``same_day`` if a given key always has the same
        date, so that only the batch's day partitions are read.
        """
        writes = self._live_writes()
        if not writes:
            return df
        incoming_df = checkpointed(df)
        incoming_keys = incoming_df.select(*self.keys)
        days = self._days(incoming_df if same_day else None)
        existing_keys = self._load(writes, incoming_keys.schema, days).select(
            *self.keys
        )
        if incoming_keys.count() <= _MAX_BROADCAST_KEYS:
            existing_keys = join_group_summary(
                existing_keys, broadcast(incoming_keys), self.keys, "left_semi"
            )
        return join_group_summary(incoming_df, existing_keys, self.keys, "left_anti")

    def compact(self) -> None:
        """Compact all writes into one to keep reads fast after many small writes."""
        self.replace(self.read())

    def _completed_writes(self) -> Iterator[_Write]:
        """Yield committed writes, newest first, checking each ``_SUCCESS`` marker lazily."""
        for write_dir in reversed(
            files.glob_paths(self.spark, f"{self.path}/[0-9]*-*-*")
        ):
            if files.exists(self.spark, f"{write_dir}/_SUCCESS"):
                version, kind, _ = write_dir.rpartition("/")[2].split("-")
                yield _Write(int(version), kind, write_dir)

    def _live_writes(self) -> list[_Write]:
        """Return the last full overwrite and all committed writes after it, oldest first."""
        live_writes: list[_Write] = []
        for write in self._completed_writes():
            live_writes.append(write)
            if write.kind == _FULL:
                break
        return live_writes[::-1]

    def _required_writes(self) -> list[_Write]:
        writes = self._live_writes()
        if not writes:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return writes

    def _layout(self, write: _Write) -> dict:
        return json.loads(files.read_text(self.spark, f"{write.folder}/{_LAYOUT_FILE}"))

    def _write(self, df: DataFrame, kind: str) -> DataFrame:
        latest_write = next(self._completed_writes(), None)
        version, kind = (latest_write.number + 1, kind) if latest_write else (1, _FULL)
        write_dir = f"{self.path}/{version:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        layout = {
            "keys": self.keys,
            "file_format": self.file_format,
            "partition_by": self.partition_by,
            "dated_by": self.dated_by,
            "schema": df.schema.jsonValue(),
        }
        files.create_text_file(
            self.spark, f"{write_dir}/{_LAYOUT_FILE}", json.dumps(layout)
        )
        output_df = df.withColumn(_DAY_PARTITION, self._day()) if self.dated_by else df
        (
            output_df.write.format(self.file_format)
            .options(**_FORMAT_OPTIONS.get(self.file_format, {}))
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy([_DAY_PARTITION] if self.dated_by else list(self.partition_by))
            .save(write_dir, mode="append")
        )
        return self._load([_Write(version, kind, write_dir)], df.schema)

    def _day(self) -> Column:
        return coalesce(to_date(self.dated_by).cast("string"), lit("undated"))

    def _days(self, df: DataFrame | None) -> list[str] | None:
        return None if df is None else df.agg(collect_set(self._day())).first()[0]

    def _load(
        self,
        writes: Sequence[_Write],
        schema: StructType,
        days: Sequence[str] | None = None,
    ) -> DataFrame:
        reader = (
            self.spark.read.format(self.file_format)
            .options(**_FORMAT_OPTIONS.get(self.file_format, {}))
            .schema(schema)
        )
        paths = [write.folder for write in writes]
        if days is not None:
            patterns = [
                f"{root}/{_DAY_PARTITION}={{{','.join(days)}}}" for root in paths
            ]
            paths = [
                day_path
                for pattern in patterns
                for day_path in files.glob_paths(self.spark, pattern)
            ]
        if paths and not self.partition_by:
            return reader.load(paths, recursiveFileLookup=True)
        # Partition discovery needs a single root directory per scan, with at least one partition.
        non_empty_roots = [
            root for root in paths if files.exists(self.spark, f"{root}/*=*")
        ]
        scans = [reader.load([root]) for root in non_empty_roots]
        return union_all(scans) if scans else empty_dataframe(self.spark, schema)
