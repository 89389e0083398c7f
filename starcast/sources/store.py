"""A versioned store of Parquet tables with atomic multi-table commits.

An update writes its rows to new directories (parts), then commits a small numbered manifest that lists the
parts of every table. Readers use the latest manifest, so an interrupted update is never visible and the
previous version stays readable. Files are never overwritten or deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starcast import filesystem
from starcast.operators.keyed import latest_per_key, semi_join, anti_join
from starcast.schemas import Schema, to_ddl
from starcast.scratch import new_work_path
from starcast.session import create_empty_df

# Compact a table's upsert parts into one once there are MAX_UPSERTS of them. The base part is rewritten
# only when their total size exceeds MAX_UPSERT_FRACTION of its size.
MAX_UPSERTS = 8
MAX_UPSERT_FRACTION = 0.25
# Maximum number of parts in an append table before its smallest parts are merged.
MAX_APPENDS = 16


@dataclass(frozen=True)
class StoredTable:
    """Definition of a table in a store. Tables with a key support upserts; tables without one support appends.

    Upserting a row that does not satisfy the ``live`` predicate deletes its key.
    """

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    live: str = "true"


@dataclass
class StoreVersion:
    """A snapshot of a store's tables. ``notes`` holds small JSON metadata values committed with them."""

    spark: SparkSession
    root: str
    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def has(self, table: StoredTable) -> bool:
        return table.name in self.parts

    def read(self, table: StoredTable) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        parts = self.parts.get(table.name)
        if not parts:
            return create_empty_df(self.spark, table.schema)
        if not table.key or len(parts) == 1:
            return self._scan(table, *parts).filter(table.live)
        updates_df = self._latest(table, parts[1:])
        return (
            anti_join(self._scan(table, parts[0]), updates_df, table.key)
            .union(updates_df)
            .filter(table.live)
        )

    def replace(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``. Like ``append`` and ``upsert``, return the rows as stored."""
        self.parts[table.name] = []
        return self._add(table, df)

    def append(self, table: StoredTable, df: DataFrame) -> DataFrame:
        written_df = self._add(table, df)
        if len(self.parts[table.name]) > MAX_APPENDS:
            self._merge_small_parts(table)
        return written_df

    def upsert(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Insert or replace rows by key. ``df`` must contain at most one row per key."""
        written_df = self._add(table, df)
        if len(self.parts[table.name]) > MAX_UPSERTS:
            self._compact(table)
        return written_df

    def retract(self, table: StoredTable, keys_df: DataFrame) -> None:
        """Delete rows matching ``keys_df`` from an append table, rewriting only the affected parts."""
        parts = self.parts.get(table.name, [])
        affected_parts = [
            part
            for part in parts
            if not semi_join(
                self._scan(table, part), keys_df, keys_df.columns
            ).isEmpty()
        ]
        if affected_parts:
            self._rewrite(
                table,
                affected_parts,
                anti_join(self._scan(table, *affected_parts), keys_df, keys_df.columns),
            )

    def new_part(self, name: str) -> str:
        """Return a unique directory path for a new part of this version, relative to ``root``."""
        return f"{name}/{self.number:08d}-{uuid.uuid4().hex[:12]}"

    def _latest(self, table: StoredTable, upsert_parts: list[str]) -> DataFrame:
        if len(upsert_parts) == 1:
            return self._scan(table, *upsert_parts)
        ranked_dfs = [
            self._scan(table, part).withColumn("_rank", F.lit(rank))
            for rank, part in enumerate(upsert_parts)
        ]
        return latest_per_key(
            reduce(DataFrame.union, ranked_dfs), table.key, "_rank"
        ).select(*table.schema)

    def _compact(self, table: StoredTable) -> None:
        (base_bytes, *upsert_bytes), upsert_parts = (
            self._sizes(table),
            self.parts[table.name][1:],
        )
        if sum(upsert_bytes) > MAX_UPSERT_FRACTION * base_bytes:
            self.replace(table, self.read(table).repartitionByRange(*table.key))
        else:
            self._rewrite(table, upsert_parts, self._latest(table, upsert_parts))

    def _merge_small_parts(self, table: StoredTable) -> None:
        """Merge parts in size order, up to the last one that is no larger than all preceding parts combined.

        This limits write amplification: a row is rewritten only when its part doubles in size.
        """
        sizes, parts = zip(*sorted(zip(self._sizes(table), self.parts[table.name])))
        last_index = max(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[:i])), default=1
        )
        self._rewrite(
            table,
            parts[: last_index + 1],
            self._scan(table, *parts[: last_index + 1]).hint("rebalance"),
        )

    def _sizes(self, table: StoredTable) -> list[int]:
        return [
            filesystem.get_size_and_file_count(self.spark, f"{self.root}/{part}")[0]
            for part in self.parts[table.name]
        ]

    def _rewrite(
        self, table: StoredTable, old_parts: Sequence[str], df: DataFrame
    ) -> None:
        self.parts[table.name] = [
            part for part in self.parts[table.name] if part not in old_parts
        ]
        self._add(table, df)

    def _add(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Write a part and register it if non-empty. Files are sorted by key so lookups can skip Parquet pages."""
        part = self.new_part(table.name)
        observation = Observation()
        typed_df = df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in table.schema.items()
            ]
        )
        sorted_df = typed_df.sortWithinPartitions(*table.key) if table.key else typed_df
        sorted_df.observe(observation, F.count("*").alias("n_rows")).write.parquet(
            f"{self.root}/{part}"
        )
        self.parts.setdefault(table.name, []).extend(
            [part] if observation.get["n_rows"] else []
        )
        return self._scan(table, part)

    def _scan(self, table: StoredTable, *parts: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(table.schema)).parquet(
            *[f"{self.root}/{part}" for part in parts]
        )


@dataclass(frozen=True)
class Store:
    """A table store at ``root``. If ``purpose`` is set, updating a store created for another purpose fails."""

    spark: SparkSession
    root: str
    purpose: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None, purpose: str) -> "Store":
        """Return the store at ``output_dir``, defaulting to a new store in the shared work directory."""
        return cls(spark, output_dir or new_work_path(spark, purpose), purpose)

    def current(self) -> StoreVersion:
        version_number = self._latest_number()
        if version_number == 0:
            return StoreVersion(self.spark, self.root)
        manifest = json.loads(
            filesystem.read_small_file(self.spark, self._manifest(version_number))
        )
        return StoreVersion(
            self.spark, self.root, version_number, manifest["parts"], manifest["notes"]
        )

    def read(self, table: StoredTable) -> DataFrame:
        return self.current().read(table)

    def replace(self, table: StoredTable, df: DataFrame) -> DataFrame:
        with self.update() as version:
            return version.replace(table, df)

    def upsert(self, table: StoredTable, df: DataFrame) -> DataFrame:
        with self.update() as version:
            return version.upsert(table, df)

    @contextmanager
    def update(self) -> Iterator[StoreVersion]:
        """Yield the next version for modification and commit it if the block exits without an exception."""
        version = self.current()
        if (
            self.purpose
            and version.notes.setdefault("purpose", self.purpose) != self.purpose
        ):
            raise ValueError(
                f"{self.root} is a store for {version.notes['purpose']}, not for {self.purpose}."
            )
        version.number += 1
        yield version
        manifest = json.dumps(
            {"parts": version.parts, "notes": version.notes}, indent=1
        )
        filesystem.create_small_file(
            self.spark, self._manifest(version.number), manifest
        )

    def _manifest(self, version_number: int) -> str:
        return f"{self.root}/_versions/{version_number:08d}.json"

    def _latest_number(self) -> int:
        """Find the latest version by exponential then binary search. Versions are numbered consecutively from 1."""
        low, high = 0, 1
        while filesystem.exists(self.spark, self._manifest(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if filesystem.exists(self.spark, self._manifest(mid)):
                low = mid
            else:
                high = mid
        return low
