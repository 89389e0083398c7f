"""Access to the raw Parquet tables, each stored at ``<folder>/<name>.parquet``."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcast import filesystem
from starcast.schemas import TABLES, to_ddl

MAX_BYTES_PER_BATCH = 256 * 1024**3
# The only table that supports appends. Each append adds a subdirectory.
APPEND_ONLY_TABLE = "delivery_lines"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    record_order = "line_no"

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(TABLES[name]))
        return reader.parquet(
            self._path(name), recursiveFileLookup=name == APPEND_ONLY_TABLE
        )

    def stream(
        self, name: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        # The file stream source rejects a single-file path, but accepts a glob that matches only that path.
        escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.folder)
        reader = self.spark.readStream.schema(to_ddl(TABLES[name])).option(
            "recursiveFileLookup", name == APPEND_ONLY_TABLE
        )
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
            f"{escaped_folder}/{{{name}.parquet}}"
        )

    def __contains__(self, name: str) -> bool:
        return filesystem.exists(self.spark, self._path(name))

    def create(self, name: str, df: DataFrame) -> None:
        """Write a new table, failing if it already exists."""
        df.select(*TABLES[name]).write.parquet(self._path(name))

    def add_delivered_lines(self, lines_df: DataFrame) -> None:
        """Append lines atomically by writing a staging directory and committing it as a subdirectory of the table."""
        table_path = self._path(APPEND_ONLY_TABLE)
        staging_dir = filesystem.staging_directory_for(self.spark, table_path)
        lines_df.select(*TABLES[APPEND_ONLY_TABLE]).write.mode("append").parquet(
            staging_dir
        )
        filesystem.commit_directory(
            self.spark, staging_dir, f"{table_path}/added-{uuid.uuid4().hex}"
        )

    def check_schema(self, name: str) -> None:
        """Validate the files against the declared schema. A normal read silently fills missing columns with nulls."""
        actual_types = dict(
            self.spark.read.parquet(
                self._path(name), recursiveFileLookup=name == APPEND_ONLY_TABLE
            ).dtypes
        )
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in TABLES[name].items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
