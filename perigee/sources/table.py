"""Tables stored as plain, optionally partitioned Parquet directories.

Spark's built-in overwrite deletes before it writes, so a failure loses the table. Here every write
goes to `_staging` first. Once it is complete, superseded files move to `_replaced` and the new
files move into the table. An interrupted commit is completed on the next access.

Only files are moved, and their names are unique, so appends can run concurrently. A rewrite must
be the only writer of the rows that it replaces.
"""

import json
from collections.abc import Sequence
from datetime import datetime
from itertools import count, takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from perigee.functions.names import quoted
from perigee.operators.conform import require_distinct_names
from perigee.session import create_local_df
from perigee.sources.files import FileSystem, list_input_files, read_parquet_files

SAVE_MODES = ("overwrite", "append", "error", "ignore")
# Hidden metadata column with each row's source file. Filtering on it prunes the other files.
FILE_URI = "_metadata.file_path"

_DEFINITION_FILE = "_table.json"
_STAGING_DIR = "_staging"
_REPLACED_DIR = "_replaced"
# Commit marker for a fully staged write. Lists the files to remove and add.
_SWAP_FILE = "_swap.json"
# Other writers' transaction logs. If present, the log determines the live files, not the listing.
_FOREIGN_LOGS = {"_delta_log", "_spark_metadata"}


class TableExistsError(RuntimeError):
    """Raised when saving to an existing table in `error` mode."""


class TableNotFoundError(RuntimeError):
    """Raised when reading a table that has never been written."""


class ForeignTableError(RuntimeError):
    """Raised when another writer's transaction log makes a plain Parquet read unsafe."""


class Definition(NamedTuple):
    """The schema, partitioning and clustering of a table, set by its first write."""

    schema: StructType
    partition_by: tuple[str, ...]
    cluster_by: tuple[str, ...]

    def to_json(self) -> str:
        return json.dumps(self._asdict() | {"schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> "Definition":
        parsed = json.loads(text)
        schema = StructType.fromJson(parsed["schema"])
        return cls(schema, tuple(parsed["partition_by"]), tuple(parsed["cluster_by"]))


class Table:
    """A Parquet directory that supports safe reads, appends and rewrites.

    `partition_by` lists the partition columns and `cluster_by` the sort columns within files; in
    unpartitioned tables, each file also covers its own range of them. Both apply when the table is
    created; an existing table keeps its layout. `may_widen` enables schema evolution: new columns
    are added to the table. Otherwise, writes with new columns are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        may_widen: bool = False,
    ):
        self.spark = spark
        self._fs = FileSystem(spark, path)
        self.path = self._fs.qualify(path)
        self._new_layout = (tuple(partition_by), tuple(cluster_by))
        self._may_widen = may_widen

    def exists(self) -> bool:
        """Return whether the table has been written, even if it has no rows."""
        self._finish_stopped_writes()
        has_definition = self._fs.exists(f"{self.path}/{_DEFINITION_FILE}")
        return has_definition or bool(self._fs.visible_names(self.path))

    def definition(self) -> Definition:
        """Return the declared schema and layout, or infer them for an externally written table."""
        if not self.exists():
            raise TableNotFoundError(self.path)
        if definition_files := self._definition_files():
            return Definition.from_json(self._fs.read_text(definition_files[-1]))
        if _FOREIGN_LOGS.intersection(self._fs.names(self.path)):
            raise ForeignTableError(f"{self.path} is not a plain Parquet table")
        df = self.spark.read.parquet(self.path)
        partition_dirs = self._relative(list_input_files(df)[0]).split("/")[:-1]
        return Definition(
            df.schema, tuple(unquote(name.split("=")[0]) for name in partition_dirs), ()
        )

    def widen(self, schema: StructType) -> None:
        """Add the new columns in `schema` if the table exists and allows schema evolution.

        No files are rewritten: existing rows read as null in the new columns.
        """
        if not (self._may_widen and self.exists()):
            return
        current = self.definition()
        if new_fields := [
            field
            for field in schema.toNullable()
            if field.name not in current.schema.names
        ]:
            evolved = current._replace(
                schema=StructType([*current.schema, *new_fields])
            )
            require_distinct_names(evolved.schema.names)
            _conform_to_schema(create_local_df(self.spark, [], schema), evolved)
            version = len(self._definition_files())
            self._fs.write_text(self._definition_file(version), evolved.to_json())

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        schema = self.definition().schema
        return (
            self._reader(schema)
            .parquet(self.path)
            .selectExpr(*map(quoted, schema.names))
        )

    def read_files(
        self, uris: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given files with `schema`, which defaults to the table's declared schema."""
        schema = schema or self.definition().schema
        if not uris:
            return create_local_df(self.spark, [], schema)
        return read_parquet_files(self._reader(schema), uris).selectExpr(
            *map(quoted, schema.names)
        )

    def files(self) -> DataFrame:
        """List each data file's `uri`, `bytes` and `modified` time without opening it."""
        self._finish_stopped_writes()
        return self._listing(self.path).select(
            col(FILE_URI).alias("uri"),
            col("length").alias("bytes"),
            col("modificationTime").alias("modified"),
        )

    def save(
        self, df: DataFrame, mode: str = "overwrite", arranged: bool = False
    ) -> None:
        """Write `df` using one of `SAVE_MODES`. Every mode creates the table if it is missing.

        Set `arranged` to skip the shuffle, for example when writing rows straight from a scan to
        an unpartitioned table.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"Unknown save mode {mode!r}; use one of {SAVE_MODES}")
        if mode == "append" or not self.exists():
            self.append(df, arranged)
        elif mode == "overwrite":
            self.rewrite(df, list_input_files(self.read()), arranged)
        elif mode == "error":
            raise TableExistsError(self.path)

    def append(self, df: DataFrame, arranged: bool = False) -> list[str]:
        """Append `df` as an all-or-nothing write and return the URIs of the new files."""
        return self.rewrite(df, [], arranged)

    def rewrite(
        self, df: DataFrame, superseded_uris: Sequence[str], arranged: bool = False
    ) -> list[str]:
        """Replace the files in `superseded_uris` with `df`, which may read from those files.

        Rows are rebalanced into evenly sized files unless `arranged` is set.
        Returns the URIs of the files that were added.
        """
        self.widen(df.schema)
        is_new_table = not self.exists()
        definition = (
            Definition(df.schema, *self._new_layout)
            if is_new_table
            else self.definition()
        )
        df = _conform_to_schema(df, definition)
        if not arranged:
            df = _rebalance(df, definition)

        removed = [self._relative(uri) for uri in superseded_uris]
        staging_dir = self._fs.new_draft_folder(f"{self.path}/{_STAGING_DIR}")
        try:
            df.write.partitionBy(*definition.partition_by).parquet(
                f"{staging_dir.path}/data"
            )
            if is_new_table:
                self._fs.write_text(
                    f"{staging_dir.path}/{_DEFINITION_FILE}", definition.to_json()
                )
            staged_uris = list_input_files(self._listing(f"{staging_dir.path}/data"))
            added = [self._relative(uri).split("/", 3)[-1] for uri in staged_uris]
            self._fs.write_text(
                f"{staging_dir.path}/{_SWAP_FILE}", json.dumps([removed, added])
            )
        except Exception:
            staging_dir.discard()
            raise
        self._swap(staging_dir.name, removed, added)
        staging_dir.discard()
        return [quote(f"{self.path}/{rel_path}", safe="/:=") for rel_path in added]

    def leftovers(self, older_than: datetime) -> list[str]:
        """List directories of replaced files and abandoned writes unmodified since `older_than`."""
        self._finish_stopped_writes()
        roots = [f"{self.path}/{_REPLACED_DIR}", f"{self.path}/{_STAGING_DIR}"]
        directories = [
            f"{root}/{name}" for root in roots for name in self._fs.names(root)
        ]
        return [
            directory
            for directory in directories
            if self._fs.modified_at(directory) <= older_than
        ]

    def _reader(self, schema: StructType) -> DataFrameReader:
        return self.spark.read.schema(schema).option("basePath", self.path)

    def _listing(self, directory: str) -> DataFrame:
        return self.spark.read.load(
            directory, format="binaryFile", recursiveFileLookup=True
        )

    def _definition_file(self, version: int) -> str:
        return f"{self.path}/{_DEFINITION_FILE}" + (f".{version}" if version else "")

    def _definition_files(self) -> list[str]:
        """List the definition files in version order: the original, then one per schema change."""
        return list(takewhile(self._fs.exists, map(self._definition_file, count())))

    def _finish_stopped_writes(self) -> None:
        for write_id in self._fs.names(f"{self.path}/{_STAGING_DIR}"):
            marker = f"{self.path}/{_STAGING_DIR}/{write_id}/{_SWAP_FILE}"
            if not self._fs.exists(marker):
                continue
            try:
                self._swap(write_id, *json.loads(self._fs.read_text(marker)))
                self._fs.move(marker, f"{marker}.done")
            except (OSError, Py4JJavaError):
                # If the marker is gone, the writer was still running and has finished its commit.
                if self._fs.exists(marker):
                    raise

    def _swap(
        self, write_id: str, removed: Sequence[str], added: Sequence[str]
    ) -> None:
        """Commit a staged write. File names are unique, so every step is idempotent."""
        staging_dir = f"{self.path}/{_STAGING_DIR}/{write_id}"
        replaced_dir = f"{self.path}/{_REPLACED_DIR}/{write_id}"
        if (
            self._fs.exists(f"{staging_dir}/{_DEFINITION_FILE}")
            and not self._definition_files()
        ):
            try:
                self._fs.move(
                    f"{staging_dir}/{_DEFINITION_FILE}",
                    f"{self.path}/{_DEFINITION_FILE}",
                )
            except OSError:
                # A concurrent append may have just created the table.
                if not self._definition_files():
                    raise
        self._fs.move_all(
            [
                (f"{self.path}/{rel_path}", f"{replaced_dir}/{rel_path}")
                for rel_path in removed
            ]
        )
        self._fs.move_all(
            [
                (f"{staging_dir}/data/{rel_path}", f"{self.path}/{rel_path}")
                for rel_path in added
            ]
        )

    def _relative(self, uri: str) -> str:
        root = urlsplit(self.path, allow_fragments=False).path
        return unquote(urlsplit(uri).path).removeprefix(f"{root}/")


def _conform_to_schema(df: DataFrame, definition: Definition) -> DataFrame:
    """Reorder columns to match the table schema, raising on any name or type mismatch.

    Partition values are stored as directory names, so they may also be strings.
    """
    expected_types = {
        field.name: field.dataType.simpleString() for field in definition.schema
    }
    actual_types = {
        name: (
            expected_types[name]
            if name in definition.partition_by and dtype == "string"
            else dtype
        )
        for name, dtype in df.dtypes
    }
    if actual_types != expected_types:
        mismatches = sorted(actual_types.items() ^ expected_types.items())
        raise ValueError(f"Rows and table differ in these columns: {mismatches}")
    return df.selectExpr(*map(quoted, expected_types))


def _rebalance(df: DataFrame, definition: Definition) -> DataFrame:
    """Coalesce small partitions into one file each and split large ones across tasks."""
    partition_cols = [col(quoted(name)) for name in definition.partition_by]
    sort_cols = partition_cols + [col(quoted(name)) for name in definition.cluster_by]
    by_range = sort_cols and not partition_cols
    df = (
        df.repartitionByRange(*sort_cols)
        if by_range
        else df.hint("rebalance", *partition_cols)
    )
    return df.sortWithinPartitions(*sort_cols) if sort_cols else df
