"""Plain date-partitioned Parquet and JSON Lines tables whose directories contain only current data."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.functions.json_text import merge_json_objects, extract_extra_fields
from jobsieve.functions.text import safe_folder_name
from jobsieve.operators.grouping import (
    lookup_join,
    prefilter_by_key_hash,
    union_by_name,
)
from jobsieve.schemas import Schema, ddl
from jobsieve.sources.overwrite import DATA_FILE_GLOB, FileListing, AtomicTableFolder

# Date partitions to select. A None element selects the null partition; None instead of a collection selects all dates.
DateSelection = Collection[date | None] | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def date_filter(column: str, dates: Collection[date | None]) -> Column:
    """Build a predicate on the given dates that Spark can push down. None matches a null date."""
    in_dates = F.col(column).isin([day for day in dates if day is not None])
    return in_dates | F.col(column).isNull() if None in dates else in_dates


@dataclass(frozen=True)
class Table:
    """A Parquet table, optionally partitioned by ``date_column`` and the string column ``folder_column``.

    Each file holds up to ``rows_per_file`` rows. ``folder_column`` is also stored in the data files, because a
    directory name cannot distinguish null from an empty string. Input DataFrames may omit the ``optional`` columns.

    A write's ``label`` is its idempotency key: a write whose label was already committed is skipped, so retries are
    safe. If two concurrent writes replace the same rows, the later one raises ``ConcurrentWriteError``.
    """

    spark: SparkSession
    path: str
    schema: Schema
    date_column: str | None = None
    folder_column: str | None = None
    optional: tuple[str, ...] = ()
    rows_per_file: int = 250_000
    shuffles: bool = True

    def without_shuffle(self) -> "Table":
        """Return a copy that skips the pre-write shuffle, for input where each task covers few table partitions."""
        return replace(self, shuffles=False)

    def read(self, dates: DateSelection = None) -> DataFrame:
        """Read the current rows for the given dates, or all dates. Consume the result before they are overwritten."""
        return self._load("parquet", self.schema, self._folders(dates)).selectExpr(
            *self.schema
        )

    def read_as_written(self, dates: DateSelection = None) -> DataFrame:
        """Like ``read``, but infer the schema from the files, which an older version may have written."""
        if not self.listing(dates).files:
            return self.read(dates)
        paths = [f"{self.path}/{folder}" for folder in self._folders(dates)]
        df = self.spark.read.load(
            paths, "parquet", basePath=self.path, mergeSchema=True
        )
        return df.drop(*(name for name in self._partitions if name not in self.schema))

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read all columns from the given files, using paths returned by ``listing``."""
        return self._load("parquet", self.schema, files).selectExpr(*self.schema)

    def locate(self, *columns: str, dates: DateSelection = None) -> DataFrame:
        """Read the given columns, plus a ``file`` column with each row's relative file path."""
        file_expr = f"substring_index(_metadata.file_path, '/', {-1 - len(self._partitions)}) AS file"
        return self._load(self._format, self.schema, self._folders(dates)).selectExpr(
            *columns, file_expr
        )

    def listing(self, dates: DateSelection = None) -> FileListing:
        """List the current data files for the given dates."""
        subpartition_globs = [f"{self._text_partition}=*"] if self.folder_column else []
        return self._folder.listing(
            "/".join(
                [
                    *([self._date_pattern(dates)] if self.date_column else []),
                    *subpartition_globs,
                    DATA_FILE_GLOB,
                ]
            )
        )

    def dates(self) -> list[date]:
        """Return the sorted non-null partition dates, without scanning any data."""
        partition_values = {
            file.partition("/")[0].partition("=")[2] for file in self.listing().files
        }
        return sorted(map(date.fromisoformat, partition_values - {_NULL_PARTITION}))

    def date_folder(self, day: date | None) -> str:
        """Return the partition directory name for a date."""
        return f"{self.date_column}={day.isoformat() if day else _NULL_PARTITION}"

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows to the table."""
        self._folder.write(partial(self._save, df), [], None, label)

    def replace(
        self,
        df: DataFrame,
        dates: DateSelection = None,
        label: str | None = None,
        snapshot: FileListing | None = None,
    ) -> None:
        """Overwrite the given date partitions, or the whole table by default, even if ``df`` is empty.

        Rows with other dates are ignored. If ``df`` is derived from this table, pass as ``snapshot`` a listing that
        covers the dates and was taken before the read.
        """
        if dates is not None and not dates:
            return
        snapshot = snapshot or self.listing(dates)
        old_paths = {file.partition("/")[0] for file in snapshot.files}
        if dates is not None:
            df = df.where(date_filter(self.date_column, dates))
            old_paths = old_paths & set(map(self.date_folder, dates))
        self._folder.write(partial(self._save, df), old_paths, snapshot, label)

    def replace_folders(self, df: DataFrame, named_by: DataFrame | None = None) -> None:
        """Overwrite the (date, ``folder_column``) partitions present in ``named_by``, which defaults to ``df``."""
        partitions = (
            (named_by or df)
            .select(self.date_column, safe_folder_name(F.col(self.folder_column)))
            .distinct()
            .collect()
        )
        if partitions:
            partition_dirs = {
                f"{self.date_folder(day)}/{self._text_partition}={name}"
                for day, name in partitions
            }
            snapshot = self.listing({day for day, _ in partitions})
            old_paths = partition_dirs.intersection(
                file.rpartition("/")[0] for file in snapshot.files
            )
            self._folder.write(partial(self._save, df), old_paths, snapshot, None)

    def upsert(
        self,
        keys: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        dates: DateSelection = None,
        label: str | None = None,
    ) -> None:
        """Pass the rows in ``dates`` that match ``keys`` to ``merge`` and replace them with its result.

        Key matching is null-safe. The lookup scans only the key columns, and only files with a match are rewritten.
        """
        if self._folder.has_had(label):
            return
        snapshot = self.listing(dates)
        distinct_keys = keys.distinct()
        key_locations = lookup_join(
            self.locate(*keys.columns, dates=dates),
            distinct_keys,
            keys.columns,
            "left_semi",
        )
        files = (
            [file for (file,) in key_locations.select("file").distinct().collect()]
            if snapshot.files
            else []
        )
        existing = self.read_files(files)
        matched, unmatched = (
            lookup_join(existing, distinct_keys, keys.columns, how)
            for how in ("left_semi", "left_anti")
        )
        self._folder.write(
            partial(self._save, union_by_name(unmatched, merge(matched))),
            files,
            snapshot,
            label,
        )

    @property
    def _format(self) -> str:
        return "parquet"

    @cached_property
    def _folder(self) -> AtomicTableFolder:
        return AtomicTableFolder(self.spark, self.path)

    @property
    def _partitions(self) -> Schema:
        date_partition = {self.date_column: "date"} if self.date_column else {}
        return (
            {**date_partition, self._text_partition: "string"}
            if self.folder_column
            else date_partition
        )

    @property
    def _text_partition(self) -> str:
        return f"{self.folder_column.lstrip('_')}_folder"

    def _date_pattern(self, dates: DateSelection) -> str:
        if dates is None:
            return f"{self.date_column}=*"
        return (
            f"{{{','.join(sorted(map(self.date_folder, dates)))}}}"
            if dates
            else "no_date"
        )

    def _folders(self, dates: DateSelection) -> list[str]:
        if dates is None:
            return [""] if self._folder.listing(DATA_FILE_GLOB).files else []
        return self._folder.listing(self._date_pattern(dates)).files

    def _load(
        self, file_format: str, schema: Schema, relative_paths: Collection[str]
    ) -> DataFrame:
        schema = {**schema, **self._partitions}
        if not relative_paths:
            schema["_metadata"] = "struct<file_path:string>"
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in schema.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).where("false")
        return self.spark.read.load(
            [f"{self.path}/{path}" for path in relative_paths],
            file_format,
            ddl(schema),
            basePath=self.path,
        )

    def _save(self, df: DataFrame, path: str) -> None:
        self._write(self._arranged(df, self.schema), "parquet", path)

    def _write(self, df: DataFrame, file_format: str, path: str) -> None:
        df.write.partitionBy(*self._partitions).save(
            path, file_format, maxRecordsPerFile=self.rows_per_file
        )

    def _arranged(self, df: DataFrame, schema: Schema) -> DataFrame:
        """Cast to ``schema`` and, if enabled, rebalance so small partitions get one file and large ones several."""
        missing_columns = {name for name in self.optional if name not in df.columns}
        typed_df = df.selectExpr(
            *(
                f"CAST({'NULL' if name in missing_columns else name} AS {data_type}) AS {name}"
                for name, data_type in schema.items()
            )
        )
        if self.folder_column:
            typed_df = typed_df.withColumn(
                self._text_partition, safe_folder_name(F.col(self.folder_column))
            )
        return (
            typed_df.hint("rebalance", *self._partitions)
            if self._partitions and self.shuffles
            else typed_df
        )


class RecordTable(Table):
    """A JSON Lines table of raw records, which may have fields outside the schema.

    DataFrames carry those fields as a JSON object in the ``extra`` column. On disk they are ordinary top-level fields,
    as the source sent them. An extra field whose name collides with a column is stored with a ``_raw_`` prefix.
    """

    def read(
        self, dates: DateSelection = None, also: Schema | None = None
    ) -> DataFrame:
        """Read the schema's fields, plus any additional fields given by name and type in ``also``."""
        schema = {**self.schema, **(also or {})}
        return self._load("json", schema, self._folders(dates)).selectExpr(*schema)

    def read_whole(self, dates: DateSelection = None) -> DataFrame:
        """Like ``read``, but return all fields outside the schema in the ``extra`` column."""
        return self.read_files(self._folders(dates))

    def read_files(
        self, files: Collection[str], ids: DataFrame | None = None
    ) -> DataFrame:
        """Read full records from the given files. If ``ids`` is given, prefilter lines by id before parsing."""
        lines = self._load("text", {"value": "string"}, files)
        if ids:
            lines = prefilter_by_key_hash(
                lines.withColumn("id", F.get_json_object("value", "$.id")), ids, ["id"]
            )
        return lines.select(
            self.date_column,
            F.inline(F.array(F.from_json("value", ddl(self._fields)))),
            extract_extra_fields(F.col("value"), self._fields).alias("extra"),
        ).selectExpr(*self.schema, "extra")

    @property
    def _format(self) -> str:
        return "json"

    @property
    def _fields(self) -> Schema:
        return {
            name: data_type
            for name, data_type in self.schema.items()
            if name != self.date_column
        }

    def _save(self, df: DataFrame, path: str) -> None:
        fields_json = F.to_json(F.struct(*self._fields), {"ignoreNullFields": "false"})
        extra_json = extract_extra_fields(
            F.col("extra"), reserved=[*self.schema, *self._partitions]
        )
        prepared_df = self._arranged(df, {**self.schema, "extra": "string"})
        self._write(
            prepared_df.select(
                *self._partitions,
                merge_json_objects(extra_json, fields_json).alias("value"),
            ),
            "text",
            path,
        )
