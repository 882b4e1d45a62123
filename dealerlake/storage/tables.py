"""Parquet tables partitioned by period, with partition-level overwrites."""

import dataclasses
from collections.abc import Callable, Collection, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, substring_index
from pyspark.sql.types import StructType

from dealerlake.columns import PERIOD, quoted
from dealerlake.session import unsorted_writes
from dealerlake.storage.files import StoragePath, sample_file_per_write, staging_folder
from dealerlake.storage.swaps import CommitLog

# A period filter; None selects all periods.
Periods = Collection[str] | None

# These tables consist largely of hex hashes. Zstandard halves their size; Snappy saves nothing.
_DEFAULT_CODEC = "zstd"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Validation callback that compares the old and new rows of a rewrite and raises to abort it.
Check = Callable[[DataFrame, DataFrame], None]


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as an empty relation."""
    null_struct = lit(None).cast(_parse_schema(schema))
    return spark.range(1).select(null_struct.alias("row")).select("row.*").limit(0)


def gathered(rows: DataFrame, periods: Periods, column: str = PERIOD) -> DataFrame:
    """Rebalance rows by period before a write, unless at most one period is selected.

    After a shuffle by key, every task holds every period and would write a file for each. AQE
    splits large periods into tasks of the advisory partition size.
    """
    return (
        rows
        if periods is not None and len(periods) < 2
        else rows.hint("rebalance", column)
    )


def read_if_exists(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not StoragePath(spark, path).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


@dataclasses.dataclass(frozen=True)
class PeriodTable:
    """A Parquet table with one partition directory per period.

    With an explicit ``schema``, the table reads as empty until its first write. Otherwise the
    schema is inferred from the partitions being read, which suits sources with schema drift.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    period_column: str = PERIOD

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        return bool(self._folders())

    def periods(self, candidates: Periods = None) -> list[str]:
        """Return the periods that have a partition directory, including empty partitions."""
        return [
            period for period in self._folders(candidates) if period != _NULL_PARTITION
        ]

    def declaring(self, schema: StructType | str) -> "PeriodTable":
        """Return this table with a full or partial schema, to skip inferring it from footers."""
        return dataclasses.replace(self, schema=schema)

    def files(self, periods: Periods = None) -> dict[str, int]:
        """Return the size of each data file in ``periods``, keyed by ``PARTITION/FILE``."""
        return {
            f"{partition_dir.rpartition('/')[2]}/{name}": size
            for partition_dir in self._folders(periods).values()
            for name, size in self._at(partition_dir).data_files().items()
        }

    def read(self, periods: Periods = None) -> DataFrame:
        """Read the given periods without listing files in other partitions.

        If a rewrite was interrupted mid-commit, the result reflects the completed rewrite.
        """
        rows = self._scan(list(self._folders(periods).values()))
        if commit := self._swaps.pending():
            active_files = self.files(periods).keys() - commit.old
            table = self.declaring(rows.schema)
            staged_table = dataclasses.replace(
                table, path=f"{self._swaps.path}/{commit.staging}"
            )
            return table.read_files(active_files).unionByName(
                staged_table.read(periods)
            )
        return rows

    def read_files(self, files: Collection[str]) -> DataFrame:
        return self._scan([f"{self.path}/{name}" for name in files])

    def append(self, rows: DataFrame) -> None:
        self.recover()
        self._write(rows, self.path, "append")
        self._keep_readable(rows)

    def append_whole(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` atomically, using ``label`` as an optional idempotency key."""
        self.recover()
        if not (label and self._swaps.has_finished(label)):
            self._swap([], rows, label=label)

    def settle_appends(self) -> None:
        """Commit the files left in ``_temporary`` by an interrupted append.

        Hadoop's output committer would otherwise silently include them in the next append.
        """
        if self._at(f"{self.path}/_temporary").exists():
            empty_df = empty_dataframe(
                self.spark, f"nothing int, {self.period_column} string"
            )
            self._write(empty_df, self.path, "append")

    def replace(self, rows: DataFrame, periods: Periods = None) -> None:
        """Overwrite ``periods`` with ``rows``, leaving other partitions unchanged."""
        self.recover()
        self._overwrite(rows, periods)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        periods: Periods = None,
        verify: Check | None = None,
    ) -> None:
        """Apply ``transform`` to the rows in ``periods`` as an atomic, crash-safe rewrite."""
        self.recover()
        self.rewrite_files(transform, self.files(periods), verify)

    def rewrite_files(
        self,
        transform: Callable[[DataFrame], DataFrame],
        files: Collection[str],
        verify: Check | None = None,
    ) -> None:
        """Rewrite ``files`` with ``transform``. They must be listed after the last ``recover``.

        The new rows are written once and checked by ``verify`` before they are committed.
        """
        old_rows = self.read_files(files)
        self._swap(files, transform(old_rows), verify and partial(verify, old_rows))

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        periods: Periods,
        keep: Column | None = None,
    ) -> None:
        """Upsert ``changes`` into ``periods``, matching on ``keys`` with null-safe equality.

        Changes that do not satisfy ``keep`` act as deletes. The table's key columns are scanned,
        and only files containing a changed key are rewritten. ``changes`` is read three times.
        """
        self.recover()
        changed_keys = changes.select(struct(*keys).alias("_key"))
        keys_match = struct(*keys) == col("_key")
        files = []
        if self._folders(periods):
            path = substring_index("_metadata.file_path", "/", -2).alias("_file")
            matches = (
                self.read(periods)
                .select(*keys, path)
                .join(changed_keys, keys_match, "semi")
            )
            files = [
                unquote(row[0]) for row in matches.select("_file").distinct().collect()
            ]
        rows = self.read_files(files).join(changed_keys, keys_match, "anti")
        rows = rows.unionByName(changes if keep is None else changes.where(keep))
        self._swap(files, gathered(rows, None, self.period_column))

    def recover(self) -> None:
        """Complete the pending commit of an interrupted write, if any."""
        if commit := self._swaps.pending():
            self._swaps.finish(commit)

    def _swap(
        self,
        old_files: Collection[str],
        rows: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
        label: str | None = None,
    ) -> None:
        with staging_folder(self.spark, self._swaps.path) as staging_dir:
            self._write(rows, staging_dir, "append")
            if verify:
                verify(
                    dataclasses.replace(
                        self, path=staging_dir, schema=rows.schema
                    ).read()
                )
            self._swaps.commit(staging_dir, old_files, label)
        self._keep_readable(rows)

    def _overwrite(self, rows: DataFrame, periods: Periods) -> None:
        """Overwrite the partitions present in ``rows`` and truncate the rest of ``periods``.

        Dynamic partition overwrite skips partitions that receive no rows. Every write generates
        new file names, so a partition was skipped if its first file name is unchanged.
        """
        partition_dirs = [self._at(path) for path in self._folders(periods).values()]
        first_files = [
            partition_dir.first_data_file() for partition_dir in partition_dirs
        ]
        self._write(rows, self.path, "overwrite", partitionOverwriteMode="dynamic")
        for partition_dir, first_file in zip(partition_dirs, first_files):
            if partition_dir.first_data_file() == first_file:
                self._write_no_rows(rows, partition_dir.path)
        self._keep_readable(rows)

    @property
    def _swaps(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _at(self, path: str) -> StoragePath:
        return StoragePath(self.spark, path)

    def _folders(self, periods: Periods = None) -> dict[str, str]:
        prefix = f"{self.period_column}="
        paths = {
            unquote(name.removeprefix(prefix)): f"{self.path}/{name}"
            for name in self._at(self.path).children()
            if name.startswith(prefix)
        }
        return {
            period: paths[period]
            for period in paths
            if periods is None or period in periods
        }

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = _parse_schema(self.schema or self._stored_schema(paths))
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*map(quoted, schema.names))

    def _stored_schema(self, paths: list[str]) -> StructType:
        """Infer the schema from one footer per write in ``paths``, or else in the whole table."""
        for candidates in filter(None, (paths, list(self._folders().values()))):
            if samples := sample_file_per_write(
                self.spark.read.schema("_ int").parquet(*candidates)
            ):
                sample_df = self.spark.read.option("mergeSchema", True).parquet(
                    *samples
                )
                return sample_df.schema.add(self.period_column, "string")
        raise FileNotFoundError(f"there is no table at {self.path}")

    def _write(self, rows: DataFrame, path: str, mode: str, **options: str) -> None:
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", _DEFAULT_CODEC
        )
        with unsorted_writes(rows.sparkSession):
            rows.write.save(
                path, "parquet", mode, self.period_column, compression=codec, **options
            )

    def _write_no_rows(self, template_df: DataFrame, path: str) -> None:
        template_df.drop(self.period_column).limit(0).write.mode("overwrite").parquet(
            path
        )

    def _keep_readable(self, template_df: DataFrame) -> None:
        """Write an empty Parquet file to preserve the schema if the table has no data files."""
        if not any(
            self._at(path).first_data_file() for path in self._folders().values()
        ):
            self._write_no_rows(
                template_df, f"{self.path}/{self.period_column}={_NULL_PARTITION}"
            )
