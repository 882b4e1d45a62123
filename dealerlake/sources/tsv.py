"""Write TSV report files to the landing zone and read them as string columns."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from dealerlake.columns import LOAD_ID, PERIOD, SOURCE_FILE, quoted, get_source_columns
from dealerlake.session import unsorted_writes
from dealerlake.sources.deliveries import Deliveries
from dealerlake.sources.zone import REPORT_SOURCE
from dealerlake.storage.files import StoragePath

# Landed part files are not splittable (one task reads each), so cap them at about 100 MB.
LINES_PER_PART = 400_000


class HeaderError(ValueError):
    """Raised when a file's header is missing or has ambiguous column names."""


@dataclass(frozen=True)
class Dialect:
    """CSV format options for a source. Files are only splittable when ``multiline`` is off."""

    encoding: str = "UTF-8"
    separator: str = "\t"
    escape: str = "\\"
    multiline: bool = False

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("csv").options(
            sep=self.separator,
            encoding=self.encoding,
            escape=self.escape,
            multiLine=self.multiline,
            recursiveFileLookup=True,
        )


DEFAULT_DIALECT = Dialect()
LANDING_DIALECT = Dialect(multiline=True)


def clean_header(header: Sequence[str]) -> list[str]:
    """Trim column names and replace spaces with underscores; unnamed columns become ``_cN``.

    Spark is case-insensitive, so cleaned names that match ignoring case raise ``HeaderError``.
    """
    names = [
        "_".join(raw.strip().split(" ")) or f"_c{index}"
        for index, raw in enumerate(header)
    ]
    name_counts = Counter(name.lower() for name in names)
    duplicates = [
        raw for raw, name in zip(header, names) if name_counts[name.lower()] > 1
    ]
    if duplicates:
        raise HeaderError(f"column names collide after cleaning: {duplicates}")
    return names


def read_tsv(
    spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read a TSV file or directory as string columns with cleaned names.

    ``_source_file`` holds each row's file path. The header is read as a data row because Spark
    would silently add suffixes to duplicate names. A file with a different header fails the read.
    """
    header_row = dialect.reader(spark).load(path).first()
    if header_row is None:
        raise HeaderError(f"{path} has no header")
    header = [name or "" for name in header_row]
    names = clean_header(header)
    all_named = all(name.strip() for name in header)
    field_names = header if all_named else names
    schema = StructType([StructField(name, StringType()) for name in field_names])
    df = dialect.reader(spark).load(
        path, schema=schema, header=True, enforceSchema=not all_named
    )
    columns = [col(quoted(raw)).alias(name) for raw, name in zip(field_names, names)]
    return df.select(
        *columns, df.metadataColumn("_metadata")["file_path"].alias(SOURCE_FILE)
    )


def _tsv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a lossless writer that keeps whitespace and quotes fields to preserve blank rows.

    The write fails if the target exists, so landed files are never modified.
    """
    return df.write.format("csv").options(
        sep=LANDING_DIALECT.separator,
        encoding=LANDING_DIALECT.encoding,
        escape=LANDING_DIALECT.escape,
        header=True,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        extension="tsv",
        maxRecordsPerFile=LINES_PER_PART,
    )


def land_report(df: DataFrame, path: str) -> None:
    """Write one delivery as a directory of part files. Empty input writes only the header."""
    _tsv_writer(df.select(*map(quoted, get_source_columns(df)))).save(path)


def land_deliveries(
    deliveries: Deliveries, raw_base: str, source: str = REPORT_SOURCE
) -> Deliveries:
    """Write all loads to the landing zone in one job and return deliveries backed by those files.

    Each load is written to ``SOURCE/year=YYYY/month=MM/load=ID``, so a redelivered report does
    not overwrite the one it supersedes.
    """
    output_dir = f"{raw_base}/{source}"
    df = deliveries.rows()
    output_df = df.select(
        *map(quoted, get_source_columns(df)),
        substring_index(PERIOD, "-", 1).alias("year"),
        substring_index(PERIOD, "-", -1).alias("month"),
        col(LOAD_ID).alias("load"),
    )
    spark = df.sparkSession
    with unsorted_writes(spark):
        _tsv_writer(output_df).partitionBy("year", "month", "load").save(output_dir)

    if not any(
        name.startswith("year=") for name in StoragePath(spark, output_dir).children()
    ):
        return replace(deliveries, lines=deliveries.lines.limit(0))
    load_id = substring_index(substring_index(SOURCE_FILE, "/load=", -1), "/", 1)
    lines = read_tsv(spark, output_dir, LANDING_DIALECT).withColumn(
        LOAD_ID, load_id.cast("bigint")
    )
    return replace(deliveries, lines=lines.drop(SOURCE_FILE))
