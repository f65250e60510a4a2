"""CSV I/O for exported deltas, audits and review lists, and for incoming files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficsift.functions.names import column_names
from trafficsift.sources import files
from trafficsift.sources.scratch import materialize
from trafficsift.sources.versions import VersionedFolder

# Spark's defaults would alter user agent strings: they trim spaces, escape quotes with a
# backslash, and drop NUL characters next to quotes.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Publish a new folder of CSV files with headers. Part file names follow row order."""
    with files.staged(df.sparkSession, path) as staging:
        df.write.options(**_LOSSLESS_CSV_OPTIONS, emptyValue="").csv(staging.path)


def read_csv(spark: SparkSession, paths: str | list[str], schema: str) -> DataFrame:
    """Read files written by :func:`write_csv`. Empty strings and nulls are both read as null."""
    return (
        spark.read.schema(schema)
        .options(**_LOSSLESS_CSV_OPTIONS, multiLine=True)
        .csv(paths)
    )


@dataclass(frozen=True)
class CsvLayout:
    """A CSV header that external systems depend on, mapped by position to an internal schema."""

    header: str
    schema: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The internal column names."""
        return column_names(self.schema)

    def write(self, df: DataFrame, path: str) -> None:
        """Write the layout's columns from ``df`` using the external header names."""
        write_csv(df.select(*self.columns).toDF(*self.header.split(",")), path)

    def read(self, spark: SparkSession, paths: str | list[str]) -> DataFrame:
        """Read files in this layout, replacing null strings with empty strings."""
        return read_csv(spark, paths, self.schema).fillna("")

    def read_latest(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the latest committed version of a versioned output folder."""
        return self.read(spark, VersionedFolder(spark, folder).latest_path())


DELTA_LAYOUT = CsvLayout(
    header="User_agent,BOT_FLAG,category",
    schema="user_agent string, bot_flag int, category string",
)
AUDIT_LAYOUT = CsvLayout(
    header="User_agent,is_bot,votes,detected_by,category",
    schema="user_agent string, is_bot boolean, votes int, detected_by string, category string",
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one ``line_id, file_name, line_no, line_text, uploaded_at`` row per line.

    Large files are read in parallel blocks. Lines are numbered within each block and offset by
    the line counts of the preceding blocks, so no task has to read an entire file.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.monotonically_increasing_id().alias("read_id"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias("uploaded_at"),
            F.col("value").alias("line_text"),
        )
    )
    block_stats = lines.groupBy("file_name", "block").agg(
        F.min("read_id").alias("first_read_id"), F.count("*").alias("n_lines")
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    global_window = Window.orderBy("file_name", "block")
    block_offsets = block_stats.withColumns(
        {
            "before_in_file": F.sum("n_lines").over(file_window) - F.col("n_lines"),
            "before_in_all": F.sum("n_lines").over(global_window) - F.col("n_lines"),
        }
    )
    block_line_no = F.col("read_id") - F.col("first_read_id") + 1
    return lines.join(block_offsets, ["file_name", "block"]).select(
        (F.col("before_in_all") + block_line_no).alias("line_id"),
        "file_name",
        (F.col("before_in_file") + block_line_no).alias("line_no"),
        "line_text",
        "uploaded_at",
    )
