"""Read and write headerless CSV reports. Strings round-trip losslessly, and null stays distinct from empty."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.text import join_tags, split_tags
from tagtide.sources.filesystem import SUCCESS_MARKER_OPTIONS, Location

TAG_COUNTS_SCHEMA = "tag string, tag_count bigint"
TAG_REPORT_SCHEMA = f"{TAG_COUNTS_SCHEMA}, related string"
GROWTH_SCHEMA = "screen_name string, followers_gained bigint, is_active int"
TREND_SCHEMA = "day string, rolling_average double"

# Appended to each date in a trend file, as in 2024-03-04T00:00:00.000Z.
MIDNIGHT_SUFFIX = "T00:00:00.000Z"

_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The writer quotes a record that starts with this character. If it were unquoted at the start of a
    # file, a reader would treat it as a byte order mark.
    "comment": "\N{ZERO WIDTH NO-BREAK SPACE}",
    **SUCCESS_MARKER_OPTIONS,
}
_READ_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    # With the default nullValue, a quoted empty string would also be read as null.
    "nullValue": "\x00 null \x00",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame in parallel to a directory of CSV files."""
    df.write.options(**_WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, *, multi_line: bool = False
) -> DataFrame:
    """Read a CSV directory, matching columns by position. Raise if it is missing or partially written."""
    if not Location(spark, path).is_complete():
        raise FileNotFoundError(f"no completely written output at {path}")
    return (
        spark.read.schema(schema)
        .options(multiLine=multi_line, **_READ_OPTIONS)
        .csv(path)
    )


def write_ordered_csv(
    df: DataFrame, path: str, sort_column: str, columns: Sequence[Column | str]
) -> None:
    """Write a bounded result, such as a top-N list, to a single file sorted by ``sort_column``."""
    write_csv(
        df.repartition(1).sortWithinPartitions(sort_column).select(*columns), path
    )


def read_ordered_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file written by ``write_ordered_csv``, adding each record's row number as ``rank``."""
    records = read_csv(spark, path, schema, multi_line=True)
    indexed = records.withColumn("offset", F.monotonically_increasing_id())
    return indexed.select(
        F.row_number().over(Window.orderBy("offset")).alias("rank"), *records.columns
    )


def write_tag_counts(counts: DataFrame, path: str) -> None:
    """Write ``tag,count`` records."""
    write_csv(counts.select("tag", "tag_count"), path)


def read_tag_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``tag,count`` records."""
    return read_csv(spark, path, TAG_COUNTS_SCHEMA)


def write_tag_report(report: DataFrame, path: str) -> None:
    """Write ``tag,count,related`` records, with the related tags joined by spaces."""
    write_csv(report.select("tag", "tag_count", join_tags("related")), path)


def read_tag_report(spark: SparkSession, path: str) -> DataFrame:
    """Read ``tag,count,related`` records, splitting the related tags back into an array."""
    return read_csv(spark, path, TAG_REPORT_SCHEMA).withColumn(
        "related", split_tags("related")
    )


def write_trend(trend: DataFrame, path: str) -> None:
    """Write ``day,average`` records to a single file sorted by day, formatting each day as UTC midnight."""
    day_timestamp = F.concat(F.col("day").cast("string"), F.lit(MIDNIGHT_SUFFIX))
    write_ordered_csv(trend, path, "day", [day_timestamp, "rolling_average"])


def read_trend(spark: SparkSession, path: str) -> DataFrame:
    """Read ``day,average`` records, casting each day back to a date."""
    day = F.replace("day", F.lit(MIDNIGHT_SUFFIX)).cast("date")
    return read_csv(spark, path, TREND_SCHEMA).withColumn("day", day)
