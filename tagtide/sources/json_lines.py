"""Read and write raw posts as JSON lines.

Collectors use inconsistent types (``true`` or ``"TRUE"``, ``812`` or ``"812"``), so every field is read as
a string and cast afterwards. The fixed schema also avoids the extra scan needed for schema inference.
"""

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tagtide import defaults
from tagtide.defaults import VERIFIED_KEY
from tagtide.functions.fields import parse_count, parse_flag, parse_instant
from tagtide.sources.filesystem import (
    NO_MAX_FILE_AGE_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    Location,
)
from tagtide.sources.tables import POST_FIELDS

MALFORMED_LINE = "malformed_line"
SHARD_DIGITS = 5
STRING_MARKER = "s"

_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
# Characters that have a two-character escape sequence in JSON.
_SHORT_ESCAPES = {
    '"': '"',
    "\\": "\\",
    "/": "/",
    "\b": "b",
    "\f": "f",
    "\n": "n",
    "\r": "r",
    "\t": "t",
}
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_READ_OPTIONS = {
    **_STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": MALFORMED_LINE,
    "recursiveFileLookup": "true",
}


def _build_string_schema(
    *extra_keys: str, verified_key: str = VERIFIED_KEY
) -> StructType:
    keys = [verified_key if name == "verified" else name for name in POST_FIELDS]
    return StructType([StructField(key, StringType()) for key in (*keys, *extra_keys)])


def cast_post_fields(verified_key: str = VERIFIED_KEY) -> list[Column]:
    """Return expressions that cast the raw string columns to typed post fields."""
    typed_columns = {
        "created_at": parse_instant(F.col("created_at")),
        "verified": parse_flag(F.col(verified_key)),
        "followers_count": parse_count(F.col("followers_count")),
    }
    # Coalesce blocks filter pushdown: the parser would filter on a duplicate key's first value instead of its last.
    return [
        typed_columns.get(name, F.coalesce(name, name)).alias(name)
        for name in POST_FIELDS
    ]


def _read(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    keep_malformed: bool,
) -> DataFrame:
    mode = "PERMISSIVE" if keep_malformed else "DROPMALFORMED"
    reader = spark.read.schema(schema).options(mode=mode, **_READ_OPTIONS)
    return reader.json(paths if isinstance(paths, str) else list(paths))


def read_posts(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    keep_malformed: bool = False,
    verified_key: str = VERIFIED_KEY,
) -> DataFrame:
    """Read typed posts from JSON-lines files, or recursively from a directory. Bad data never fails the read.

    An object yields one post, and an array of objects yields one per element. A malformed line is dropped,
    or becomes an all-null row with ``keep_malformed``. Keys are case-sensitive, so a corpus that names
    the flag ``Verified`` needs ``verified_key``.
    """
    raw = _read(
        spark, paths, _build_string_schema(verified_key=verified_key), keep_malformed
    )
    return raw.select(*cast_post_fields(verified_key))


def read_posts_with_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read posts like ``read_posts``, from files whose objects also have a ``post_id``."""
    raw = _read(spark, path, _build_string_schema("post_id"), keep_malformed=False)
    return raw.select(
        parse_count(F.col("post_id")).alias("post_id"), *cast_post_fields()
    )


def shard_path(prefix: str, shard_number: int, suffix: str) -> str:
    """Return the path of a numbered shard, such as ``corpus/part-00007.json``."""
    return f"{prefix}{shard_number:0{SHARD_DIGITS}d}{suffix}"


def shard_name(shard_number: int) -> str:
    """Return the file name this library uses when writing a shard."""
    return shard_path(defaults.SHARD_PREFIX, shard_number, ".json")


def shard_paths(
    prefix: str, suffix: str = defaults.SHARD_SUFFIX, count: int = defaults.SHARD_COUNT
) -> list[str]:
    """Return the paths of the first ``count`` shards. The suffix may be a glob."""
    return [shard_path(prefix, shard_number, suffix) for shard_number in range(count)]


def _extract_shard_number(spark: SparkSession, prefix: str) -> Column:
    """Extract the shard number from the name of each row's source file or directory."""
    directory, name_prefix = posixpath.split(prefix)
    depth = len(
        [
            part
            for part in str(Location(spark, directory or ".").qualified()).split("/")
            if part
        ]
    )
    name = F.array_remove(F.split("_metadata.file_path", "/"), "")[depth]
    # Spark reports paths percent-encoded, but leaves plus signs unescaped.
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.regexp_substr(
        F.substr(decoded, F.lit(len(name_prefix) + 1)), F.lit(r"^\d+")
    ).try_cast("int")


def _read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").text(
        paths if isinstance(paths, str) else list(paths)
    )


def read_shard_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """Read every unparsed ``line`` in the shard directory, along with its ``shard`` number."""
    lines = _read_text_lines(spark, posixpath.dirname(prefix) or ".")
    return lines.select(
        _extract_shard_number(spark, prefix).alias("shard"),
        F.col("value").alias("line"),
    )


def read_shards(
    spark: SparkSession,
    prefix: str,
    suffix: str = defaults.SHARD_SUFFIX,
    count: int | None = defaults.SHARD_COUNT,
    *,
    verified_key: str = VERIFIED_KEY,
    infer_other_keys: bool = False,
) -> DataFrame:
    """Read the first ``count`` shards into a DataFrame with a ``shard`` column. Malformed lines become null rows.

    If ``count`` is None, the entire shard directory is read. With ``infer_other_keys``, an extra scan infers
    the schema of the remaining keys, which are added as columns.
    """
    paths = (
        [posixpath.dirname(prefix) or "."]
        if count is None
        else shard_paths(prefix, suffix, count)
    )
    inferred_schema = (
        spark.read.options(**_READ_OPTIONS).json(paths).schema
        if infer_other_keys
        else []
    )
    extra_fields = [
        field
        for field in inferred_schema
        if field.name.lower() not in (*POST_FIELDS, MALFORMED_LINE)
    ]
    raw = _read(
        spark,
        paths,
        StructType([*_build_string_schema(verified_key=verified_key), *extra_fields]),
        keep_malformed=True,
    )
    shard = _extract_shard_number(spark, prefix).alias("shard")
    return raw.select(
        shard,
        *cast_post_fields(verified_key),
        *(f"`{field.name}`" for field in extra_fields),
    )


def stream_posts_and_rejects(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int,
    verified_key: str = VERIFIED_KEY,
) -> DataFrame:
    """Stream posts from a directory, emitting a row with ``malformed_line`` set for each corrupt record."""
    reader = spark.readStream.schema(
        _build_string_schema(MALFORMED_LINE, verified_key=verified_key)
    )
    raw = reader.options(
        maxFilesPerTrigger=files_per_batch, **NO_MAX_FILE_AGE_OPTIONS, **_READ_OPTIONS
    ).json(input_dir)
    return raw.select(*cast_post_fields(verified_key), MALFORMED_LINE)


def _nullify_if_any_null(objects: Column) -> Column:
    # Wrapping the array lets the null check reference it without parsing the line a second time.
    return F.get(
        F.filter(F.array(objects), lambda parsed: F.forall(parsed, F.isnotnull)), 0
    )


def is_blank(column_name: str) -> Column:
    """Return a predicate matching lines that are empty or contain only spaces and tabs."""
    return F.col(column_name).rlike(r"^[ \t]*\z")


def add_string_markers(line: Column | str) -> Column:
    """Prefix every string in the JSON text, including keys, with ``STRING_MARKER``.

    This keeps JSON strings identifiable when all values are read as text: ``5`` stays distinct from ``"5"``.
    """
    return F.regexp_replace(line, _JSON_STRING_PATTERN, f'"{STRING_MARKER}$1"')


def parse_line(line: Column | str, *extra_keys: str) -> Column:
    """Parse a line into posts with string fields, using the file reader's rules; null if blank or malformed."""
    return _nullify_if_any_null(
        F.from_json(
            line, ArrayType(_build_string_schema(*extra_keys)), _STRICT_JSON_OPTIONS
        )
    )


def _may_contain_value(line: Column, value: str) -> Column:
    """Check whether a string in the JSON text could contain ``value``, either literally or with escaped characters."""
    escapes = {
        f"u{code_unit}" for code_unit in value.encode("utf-16-be").hex(" ", 2).split()
    }
    escapes |= {
        re.escape(_SHORT_ESCAPES[character])
        for character in value
        if character in _SHORT_ESCAPES
    }
    return line.contains(value) | (
        line.contains("\\") & line.rlike(rf"\\(?i:{'|'.join(sorted(escapes))})")
    )


def read_prefiltered_posts(
    spark: SparkSession, paths: str | Sequence[str], *values: str
) -> DataFrame:
    """Read posts like ``read_posts``, but parse only the lines that could contain all of ``values``.

    The prefilter has no false negatives. False positives are possible, so the caller must still filter.
    """
    line = F.col("value")
    lines = _read_text_lines(spark, paths)
    for value in values:
        lines = lines.filter(_may_contain_value(line, value))
    # Match the file reader, which rejects invalid UTF-8 and skips a byte order mark.
    posts = parse_line(F.regexp_replace(line, f"^{_BYTE_ORDER_MARK}", ""))
    return (
        lines.filter(F.is_valid_utf8(line))
        .select(F.inline(posts))
        .select(*cast_post_fields())
    )


def parse_objects(line: Column) -> Column:
    """Parse a line like ``parse_line``, but return each object as a map of all its keys."""
    parsed_array = F.from_json(line, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    wrapped_object = F.array(
        F.from_json(line, "map<string, string>", _STRICT_JSON_OPTIONS)
    )
    return _nullify_if_any_null(
        F.when(line.rlike(r"^\s*\["), parsed_array).otherwise(wrapped_object)
    )


def read_posts_with_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read posts like ``read_posts``, adding ``quoted_name`` from ``quoted.screen_name`` when that is a string."""
    lines = _read_text_lines(spark, path)
    raw = lines.select("value", F.posexplode(parse_line("value", "quoted"))).select(
        "value", "pos", "col.*"
    )
    marked_posts = F.from_json(
        add_string_markers("value"),
        f"array<struct<{STRING_MARKER}quoted string>>",
        _STRICT_JSON_OPTIONS,
    )
    quoted = F.when(
        F.col("quoted").startswith("{"),
        F.get(marked_posts, "pos")[f"{STRING_MARKER}quoted"],
    )
    marked_name = F.from_json(
        quoted, f"{STRING_MARKER}screen_name string", _STRICT_JSON_OPTIONS
    )[f"{STRING_MARKER}screen_name"]
    quoted_name = F.when(
        F.col("quoted_name").startswith(STRING_MARKER),
        F.substr("quoted_name", F.lit(2)),
    )
    return raw.select(*cast_post_fields(), marked_name.alias("quoted_name")).withColumn(
        "quoted_name", quoted_name
    )


def to_json_line(*fields: Column) -> Column:
    """Serialize typed fields to a JSON object that round-trips through ``read_posts``."""
    return F.to_json(F.struct(*fields), _TIMESTAMP_OPTIONS)


def write_posts(posts: DataFrame, path: str) -> None:
    """Write posts as JSON lines that round-trip through ``read_posts``."""
    posts.write.options(**_TIMESTAMP_OPTIONS, **SUCCESS_MARKER_OPTIONS).json(path)
