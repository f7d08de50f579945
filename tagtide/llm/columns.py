"""Column expressions shared by several corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_KEY_HEX_DIGITS = 32


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_id() -> Column:
    """Return the ``doc_id`` column as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_fingerprint(text: Column) -> Column:
    """Return a 16-byte hash of the text, wide enough that collisions are negligible across a trillion texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, _KEY_HEX_DIGITS))


def id_fold(num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(docs["*"]).alias("row")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used repeatedly or inside nested lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )
