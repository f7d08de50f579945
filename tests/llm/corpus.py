"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "north": "ka ki ko ta ti to sa si na ni ma mo".split(),
    "south": "bre dul fer gro lem pru vel zor que ech".split(),
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row key words lines size weight block node root count id score prediction carried group language limits "
    "kept n_tokens ids shard offset start page payload digest vector list section template leads a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE two",
    "one  TWO ",
    "12 + 34 = 46 !!!",
    "no break line\u0085next 　wide \x1c \x00nul",
    "ÉCOLE école İstanbul ß 東京 😀😀 á",
    "it's we're I'LL  'd\n\nnew\n \nlines \n\n end  ",
    "<|endoftext|> <unk> ▁piece Āā",
]


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add columns with conflicting names."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_ARROW_SCHEMA.names, row)) for row in rows],
        DOCUMENTS_ARROW_SCHEMA,
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def make_edge_case_rows(first_id: int = 9000, long_words: int = 30_000) -> list[tuple]:
    """Return rows covering null, empty, unusual and very long texts, a duplicate row, a duplicate ID and null IDs."""
    rng = random.Random(first_id)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(rng, long_words), "x" * 5000], first_id
        )
    )
    duplicate = (first_id + 100, generate_text(rng, 60))
    return [
        *rows,
        duplicate,
        duplicate,
        (duplicate[0], generate_text(rng, 60)),
        (None, duplicate[1]),
        (None, generate_text(rng, 60)),
        (None, None),
    ]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()
