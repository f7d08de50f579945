"""License notice detection using MinHash LSH candidate retrieval and exact verification. Runs entirely in the JVM.

A notice is a tiny part of its document, so whole-document similarity is too low to detect it. Instead, sliding
windows over the text are hashed into LSH bands and joined against the bands of fixed-size template pieces. The
windows overlap enough that every piece of a notice is fully contained in one of them. This gives a lower bound on
similarity, which determines the band parameters. Only sections with a band collision are shuffled and verified.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.columns import (
    evaluate_once,
    document_id,
    index_range,
    text_fingerprint,
    sanitized_text,
)
from tagtide.llm.notices import COMMON_NOTICES, LicenseTemplate

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
WINDOW_STEP = 4
PIECE_SHINGLES = WINDOW_SHINGLES - WINDOW_STEP + 1
SECTION_WORDS = 2048

# Cap the total template words per scan to bound the broadcast size. Larger template sets need multiple scans.
MAX_WORDS_PER_SCAN = 20_000
# Below this similarity, two-row banding would need too many bands, so the template uses one row per band.
_TWO_ROW_SIMILARITY = 1 / 3

_TEMPLATE_SCHEMA = "template int, license string, family string, words array<string>, starts array<int>, band_rows int"


@dataclass(frozen=True)
class Banding:
    """LSH band parameters for a template whose notices have at least this Jaccard ``similarity`` to some window."""

    similarity: float

    @classmethod
    def of(cls, words: Sequence[str], min_containment: float) -> "Banding":
        """Derive the worst-case banding, where word substitutions alter as many shingles as a match allows."""
        shingles = list(zip(*(words[offset:] for offset in range(SHINGLE_WORDS))))
        pieces = [
            set(shingles[start : start + PIECE_SHINGLES])
            for start in _piece_starts(words)
        ]
        # The least altered piece has at most the average number of altered shingles.
        num_altered = math.floor((1 - min_containment) * len(shingles) + 1e-9) // len(
            pieces
        )
        min_piece_size = min(map(len, pieces))
        num_intact = max(min_piece_size - num_altered, 1)
        return cls(num_intact / (WINDOW_SHINGLES + min_piece_size - num_intact))

    @property
    def rows(self) -> int:
        """The number of MinHash values per band."""
        return 2 if self.similarity >= _TWO_ROW_SIMILARITY else 1

    def bands(self, miss_rate: float) -> int:
        """Return the minimum number of bands that keeps the worst-case false negative rate within ``miss_rate``."""
        return math.ceil(math.log(miss_rate) / math.log(1 - self.similarity**self.rows))


def _piece_starts(words: Sequence[str]) -> range:
    return range(
        0, max(len(words) - SHINGLE_WORDS + 1 - PIECE_SHINGLES, 0) + 1, PIECE_SHINGLES
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column) -> Column:
    starts = index_range(F.array_size(words) - SHINGLE_WORDS + 1)
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start + 1, SHINGLE_WORDS))
    )


def _with_shingle_hashes(rows: DataFrame, count: int) -> tuple[DataFrame, list[str]]:
    """Add hash columns for ``count`` shingles of ``words`` from ``start``, repeating the last shingle past the end."""
    last_start = F.array_size("words") - SHINGLE_WORDS
    starts = {
        f"shingle_{i}": F.least(F.col("start") + i, last_start) for i in range(count)
    }
    hashes = {
        name: F.xxhash64(
            *(F.get("words", start + offset) for offset in range(SHINGLE_WORDS))
        )
        for name, start in starts.items()
    }
    return rows.withColumns(hashes), list(hashes)


def _explode_lsh_bands(
    rows: DataFrame, shingle_count: int, num_bands: int
) -> tuple[DataFrame, Column, Column]:
    """Explode each run of shingles into one row per band. Return the DataFrame and the two MinHash expressions."""
    hashed_df, shingle_cols = _with_shingle_hashes(rows, shingle_count)
    seeds = (F.col("band"), F.bitwise_not("band"))
    minhash1, minhash2 = (
        F.least(*(F.xxhash64(seed, shingle) for shingle in shingle_cols))
        for seed in seeds
    )
    return (
        hashed_df.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
        ),
        minhash1,
        minhash2,
    )


def _literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so reading it needs no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def _chunk_templates(templates: list[dict]) -> Iterator[list[dict]]:
    chunk, word_count = [], 0
    for template in templates:
        if word_count + len(template["words"]) > MAX_WORDS_PER_SCAN:
            yield chunk
            chunk, word_count = [], 0
        chunk.append(template)
        word_count += len(template["words"])
    yield chunk


def _explode_windows(docs: DataFrame, overlap: int) -> DataFrame:
    """Return one row per window, with ``doc_id``, the ``section`` text, its ``words`` and the window's ``start``."""
    is_first = (F.col("offset") == 0).alias("is_first")
    last_start = F.greatest(F.array_size("words") - SHINGLE_WORDS, F.lit(0))
    return (
        docs.select(document_id(), _tokenize(sanitized_text()).alias("words"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), last_start, F.lit(SECTION_WORDS)))
        )
        .select(
            "doc_id",
            is_first,
            F.slice("words", F.col("offset") + 1, SECTION_WORDS + overlap).alias(
                "words"
            ),
        )
        .withColumn("section", F.concat_ws(" ", "words"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(WINDOW_STEP)))
        )
    )


def _find_passages(shingles: Column, min_containment: float) -> Column:
    """Return the section's passages that each reach ``min_containment``, or the best-scoring ones if none does.

    A passage spans ``start`` to ``stop``, allowing for inserted words. Its ``fit`` is the fraction of the
    template's shingles (the ``wanted`` column) that it contains.
    """
    max_span = F.ceil(F.array_size("words") * (2 - min_containment)).cast("int")

    def in_template(position: Column) -> Column:
        return F.array_contains("wanted", F.get(shingles, position))

    def build_passage(start: Column) -> Column:
        # Match only the rest of the template, or the end of one notice and the start of the next would count as one.
        template_offset = (F.array_position("wanted", F.get(shingles, start)) - 1).cast(
            "int"
        )
        span = F.slice(shingles, start + 1, max_span - template_offset)
        matched = F.array_intersect(
            span, F.slice("wanted", template_offset + 1, max_span)
        )
        stop = start + F.array_position(span, F.element_at(matched, -1))
        fit = F.array_size(matched) / F.array_size("wanted")
        return F.struct(fit.alias("fit"), start.alias("start"), stop.alias("stop"))

    def filter_by_fit(passages: Column) -> Column:
        threshold = F.least(F.array_max(passages)["fit"], F.lit(min_containment))
        return evaluate_once(
            threshold,
            lambda min_fit: F.filter(
                passages, lambda passage: passage["fit"] >= min_fit
            ),
        )

    starts = F.filter(
        index_range(F.array_size(shingles)),
        lambda i: in_template(i) & ((i == 0) | ~in_template(i - 1)),
    )
    return evaluate_once(F.transform(starts, build_passage), filter_by_fit)


def _suppress_overlaps(passages: Column) -> Column:
    """Apply non-maximum suppression: in descending ``fit`` order, drop passages that mostly overlap a better one."""

    def suppresses(selected: Column, candidate: Column) -> Column:
        overlap = F.least(selected["stop"], candidate["stop"]) - F.greatest(
            selected["start"], candidate["start"]
        )
        min_length = F.least(
            *(passage["stop"] - passage["start"] for passage in (selected, candidate))
        )
        return (selected["fit"] > candidate["fit"]) & (2 * overlap > min_length)

    def append_unless_suppressed(acc: Column, passage: Column) -> Column:
        is_suppressed = F.exists(acc, lambda selected: suppresses(selected, passage))
        return F.when(is_suppressed, acc).otherwise(F.concat(acc, F.array(passage)))

    return F.aggregate(
        F.sort_array(passages, asc=False),
        F.slice(passages, 1, 0),
        append_unless_suppressed,
    )


def _verified(
    windows: DataFrame, templates: DataFrame, num_bands: int, min_containment: float
) -> DataFrame:
    """Return one row per passage for each template that shares a band with a section and meets ``min_containment``."""
    pieces, minhash1, minhash2 = _explode_lsh_bands(
        templates.withColumn("start", F.explode("starts")), PIECE_SHINGLES, num_bands
    )
    index = pieces.select(
        "template",
        minhash1.alias("first"),
        F.when(F.col("band_rows") > 1, minhash2).alias("second"),
    )
    probes, minhash1, minhash2 = _explode_lsh_bands(windows, WINDOW_SHINGLES, num_bands)
    join_condition = (F.col("first") == minhash1) & (
        F.isnull("second") | (F.col("second") == minhash2)
    )
    collisions = probes.join(F.broadcast(index), join_condition)
    candidates = collisions.select(
        "doc_id", "is_first", "section", "template"
    ).distinct()

    shingled_templates = templates.withColumn(
        "wanted", F.array_distinct(_build_shingles(F.col("words")))
    )
    num_shared = F.array_size(
        F.array_intersect(
            "wanted", evaluate_once(F.split("section", " "), _build_shingles)
        )
    )
    count_cols = {
        "shared_shingles": num_shared,
        "template_shingles": F.array_size("wanted"),
    }
    containment = (F.col("shared_shingles") / F.col("template_shingles")).alias(
        "containment"
    )
    passages = evaluate_once(
        evaluate_once(F.split("section", " "), _build_shingles),
        lambda shingles: _find_passages(shingles, min_containment),
    )
    scored_df = candidates.join(
        F.broadcast(shingled_templates), "template"
    ).withColumns(count_cols)
    return scored_df.select(
        "doc_id",
        "is_first",
        text_fingerprint(F.col("section")).alias("section"),
        "family",
        "license",
        F.struct(containment, *count_cols).alias("match"),
        F.inline(F.when(containment >= min_containment, passages)),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_NOTICES,
    min_containment: float = 0.8,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Detect license notices and return one row per document and license.

    The columns are ``doc_id``, ``license``, ``containment``, ``shared_shingles`` and ``template_shingles``.

    Case, punctuation and line breaks are ignored. A template matches when a section of the text contains at least
    ``min_containment`` of its distinct three-word shingles; sections overlap by twice the longest template.
    A notice with word substitutions up to that limit is missed with probability at most ``miss_rate``. When
    licenses of the same family match the same passage, only the best fit is reported, including ties. Two passages
    count as the same if they overlap by more than half of the shorter one; separate notices are all reported.

    Documents without a match, including null and empty texts, are omitted. Rows with the same id, including
    null, are treated as one document.
    """
    spark = docs.sparkSession
    texts_df = _literal_table(
        spark, [{"text": template.text} for template in templates], "text string"
    )
    template_rows, num_bands = [], 1
    for template_id, (template, (words,)) in enumerate(
        zip(templates, texts_df.select(_tokenize(F.col("text"))).collect())
    ):
        if not SHINGLE_WORDS <= len(words) <= MAX_WORDS_PER_SCAN:
            raise ValueError(
                f"a template needs {SHINGLE_WORDS} to {MAX_WORDS_PER_SCAN} words: {template.license}"
            )
        banding = Banding.of(words, min_containment)
        num_bands = max(num_bands, banding.bands(miss_rate))
        fields = {
            "template": template_id,
            "words": words,
            "starts": list(_piece_starts(words)),
            "band_rows": banding.rows,
        }
        template_rows.append(
            {"license": template.license, "family": template.family, **fields}
        )

    max_template_words = max((len(row["words"]) for row in template_rows), default=0)
    windows = _explode_windows(docs, overlap=2 * max_template_words)
    template_dfs = (
        _literal_table(spark, chunk, _TEMPLATE_SCHEMA)
        for chunk in _chunk_templates(template_rows)
    )
    match_dfs = (
        _verified(windows, template_df, num_bands, min_containment)
        for template_df in template_dfs
    )
    # A notice truncated at a section boundary can match a related license, so use the section that fully contains it.
    shifted_start = F.col("start") - max_template_words // 2
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", "is_first", "section", "family")
        .agg(
            F.collect_list(F.struct("fit", "start", "stop", "license", "match")).alias(
                "passages"
            )
        )
        .select("doc_id", "is_first", F.inline(_suppress_overlaps(F.col("passages"))))
        .filter(
            (F.col("is_first") | (shifted_start >= 0)) & (shifted_start < SECTION_WORDS)
        )
        .groupBy("doc_id", "license")
        .agg(F.max("match").alias("best"))
        .select("doc_id", "license", "best.*")
    )
