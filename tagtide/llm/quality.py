"""Quality filters with thresholds learned per language and source. Everything runs in the JVM.

Typical values vary: German has long words, and a programming forum has many symbols. Each signal is
therefore summarized in a mergeable quantile sketch (KLL) per language and source, and a document is rejected
when it falls far outside the quartiles of its group. Small groups fall back to the merged sketches of their
language, and small languages to those of the whole corpus.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    document_id,
    index_range,
    row_struct,
    sanitized_text,
)
from tagtide.operators.lookup import Lookup, get_shuffle_partitions
from tagtide.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 3

# Sketches are exact up to this many values, with a rank error of about 0.1% beyond that.
_SKETCH_SIZE = 2048
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. ``least_spread`` is a floor on its interquartile range, as most ratios are often 0."""

    name: str
    count: str
    per: str
    least_spread: float
    can_be_too_low: bool = False

    @property
    def value(self) -> Column:
        return (F.col(self.count) / F.greatest(F.col(self.per), F.lit(1))).cast("float")


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", least_spread=0.7, can_be_too_low=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", least_spread=0.03),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", least_spread=0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", least_spread=0.15),
    QualitySignal("non_letters", "n_non_letters", "word_chars", least_spread=0.06),
    QualitySignal("capitals", "n_capitals", "word_chars", least_spread=0.08),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two global base rules and for learning the thresholds of the ``signals``.

    Thresholds lie ``fence`` times the interquartile range beyond the quartiles (Tukey's outer fences). A
    group gets its own thresholds only if it has at least ``min_group_size`` documents with words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_group_size: int = 50
    signals: tuple[QualitySignal, ...] = SIGNALS


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must order them by key."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return evaluate_once(F.sort_array(items), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Each window is packed into a long, with its hash in the high bits and its position in the low bits. Sorting
    these leaves only a few candidates, which are then compared by text to rule out hash collisions.
    """
    offsets = range(REPEAT_WINDOW_WORDS)

    def pack_window(pos: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(*(words[pos + i] for i in offsets)), _POSITION_BITS
        ).bitwiseOR(pos)

    def unpack_window(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *(words[pos + i] for i in offsets)).alias("text"),
            pos.alias("place"),
        )

    windows = F.transform(
        index_range(F.array_size(words) - REPEAT_WINDOW_WORDS + 1), pack_window
    )
    candidates = _filter_duplicate_keys(
        windows, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    repeated = _filter_duplicate_keys(
        F.transform(candidates, unpack_window), lambda window: window["text"]
    )
    covered_positions = F.transform(
        repeated, lambda window: F.array(*(window["place"] + i for i in offsets))
    )
    return F.array_size(F.array_distinct(F.flatten(covered_positions)))


def _compute_metrics(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Compute each document's counts and two null-safe grouping keys, keeping ``passthrough`` as ``carried``."""
    text = F.col("text")
    lang, source = (F.col(name).cast("string") for name in ("lang", "source"))
    group_keys = [
        F.to_json(F.array(lang)).alias("language"),
        F.to_json(F.array(lang, source)).alias("group"),
    ]
    tokenized = docs.select(
        passthrough.alias("carried"), *group_keys, sanitized_text().alias("text")
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.array_size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_lines": F.array_size("lines"),
        "n_dup_lines": F.array_size("lines") - F.array_size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_non_letters": F.regexp_count(
            F.concat_ws("", "words"), F.lit(r"[^\p{L}\p{M}]")
        ),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.select("carried", "language", "group", *count_cols)


def _compute_limits(metrics: DataFrame, rules: QualityRules) -> Lookup:
    """Build a lookup from each ``group`` to its ``limits``: a ``low`` and a ``high`` threshold per signal."""
    sketches = [
        F.kll_sketch_agg_float(signal.value, _SKETCH_SIZE).alias(signal.name)
        for signal in rules.signals
    ]
    merge_aggs = [
        F.sum("documents").alias("documents"),
        F.count("*").alias("parts"),
        *(
            F.kll_merge_agg_float(signal.name, _SKETCH_SIZE).alias(signal.name)
            for signal in rules.signals
        ),
    ]
    # Every task produces a sketch for a large source, so salt the key and merge them in two stages.
    salt = F.spark_partition_id() % math.isqrt(
        get_shuffle_partitions(metrics.sparkSession)
    )
    salted = (
        metrics.filter(F.col("n_words") > 0)
        .withColumn("share", salt)
        .groupBy("language", "group", "share")
    )
    salted = salted.agg(F.count("*").alias("documents"), *sketches)
    groups = materialize(salted.groupBy("language", "group").agg(*merge_aggs))

    def compute_fences(signal: QualitySignal) -> Column:
        q1, q3 = (
            F.kll_sketch_get_quantile_float(signal.name, F.lit(rank))
            for rank in (0.25, 0.75)
        )
        margin = rules.fence * F.greatest(q3 - q1, F.lit(signal.least_spread))
        low = q1 - margin if signal.can_be_too_low else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(
            signal.name
        )

    def build_limits(min_documents: int) -> Column:
        return F.when(
            F.col("documents") >= min_documents,
            F.struct(*map(compute_fences, rules.signals)),
        )

    own_limits = build_limits(rules.min_group_size)
    languages = (
        groups.groupBy("language")
        .agg(*merge_aggs)
        .select("language", "parts", own_limits.alias("of_language"))
    )
    corpus_limits = groups.agg(*merge_aggs).select(build_limits(1)).scalar()
    groups = Lookup.store(languages, "language", "parts").attach(groups, "of_language")
    limits = F.coalesce(own_limits, F.col("of_language"), corpus_limits).alias("limits")
    return Lookup.store(
        groups.select("group", "documents", limits), "group", "documents"
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    metrics = materialize(_compute_metrics(docs, passthrough))
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        limits = F.col("limits")[signal.name]
        return F.when(
            (n_words > 0) & ~signal.value.between(limits["low"], limits["high"]),
            signal.name,
        )

    return (
        _compute_limits(metrics, rules)
        .attach(metrics, "limits", how="left")
        .withColumn("base_failed", base_failed)
        .withColumn(
            "outliers", F.array_compact(F.array(*map(flag_outlier, rules.signals)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.array_size("outliers") == 0))
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute each document's quality metrics and pass/fail result from its ``text``, ``lang`` and ``source``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in three-word windows
    that occur more than once. A document is ``kept`` unless ``base_failed`` is true or ``outliers`` lists a
    signal; thresholds are inclusive. All counts are 0 for a null or empty text. A null language or source
    forms its own group, and duplicate rows are all counted.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assessed = _apply_quality_rules(docs, document_id(), rules)
    return assessed.select(
        F.col("carried").alias("doc_id"), *count_cols, "base_failed", "kept", "outliers"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``assess_quality``. Rows are stored with their metrics, so no text is shuffled."""
    return (
        _apply_quality_rules(docs, row_struct(docs), rules)
        .filter("kept")
        .select("carried.*")
    )
