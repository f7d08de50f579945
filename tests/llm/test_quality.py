"""Tests for quality counts (checked against a Python reference) and per-language, per-source thresholds."""

import random
from collections import Counter

from tagtide.llm import queries
from tagtide.llm.quality import assess_quality, filter_by_quality
from tests.comparison import assert_rows_equal, recorded_plans, collect_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_table_rows,
    split_words,
)


def reference_quality_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def add_symbols(text):
    return " ".join(
        f"${word}" if i % 3 == 0 else word for i, word in enumerate(text.split())
    )


def test_counts_match_reference_without_python_udfs(spark):
    rng = random.Random(0)
    borderline_texts = [
        " ".join(f"w{i}" for i in [*range(15), *range(15), *range(15, stop)])
        for stop in (44, 45)
    ]
    texts = ["a a a a", "a b c\na b c\n \n \na b c\r\n#", *borderline_texts]
    texts += [
        "".join(rng.choices(["a", "b", "<", " ", " ", "\n"], k=rng.randint(0, 200)))
        for _ in range(100)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(long_words=200_000)]
    with recorded_plans() as plans:
        counts_df = assess_quality(documents(spark, rows)).drop("kept", "outliers")
    assert_rows_equal(counts_df, [reference_quality_counts(*row) for row in rows])
    assert plans and not any("Python" in plan or "InArrow" in plan for plan in plans)


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark, no_broadcast):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 100), "north", "news") for doc_id in range(100, 400)
    ]
    rows += [
        (doc_id, add_symbols(generate_text(rng, 100)), "north", "code")
        for doc_id in range(400, 460)
    ]
    rows += [
        (doc_id, add_symbols(generate_text(rng, 100)), None, None)
        for doc_id in range(460, 520)
    ]
    groups = [
        ("north", "news"),
        ("north", "code"),
        ("north", "tiny"),
        (None, None),
        (None, "tiny"),
    ]
    rows += [
        (doc_id, add_symbols(generate_text(rng, 100)), *group)
        for doc_id, group in enumerate(groups)
    ]
    rows += [
        (5, generate_text(rng, 100).upper(), "rare", "tiny"),
        (6, generate_text(rng, 100), "rare", "tiny"),
    ]
    docs_df = documents(spark, rows)
    rejected_df = (
        assess_quality(docs_df).filter("NOT kept").select("doc_id", "outliers")
    )
    assert_rows_equal(
        rejected_df, [(0, ["symbols"]), (2, ["symbols"]), (5, ["capitals"])]
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df, collect_rows(docs_df.filter("doc_id NOT IN (0, 2, 5)"))
    )


def test_handles_empty_input_and_null_text(spark):
    assert collect_rows(assess_quality(documents(spark, []))) == []
    assert collect_rows(assess_quality(documents(spark, [(1, None)]))) == [
        (1, 0, 0, 0, 0, 0, True, False, [])
    ]


def test_quality_predictions_match_sample_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    expected = [
        reference_quality_counts(row["doc_id"], row["text"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal(quality_df.drop("kept", "outliers"), expected)
    predictions = dict(
        quality_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)
