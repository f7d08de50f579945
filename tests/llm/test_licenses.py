"""Tests for license scanning, using a brute-force check of every template against every text as the reference."""

import random
from unittest import mock

import pytest
import regex

from tagtide.llm import licenses
from tagtide.llm.__main__ import main
from tagtide.llm.licenses import SECTION_WORDS, Banding, scan_licenses
from tagtide.llm.notices import COMMON_NOTICES, LicenseTemplate
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_table_rows,
)


def tokens(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def shingles(text):
    words = tokens(text)
    return set(zip(words, words[1:], words[2:]))


def reference_license_scan(rows):
    shingled_templates = [
        (template, shingles(template.text)) for template in COMMON_NOTICES
    ]
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        scores = {
            (
                template.family,
                template.license,
                len(template_shingles & doc_shingles) / len(template_shingles),
            )
            for template, template_shingles in shingled_templates
        }
        for family, name, containment in scores:
            if containment >= 0.8 and containment == max(
                score for other_family, _, score in scores if other_family == family
            ):
                yield doc_id, name, containment


def found(matches_df):
    return matches_df.select("doc_id", "license", "containment")


def test_detects_every_notice_at_any_offset_and_with_one_word_changed(spark):
    rng, texts = random.Random(0), []
    for template in COMMON_NOTICES:
        texts += [
            f"{generate_text(rng, offset)}\n{template.text.upper()} {generate_text(rng, 2 * offset)}"
            for offset in range(5)
        ]
        words = tokens(template.text)
        words[rng.randrange(len(words))] = "changed"
        texts.append(
            f"{generate_text(rng, 9)} {' '.join(words)} {generate_text(rng, 9)}"
        )
    matches_df = scan_licenses(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    assert_rows_equal(found(matches_df), list(reference_license_scan(enumerate(texts))))
    assert "Python" not in get_physical_plan(
        matches_df
    ) and "NestedLoop" not in get_physical_plan(matches_df)


def get_license_texts(license_name):
    return [
        template.text for template in COMMON_NOTICES if template.license == license_name
    ]


def test_reports_separate_notices_in_same_family_without_false_positives(spark):
    rng = random.Random(2)
    short_notice, header = get_license_texts("GPL-3.0")
    # The edit to this header is synthetic.
    modified_header = get_license_texts("LGPL-2.1")[1].replace("published", "changed")
    gaps = [
        generate_text(rng, num_words)
        for num_words in (0, 30, SECTION_WORDS - 20, 2 * SECTION_WORDS)
    ]
    notice_pairs = [
        (short_notice, modified_header),
        (modified_header, short_notice),
        (header, modified_header),
        (modified_header, header),
    ]
    rows = [
        *enumerate(
            f"{first} {gap} {second}" for first, second in notice_pairs for gap in gaps
        ),
        (99, header),
        (99, modified_header),
    ]
    expected = [
        (doc_id, name) for doc_id in dict(rows) for name in ("GPL-3.0", "LGPL-2.1")
    ]
    for offset in range(SECTION_WORDS - 50, SECTION_WORDS + 120):
        rows.append((offset, f"{'word ' * offset}{header}"))
        expected.append((offset, "GPL-3.0"))
    assert_rows_equal(
        scan_licenses(documents(spark, rows)).select("doc_id", "license"), expected
    )


def test_banding_meets_target_false_negative_rate():
    for template in COMMON_NOTICES:
        banding = Banding.of(tokens(template.text), 0.8)
        assert (1 - banding.similarity**banding.rows) ** banding.bands(0.001) <= 0.001
    assert [
        Banding.of(list(words), 0.8).similarity for words in ("abc", "abcdefg")
    ] == [1 / 8, 4 / 9]


def test_handles_section_boundaries_duplicate_rows_and_multiple_scans(spark):
    rng = random.Random(1)
    templates = [
        LicenseTemplate(name, name, generate_text(rng, 30, "south"))
        for name in ("one", "two")
    ]
    boundary_text = f"{generate_text(rng, 3 * SECTION_WORDS - 10)} {templates[0].text} {generate_text(rng, 50)}"
    rows = [
        (1, boundary_text),
        (1, boundary_text),
        (1, templates[1].text),
        (None, f"{templates[1].text} " * 500),
    ]
    with mock.patch.object(licenses, "MAX_WORDS_PER_SCAN", 40):
        matches_df = scan_licenses(documents(spark, rows), templates)
    assert_rows_equal(
        found(matches_df), [(1, "one", 1.0), (1, "two", 1.0), (None, "two", 1.0)]
    )


def test_handles_empty_inputs_and_rejects_template_without_shingles(spark):
    assert collect_rows(scan_licenses(documents(spark, []))) == []
    assert (
        collect_rows(scan_licenses(documents(spark, [(1, "All rights reserved")]), []))
        == []
    )
    with pytest.raises(ValueError, match="short"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("short", "short", "two words")]
        )


def test_cli_output_matches_reference_on_sample_corpus(spark, sample_dir, tmp_path):
    expected = list(
        reference_license_scan(
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        )
    )
    assert expected
    main(["license_notices", sample_dir, "--output", str(tmp_path / "out")])
    assert_rows_equal(found(spark.read.parquet(str(tmp_path / "out"))), expected)
