"""The Jaccard join against comparing all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from tagtide.llm import queries, similarity
from tagtide.llm.prefixes import choose_required_matches
from tagtide.llm.similarity import (
    SimilarityConfig,
    drop_near_duplicates,
    count_links,
    find_similar_pairs,
    find_near_duplicate_groups,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    split_lowercase_words,
    generate_text,
    read_table_rows,
)


def shingle_set(text, width=5):
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force_duplicate_groups(rows, width=5, threshold=Fraction(4, 5)):
    sets = [shingle_set(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        similar_size = a and min(len(a), len(b)) >= threshold * max(len(a), len(b))
        if (
            similar_size
            and labels[i] != labels[j]
            and len(a & b) * (1 + threshold) >= threshold * (len(a) + len(b))
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    names = {}
    for label, (doc_id, _) in zip(labels, rows):
        if doc_id is not None:
            names[label] = min(names.get(label, doc_id), doc_id)
    sizes = Counter(labels)
    return [
        (doc_id, len(own), names.get(label), sizes[label])
        for (doc_id, _), own, label in zip(rows, sets, labels)
    ]


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        place = rng.randrange(len(words))
        words[place : place + rng.randint(0, 1)] = [
            f"edit{rng.randrange(5)}"
        ] * rng.randint(0, 2)
    return " ".join(words)


def generate_near_duplicates(rng):
    """Stars and drifting chains around the threshold, and texts that mostly consist of one shared passage."""
    texts, passage = [], generate_text(rng, 80)
    for _ in range(12):
        base = drifting = generate_text(rng, rng.randint(20, 150))
        for _ in range(rng.randint(1, 12)):
            drifting = edited(rng, drifting, 2)
            texts += [drifting, edited(rng, base, rng.randint(0, 4))]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(40)]
    return list(zip(rng.sample(range(5000), len(texts)), texts))


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (2, "0.6")])
def test_groups_equal_those_of_all_pairs(spark, width, threshold):
    rows = generate_near_duplicates(random.Random(width)) + make_edge_case_rows()
    rule = SimilarityConfig(width, float(threshold), block_bytes=40_000)
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, rows), rule),
        brute_force_duplicate_groups(rows, width, Fraction(threshold)),
    )


def test_every_pass_and_tile_is_exact_without_broadcasts(spark, no_broadcast):
    rows = generate_near_duplicates(random.Random(1))
    with mock.patch.multiple(
        similarity, _OPEN_PAIRS_PER_POSTING=0, _FUTILE_PASSES=1, _TILE=4
    ):
        assert_rows_equal(
            find_near_duplicate_groups(documents(spark, rows)),
            brute_force_duplicate_groups(rows),
        )


def test_small_families_stay_whole_beside_a_large_group(spark):
    rng = random.Random(7)
    base = generate_text(rng, 200)
    texts = [edited(rng, base, 2) for _ in range(400)]
    for _ in range(40):
        words = generate_text(rng, 200).split()
        texts += [
            " ".join(words[start : start + rng.randint(90, 110)])
            for start in rng.sample(range(90), 15)
        ]
    rows = list(enumerate(texts))
    with mock.patch.object(
        similarity, "_pairs_with_centres", wraps=similarity._pairs_with_centres
    ) as centre_pass:
        groups = find_near_duplicate_groups(documents(spark, rows))
    assert centre_pass.called
    assert_rows_equal(groups, brute_force_duplicate_groups(rows))


def test_matches_of_a_pair_add_up_whichever_text_is_the_outsider(spark):
    columns = [
        "shingle",
        "main",
        "node",
        "root",
        "size",
        "matches",
        "rest",
        "rarity",
        "length",
        "outsiders",
    ]
    lists = enumerate([1, 2, 1, 2])
    rows = [
        (shingle, main, node, node, 100, 4, 99 - shingle, 0.5, 2, 1)
        for shingle, main in lists
        for node in (1, 2)
    ]
    pairs = similarity._find_cross_group_pairs(
        spark.createDataFrame(rows, columns), SimilarityConfig()
    )
    assert_rows_equal(pairs.select("node_a", "node_b", "count"), [(1, 2, 4)])


def test_no_link_between_different_texts_is_lost(spark):
    rows = generate_near_duplicates(random.Random(4))
    first_ids = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    sets = sorted((doc_id, shingle_set(text)) for text, doc_id in first_ids.items())
    pairs = [
        (i, j, len(a & b) / len(a | b)) for (i, a), (j, b) in combinations(sets, 2)
    ]
    assert_rows_equal(
        find_similar_pairs(documents(spark, rows)),
        [pair for pair in pairs if pair[2] >= 0.8],
    )


def test_link_counts_equal_those_of_all_pairs(spark, no_broadcast):
    rows = generate_near_duplicates(random.Random(6))
    rows += (
        [(10_000 + number, text) for number, (_, text) in enumerate(rows[:10] * 3)]
        + rows[:3]
        + make_edge_case_rows()
    )
    sets = [shingle_set(text) for _, text in rows]
    links = Counter()
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 9 * len(a & b) >= 4 * (len(a) + len(b)):
            links.update((i, j))

    def text_id(text):
        ids = (
            doc_id
            for doc_id, other in rows
            if doc_id is not None and (other or "") == (text or "")
        )
        return min(ids, default=None)

    expected = [
        (doc_id, text_id(text), links[i]) for i, (doc_id, text) in enumerate(rows)
    ]
    assert_rows_equal(count_links(documents(spark, rows)), expected)
    assert collect_rows(count_links(documents(spark, []))) == []


def test_a_pair_right_on_the_threshold_is_linked(spark):
    rows = [
        (1, "a b c d e f g h i"),
        (2, "A b c d e f g h"),
        (3, "p q r s t u v w"),
        (4, "p q r s t u v"),
    ]
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, rows)),
        [(1, 5, 1, 2), (2, 4, 1, 2), (3, 4, 3, 1), (4, 3, 4, 1)],
    )


def test_a_large_group_takes_about_one_verification_per_text(spark):
    rng = random.Random(2)
    base = generate_text(rng, 200)
    rows = list(enumerate([base] * 300 + [edited(rng, base, 2) for _ in range(600)]))
    with mock.patch.object(
        similarity, "_verified", wraps=similarity._verified
    ) as verify:
        groups = find_near_duplicate_groups(documents(spark, rows))
    assert_rows_equal(
        groups.select("component_id", "component_size").distinct(), [(0, 900)]
    )
    assert sum(call.args[0].count() for call in verify.call_args_list) < 1200


def test_a_prefix_grows_only_while_its_next_shingles_are_cheap():
    assert (
        choose_required_matches(np.array([3] * 100), shortest=21, size=100, most=4) == 4
    )
    assert (
        choose_required_matches(
            np.array([3] * 22 + [10_000] * 78), shortest=21, size=100, most=4
        )
        == 2
    )
    assert (
        choose_required_matches(
            np.array([3] * 21 + [10_000] * 79), shortest=21, size=100, most=4
        )
        == 1
    )


def test_exactly_one_row_of_each_group_stays(spark):
    rng = random.Random(3)
    first, second, third = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (7, f"{first} more"),
        (5, second),
        (None, third),
        (None, third),
    ]
    docs = documents(spark, [*rows, (8, None), (9, "")])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert_rows_equal(
        kept.select("doc_id", "text"),
        [(5, first), (5, second), (None, third), (8, None), (9, "")],
    )


def test_an_empty_table_has_no_groups(spark):
    assert collect_rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_the_sample_corpus(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        queries.near_duplicate_components(spark, sample_dir),
        brute_force_duplicate_groups(rows),
    )
