"""An exact Jaccard similarity self-join on word shingles, with near-duplicate grouping by connected components.

Two texts become a candidate pair when their adaptive prefixes share enough shingles, and are linked once
verified against their full shingle sets. A large near-duplicate group has too many links to enumerate, and
its members need not be compared once they are connected. While many comparisons are pending, each text is
therefore compared only with the pivot (the most typical text) of its posting lists. The final pass checks
all remaining cross-group pairs, so the groups are identical to those of the full join.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.graph.connectivity import merge_components
from tagtide.llm.blocks import BLOCK_BYTES, TextBlocks
from tagtide.llm.columns import (
    document_id,
    text_fingerprint,
    row_struct,
    sanitized_text,
)
from tagtide.llm.prefixes import build_prefix_sets
from tagtide.operators.lookup import Lookup
from tagtide.sources.scratch import materialize, materialize_with

# The final pass starts when at most this many comparisons per posting are pending,
_OPEN_PAIRS_PER_POSTING = 8
# or when this many passes have failed to halve the pending count.
_FUTILE_PASSES = 2
# Long posting lists are compared in square tiles with this many texts per side.
_TILE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Texts are linked if their shingle sets have Jaccard similarity >= ``threshold``.

    Words are delimited by ASCII whitespace, with A-Z lowercased. A text's set holds the 64-bit hashes of its
    distinct ``width``-word shingles. A shorter text forms a single shingle, and a text without words has an
    empty set and is never linked. The other settings affect only performance.
    """

    width: int = 5
    threshold: float = 0.8
    max_matches: int = 4
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1 or self.max_matches < 1:
            raise ValueError(
                "threshold must be in (0, 1], and width and max_matches positive"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return overlap * (numerator + denominator) >= (size + other_size) * numerator


def _build_postings(sets: DataFrame) -> DataFrame:
    """Return one posting per prefix shingle, where ``rest`` is the number of shingles after it in its set."""
    suffix_length = (F.col("n_shared") - F.col("place") - 1).alias("rest")
    exploded = sets.select("*", F.posexplode("prefix").alias("place", "shingle"))
    return exploded.select(
        "shingle",
        "node",
        F.col("node").alias("root"),
        "size",
        "matches",
        suffix_length,
        "rarity",
    )


def _posting_struct() -> Column:
    return F.struct("rarity", "node", "root", "size", "matches", "rest")


def _filter_active_postings(postings: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Keep the postings that could still connect two groups, and add statistics of their posting lists.

    These are the list's ``length``, its largest group (``main``), the number of postings outside that group
    (``outsiders``) and its pivot (``centre``), which is the most typical entry.
    """
    group_stats = postings.groupBy("shingle", "root").agg(
        F.count("*").alias("count"),
        F.min("size").alias("size"),
        F.min(_posting_struct()).alias("centre"),
    )
    list_stats = group_stats.groupBy("shingle").agg(
        F.sum("count").alias("length"),
        F.max_by("root", F.struct("count", "root")).alias("main"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.min("size").alias("smallest"),
        F.min("centre").alias("centre"),
    )
    active_lists = Lookup.store(
        list_stats.filter(F.col("outsiders") > 0), "shingle", "length"
    )
    can_match_smallest = rule.is_enough(
        F.col("matches") + F.col("rest"), F.col("size"), F.col("smallest")
    )
    return active_lists.attach(
        postings, "length", "main", "outsiders", "smallest", "centre"
    ).filter(can_match_smallest)


def _find_candidate_pairs(
    prefix_matches: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the cross-group pairs with enough prefix matches, given one (``a``, ``b``) row per match."""
    required = F.least("a.matches", "b.matches")
    # Positional filter: a match can be among a linked pair's first few only if enough shingles follow it in both sets.
    passes_filter = rule.is_enough(
        required + F.least("a.rest", "b.rest"), F.col("a.size"), F.col("b.size")
    )
    pair_cols = [
        F.col(f"{side}.{field}").alias(f"{field}_{side}")
        for side in "ab"
        for field in ("node", "root")
    ]
    return (
        prefix_matches.filter((F.col("a.root") != F.col("b.root")) & passes_filter)
        .groupBy(*pair_cols, required.alias("required"))
        .count()
        .filter(F.col("count") >= F.col("required"))
    )


def _pairs_with_centres(postings: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Pair each text with the candidate that has the most prefix matches among the pivots of its posting lists."""
    candidates = _find_candidate_pairs(
        postings.select(_posting_struct().alias("a"), F.col("centre").alias("b")), rule
    )
    best = F.max(F.struct("count", "node_b", "root_b")).alias("best")
    return (
        candidates.groupBy("node_a", "root_a")
        .agg(best)
        .select("node_a", "root_a", "best.node_b", "best.root_b")
    )


def _find_cross_group_pairs(postings: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Find all candidate pairs with a tiled join of each list against only the postings outside its largest group."""
    n_tile_rows, n_tile_cols = (
        F.ceil(F.col(name) / _TILE) for name in ("outsiders", "length")
    )
    is_minority = F.col("root") != F.col("main")
    node_hash = F.xxhash64("node")
    minority_postings = postings.filter(is_minority).select(
        "shingle",
        F.pmod(node_hash, n_tile_rows).alias("tile_row"),
        F.explode(F.sequence(F.lit(0), n_tile_cols - 1)).alias("tile_column"),
        _posting_struct().alias("a"),
    )
    all_postings = postings.select(
        "shingle",
        F.explode(F.sequence(F.lit(0), n_tile_rows - 1)).alias("tile_row"),
        F.pmod(node_hash, n_tile_cols).alias("tile_column"),
        _posting_struct().alias("b"),
        is_minority.alias("also_outside"),
    )
    prefix_matches = minority_postings.join(
        all_postings, ["shingle", "tile_row", "tile_column"]
    )
    in_order = F.col("a.node") < F.col("b.node")
    # The minority side of a pair varies by posting list, so normalize the order to count its matches together.
    ordered = (
        F.when(in_order, F.col(side)).otherwise(F.col(other)).alias(side)
        for side, other in ("ab", "ba")
    )
    return _find_candidate_pairs(
        prefix_matches.filter(~F.col("also_outside") | in_order).select(*ordered), rule
    )


def _verified(pairs: DataFrame, sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Keep the pairs that meet the threshold, adding their ``overlap`` and each side's size and first document id."""
    pairs = materialize(pairs.select("node_a", "root_a", "node_b", "root_b"))
    endpoints = pairs.select(F.explode(F.array("node_a", "node_b")).alias("node"))
    degrees = Lookup.store(endpoints.groupBy("node").count(), "node")
    set_lookup = Lookup(degrees.keep(sets), "node", fits_broadcast=False).weighted_by(
        degrees.table, "node", "count"
    )
    for side in "ab":
        columns = (
            F.col(name).alias(f"{name}_{side}")
            for name in ("size", "shared", "first_id")
        )
        pairs = set_lookup.attach(pairs, *columns, on=f"node_{side}")
    overlap = F.array_size(F.array_intersect("shared_a", "shared_b")).cast("long")
    return pairs.withColumn("overlap", overlap).filter(
        rule.is_enough(overlap, F.col("size_a"), F.col("size_b"))
    )


def _build_group_edges(links: DataFrame) -> DataFrame:
    """Return the distinct (``src``, ``dst``) edges between linked groups, in both directions."""
    directions = [
        F.struct(F.col(f"root_{a}").alias("src"), F.col(f"root_{b}").alias("dst"))
        for a, b in ("ab", "ba")
    ]
    return materialize(links.select(F.inline(F.array(*directions))).distinct())


def _find_components(
    sets: DataFrame, posting_count: int, rule: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` that could have a match to the ``root`` of its connected component."""
    sets = sets.filter(F.col("matches") > 0)
    groups = sets.select("node", F.col("node").alias("root"))
    postings = _build_postings(sets)
    prev_pending, stalled_passes = float("inf"), 0
    while True:
        comparisons = F.sum(
            F.when(F.col("root") != F.col("main"), F.col("length").cast("double"))
        )
        active, n_pending = materialize_with(
            _filter_active_postings(postings, rule), comparisons
        )
        if not n_pending:
            return groups
        stalled_passes += n_pending > prev_pending / 2
        is_final_pass = (
            n_pending <= _OPEN_PAIRS_PER_POSTING * posting_count
            or stalled_passes >= _FUTILE_PASSES
        )
        pairs = (
            _find_cross_group_pairs(active, rule)
            if is_final_pass
            else _pairs_with_centres(active, rule)
        )
        roots = Lookup.store(
            merge_components(groups, _build_group_edges(_verified(pairs, sets, rule))),
            "node",
        )
        if is_final_pass:
            return roots.table
        # Rarity is at most 1, so adding 1 ranks each used pivot last in its posting list.
        pivot_penalty = (F.col("node") == F.col("centre.node")).cast("int")
        reranked = active.withColumn("rarity", F.col("rarity") + pivot_penalty).select(
            postings.columns
        )
        groups = roots.table
        postings = roots.attach(reranked.drop("root"), "root")
        prev_pending = n_pending


def _cluster_texts(blocks: TextBlocks, rule: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with its group's ``first`` document and row count."""
    prefix_sets = build_prefix_sets(blocks, rule.width, rule.ratio, rule.max_matches)
    sets, posting_count = materialize_with(prefix_sets, F.sum(F.array_size("prefix")))
    texts = sets.select("node", "key", "copies", "first_id", "size")
    texts = texts.join(_find_components(sets, posting_count or 0, rule), "node", "left")
    texts = materialize(texts.withColumn("root", F.coalesce("root", "node")))
    sort_key = F.struct(
        F.isnull("first_id").alias("has_no_id"),
        F.col("first_id").alias("doc_id"),
        "key",
    )
    groups = texts.groupBy("root").agg(
        F.min(sort_key).alias("first"),
        F.sum("copies").alias("group_size"),
        F.count("*").alias("texts"),
    )
    multi_text_groups = Lookup.store(groups.filter(F.col("texts") > 1), "root", "texts")
    return multi_text_groups.attach(
        texts, "first", "group_size", how="left"
    ).withColumns(
        {
            "first": F.coalesce("first", sort_key),
            "group_size": F.coalesce("group_size", "copies"),
        }
    )


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each document.

    A component contains all transitively linked documents and is identified by its lowest id. A document
    without words forms a singleton component. Rows are linked by text regardless of their ids; a component
    whose ids are all null has a null ``component_id``.
    """
    blocks = TextBlocks.of(docs, F.lit(1), rule.block_bytes)
    texts = _cluster_texts(blocks, rule).withColumn("group_id", F.col("first.doc_id"))
    texts = Lookup.store(
        texts.select("key", "copies", "size", "group_id", "group_size"), "key", "copies"
    )
    has_words = F.col("size") > 0
    return texts.attach(blocks.members, "size", "group_id", "group_size").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(has_words, F.col("group_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("group_size")).otherwise(1).alias("component_size"),
    )


def _find_verified_pairs(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return all verified pairs of distinct texts, treating each text as a singleton group."""
    pairs = _find_cross_group_pairs(
        materialize(_filter_active_postings(_build_postings(sets), rule)), rule
    )
    return _verified(pairs, sets, rule)


def find_similar_pairs(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct texts, as ``doc_id <= other_id`` with their ``jaccard`` similarity.

    A text is identified by the lowest id among its exact duplicates, or null if none has an id. Unlike the
    groups, this output grows quadratically with the number of distinct texts that are mutual near-duplicates.
    """
    blocks = TextBlocks.of(docs, F.lit(1), rule.block_bytes)
    sets = materialize(
        build_prefix_sets(blocks, rule.width, rule.ratio, rule.max_matches)
    )
    ids = F.array_sort(F.array("first_id_a", "first_id_b"))
    jaccard = F.col("overlap") / (F.col("size_a") + F.col("size_b") - F.col("overlap"))
    return (
        _find_verified_pairs(sets, rule)
        .select(ids[0], ids[1], jaccard)
        .toDF("doc_id", "other_id", "jaccard")
    )


def count_links(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_id`` (its text's id in ``find_similar_pairs``) and ``n_links``.

    ``n_links`` counts the other rows linked to the document, including exact duplicates and repeated rows,
    and is 0 for a document without words. Exact duplicates are counted rather than paired, so this costs
    about as much as ``find_similar_pairs``.
    """
    blocks = TextBlocks.of(docs, F.lit(1), rule.block_bytes)
    sets = materialize(
        build_prefix_sets(blocks, rule.width, rule.ratio, rule.max_matches)
    )
    edges = _build_group_edges(_find_verified_pairs(sets, rule))
    copy_counts = Lookup.measure(sets.select("node", "copies"), "node").salted_for(
        edges, "dst"
    )
    by_text = copy_counts.attach(edges, "copies", on="dst").groupBy(
        F.col("src").alias("node")
    )
    texts = sets.join(by_text.agg(F.sum("copies").alias("partners")), "node", "left")
    n_links = F.when(
        F.col("size") > 0, F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    ).otherwise(0)
    texts = texts.select(
        "key", "copies", F.col("first_id").alias("text_id"), n_links.alias("n_links")
    )
    link_counts = Lookup.store(texts, "key", "copies").attach(
        blocks.members, "text_id", "n_links"
    )
    return link_counts.select("doc_id", "text_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component of ``find_near_duplicate_groups``: the one with the lowest id.

    Null ids sort last, and ties are broken by content. Documents without words are always kept.
    """
    texts = _cluster_texts(TextBlocks.of(docs, F.lit(1), rule.block_bytes), rule)
    duplicates = texts.filter((F.col("group_size") > 1) & (F.col("size") > 0))
    is_canonical = (F.col("key") == F.col("first.key")).alias("leads")
    duplicates = Lookup.store(
        duplicates.select("key", "copies", "first_id", is_canonical), "key", "copies"
    )
    rows = docs.select(
        row_struct(docs), document_id(), text_fingerprint(sanitized_text()).alias("key")
    )
    canonical_rows = (
        duplicates.attach(rows, "first_id", "leads")
        .filter(F.col("leads") & F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("key")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return (
        duplicates.discard(rows)
        .select("row")
        .union(canonical_rows.select("row"))
        .select("row.*")
    )
