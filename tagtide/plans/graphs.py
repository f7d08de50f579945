"""Plans for the hashtag co-occurrence graph and the bipartite account-hashtag graph."""

from pyspark.sql import DataFrame, SparkSession

from tagtide import defaults
from tagtide.graph import centrality, cohesion, tags
from tagtide.graph.base import TAG_PREFIX, Graph, by_kind, usage_graph
from tagtide.operators import links
from tagtide.operators.mentions import build_tag_cascades
from tagtide.plans.sql_views import MENTIONS_SUBQUERY, LINES_CTES, POSTS_CTES
from tagtide.sources.json_lines import read_posts_with_quotes
from tagtide.sources.replay import unpack_shards
from tagtide.sources.tables import load_lines, load_posts


def _load_tag_links(spark: SparkSession, data_dir: str) -> links.TagLinks:
    return links.link_tags(load_posts(spark, data_dir))


def _load_tag_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.from_links(_load_tag_links(spark, data_dir).links)


def tag_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in at least three posts, with their Jaccard similarity and lift."""
    return links.link_strengths(_load_tag_links(spark, data_dir))


TAG_LINKS_SQL = f"""{POSTS_CTES}
SELECT link.*, shared_posts / (a.tag_posts + b.tag_posts - shared_posts) AS jaccard,
    shared_posts * (SELECT count(DISTINCT row_no) FROM post_tag) / (a.tag_posts * b.tag_posts) AS lift
FROM link JOIN counts a ON a.tag = tag_a JOIN counts b ON b.tag = tag_b"""


def top_related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's top 10 neighbours by Jaccard similarity."""
    return links.strongest_neighbours(_load_tag_links(spark, data_dir))


TOP_RELATED_TAGS_SQL = f"""{POSTS_CTES}
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY jaccard DESC, shared_posts DESC, neighbour)::INT AS rank,
    neighbour, shared_posts, jaccard
FROM (
    SELECT edge.*, shared_posts / (a.tag_posts + b.tag_posts - shared_posts) AS jaccard
    FROM edge JOIN counts a ON a.tag = edge.tag JOIN counts b ON b.tag = neighbour)
QUALIFY rank <= 10"""


def tag_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution of the full hashtag graph."""
    return links.degree_distribution(_load_tag_links(spark, data_dir))


TAG_DEGREE_DISTRIBUTION_SQL = f"""{POSTS_CTES}
SELECT degree, count(*) AS tag_total,
    sum(count(*)) OVER (ORDER BY degree DESC) / sum(count(*)) OVER () AS share_at_least
FROM (SELECT count(neighbour)::INT AS degree FROM counts LEFT JOIN edge USING (tag) GROUP BY tag) GROUP BY degree"""


def tag_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's triangle count and clustering coefficient, to distinguish dense clusters from hubs."""
    return cohesion.triangle_counts(_load_tag_graph(spark, data_dir)).withColumnRenamed(
        "name", "tag"
    )


TAG_TRIANGLES_SQL = f"""{POSTS_CTES},
closed AS (
    SELECT a.neighbour AS tag, count(*) AS n
    FROM link JOIN edge a ON a.tag = tag_a JOIN edge b ON b.tag = tag_b AND b.neighbour = a.neighbour GROUP BY ALL)
SELECT tag, d::INT AS degree, coalesce(n, 0) AS triangles, coalesce(n / (d * (d - 1) / 2), 0) AS clustering
FROM (SELECT tag, count(*) AS d FROM edge GROUP BY tag) LEFT JOIN closed USING (tag)"""


def tag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hashtag graph's connected components, separating the main component from isolated clusters."""
    return tags.tag_components(_load_tag_links(spark, data_dir))


TAG_COMPONENTS_SQL = f"""{POSTS_CTES},
reached AS (
    SELECT tag, tag AS origin FROM counts WHERE tag NOT IN (SELECT tag_b FROM link)
    UNION SELECT neighbour, origin FROM reached JOIN edge USING (tag) WHERE origin < neighbour)
SELECT tag, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY tag"""


def tag_hops_from_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag reachable from the tracked tag, with its shortest-path distance and predecessor."""
    return tags.tag_hops(_load_tag_links(spark, data_dir))


TAG_HOPS_FROM_SEED_SQL = f"""{POSTS_CTES},
walk(tag, hops, via) USING KEY (tag) AS (
    SELECT tag, 0, NULL::VARCHAR FROM counts WHERE tag = 'Vote'
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(tag) FROM walk JOIN edge USING (tag)
    WHERE neighbour NOT IN (SELECT tag FROM recurring.walk) GROUP BY neighbour)
SELECT * FROM walk"""


def tag_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's core number in the graph's k-core decomposition."""
    return cohesion.core_numbers(_load_tag_graph(spark, data_dir)).withColumnRenamed(
        "name", "tag"
    )


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked hashtag's PageRank, a more fine-grained centrality measure than degree."""
    return centrality.pagerank(_load_tag_graph(spark, data_dir)).withColumnRenamed(
        "name", "tag"
    )


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of hashtags that co-occur much more with each other than with other tags."""
    return tags.tag_communities(_load_tag_links(spark, data_dir))


def account_tag_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS scores for accounts and hashtags on the usage graph."""
    return by_kind(centrality.hits_scores(usage_graph(load_posts(spark, data_dir))))


def seed_tag_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts and hashtags by personalized PageRank on the usage graph, seeded at the tracked tag."""
    graph = usage_graph(load_posts(spark, data_dir))
    return by_kind(
        centrality.personalized_pagerank(graph, TAG_PREFIX + defaults.TRACKED_TAG)
    )


def tag_spread_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace hashtag cascades in the raw corpus through quotes and mentions back to their origin accounts."""
    return build_tag_cascades(
        read_posts_with_quotes(spark, unpack_shards(load_lines(spark, data_dir)))
    )


TAG_SPREAD_CASCADES_SQL = f"""{LINES_CTES},
adoption AS MATERIALIZED (
    SELECT tag, screen_name, min(created_at) AS adopted_at FROM post_tag
    WHERE screen_name IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
reference AS (FROM {MENTIONS_SUBQUERY} UNION SELECT row_no, screen_name, created_at, quoted_name FROM p),
sourced AS MATERIALIZED (
    SELECT a.tag, a.screen_name, first(target ORDER BY created_at DESC, target) AS source
    FROM adoption a JOIN reference r ON r.screen_name = a.screen_name AND created_at <= a.adopted_at
    JOIN adoption b ON b.screen_name = target AND b.tag = a.tag AND b.adopted_at < a.adopted_at GROUP BY ALL),
chain AS (
    SELECT tag, screen_name, NULL::VARCHAR AS source, screen_name AS origin, 0 AS depth
    FROM adoption ANTI JOIN sourced USING (tag, screen_name)
    UNION ALL
    SELECT s.*, origin, depth + 1 FROM sourced s JOIN chain c ON s.tag = c.tag AND s.source = c.screen_name)
SELECT tag, screen_name, adopted_at, source, origin, depth, count(*) OVER (PARTITION BY tag, origin) AS cascade_size
FROM adoption JOIN chain USING (tag, screen_name)"""
