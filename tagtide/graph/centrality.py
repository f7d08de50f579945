"""Iterative centrality algorithms: PageRank, personalized PageRank and HITS."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.graph.base import (
    STEPS_PER_TABLE,
    TAG_PREFIX,
    Graph,
    NotConverged,
    UsageGraph,
    account_vertex,
    tag_vertex,
)
from tagtide.graph.usage import UsageBlocks
from tagtide.sources.scratch import materialize, materialize_with

MAX_STEPS = 2000

# The remaining error in the authority scores is only extrapolated, so the tolerance is tightened by this factor.
_SAFETY_FACTOR = 10
_NOISE_FLOOR = 1e-12


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _build_transition_graph(graph: Graph, restart: Column, damping: float) -> Graph:
    """Build a graph whose edges hold their damped transition probability in ``share``.

    Each vertex also gets a self-loop that contributes its ``base`` score from restarts.
    """
    transitions = graph.vertices.attach(graph.edges, "strength", on="src").select(
        "src", "dst", damping * F.col("weight") / F.col("strength"), F.lit(0.0)
    )
    self_loops = graph.vertices.table.select(
        "id", "id", F.lit(0.0), (1 - damping) * restart
    )
    return graph.with_edges(
        transitions.union(self_loops).toDF("src", "dst", "share", "base")
    )


def _chebyshev_step(transitions: Graph, state: DataFrame, weight: float) -> DataFrame:
    """Compute one power iteration as ``stepped``, then extrapolate using the score from two iterations back."""
    is_self_loop = F.col("src") == F.col("dst")
    return (
        transitions.send(state, "score", "previous")
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.sum(F.col("base") + F.col("share") * F.col("score")).alias("stepped"),
            F.max(F.when(is_self_loop, F.col("score"))).alias("previous"),
            F.max(F.when(is_self_loop, F.col("previous"))).alias("older"),
        )
        .withColumn("score", weight * F.col("stepped") + (1 - weight) * F.col("older"))
        .withColumn("residual", F.abs(F.col("stepped") - F.col("previous")))
    )


def _solve_pagerank(
    graph: Graph,
    restart: Column,
    start: Column,
    damping: float,
    error_bound: Column,
    tolerance: float,
) -> DataFrame:
    """Solve ``score = (1 - damping) * restart + damping * inflow`` to within ``tolerance``.

    ``error_bound`` aggregates the per-vertex ``residual`` of that equation. A random walk on an undirected graph
    has real eigenvalues, so Chebyshev acceleration applies and saves about two thirds of the iterations.
    """
    state = graph.vertices.table.select(
        "id", start.alias("score"), start.alias("previous")
    )
    with _build_transition_graph(graph, restart, damping).iterating() as transitions:
        for step, weight in zip(range(1, MAX_STEPS + 1), _chebyshev_weights(damping)):
            state = _chebyshev_step(transitions, state, weight)
            if step % STEPS_PER_TABLE == 0:
                state, error = materialize_with(state, error_bound)
                if (error or 0.0) <= tolerance:
                    return graph.with_names(state).select(
                        "name", F.greatest("stepped", F.lit(0.0)).alias("score")
                    )
    raise NotConverged(f"the walk's scores did not settle in {MAX_STEPS} steps")


def pagerank(
    graph: Graph, damping: float = 0.85, relative_error: float = 0.001
) -> DataFrame:
    """Compute each vertex's weighted PageRank ``score`` to within ``relative_error`` of its exact value."""
    num_vertices, total_strength = graph.vertices.table.agg(
        F.count("*"), F.sum("strength")
    ).first()
    uniform_prob = 1 / max(num_vertices, 1)
    initial_score = (1 - damping) * uniform_prob + damping * F.col("strength") / (
        total_strength or 1
    )
    error_bound = F.max("residual") / ((1 - damping) * uniform_prob)
    return _solve_pagerank(
        graph, F.lit(uniform_prob), initial_score, damping, error_bound, relative_error
    )


def _chebyshev_double_step(
    blocks: UsageBlocks, tags: DataFrame, damping: float, first: float, second: float
) -> DataFrame:
    """Apply ``_chebyshev_step`` twice, with weights ``first`` and ``second``, in one pass over a usage graph's edges.

    Account scores are not stored. Their last two values are implied by propagating the tag scores
    ``lent`` and ``previous_lent`` one step.
    """
    tags = tags.withColumn(
        "next_lent", first * F.col("score") + (1 - first) * F.col("previous_lent")
    )
    share = damping / F.col("degree")
    messages = tags.select(
        "tag",
        (share * F.col("lent")).alias("early"),
        (share * F.col("next_lent")).alias("late"),
    )
    intermediate_score = first * (F.col("base") + F.col("early")) + (1 - first) * F.col(
        "previous"
    )
    stepped = F.col("base") + F.col("late")
    return tags.join(blocks.round_trip(messages, share), "tag").select(
        "tag",
        "degree",
        "base",
        stepped.alias("stepped"),
        (second * stepped + (1 - second) * F.col("score")).alias("score"),
        intermediate_score.alias("previous"),
        (second * intermediate_score + (1 - second) * F.col("lent")).alias("lent"),
        F.col("next_lent").alias("previous_lent"),
    )


def _solve_tag_pagerank(
    blocks: UsageBlocks, seed: str, restart: float, total_error: float
) -> DataFrame:
    """Solve personalized PageRank like ``_solve_pagerank``, specialized for a usage graph with a tag as the seed."""
    seed_indicator = (tag_vertex() == seed).cast("double")
    damping = 1 - restart
    initial_state = {
        "base": restart * seed_indicator,
        "score": seed_indicator,
        "previous": seed_indicator,
    }
    tags = materialize(
        blocks.tags().withColumns(
            {**initial_state, "lent": F.lit(0.0), "previous_lent": F.lit(0.0)}
        )
    )
    if tags.filter(tag_vertex() == seed).isEmpty():
        return tags.select(tag_vertex(), "score").limit(0)
    weights = _chebyshev_weights(damping)
    share = damping / F.col("degree")
    error_bound = F.sum(F.abs(F.col("stepped") - F.col("previous"))) / restart
    for step in range(2, MAX_STEPS + 1, 2):
        tags, tag_error = materialize_with(
            _chebyshev_double_step(blocks, tags, damping, next(weights), next(weights)),
            error_bound,
        )
        if step % STEPS_PER_TABLE == 0 and tag_error <= total_error:
            messages = tags.select(
                "tag", share * F.col("previous"), share * F.col("previous_lent")
            )
            accounts, account_error = materialize_with(
                blocks.to_accounts(messages.toDF("tag", "stepped", "previous")),
                error_bound,
            )
            if tag_error + account_error <= total_error:
                score = F.greatest("stepped", F.lit(0.0)).alias("score")
                return accounts.select(account_vertex(), score).union(
                    tags.select(tag_vertex(), score)
                )
    raise NotConverged(f"the walk's scores did not settle in {MAX_STEPS} steps")


def personalized_pagerank(
    graph: Graph | UsageGraph,
    seed: str,
    restart: float = 0.3,
    total_error: float = 0.0001,
) -> DataFrame:
    """Compute the stationary distribution of a random walk that restarts at ``seed``.

    The L1 error is at most ``total_error``. The result is empty if the seed is not in the graph.
    """
    if isinstance(graph, UsageGraph):
        if seed.startswith(TAG_PREFIX):
            with graph.iterating() as blocks:
                return _solve_tag_pagerank(blocks, seed, restart, total_error)
        graph = graph.general()
    seed_indicator = (F.col("name") == seed).cast("double")
    if graph.vertices.table.filter(F.col("name") == seed).isEmpty():
        return graph.vertices.table.select("name", seed_indicator.alias("score")).limit(
            0
        )
    return _solve_pagerank(
        graph,
        seed_indicator,
        seed_indicator,
        1 - restart,
        F.sum("residual") / restart,
        total_error,
    )


def _normalize_scores(scores: DataFrame) -> DataFrame:
    materialized, total = materialize_with(scores, F.sum("score"))
    return materialized.withColumn("score", F.col("score") / (total or 1.0))


def _solve_tag_hits(blocks: UsageBlocks, total_error: float) -> DataFrame:
    """Run HITS iterations until the tag scores converge.

    Convergence is measured by the maximum relative growth of any score, which also detects a small, dense
    cluster that is about to dominate. The decay rate of that growth is used to estimate the remaining error.
    """
    tags = _normalize_scores(
        blocks.tags().select("tag", F.col("degree").cast("double").alias("score"))
    )
    prev_growth = 0.0
    for _ in range(MAX_STEPS // STEPS_PER_TABLE):
        prev_scores = tags.withColumnRenamed("score", "before")
        for _ in range(STEPS_PER_TABLE // 2):
            tags = blocks.round_trip(tags, F.lit(1.0))
        joined = tags.join(prev_scores, "tag")
        materialized, total, max_ratio = materialize_with(
            joined, F.sum("score"), F.max(F.try_divide("score", "before"))
        )
        tags = materialized.select(
            "tag", (F.col("score") / (total or 1.0)).alias("score")
        )
        growth = max_ratio / total - 1 if total else 0.0
        if growth < _NOISE_FLOOR or (
            growth < prev_growth and growth / (1 - growth / prev_growth) < total_error
        ):
            return tags
        prev_growth = growth
    raise NotConverged(f"the authority scores did not settle in {MAX_STEPS} steps")


def hits_scores(graph: UsageGraph, total_error: float = 0.0001) -> DataFrame:
    """Compute HITS (Kleinberg, 1999) on a usage graph. Account (hub) and tag (authority) scores each sum to 1."""
    with graph.iterating() as blocks:
        tags = _solve_tag_hits(blocks, total_error / _SAFETY_FACTOR)
        accounts = _normalize_scores(blocks.to_accounts(tags))
    return accounts.select(account_vertex(), "score").union(
        tags.select(tag_vertex(), "score")
    )
