"""Clustering, classification and regression models on account-level features."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.dates import SECONDS_PER_DAY, MICROS_PER_SECOND
from tagtide.functions.posts import text_contains, post_day, all_not_null
from tagtide.functions.text import distinct_hashtags
from tagtide.graph.base import NotConverged
from tagtide.models.holdout import held_out
from tagtide.operators.growth import summarize_accounts, filter_verified_gains
from tagtide.operators.running import summarize_distribution
from tagtide.sources.scratch import materialize

_FIT_SCHEMA = "term string, coefficient double, example_count bigint, r_squared double"
# Terms are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-10


def _activity_features() -> list[Column]:
    tag_count = F.coalesce(F.array_size(distinct_hashtags("text")), F.lit(0))
    return [
        F.count("*").alias("post_count"),
        F.count_distinct(post_day()).cast("int").alias("active_days"),
        F.avg(tag_count).alias("tags_per_post"),
    ]


def _with_features(accounts: DataFrame, feature_cols: Sequence[Column]) -> DataFrame:
    return accounts.withColumn("features", array_to_vector(F.array(*feature_cols)))


def _require_converged(iterations: int, max_iter: int) -> None:
    """Raise if the fit exceeded ``max_iter``. MLlib stops silently at its limit, so callers allow one extra."""
    if iterations > max_iter:
        raise NotConverged(f"the fit did not settle within {max_iter} steps")


def segment_accounts(
    posts: DataFrame, num_segments: int = 8, seed: int = 1, max_iter: int = 1000
) -> DataFrame:
    """Cluster accounts with k-means on log-transformed, standardised activity, follower and hashtag features.

    Raises ``NotConverged`` if the centroids have not converged after ``max_iter`` iterations.
    """
    valid_posts = posts.filter(all_not_null("screen_name"))
    medians = summarize_distribution(
        valid_posts.filter(F.col("followers_count") >= 0),
        "screen_name",
        "followers_count",
    )
    features = ["post_count", "active_days", "median_followers", "tags_per_post"]
    accounts = materialize(
        valid_posts.groupBy("screen_name")
        .agg(*_activity_features())
        .join(medians, "screen_name", "left")
        .withColumn("median_followers", F.coalesce("median", F.lit(0.0)))
        .select("screen_name", *features)
    )
    log_features = [F.log1p(feature) for feature in features]
    moments = accounts.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return accounts.withColumn("segment", F.lit(0))
    standardised = [
        (value - mean) / (stddev or 1.0)
        for value, (mean, stddev) in zip(log_features, moments)
    ]
    scaled = _with_features(accounts, standardised)
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=max_iter + 1,
        tol=0.01,
        predictionCol="segment",
    ).fit(scaled)
    _require_converged(model.summary.numIter, max_iter)
    return model.transform(scaled).select(
        *accounts.columns, F.col("segment").alias("segment", metadata={})
    )


def score_verified(posts: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Score each account's probability of being verified, using logistic regression fitted on the training split.

    Raises ``NotConverged`` if the fit has not converged after ``max_iter`` iterations.
    """
    log_followers = F.log1p(
        F.when(F.col("followers_count") > 0, F.col("followers_count"))
    )
    accounts = materialize(
        posts.filter(all_not_null("screen_name"))
        .groupBy("screen_name")
        .agg(
            (F.count_if("verified") > 0).alias("ever_verified"),
            *_activity_features(),
            F.expm1(F.avg(log_followers)).alias("typical_followers"),
            F.avg(F.length("text")).alias("text_length"),
            F.avg(text_contains("://").cast("int")).alias("link_share"),
            F.avg(text_contains("@").cast("int")).alias("mention_share"),
        )
        .withColumn("followers_unknown", F.isnull("typical_followers").cast("int"))
        .fillna(0)
    )
    features = [
        F.log1p(name) for name in accounts.drop("screen_name", "ever_verified").columns
    ]
    examples = _with_features(accounts, features).withColumns(
        {"held_out": held_out(), "label": F.col("ever_verified").cast("double")}
    )
    training = examples.filter(~F.col("held_out"))
    positives, count = training.agg(F.count_if("ever_verified"), F.count("*")).first()
    if 0 < positives < count:
        model = LogisticRegression(regParam=0.001, maxIter=max_iter + 1, tol=1e-4).fit(
            training
        )
        _require_converged(model.summary.totalIterations, max_iter)
        # Avoid model.transform, which would serialise the training summary, and with it the session, to every task.
        margin = sum(
            (
                feature * float(coef)
                for feature, coef in zip(features, model.coefficients)
            ),
            model.intercept,
        )
        score = 1 / (1 + F.exp(-margin))
    else:
        score = F.lit((positives + 1) / (count + 2))
    return examples.select(
        "screen_name", "held_out", "ever_verified", score.alias("score")
    )


def fit_least_squares(examples: DataFrame, target: str) -> DataFrame:
    """Regress ``target`` on all other columns and an intercept. Return no rows if the solution is not unique.

    Spark aggregates the means and covariances in a single pass. MLlib's solver is not used because, for a
    singular system, it silently returns one of the many solutions.
    """
    terms = examples.drop(target).columns
    columns = [*terms, target]
    count, has_variance, means, covariances = examples.agg(
        F.count("*"),
        # Floating-point error can leave a constant column with nonzero variance, so compare min and max instead.
        F.array(*(F.min(column) < F.max(column) for column in columns)),
        F.array(*(F.avg(column) for column in columns)),
        F.array(
            *(
                F.array(*(F.covar_pop(row, column) for column in columns))
                for row in columns
            )
        ),
    ).first()
    term_covariances = np.array(covariances)[:-1, :-1]
    if not (all(has_variance[:-1]) and _is_full_rank(term_covariances)):
        return examples.sparkSession.createDataFrame([], _FIT_SCHEMA)
    *target_covariances, target_variance = covariances[-1]
    slopes = np.linalg.solve(term_covariances, target_covariances)
    r_squared = (
        float(slopes @ target_covariances / target_variance)
        if has_variance[-1]
        else None
    )
    coefficients = {
        "intercept": means[-1] - slopes @ means[:-1],
        **dict(zip(terms, slopes)),
    }
    result_rows = [
        (term, float(value), count, r_squared) for term, value in coefficients.items()
    ]
    return examples.sparkSession.createDataFrame(result_rows, _FIT_SCHEMA)


def _is_full_rank(covariances: np.ndarray) -> bool:
    stddevs = np.sqrt(np.diag(covariances))
    return (
        np.linalg.eigvalsh(covariances / np.outer(stddevs, stddevs)).min()
        > _COLLINEARITY_TOLERANCE
    )


def fit_follower_gain(posts: DataFrame) -> DataFrame:
    """Regress verified accounts' log follower growth on log post count, log initial followers and days observed."""
    observed_micros = F.unix_micros("last_at") - F.unix_micros("first_at")
    gains = filter_verified_gains(summarize_accounts(posts))
    examples = gains.filter(
        (observed_micros > 0) & (F.col("start_count") > 0) & (F.col("end_count") > 0)
    ).select(
        F.log("post_count").alias("log_posts"),
        F.log("start_count").alias("log_start"),
        (observed_micros / (SECONDS_PER_DAY * MICROS_PER_SECOND)).alias("days"),
        F.log(F.col("end_count") / F.col("start_count")).alias("log_growth"),
    )
    return fit_least_squares(examples, "log_growth")
