"""Datasets for the standard charts, usable with any plotting tool."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.operators.hashtags import top_tags

SMALL_CHART_TAGS = 50


def build_tag_weights(
    report: DataFrame,
    limit: int = defaults.TOP_TAGS,
    small_limit: int = SMALL_CHART_TAGS,
) -> DataFrame:
    """Build word cloud data: the top tags weighted by count, flagged if they also appear in the small cloud."""
    return top_tags(report.select("tag", "tag_count"), limit).select(
        "rank",
        "tag",
        F.col("tag_count").cast("double").alias("weight"),
        (F.col("rank") <= small_limit).alias("in_small_cloud"),
    )


def build_tag_degrees(report: DataFrame, limit: int = SMALL_CHART_TAGS) -> DataFrame:
    """Build bar chart data: each top tag's degree (number of related tags), ranked by popularity and by degree."""
    tag_degrees = top_tags(
        report.select("tag", "tag_count", F.array_size("related").alias("degree")),
        limit,
    )
    degree_rank = F.row_number().over(Window.orderBy(F.desc("degree"), "rank"))
    return tag_degrees.select(
        "tag",
        "degree",
        F.col("rank").alias("popularity_rank"),
        degree_rank.alias("degree_rank"),
    )


def build_trend_series(trend: DataFrame) -> DataFrame:
    """Build line chart data: a trend's days numbered chronologically and labelled as ``MM-dd``."""
    return trend.select(
        F.row_number().over(Window.orderBy("day")).alias("position"),
        "day",
        F.date_format("day", "MM-dd").alias("label"),
        *trend.drop("day").columns,
    )
