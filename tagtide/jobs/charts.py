"""Build the data for the five standard charts from published reports, without reading any posts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.jobs.reports import HASHTAG_REPORT, TAG_TREND
from tagtide.operators import charts
from tagtide.sources import csv_reports
from tagtide.sources.outputs import Output

_POINT_SCHEMA = "label string, value double"


def publish_charts(
    spark: SparkSession, published_dir: str, output_dir: str
) -> DataFrame:
    """Write each chart as a single ordered ``label,value`` CSV file and return all points as stored.

    The result includes ``chart`` and ``position`` columns. If a report is missing or incomplete, no chart is written.
    """
    report = csv_reports.read_tag_report(
        spark, Output(spark, published_dir, HASHTAG_REPORT).path
    )
    trend = csv_reports.read_trend(spark, Output(spark, published_dir, TAG_TREND).path)
    weights = charts.build_tag_weights(report)
    degrees = charts.build_tag_degrees(report)
    points_by_chart = {
        "cloud_50": weights.filter("in_small_cloud").select("rank", "tag", "weight"),
        "cloud_500": weights.select("rank", "tag", "weight"),
        "degree_by_popularity": degrees.select("popularity_rank", "tag", "degree"),
        "degree_ranked": degrees.select("degree_rank", "tag", "degree"),
        "trend": charts.build_trend_series(trend).select(
            "position", "label", "rolling_average"
        ),
    }

    def publish_chart(name: str) -> DataFrame:
        output = Output(spark, output_dir, name)
        with output.replacing() as path:
            chart_df = points_by_chart[name].toDF("position", "label", "value")
            csv_reports.write_ordered_csv(
                chart_df, path, "position", ["label", "value"]
            )
        stored_df = csv_reports.read_ordered_csv(spark, output.path, _POINT_SCHEMA)
        return stored_df.select(F.lit(name).alias("chart"), "*").withColumnRenamed(
            "rank", "position"
        )

    return reduce(DataFrame.unionByName, map(publish_chart, points_by_chart))
