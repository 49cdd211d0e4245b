"""In how many files a brand was seen or heard in any period, from stored daily summaries.

A summary holds two sketches per brand and day: the files that showed the brand
and those that named it.  Sketches of several days merge without counting a file
twice, and tell how many files two of them share.  They are exact up to 16,384
files; beyond, the standard error is 0.8 %.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.text import brand_key
from reelscope.operators.views import brand_mentions_flat, brand_sentiment_flat
from reelscope.sources.tables import append_run, read_table

SUMMARY = "day date, brand_key string, shown binary, spoken binary"
# Binary logarithm of the number of files up to which a sketch is exact.
PRECISION = 14


def add_days(spark: SparkSession, shown: DataFrame, audio: DataFrame, video: DataFrame, summaries: str, until: dt.date) -> None:
    """Summarise the days after the last stored one, up to the day before ``until``.

    Takes the stored results of brand sentiment and of audio and video mentions;
    only rows of these days are read.
    """
    last = read_table(spark, summaries, SUMMARY).agg(F.max("day")).first()[0]

    def fresh(results: DataFrame, time: str) -> DataFrame:
        results = results.where(F.col(time) < F.lit(until).cast("timestamp"))
        return results.where(F.col(time) >= F.lit(last + dt.timedelta(days=1)).cast("timestamp")) if last else results

    seen = brand_sentiment_flat(fresh(shown, "analyzed_at")).select(
        F.to_date("analyzed_at").alias("day"), F.col("detected_brand").alias("name"), F.concat(F.lit("video/"), "file_path").alias("shown"))
    heard = brand_mentions_flat(fresh(audio, "transcribed_at"), fresh(video, "transcribed_at")).select(
        F.to_date("transcribed_at").alias("day"), F.col("brand_name").alias("name"), F.concat_ws("/", "media", "file_path").alias("spoken"))
    rows = seen.unionByName(heard, allowMissingColumns=True).withColumn("brand_key", brand_key(F.col("name"))).where("brand_key is not null")
    days = rows.groupBy("day", "brand_key").agg(*(F.theta_sketch_agg(c, PRECISION).alias(c) for c in ("shown", "spoken")))
    append_run(days, summaries)


def brand_reach(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """(period_start, period_end, brand_key, reach, shown, spoken, both) of every brand that appears in a period.

    Both days of a period belong to it.  ``both`` counts videos that showed and named the brand.
    """
    asked = summaries.sparkSession.createDataFrame(periods, "period_start date, period_end date").distinct()
    days = summaries.join(F.broadcast(asked), F.col("day").between(F.col("period_start"), F.col("period_end")))
    merged = days.groupBy("period_start", "period_end", "brand_key").agg(
        *(F.theta_union_agg(c, PRECISION).alias(c) for c in ("shown", "spoken")))

    def count(sketch: Column | str, name: str) -> Column:
        return F.theta_sketch_estimate(sketch).alias(name)

    return merged.select(
        "period_start", "period_end", "brand_key", count(F.theta_union("shown", "spoken", PRECISION), "reach"), count("shown", "shown"),
        count("spoken", "spoken"), count(F.theta_intersection("shown", "spoken"), "both"))
