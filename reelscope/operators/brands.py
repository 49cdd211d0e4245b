"""Brand reports across visual analysis and transcript mentions.

Brand keys fold case, padding and composed/decomposed accents (see
``functions.text.brand_key``) so one brand is one key.  One popular brand can
appear in a third of all documents: every report here is a grouped aggregate
whose partial (map-side) step collapses that brand's rows per partition, and
distinct counts are planned by Spark as a two-level aggregate over
(key, file_path), which spreads the hot key's paths across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.text import brand_key, nfc_trim
from reelscope.functions.variant import typed_fields
from reelscope.operators.views import decoded
from reelscope.session import store


def _with_key(df: DataFrame, name_col: str, key: str = "brand_key") -> DataFrame:
    return df.withColumn(key, brand_key(F.col(name_col))).where(F.col(key).isNotNull())


def brand_mention_summary(mentions_flat: DataFrame) -> DataFrame:
    """Per brand key: files by media, mention rows, paid/organic/unknown and
    sentiment counts, and mentions weighted by mention_count (NULL as 1)."""
    m = _with_key(mentions_flat, "brand_name")
    mt, s = F.col("mention_type"), F.col("sentiment")
    return m.groupBy("brand_key").agg(
        F.count_distinct(F.when(F.col("media") == "video", F.col("file_path"))).alias("video_files"),
        F.count_distinct(F.when(F.col("media") == "audio", F.col("file_path"))).alias("audio_files"),
        F.count(F.lit(1)).alias("mentions"),
        *[F.count_if(mt == v).alias(v) for v in ("paid", "organic", "unknown")],
        *[F.count_if(s == v).alias(v) for v in ("positive", "neutral", "negative", "mixed")],
        F.sum(F.coalesce(F.col("mention_count"), F.lit(1.0))).alias("weighted_mentions"),
    ).select(
        "brand_key",
        *[F.col(c).cast("bigint").alias(c) for c in (
            "video_files", "audio_files", "mentions", "paid", "organic", "unknown",
            "positive", "neutral", "negative", "mixed")],
        F.col("weighted_mentions").cast("double").alias("weighted_mentions"),
    )


def brand_sentiment_by_category(flat: DataFrame) -> DataFrame:
    """Per (content_category, brand key): appearances, sentiment counts and
    distinct videos; a NULL category is its own group."""
    f = _with_key(flat, "detected_brand")
    s = F.col("brand_specific_sentiment")
    return f.groupBy("content_category", "brand_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("appearances"),
        *[F.count_if(s == v).cast("bigint").alias(v) for v in ("positive", "neutral", "negative")],
        F.count_distinct("file_path").cast("bigint").alias("videos"),
    )


def brand_competitor_pairs(results: DataFrame) -> DataFrame:
    """How often a brand is primary with another brand shown as competitor.

    Pairs are formed inside each stored row from its own brands array (a few
    entries), never by joining rows, and each distinct pair counts once per
    row.
    """
    d = decoded(results, "brand_sentiment_results").where(F.col("payload").isNotNull())
    d = typed_fields(d.select("file_path", "payload"), "payload", [("__items", "$.brands_detected", "array")])
    d = d.withColumn("__rid", F.monotonically_increasing_id())
    e = typed_fields(
        d.select("__rid", "file_path", F.explode("__items").alias("b")), "b",
        [("name", "$.brand_name", "string"), ("role", "$.role", "string")],
    )
    e = e.where(F.col("role").isin("primary", "competitor"))
    e = _with_key(e, "name", "k")
    # Keys per row and role, gathered on the row id (bounded by the array).
    per_row = e.groupBy("__rid", "file_path").agg(
        F.collect_set(F.when(F.col("role") == "primary", F.col("k"))).alias("p"),
        F.collect_set(F.when(F.col("role") == "competitor", F.col("k"))).alias("c"),
    )
    pairs = (
        per_row.select("file_path", F.explode("p").alias("primary_key"), "c")
        .select("file_path", "primary_key", F.explode("c").alias("competitor_key"))
        .where(F.col("primary_key") != F.col("competitor_key"))
    )
    return pairs.groupBy("primary_key", "competitor_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("file_path").cast("bigint").alias("videos"),
    )


def brand_visual_vs_spoken(sentiment_results: DataFrame, video_mentions: DataFrame,
                           flat: DataFrame, mentions_flat: DataFrame) -> DataFrame:
    """Per video considered (a payload in both the sentiment results and the
    video mentions) and brand key: seen on screen, spoken, or both."""
    seen = _with_key(flat.select("file_path", "detected_brand"), "detected_brand").select(
        "file_path", "brand_key", F.lit(True).alias("seen"), F.lit(False).alias("spoken"))
    spoken = _with_key(
        mentions_flat.where(F.col("media") == "video").select("file_path", "brand_name"), "brand_name"
    ).select("file_path", "brand_key", F.lit(False).alias("seen"), F.lit(True).alias("spoken"))
    keys = seen.unionByName(spoken).groupBy("file_path", "brand_key").agg(
        F.max("seen").alias("seen"), F.max("spoken").alias("spoken"))
    has_s = decoded(sentiment_results, "brand_sentiment_results").where(F.col("payload").isNotNull()).select(
        "file_path", F.lit(1).alias("s"), F.lit(0).alias("m"))
    has_m = decoded(video_mentions, "video_brand_mentions").where(F.col("payload").isNotNull()).select(
        "file_path", F.lit(0).alias("s"), F.lit(1).alias("m"))
    considered = (
        has_s.unionByName(has_m).groupBy("file_path").agg(F.max("s").alias("s"), F.max("m").alias("m"))
        .where((F.col("s") == 1) & (F.col("m") == 1)).select("file_path")
    )
    return keys.join(considered, "file_path", "left_semi").select("file_path", "brand_key", "seen", "spoken")


def week_start(ts) -> F.Column:
    """Monday 00:00 UTC of the week holding ``ts`` (independent of the
    session time zone)."""
    day = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))
    monday = day - F.pmod(day + 3, F.lit(7))  # 1970-01-01 was a Thursday
    return F.timestamp_seconds(monday * 86400)


def approx_weekly_distinct_brands(flat: DataFrame, mentions_flat: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct brand keys per week (HyperLogLog++, 1% standard
    error by default), across visual analysis and transcript mentions."""
    keys = flat.select(F.col("detected_brand").alias("name"), F.col("analyzed_at").alias("ts")).unionByName(
        mentions_flat.select(F.col("brand_name").alias("name"), F.col("transcribed_at").alias("ts"))
    )
    keys = _with_key(keys, "name")
    return keys.groupBy(week_start(F.col("ts")).alias("week_start")).agg(
        F.approx_count_distinct("brand_key", rsd=rsd).cast("bigint").alias("distinct_brands"))


def weekly_brand_sentiment(flat: DataFrame, mentions_flat: DataFrame) -> DataFrame:
    """Per brand key and week: appearances on screen and in speech, and the net sentiment of both.

    ``net_sentiment`` is (positive - negative) / appearances; ``change`` is its
    difference from the calendar week before, NULL if the brand has none then.
    """
    shown = flat.select(F.col("detected_brand").alias("name"), F.col("brand_specific_sentiment").alias("sentiment"),
                        F.col("analyzed_at").alias("ts"), F.lit(True).alias("on_screen"))
    spoken = mentions_flat.select(F.col("brand_name").alias("name"), "sentiment",
                                  F.col("transcribed_at").alias("ts"), F.lit(False).alias("on_screen"))
    weeks = _with_key(shown.unionByName(spoken), "name").groupBy("brand_key", week_start(F.col("ts")).alias("week_start")).agg(
        F.count_if("on_screen").alias("shown"), F.count_if(~F.col("on_screen")).alias("spoken"),
        *[F.count_if(F.col("sentiment") == v).alias(v) for v in ("positive", "negative")])
    weeks = weeks.withColumn("net_sentiment", (F.col("positive") - F.col("negative")) / (F.col("shown") + F.col("spoken")))
    # A brand has one row a week here, so that its window stays small.
    before = Window.partitionBy("brand_key").orderBy("week_start")
    follows = F.unix_seconds("week_start") - F.unix_seconds(F.lag("week_start").over(before)) == 7 * 86400
    return weeks.withColumn("change", F.when(follows, F.col("net_sentiment") - F.lag("net_sentiment").over(before)))


def brand_directory(flat: DataFrame, products_flat: DataFrame, mentions_flat: DataFrame) -> DataFrame:
    """One row per brand key: its most frequent spelling, all stored variants, and the files of each source.

    Spellings are compared trimmed and with composed accents; ties go to the
    first in byte order.  An audio and a video file with one path are two files.
    """
    sources = [("shown", flat, "detected_brand", "analyzed_at"), ("product", products_flat, "brand", "analyzed_at"),
               ("spoken", mentions_flat, "brand_name", "transcribed_at")]
    parts = [df.select(F.lit(source).alias("source"), F.col("media") if source == "spoken" else F.lit("video").alias("media"),
                       "file_path", F.col(name).alias("name"), F.col(time).alias("ts")) for source, df, name, time in sources]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    files = rows.groupBy("name", "source", "media", "file_path").agg(F.count("*").alias("n"), F.min("ts").alias("ts"))
    files = store(_with_key(files, "name"), "brand-files")
    names = files.groupBy("brand_key", "name").agg(F.sum("n").alias("n"), F.min("ts").alias("ts")).withColumn("spelling", nfc_trim("name"))
    spellings = names.groupBy("brand_key", "spelling").agg(
        F.sum("n").alias("n"), F.min("ts").alias("ts"), F.collect_list("name").alias("names"))
    named = spellings.groupBy("brand_key").agg(
        F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("preferred_name"),
        F.sort_array(F.flatten(F.collect_list("names"))).alias("variants"), F.min("ts").alias("first_seen"))
    counts = files.select("brand_key", "source", "media", "file_path").distinct().groupBy("brand_key").agg(
        *[F.count_if(F.col("source") == s).alias(f"{s}_files") for s, *_ in sources])
    return named.join(counts, "brand_key").select(
        "brand_key", "preferred_name", "variants", "shown_files", "product_files", "spoken_files", "first_seen")
