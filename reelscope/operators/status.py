"""Per-file status over the current catalog and the result tables.

Each report reduces the result tables to one row per path with a grouped
aggregate (map-side combined) and then joins on ``file_path``; both sides of
the join are hash-partitioned on that key by their own aggregation, so the join
adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import file_name, top_folder
from reelscope.functions.variant import typed_fields
from reelscope.operators.views import decoded

VIDEO_ANALYSES = {
    "sentiment": "brand_sentiment_results",
    "trends": "product_trend_results",
    "compliance": "compliance_results",
    "moderation": "moderation_results",
    "transcript": "video_transcriptions",
}


def pending(inputs: DataFrame, done: DataFrame, key: str = "file_path") -> DataFrame:
    """Inputs with no row at all in ``done`` (a stored failure counts as done)."""
    return inputs.join(done.select(key), key, "left_anti")


def latest_transcripts(transcripts: DataFrame, table: str) -> DataFrame:
    """One transcript row per path: the latest transcribed_at (ties: the
    smaller stored text), decoded."""
    best = transcripts.groupBy("file_path").agg(
        F.min(F.struct(
            (-F.unix_micros("transcribed_at")).alias("k1"),
            F.col("transcription_result").isNull().alias("k2"),
            F.col("transcription_result").alias("transcription_result"),
            "file_name", "transcribed_at",
        )).alias("b")
    ).select("file_path", "b.file_name", "b.transcription_result", "b.transcribed_at")
    return decoded(best, table)


def qualifying_transcripts(transcripts: DataFrame, table: str) -> DataFrame:
    """Paths whose latest transcript qualifies (decoded error NULL), with its text."""
    t = latest_transcripts(transcripts, table).where(F.col("error").isNull())
    return typed_fields(t.select("file_path", "file_name", "payload", "transcribed_at"), "payload",
                        [("text", "$.text", "string")])


def pending_mentions(transcripts: DataFrame, mentions: DataFrame, table: str) -> DataFrame:
    """Qualifying paths that have no mention row yet, with the transcript's text."""
    return pending(qualifying_transcripts(transcripts, table), mentions)


def pending_video_work(catalog: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        pending(catalog, tables[t]).select(F.lit(a).alias("analysis"), "file_path",
                                           F.col("ingested_at").alias("ready_at"))
        for a, t in VIDEO_ANALYSES.items()
    ]
    parts.append(
        pending_mentions(tables["video_transcriptions"], tables["video_brand_mentions"], "video_transcriptions")
        .select(F.lit("mentions").alias("analysis"), "file_path", F.col("transcribed_at").alias("ready_at"))
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pending_audio_work(catalog: DataFrame, transcripts: DataFrame, mentions: DataFrame) -> DataFrame:
    a = pending(catalog, transcripts).select(
        F.lit("transcript").alias("analysis"), "file_path", F.col("ingested_at").alias("ready_at"))
    m = pending_mentions(transcripts, mentions, "audio_transcriptions").select(
        F.lit("mentions").alias("analysis"), "file_path", F.col("transcribed_at").alias("ready_at"))
    return a.unionByName(m)


def _tagged_outcomes(tables: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    """(analysis, file_path, done) for every stored row of the named tables."""
    out = None
    for a, t in names.items():
        d = decoded(tables[t], t).select(
            F.lit(a).alias("analysis"), "file_path",
            (F.col("payload").isNotNull() & F.col("error").isNull()).alias("done"),
        )
        out = d if out is None else out.unionByName(d)
    return out


def file_analysis_status(catalog: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per current video path: done, failed or pending for each of six
    analyses; mentions is 'blocked' while its transcript is not done."""
    names = {**VIDEO_ANALYSES, "mentions": "video_brand_mentions"}
    o = _tagged_outcomes(tables, names)
    # 2 = some row done, 1 = rows but none done; NULL = no row.
    per_path = o.groupBy("file_path").agg(*[
        F.max(F.when(F.col("analysis") == a, F.when(F.col("done"), 2).otherwise(1))).alias(a) for a in names
    ])
    j = catalog.select("file_path").join(per_path, "file_path", "left")

    def label(c):
        return F.when(c == 2, "done").when(c == 1, "failed").otherwise("pending")

    cols = {a: label(F.col(a)) for a in VIDEO_ANALYSES}
    cols["mentions"] = F.when(F.col("mentions").isNull() & (F.coalesce(F.col("transcript"), F.lit(0)) != 2),
                              "blocked").otherwise(label(F.col("mentions")))
    out = j.select("file_path", *[cols[a].alias(a) for a in names])
    return out.withColumn("complete", F.greatest(*[F.col(a) != "done" for a in names]) == F.lit(False))


def result_times(tables: dict[str, DataFrame]) -> DataFrame:
    """(analysis, file_path, ts) of every stored video result."""
    out = None
    for a, t in VIDEO_ANALYSES.items():
        time_col = "transcribed_at" if a == "transcript" else "analyzed_at"
        d = tables[t].select(F.lit(a).alias("analysis"), "file_path", F.col(time_col).alias("ts"))
        out = d if out is None else out.unionByName(d)
    return out


def stale_video_results(catalog: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(analysis, path) whose catalog version is newer than its last result."""
    last = result_times(tables).groupBy("analysis", "file_path").agg(F.max("ts").alias("last_result_at"))
    return last.join(catalog.select("file_path", F.col("ingested_at").alias("current_ingested_at")), "file_path") \
        .where(F.col("current_ingested_at") > F.col("last_result_at")) \
        .select("analysis", "file_path", "last_result_at", "current_ingested_at")


PLATFORMS_ALL = ("facebook", "instagram", "linkedin", "tiktok", "youtube")  # sorted


def publish_ready_videos(catalog: DataFrame, moderation: DataFrame, compliance_dash: DataFrame) -> DataFrame:
    """Current paths approved by every moderation payload and by every
    compliance payload (approve and FTC-compliant), with the platforms every
    moderation payload marks safe."""
    m = decoded(moderation, "moderation_results").where(F.col("payload").isNotNull())
    m = typed_fields(m.select("file_path", "payload"), "payload", [
        ("action", "$.moderation_action", "string"),
        *[(p, f"$.platform_suitability.{p}", "boolean") for p in PLATFORMS_ALL],
    ])
    mod = m.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_mod"),
        F.count_if(F.coalesce(F.col("action") == "approve", F.lit(False))).alias("n_ok"),
        *[F.count_if(F.col(p) == F.lit(True)).alias(p) for p in PLATFORMS_ALL],
    ).where(F.col("n_mod") == F.col("n_ok"))
    # compliance payload present <=> decoded payload not null; the dashboard
    # keeps failed rows with NULL fields, so count payload rows explicitly.
    c = decoded(compliance_dash, "compliance_results").where(F.col("payload").isNotNull())
    c = typed_fields(c.select("file_path", "payload"), "payload", [
        ("rec", "$.approval_recommendation", "string"),
        ("ftc", "$.disclosure_compliance.ftc_compliant", "boolean"),
    ])
    comp = c.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_c"),
        F.count_if(F.coalesce((F.col("rec") == "approve") & (F.col("ftc") == F.lit(True)), F.lit(False))).alias("n_c_ok"),
    ).where(F.col("n_c") == F.col("n_c_ok"))
    platforms = F.array_compact(F.array(*[
        F.when(F.col(p) == F.col("n_mod"), F.lit(p)) for p in PLATFORMS_ALL
    ]))
    return (
        catalog.select("file_path", "file_name")
        .join(mod, "file_path")
        .join(comp.select("file_path"), "file_path", "left_semi")
        .select("file_path", "file_name", platforms.alias("platforms"))
    )


def creator_risk_profile(catalog: DataFrame, safety: DataFrame, dash: DataFrame, moderation: DataFrame) -> DataFrame:
    """Per top-level folder of the current catalog: videos, moderated,
    removed or restricted, rejected and mean brand-safety score."""
    mod = decoded(moderation, "moderation_results").groupBy("file_path").agg(
        F.max(F.col("payload").isNotNull()).alias("moderated"))
    act = safety.groupBy("file_path").agg(
        F.max(F.coalesce(F.col("moderation_action").isin("remove", "restrict"), F.lit(False))).alias("rr"))
    comp = dash.groupBy("file_path").agg(
        F.max(F.coalesce(F.col("approval_recommendation") == "reject", F.lit(False))).alias("rej"),
        F.sum("brand_safety_score").alias("score_sum"),
        F.count("brand_safety_score").alias("score_n"),
    )
    j = (
        catalog.select("file_path", top_folder(F.col("file_path")).alias("folder"))
        .join(mod, "file_path", "left").join(act, "file_path", "left").join(comp, "file_path", "left")
    )
    agg = j.groupBy("folder").agg(
        F.count(F.lit(1)).cast("bigint").alias("videos"),
        F.count_if(F.col("moderated") == F.lit(True)).cast("bigint").alias("moderated"),
        F.count_if(F.col("rr") == F.lit(True)).cast("bigint").alias("removed_or_restricted"),
        F.count_if(F.col("rej") == F.lit(True)).cast("bigint").alias("rejected"),
        F.sum("score_sum").alias("s"), F.sum("score_n").alias("n"),
    )
    return agg.select("folder", "videos", "moderated", "removed_or_restricted", "rejected",
                      F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("mean_safety_score"))


CHUNK_NAME = r"^(.*)_chunk_[0-9]{3}\.[^./]+$"


def split_chunks(catalog: DataFrame) -> DataFrame:
    """(file_path, source_stem) of the catalogued chunks of split videos."""
    return catalog.select("file_path").where(file_name(F.col("file_path")).rlike(r"_chunk_[0-9]{3}\.[^.]+$")) \
        .withColumn("source_stem", F.regexp_extract("file_path", CHUNK_NAME, 1))


def whole_video_transcripts(catalog: DataFrame, transcripts: DataFrame) -> DataFrame:
    """(source_stem, text, missing_chunks, duration_s) of every split video, put together from its chunks.

    A chunk's latest usable transcript counts, of equal times the smaller text.
    Texts follow each other by chunk number, a line each.  Numbers up to the
    highest catalogued one that have no text are missing; the duration is known
    only if none is.
    """
    number = F.regexp_extract("file_path", r"_chunk_([0-9]{3})\.[^./]+$", 1).cast("int").alias("number")
    chunks = split_chunks(catalog).select("source_stem", "file_path", number)
    usable = decoded(transcripts, "video_transcriptions").where(F.col("error").isNull()).select("file_path", "payload", "transcribed_at")
    usable = typed_fields(usable, "payload", [("text", "$.text", "string"), ("duration", "$.audio_duration", "double")]).where("text is not null")
    latest = usable.groupBy("file_path").agg(F.min(F.struct((-F.unix_micros("transcribed_at")).alias("age"), "text", "duration")).alias("t"))
    part = F.when(F.col("t").isNotNull(), F.struct("number", "file_path", "t.text", "t.duration"))
    whole = chunks.join(latest, "file_path", "left").groupBy("source_stem").agg(
        F.array_sort(F.collect_list(part)).alias("parts"), F.max("number").alias("highest"),
        F.sum("t.duration").alias("duration"), F.count("t.duration").alias("timed"))
    missing = F.array_except(F.sequence(F.lit(0), "highest"), F.col("parts.number"))
    return whole.select(
        "source_stem", F.when(F.size("parts") > 0, F.array_join("parts.text", "\n")).alias("text"), missing.alias("missing_chunks"),
        F.when((F.size(missing) == 0) & (F.col("timed") == F.size("parts")), F.col("duration")).alias("duration_s"))


def chunk_sentiment_rollup(catalog: DataFrame, results: DataFrame, flat: DataFrame) -> DataFrame:
    """Roll sentiment results of split chunks up to their source stem."""
    chunks = split_chunks(catalog)
    analyzed = decoded(results, "brand_sentiment_results").groupBy("file_path").agg(
        F.max(F.col("payload").isNotNull()).alias("analyzed"))
    sets = flat.groupBy("file_path").agg(
        F.collect_set("detected_brand").alias("brands"),
        F.collect_set("overall_sentiment").alias("sentiments"),
    )
    j = chunks.join(analyzed, "file_path", "left").join(sets, "file_path", "left")
    return j.groupBy("source_stem").agg(
        F.count(F.lit(1)).cast("bigint").alias("chunks"),
        F.count_if(F.col("analyzed") == F.lit(True)).cast("bigint").alias("analyzed_chunks"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("brands", F.array().cast("array<string>")))))).alias("brands"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("sentiments", F.array().cast("array<string>")))))).alias("sentiments"),
    )
