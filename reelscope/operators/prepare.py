"""Media preparation as Spark jobs: probe, normalise audio, plan chunks,
split and list them, and check model eligibility.

Files are rows.  Planning and eligibility are column arithmetic; probing,
re-encoding and splitting hand each file to a media tool inside
``mapInPandas``, one file at a time per task, so thousands of files are
processed in parallel and one bad file becomes an error row instead of
stopping the job.  Only file paths and probe results move between stages,
never media bytes.

Tools: ``WavTool`` handles PCM WAV with the standard library (duration, codec
``pcm_s16le`` etc., frame-exact splitting); ``FfmpegTool`` runs ffprobe /
ffmpeg when they are installed on the executors.
"""

from __future__ import annotations

import hashlib
import json
import os
import shutil
import subprocess
import wave
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions.text import file_ext, file_name, file_stem, storable_name
from reelscope.session import store

# Model input limits in bytes: completion takes files up to 100 MiB,
# transcription up to 700 MiB.  Chunks aim 5% under the completion limit.
COMPLETION_LIMIT = 104_857_600
TRANSCRIBE_LIMIT = 734_003_200
CHUNK_MARGIN = 0.95

VIDEO_EXTS = ("mp4", "mkv", "ogv", "webm", "mov", "avi", "m4v")
TRANSCRIBE_CONTAINERS = ("mp4", "mkv", "ogv", "webm")
TRANSCRIBE_CODECS = ("flac", "mp3", "opus", "vorbis")


def plan_chunks(probes: DataFrame, limit: int = COMPLETION_LIMIT) -> DataFrame:
    """One row per planned piece of each probed file.

    Errors give one 'error' row; files at or under the limit one 'whole' row;
    larger files ``n = ceil(duration / segment)`` 'chunk' rows with
    ``segment = 0.95 * limit * duration / size`` seconds, named
    ``{stem}_chunk_{i:03d}.mp4``.  Chunks tile [0, duration].
    """
    size, dur = F.col("file_size_bytes"), F.col("duration_s")
    name = file_name(F.col("file_path"))
    status = (
        F.when(F.col("error").isNotNull(), "error")
        .when(size <= limit, "whole")
        .when(dur.isNull() | (dur <= 0), "error")
        .otherwise("chunk")
    )
    p = probes.select("file_path", size.alias("size"), dur.alias("duration_s"), name.alias("name"),
                      status.alias("status"))
    seg = F.lit(CHUNK_MARGIN * limit) * F.col("duration_s") / F.col("size")
    p = p.withColumn("segment_s", F.when(F.col("status") == "chunk", seg))
    n = F.ceil(F.col("duration_s") / F.col("segment_s")).cast("int")
    p = p.withColumn("chunk_index", F.explode(
        F.when(F.col("status") == "chunk", F.sequence(F.lit(0), n - 1)).otherwise(F.array(F.lit(0)))))
    i = F.col("chunk_index")
    is_chunk, is_whole = F.col("status") == "chunk", F.col("status") == "whole"
    return p.select(
        "file_path",
        i.cast("int").alias("chunk_index"),
        F.when(is_whole, F.col("name")).when(
            is_chunk, F.concat(file_stem(F.col("name")), F.lit("_chunk_"), F.format_string("%03d", i), F.lit(".mp4"))
        ).alias("chunk_name"),
        F.when(is_whole, F.lit(0.0)).when(is_chunk, i * F.col("segment_s")).alias("start_s"),
        F.when(is_whole, F.col("duration_s")).when(
            is_chunk, F.least((i + 1) * F.col("segment_s"), F.col("duration_s"))).alias("end_s"),
        "segment_s",
        "status",
    )


def chunk_manifest(chunks: DataFrame) -> DataFrame:
    """Per split source: sorted chunk names, their number and the largest
    end time.  Sources that are whole or failed get no row."""
    return (
        chunks.where(F.col("status") == "chunk")
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("chunks"),
            F.sort_array(F.collect_list("chunk_name")).alias("chunk_names"),
            F.max("end_s").alias("planned_seconds"),
        )
    )


def check_eligibility(probes: DataFrame, max_duration_s: float = 7200.0) -> DataFrame:
    """Whether each probed file can go to the completion model and to
    transcription, with the sorted reason codes that block it."""
    ext = file_ext(file_name(F.col("file_path")))
    p = probes.withColumns({
        "__ext": ext,
        "kind": F.when(ext.isin(*VIDEO_EXTS), "video").otherwise("audio"),
        "__codec": F.lower(F.col("audio_codec")),
    })
    video = F.col("kind") == "video"
    codec_ok = F.col("__codec").isin(*TRANSCRIBE_CODECS) | F.col("__codec").startswith("pcm_")
    dur = F.col("duration_s")
    codes = {
        "probe_error": F.col("error").isNotNull(),
        "complete_size": F.col("file_size_bytes") > COMPLETION_LIMIT,
        "transcribe_size": F.col("file_size_bytes") > TRANSCRIBE_LIMIT,
        "duration": dur.isNull() | (dur <= 0) | (dur > max_duration_s),
        "container": video & ~F.col("__ext").isin(*TRANSCRIBE_CONTAINERS),
        "audio_codec": video & ~F.coalesce(codec_ok, F.lit(False)),
    }
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(k)) for k, c in codes.items()])))
    p = p.withColumn("reasons", reasons)
    r = F.col("reasons")
    return p.select(
        "file_path", "kind",
        (~F.array_contains(r, "probe_error") & ~F.array_contains(r, "complete_size")).alias("complete_ok"),
        (F.size(F.array_remove(r, "complete_size")) == 0).alias("transcribe_ok"),
        "reasons",
    )


# ---------------------------------------------------------------------------
# Tools run on the executors.


class WavTool:
    """Probe and split PCM WAV files with the standard library."""

    def probe(self, path: str) -> tuple[float, str | None]:
        with wave.open(path, "rb") as w:
            frames, rate, width = w.getnframes(), w.getframerate(), w.getsampwidth()
        return frames / float(rate), f"pcm_s{8 * width}le" if width > 1 else "pcm_u8"

    def split(self, path: str, segments: list[tuple[float, float, str]], out_dir: str) -> list[tuple[str, int]]:
        out = []
        with wave.open(path, "rb") as src:
            params, rate = src.getparams(), src.getframerate()
            total = src.getnframes()
            for start, end, name in segments:
                a, b = int(round(start * rate)), min(int(round(end * rate)), total)
                src.setpos(a)
                data = src.readframes(b - a)
                dest = os.path.join(out_dir, os.path.splitext(name)[0] + ".wav")
                with wave.open(dest, "wb") as w:
                    w.setparams(params)
                    w.writeframes(data)
                out.append((dest, os.path.getsize(dest)))
        return out

    def normalize(self, path: str, out_dir: str, codec: str = "opus") -> str:
        raise RuntimeError("WAV audio can only be re-encoded by an external encoder")


class FfmpegTool:
    """ffprobe / ffmpeg on the executors' PATH (stream copy for video)."""

    def _run(self, args: list[str]) -> str:
        if shutil.which(args[0]) is None:
            raise RuntimeError(f"{args[0]} is not installed")
        r = subprocess.run(args, capture_output=True, text=True, check=False)
        if r.returncode != 0:
            raise RuntimeError(r.stderr.strip()[-500:] or f"{args[0]} failed")
        return r.stdout

    def probe(self, path: str) -> tuple[float, str | None]:
        info = json.loads(self._run(["ffprobe", "-v", "error", "-show_streams", "-show_format", "-of", "json", path]))
        audio = [s for s in info.get("streams", []) if s.get("codec_type") == "audio"]
        return float(info["format"]["duration"]), (audio[0]["codec_name"] if audio else None)

    def split(self, path: str, segments: list[tuple[float, float, str]], out_dir: str) -> list[tuple[str, int]]:
        out = []
        for start, end, name in segments:
            dest = os.path.join(out_dir, name)
            self._run(["ffmpeg", "-v", "error", "-y", "-ss", str(start), "-to", str(end), "-i", path,
                       "-c", "copy", "-avoid_negative_ts", "make_zero", dest])
            out.append((dest, os.path.getsize(dest)))
        return out

    def normalize(self, path: str, out_dir: str, codec: str = "opus") -> str:
        dest = os.path.join(out_dir, os.path.basename(path))
        self._run(["ffmpeg", "-v", "error", "-y", "-i", path, "-c:v", "copy", "-c:a",
                   "libopus" if codec == "opus" else codec, dest])
        return dest


def local_path(path: str) -> str:
    """A path on this machine, without the scheme of its URI."""
    return "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path


PROBED = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("file_size_bytes", T.LongType()),
    T.StructField("duration_s", T.DoubleType()), T.StructField("audio_codec", T.StringType()),
    T.StructField("error", T.StringType()),
])


def probe_media(files: DataFrame, tool, path_col: str = "file_path", size_col: str = "file_size_bytes",
                partitions: int | None = None) -> DataFrame:
    """Duration and first audio codec of every file; failures become rows
    with NULL duration and codec and the error text."""
    df = files.select(F.col(path_col).alias("file_path"), F.col(size_col).cast("bigint").alias("file_size_bytes"))
    if partitions:
        df = df.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for path, size in zip(b["file_path"], b["file_size_bytes"]):
                try:
                    d, c = tool.probe(local_path(path))
                    rows.append((path, size, d, c, None))
                except Exception as e:  # one file's failure is data
                    rows.append((path, size, None, None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(rows, columns=PROBED.fieldNames())

    return df.mapInPandas(run, PROBED)


SPLIT = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("chunk_index", T.IntegerType()),
    T.StructField("chunk_file", T.StringType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("oversize", T.BooleanType()), T.StructField("error", T.StringType()),
])


def split_media(plan: DataFrame, out_dir: str, tool, limit: int = COMPLETION_LIMIT) -> DataFrame:
    """Cut every planned file into its chunks without re-encoding and list
    each chunk with its real size (``oversize`` when it still exceeds the
    limit).  Each source gets its own output folder, named after its whole
    path, so files of one name in several folders don't mix; a failing source
    yields one error row.  Names too long for a file system are shortened."""
    grouped = plan.where(F.col("status") == "chunk").groupBy("file_path").agg(
        F.sort_array(F.collect_list(F.struct("chunk_index", "start_s", "end_s", "chunk_name"))).alias("segs"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for path, segs in zip(b["file_path"], b["segs"]):
                dest = own_folder(out_dir, path)
                try:
                    os.makedirs(dest, exist_ok=True)
                    made = tool.split(local_path(path), [(s["start_s"], s["end_s"], storable_name(s["chunk_name"])) for s in segs], dest)
                    for s, (f, size) in zip(segs, made):
                        rows.append((path, int(s["chunk_index"]), f, int(size), size > limit, None))
                except Exception as e:
                    rows.append((path, 0, None, None, None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(rows, columns=SPLIT.fieldNames())

    return grouped.mapInPandas(run, SPLIT)


def file_stem_py(name: str) -> str:
    return name.rsplit(".", 1)[0] if "." in name else name


def own_folder(out_dir: str, path: str) -> str:
    """Folder for what is made from one file: files of one name in several folders get different ones."""
    stem, source = file_stem_py(os.path.basename(path)), hashlib.sha256(path.encode("utf-8")).hexdigest()[:16]
    return os.path.join(local_path(out_dir), storable_name(f"{stem}-{source}"))


NORMALIZED = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("output_file", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("error", T.StringType()),
])


def normalize_audio(probes: DataFrame, out_dir: str, tool, codec: str = "opus") -> DataFrame:
    """Re-encode the audio of every probed video to ``codec`` unless it
    already is, copying the video stream.  Files already in the codec pass
    through (action 'kept'); failures become rows."""
    ext = file_ext(file_name(F.col("file_path")))
    vids = probes.where(ext.isin(*VIDEO_EXTS) & F.col("error").isNull()).select("file_path", "audio_codec")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for path, c in zip(b["file_path"], b["audio_codec"]):
                if c is not None and str(c).lower() == codec:
                    rows.append((path, path, "kept", None))
                    continue
                try:
                    dest = own_folder(out_dir, path)
                    os.makedirs(dest, exist_ok=True)
                    rows.append((path, tool.normalize(local_path(path), dest, codec), "encoded", None))
                except Exception as e:
                    rows.append((path, None, "failed", f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(rows, columns=NORMALIZED.fieldNames())

    return vids.mapInPandas(run, NORMALIZED)


def prepare_media_uploads(files: DataFrame, landing_dir: str, tool, limit: int = COMPLETION_LIMIT) -> DataFrame:
    """Probe every raw file, plan it, split the oversized ones into the
    landing folder and return one row per upload-ready piece: whole files
    as they are, split files as their chunks, failures with their error."""
    probed = store(probe_media(files, tool), "probes")  # two steps read them
    plan = plan_chunks(probed, limit)
    whole = plan.where(F.col("status") != "chunk").select(
        "file_path", "chunk_index", F.when(F.col("status") == "whole", F.col("file_path")).alias("chunk_file"),
        F.lit(None).cast("bigint").alias("size_bytes"), F.lit(None).cast("boolean").alias("oversize"),
        F.when(F.col("status") == "error", F.lit("not plannable")).alias("error"),
    )
    pieces = split_media(plan, landing_dir, tool, limit)
    return whole.unionByName(pieces)


# Reference SQL (DuckDB) over media_probes.
PLAN_CHUNKS_SQL = r"""
WITH p AS (
  SELECT file_path, file_size_bytes AS size, duration_s, regexp_extract(file_path, '[^/]*$') AS name,
         CASE WHEN error IS NOT NULL THEN 'error' WHEN file_size_bytes <= 104857600 THEN 'whole'
              WHEN duration_s IS NULL OR duration_s <= 0 THEN 'error' ELSE 'chunk' END AS status
  FROM media_probes),
s AS (SELECT *, CASE WHEN status = 'chunk' THEN 99614720.0 * duration_s / size END AS segment_s FROM p),
x AS (SELECT *, unnest(CASE WHEN status = 'chunk' THEN range(0, CAST(ceil(duration_s / segment_s) AS BIGINT))
                            ELSE [0] END) AS i FROM s)
SELECT file_path, CAST(i AS INTEGER) AS chunk_index,
       CASE WHEN status = 'whole' THEN name
            WHEN status = 'chunk' THEN (CASE WHEN strpos(name, '.') > 0 THEN regexp_extract(name, '^(.*)\.[^.]*$', 1)
                                             ELSE name END) || '_chunk_' || printf('%03d', i) || '.mp4' END AS chunk_name,
       CASE WHEN status = 'whole' THEN 0.0 WHEN status = 'chunk' THEN i * segment_s END AS start_s,
       CASE WHEN status = 'whole' THEN duration_s WHEN status = 'chunk' THEN least((i + 1) * segment_s, duration_s) END
         AS end_s,
       segment_s, status
FROM x
"""

CHUNK_MANIFEST_SQL = "WITH plan AS (" + PLAN_CHUNKS_SQL + """)
SELECT file_path, count(*) AS chunks, list_sort(list(chunk_name)) AS chunk_names, max(end_s) AS planned_seconds
FROM plan WHERE status = 'chunk' GROUP BY file_path
"""

CHECK_ELIGIBILITY_SQL = r"""
WITH p AS (
  SELECT *, lower(CASE WHEN strpos(regexp_extract(file_path, '[^/]*$'), '.') > 0
                       THEN regexp_extract(file_path, '\.([^./]*)$', 1) ELSE '' END) AS ext,
         lower(audio_codec) AS codec FROM media_probes),
k AS (SELECT *, CASE WHEN ext IN ('mp4', 'mkv', 'ogv', 'webm', 'mov', 'avi', 'm4v') THEN 'video' ELSE 'audio' END AS kind
      FROM p),
r AS (
  SELECT file_path, kind, list_sort(list_filter([
    CASE WHEN error IS NOT NULL THEN 'probe_error' END,
    CASE WHEN file_size_bytes > 104857600 THEN 'complete_size' END,
    CASE WHEN file_size_bytes > 734003200 THEN 'transcribe_size' END,
    CASE WHEN duration_s IS NULL OR duration_s <= 0 OR duration_s > 7200 THEN 'duration' END,
    CASE WHEN kind = 'video' AND ext NOT IN ('mp4', 'mkv', 'ogv', 'webm') THEN 'container' END,
    CASE WHEN kind = 'video' AND NOT coalesce(codec IN ('flac', 'mp3', 'opus', 'vorbis') OR starts_with(codec, 'pcm_'),
                                              false) THEN 'audio_codec' END], lambda x: x IS NOT NULL)) AS reasons
  FROM k)
SELECT file_path, kind, NOT list_contains(reasons, 'probe_error') AND NOT list_contains(reasons, 'complete_size')
         AS complete_ok,
       len(list_filter(reasons, lambda x: x <> 'complete_size')) = 0 AS transcribe_ok, reasons
FROM r
"""
