"""String helpers shared by catalogs and brand reports.

Everything is a built-in Spark expression except Unicode normalisation, which
Spark SQL lacks; that one runs as an Arrow-batched pandas UDF on short names.
"""

from __future__ import annotations

import hashlib
import unicodedata

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_name(path: Column) -> Column:
    """Text after the last '/', or the whole path when there is none."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def top_folder(path: Column) -> Column:
    """Text before the first '/', or '' when there is none."""
    return F.when(F.instr(path, "/") > 0, F.substring_index(path, "/", 1)).otherwise(F.lit(""))


def file_ext(name: Column) -> Column:
    """Text after the last '.' of a file name, lower-cased ('' when none)."""
    return F.lower(F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1)).otherwise(F.lit("")))


def file_stem(name: Column) -> Column:
    """File name without its last '.' suffix."""
    return F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def storable_name(name: str) -> str:
    """The name itself, or where it is longer than file systems take (255 bytes), its start, a digest and its ending."""
    data = name.encode("utf-8")
    if len(data) <= 255:
        return name
    return f"{data[:160].decode('utf-8', 'ignore')}-{hashlib.sha256(data).hexdigest()[:16]}{name[-16:]}"


def encode_path(path: Column) -> Column:
    """Percent-encode a relative path for a URI, keeping '/' and the RFC 3986
    unreserved characters (letters, digits, '-', '.', '_', '~')."""
    enc = F.url_encode(path)  # form encoding: ' ' -> '+', keeps '*'
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("%2F"), F.lit("/"))


def _fold(s: str | None) -> str | None:
    if s is None:
        return None
    k = unicodedata.normalize("NFC", s.strip()).lower()
    return k or None


@F.pandas_udf(T.StringType())
def _fold_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold, na_action="ignore")


def brand_key(name: Column) -> Column:
    """Brand key: trimmed of white space, NFC-normalised, lower-cased; NULL
    for null or blank names.  Case and composed or decomposed accents do not
    split one brand into several keys."""
    return _fold_udf(name)


@F.pandas_udf(T.StringType())
def nfc_trim(s: pd.Series) -> pd.Series:
    """Text without outer white space, accents composed; upper and lower case stay."""
    return s.map(lambda x: unicodedata.normalize("NFC", x.strip()), na_action="ignore")


TEXTS_AT_ONCE = 50


def _nfc_lower(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).lower()


@F.arrow_udf(T.StringType())
def _nfc_lower_udf(texts: pa.Array) -> pa.Array:
    # A few texts at a time: as Python strings they take up to four times their size.
    parts = [pa.array(map(_nfc_lower, texts[i:i + TEXTS_AT_ONCE].to_pylist()), pa.string()) for i in range(0, len(texts), TEXTS_AT_ONCE)]
    return pa.concat_arrays(parts or [pa.array([], pa.string())])


def nfc_lower(text: Column) -> Column:
    """NFC normalisation followed by full lower-casing (no trimming).

    ASCII texts are lower-cased in the JVM (NFC cannot change them); only texts
    with other characters go through Python."""
    return F.coalesce(_nfc_lower_udf(F.when(F.octet_length(text) > F.length(text), text)), F.lower(text))


def count_occurrences(text: Column, term: str) -> Column:
    """Non-overlapping occurrences of a literal term, scanning left to right."""
    if not term:
        raise ValueError("search term must not be empty")
    removed = F.replace(text, F.lit(term), F.lit(""))
    return ((F.length(text) - F.length(removed)) / F.lit(len(term))).cast("bigint")
