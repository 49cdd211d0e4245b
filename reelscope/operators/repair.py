"""Mend stored documents that miss their response contract only in form.

Models answer 'Positive ' for positive, "7" for 7, or a confidence of 85 for
0.85.  Reports then lose the row.  Here such values are set right, and what
still breaks the contract is kept apart with its violations.

Validation runs inside the JVM; only documents with something to mend go through
Python, in Arrow batches, since Spark has no function that changes a VARIANT.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.contracts import CONTRACTS, Node
from reelscope.functions.variant import field
from reelscope.operators.validate import violations
from reelscope.operators.views import decoded

# The contract of each result table's documents.
TABLES = {
    "brand_sentiment_results": "sentiment",
    "product_trend_results": "trends",
    "compliance_results": "compliance",
    "moderation_results": "moderation",
    "audio_brand_mentions": "mentions",
    "video_brand_mentions": "mentions",
}
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", re.ASCII)
# Asked for between 0 and 1, often answered in percent.
SHARE = "sentiment_confidence"


def mend(value, node: Node, path: str, changed: list[str]):
    """The value with its form set right; paths of changed fields are added to ``changed``."""
    if node.kind == "object" and isinstance(value, dict):
        inside = f"{path}." if path else ""
        return value | {k: mend(value[k], child, inside + k, changed) for k, (child, _) in node.fields.items() if k in value}
    if node.kind == "array" and isinstance(value, list):
        return [mend(x, node.item, f"{path}[{i}]", changed) for i, x in enumerate(value)]
    new = value
    if node.kind == "enum" and isinstance(value, str) and value not in node.values:
        new = next((x for x in node.values if x.lower() == value.strip().lower()), value)
    if node.kind == "number":
        if isinstance(value, str) and NUMBER.fullmatch(value) and math.isfinite(float(value)):
            new = json.loads(value)
        if path == SHARE and isinstance(new, (int, float)) and not isinstance(new, bool) and 1 < new <= 100:
            new = new / 100
    if new is not value:
        changed.append(path)
    return new


def repaired_payloads(results: DataFrame, table: str) -> DataFrame:
    """source, file_path, stored_at, status, payload, repaired, violations: one row per stored row of a result table.

    status is 'clean', 'repaired' (fields at the paths ``repaired`` changed),
    'quarantined' (``violations`` remain) or 'unreadable' (no document: payload
    is null).  Fields outside the contract never change.
    """
    contract = CONTRACTS[TABLES[table]]

    @F.pandas_udf("payload string, repaired array<string>")
    def mended(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                changed: list[str] = []
                new = None if text is None else mend(json.loads(text), contract, "", changed)
                rows.append((json.dumps(new, ensure_ascii=False) if changed else None, sorted(changed)))
            yield pd.DataFrame(rows, columns=["payload", "repaired"])

    share = F.try_variant_get(field(F.col("payload"), f"$.{SHARE}"), "$", "double")
    amiss = (F.size(violations(F.col("payload"), contract)) > 0) | F.coalesce(share > 1, F.lit(False))
    # The partition number is never negative.  It keeps Spark from moving the checks into the Python step, where they can't run.
    amiss = amiss & (F.spark_partition_id() >= 0)
    found = decoded(results, table).select("file_path", "stored_at", "payload", F.when(amiss, F.to_json("payload")).alias("amiss"))
    fixed = found.withColumn("fixed", mended("amiss")).select(
        "file_path", "stored_at", "fixed.repaired", F.coalesce(F.parse_json("fixed.payload"), "payload").alias("payload"))
    none = F.array().cast("array<string>")
    judged = fixed.withColumn("violations", F.when(F.col("payload").isNull(), none).otherwise(violations(F.col("payload"), contract)))
    status = (F.when(F.col("payload").isNull(), "unreadable").when(F.size("violations") > 0, "quarantined")
              .when(F.size("repaired") > 0, "repaired").otherwise("clean"))
    return judged.select(F.lit(table).alias("source"), "file_path", "stored_at", status.alias("status"),
                         F.to_json("payload").alias("payload"), "repaired", "violations")
