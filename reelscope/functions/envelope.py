"""Split a stored model result, whatever its envelope, into payload and error.

Model calls store their answer as JSON text in one of several envelopes:

* detailed:  {"structured_output": [{"raw_message": DOC}], ...}
* value/error: {"value": "<DOC as JSON text>", "error": null}, {"value": DOC,
  "error": null} or {"value": null, "error": "..."} (the error key may be absent)
* bare: DOC itself, or a JSON string whose content is DOC.

Rules, in order:

* SQL NULL text: shape 'absent', payload and error NULL.
* Text that is not JSON, or JSON that is not an object: 'invalid', error
  'invalid envelope'.  Text after the JSON value makes it invalid, and so does
  an object that repeats a key, whose content would be ambiguous.  A JSON string whose content is an object is decoded once
  more first.
* An object with key structured_output: 'detailed', payload =
  structured_output[0].raw_message.
* An object with key value or error: value an object gives 'value_object';
  value a string gives 'value_text' with the parsed object as payload
  (unparseable or not an object: 'invalid'); value null or absent gives
  'error'.  error is the error field's text (JSON null or absent: NULL).
* Any other object: 'bare', payload the object.

The text is parsed once per row into a VARIANT; every later step (views,
validation, reports) reads fields from that VARIANT rather than re-parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


INVALID = "invalid envelope"

SHAPES = ("absent", "invalid", "detailed", "value_object", "value_text", "error", "bare")


def decoding_items(text_col: str, prefix: str = "") -> tuple[list[str], list[str]]:
    """SQL select items that decode a text column: (steps, outputs).

    The outputs refer to the steps and belong in a select around theirs.
    """
    n = f"__env{prefix}"
    t = f"`{text_col}`"
    fc = "regexp_extract({}, '^[ \\t\\r\\n]*(.)', 1)"
    isnull = "is_variant_null({})"

    # Spark's parser stops after the first JSON value.  As the first of exactly two
    # array elements, with the text's own hash as the second, a value has nothing after it.
    def pair(text: str) -> str:
        return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"

    def whole(pair_name: str, text: str) -> str:
        return (f"CASE WHEN try_variant_get({n}_{pair_name}, '$[1]', 'bigint') = xxhash64({text}) "
                f"THEN try_variant_get({n}_{pair_name}, '$[0]', 'variant') END")

    steps = {
        "c0": fc.format(t),
        "p0": pair(t),
        "v0": whole("p0", t),
        # A JSON string at the top level may hold the document as text.
        "inner": f"CASE WHEN {n}_c0 = '\"' THEN try_variant_get({n}_v0, '$', 'string') END",
        "p1": f"CASE WHEN {fc.format(n + '_inner')} = '{{' THEN {pair(n + '_inner')} END",
        "doc": f"CASE WHEN {n}_c0 = '{{' THEN {n}_v0 ELSE {whole('p1', n + '_inner')} END",
        "val": f"try_variant_get({n}_doc, '$.value', 'variant')",
        "err": f"try_variant_get({n}_doc, '$.error', 'variant')",
        "so": f"try_variant_get({n}_doc, '$.structured_output', 'variant')",
        "kind": f"CASE WHEN {t} IS NULL THEN 'absent' WHEN {n}_doc IS NULL THEN 'invalid' "
                f"WHEN {n}_so IS NOT NULL THEN 'detailed' "
                f"WHEN {n}_val IS NOT NULL OR {n}_err IS NOT NULL THEN CASE "
                f"WHEN {n}_val IS NULL OR {isnull.format(n + '_val')} THEN 'error' "
                f"WHEN try_variant_get({n}_val, '$', 'struct<>') IS NOT NULL THEN 'value_object' "
                f"WHEN schema_of_variant({n}_val) = 'STRING' THEN 'value_text' ELSE 'invalid' END "
                f"ELSE 'bare' END",
        "vtext": f"CASE WHEN {n}_kind = 'value_text' THEN try_variant_get({n}_val, '$', 'string') END",
        "p2": f"CASE WHEN {fc.format(n + '_vtext')} = '{{' THEN {pair(n + '_vtext')} END",
        "vt": whole("p2", f"{n}_vtext"),
        "shape": f"CASE WHEN {n}_kind = 'value_text' AND {n}_vt IS NULL THEN 'invalid' ELSE {n}_kind END",
        "raw": f"try_variant_get({n}_doc, '$.structured_output[0].raw_message', 'variant')",
        "payload": f"CASE {n}_shape WHEN 'detailed' THEN CASE WHEN NOT {isnull.format(n + '_raw')} THEN {n}_raw END "
                   f"WHEN 'value_object' THEN {n}_val WHEN 'value_text' THEN {n}_vt WHEN 'bare' THEN {n}_doc END",
        "error": f"CASE WHEN {n}_shape = 'invalid' THEN '{INVALID}' "
                 f"WHEN {n}_shape IN ('value_object', 'value_text', 'error') AND {n}_err IS NOT NULL "
                 f"AND NOT {isnull.format(n + '_err')} THEN try_variant_get({n}_err, '$', 'string') END",
    }
    items = [f"{sql} AS {n}_{name}" for name, sql in steps.items()]
    # Optimizer barrier.  Filters on decoded fields would otherwise be pushed
    # below these projections with every intermediate inlined wherever it is
    # referenced, which grows the expression exponentially and overflows
    # generated code.  Catalyst neither pushes filters through nor merges a
    # projection holding a non-deterministic expression; spark_partition_id()
    # is never negative, so the guard never changes a value.
    items.append(
        f"CASE WHEN spark_partition_id() >= 0 THEN named_struct('shape', {n}_shape, 'payload', {n}_payload, "
        f"'error', {n}_error) END AS {n}")
    return items, [f"{n}.{part} AS `{prefix}{part}`" for part in ("shape", "payload", "error")]


def with_decoded(df: DataFrame, text_col: str, prefix: str = "") -> DataFrame:
    """Add ``{prefix}shape``, ``{prefix}payload`` (VARIANT) and ``{prefix}error``.

    The steps are one projection with lateral column aliases, which Spark
    plans as a chain of projections: each JSON text is parsed once, and
    Catalyst does not merge projections when that would repeat a non-trivial
    expression.  Steps are SQL text so building the plan costs one call each.
    """
    keep = [x for x in df.columns if x not in (f"{prefix}shape", f"{prefix}payload", f"{prefix}error")]
    steps, outputs = decoding_items(text_col, prefix)
    return df.select(*keep, *map(F.expr, steps)).select(*keep, *map(F.expr, outputs))


def with_document(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``document``: the stored JSON object itself (VARIANT), envelope included; NULL where there is none."""
    steps, _ = decoding_items(text_col)
    return df.select(*df.columns, *map(F.expr, steps)).select(*df.columns, F.col("__env_doc").alias("document"))
