"""Hold stored payloads to their response contract.

For every stored row with a payload, ``violations`` lists sorted distinct codes
``<kind>:<path>``: ``missing`` (required field absent), ``type`` (wrong JSON
type; JSON null is wrong; numeric text is no number) or ``enum`` (string outside
its list, case-sensitive).  Paths look like ``a.b[0].c`` with 0-based indexes.
Arrays are checked per element; extra fields pass.

The contract tree is compiled into one Spark expression built from
higher-order functions (``transform`` with the element index, ``flatten``), so
validation runs inside the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.contracts import Node
from reelscope.functions.variant import as_array, field, is_number_type, is_object, json_type
from reelscope.operators.views import decoded


def _empty() -> Column:
    return F.array().cast("array<string>")


def _code(kind: str, path: Column) -> Column:
    return F.array(F.concat(F.lit(kind + ":"), path))


def _join(prefix: Column | None, name: str) -> Column:
    return F.lit(name) if prefix is None else F.concat(prefix, F.lit("." + name))


def _check(v: Column, node: Node, path: Column) -> Column:
    """Violations of a present value (not SQL NULL) against a node."""
    t = json_type(v)
    if node.kind == "string":
        return F.when(t == "STRING", _empty()).otherwise(_code("type", path))
    if node.kind == "number":
        return F.when(is_number_type(t), _empty()).otherwise(_code("type", path))
    if node.kind == "boolean":
        return F.when(t == "BOOLEAN", _empty()).otherwise(_code("type", path))
    if node.kind == "enum":
        s = F.try_variant_get(v, "$", "string")
        return (
            F.when(t != "STRING", _code("type", path))
            .when(s.isin(*node.values), _empty())
            .otherwise(_code("enum", path))
        )
    if node.kind == "array":
        a = as_array(v)
        per_item = F.transform(
            a,
            lambda e, i: _check(e, node.item, F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))),
        )
        return F.when(a.isNull(), _code("type", path)).otherwise(F.flatten(per_item))
    return F.when(~is_object(v), _code("type", path)).otherwise(_fields(v, node, path))


def _fields(v: Column, node: Node, prefix: Column | None) -> Column:
    parts = []
    for name, (child, required) in node.fields.items():
        x = field(v, f"$.{name}")
        p = _join(prefix, name)
        missing = _code("missing", p) if required else _empty()
        parts.append(F.when(x.isNull(), missing).otherwise(_check(x, child, p)))
    return F.concat(*parts) if parts else _empty()


def violations(payload: Column, contract: Node) -> Column:
    """Sorted distinct violation codes of a payload (a VARIANT object)."""
    body = F.when(is_object(payload), _fields(payload, contract, None)).otherwise(F.array(F.lit("type:$")))
    return F.array_sort(F.array_distinct(body))


def validate_payloads(results: DataFrame, table: str, contract: Node) -> DataFrame:
    """file_path, stored_at, violations, violation_count, valid — one row per
    stored row with a non-null payload, repeats included."""
    d = decoded(results, table).where(F.col("payload").isNotNull())
    return (
        d.select("file_path", "stored_at", violations(F.col("payload"), contract).alias("violations"))
        .withColumn("violation_count", F.size("violations").cast("int"))
        .withColumn("valid", F.col("violation_count") == 0)
    )
