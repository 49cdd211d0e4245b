"""Typed access to JSON documents held as Spark VARIANT values.

Model results are stored as JSON text. They are parsed once per row into a
VARIANT and every field is then read with a path lookup on the binary value,
which stays inside the JVM and whole-stage code generation.

Spark's own variant casts are lenient (a boolean casts to 1.0, an object casts
to its JSON text, 'yes' casts to true). The helpers here apply the stricter
rule the reports rely on, "convert like a JSON cast":

* to double from a JSON number, or from text that is one ('1.5d', 'NaN' and
  padded text are not);
* to boolean from true/false or exactly the text 'true'/'false';
* to string from a string as is, from a number or boolean as its JSON text
  (a VARIANT keeps a number's value, so 101.0 reads as '101');
* anything else, or an absent field, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names schema_of_variant reports for JSON numbers.
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def field(v: Column, path: str) -> Column:
    """The sub-value at a JSON path ('$.a.b[0]'); SQL NULL when absent.

    A present JSON null stays a variant null (see ``is_json_null``).
    """
    return F.try_variant_get(v, path, "variant")


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def json_type(v: Column) -> Column:
    """Spark's type name of a variant value: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(v)


def is_number_type(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def is_object(v: Column) -> Column:
    """True when the value is a JSON object (cast to an empty struct succeeds
    only for objects); NULL input gives false."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def as_array(v: Column) -> Column:
    """The value as ARRAY<VARIANT>, or NULL when it is not a JSON array."""
    return F.try_variant_get(v, "$", "array<variant>")


_NUM_SQL = "({t} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR startswith({t}, 'DECIMAL'))"

# The form of a number in JSON.
_NUMBER_TEXT = r"'^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?\\z'"

# SQL text of each JSON-cast rule over a variant column {v} and its type name
# {t}.  Built as text so a wide view costs one call per field to create.
_CAST_SQL = {
    "string": "CASE WHEN {t} IN ('STRING', 'BOOLEAN') OR " + _NUM_SQL
              + " THEN try_variant_get({v}, '$', 'string') END",
    "double": "CASE WHEN " + _NUM_SQL + " THEN try_variant_get({v}, '$', 'double') "
              "WHEN {t} = 'STRING' AND try_variant_get({v}, '$', 'string') RLIKE " + _NUMBER_TEXT
              + " THEN try_cast(try_variant_get({v}, '$', 'string') AS DOUBLE) END",
    "boolean": "CASE WHEN {t} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean') "
               "WHEN {t} = 'STRING' AND try_variant_get({v}, '$', 'string') IN ('true', 'false') "
               "THEN try_variant_get({v}, '$', 'string') = 'true' END",
    "array": "try_variant_get({v}, '$', 'array<variant>')",
}


def field_items(source: str, specs: list[tuple[str, str, str]]) -> tuple[list[str], list[str]]:
    """SQL select items that read fields of a VARIANT column: (steps, outputs).

    The outputs refer to the steps and belong in a select around theirs.
    """
    steps = []
    for i, (_, path, kind) in enumerate(specs):
        steps.append(f"try_variant_get(`{source}`, '{path}', 'variant') AS __v_{i}")
        if kind != "array":
            steps.append(f"schema_of_variant(__v_{i}) AS __t_{i}")
    for i, (_, _, kind) in enumerate(specs):
        steps.append(_CAST_SQL[kind].replace("{v}", f"__v_{i}").replace("{t}", f"__t_{i}") + f" AS __o_{i}")
    return steps, [f"__o_{i} AS `{name}`" for i, (name, _, _) in enumerate(specs)]


def typed_fields(df, source: str, specs: list[tuple[str, str, str]], keep: list[str] | None = None):
    """Read several fields of a VARIANT column with JSON-cast rules.

    ``specs`` are (output name, JSON path, kind) with kind string, double,
    boolean or array; paths use plain field names.  The path lookup, the type
    test and the cast are written with lateral column aliases, which Spark
    plans as three projections: each field is looked up once and the
    generated code stays small enough for whole-stage compilation.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != source]
    steps, outputs = field_items(source, specs)
    return df.select(*keep, *map(F.expr, steps)).select(*keep, *map(F.expr, outputs))
