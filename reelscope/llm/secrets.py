"""Secret scans: strong patterns by themselves, weak parts of credentials only where they complete each other.

An access identifier, a secret or an endpoint alone is often harmless text.
Weak candidates of these three roles are linked by an interval join inside a
document and reported when a complementary part lies close by.  Everything is
DataFrame functions; positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.session import store

VALUE = "[A-Za-z0-9+/_.=-]"
# Strong patterns in report order: kind, role, regular expression, group that must be long enough, its least length.
STRONG = [
    ("assign", "secret",
     rf"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE}+)""", 2, 8),
    ("access", "identifier", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "secret", "[0-9a-f]{32,}", 0, 32),
]
# Weak candidates: an account name, a string mixed like a generated key, an address of a service.
WEAK = [
    ("account", "identifier",
     rf"""(?i)\b(user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?({VALUE}+)""", 2, 3),
    ("key", "secret",
     r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]+=*", 0, 32),
    ("endpoint", "endpoint",
     r"""(?i)\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 10),
]
KINDS = [k for k, *_ in STRONG + WEAK]
ROLES = {k: role for k, role, *_ in STRONG + WEAK}
# The roles of which one must be near for a weak candidate to count.
PARTNERS = {"identifier": ["secret"], "secret": ["identifier", "endpoint"], "endpoint": ["secret"]}
# Code points between the starts of parts that belong together, at most.
SCOPE = 400
SPAN = "struct<start:int,rank:int,end:int>"
# Matches that are walked through at once; their number keeps the work on texts with very many in bounds.
STRETCH = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def stretches(items: Column, after: Callable[[Column, Column], Column]) -> Column:
    """Consecutive parts of an array, each as (items, at).

    ``at`` is a position: 0 for the first part, then ``after(at, items)`` of the part before.
    """
    def cut(items: Column) -> Column:
        numbers = F.sequence(F.lit(1), F.greatest(F.ceil(F.size(items) / STRETCH).cast("int"), F.lit(1)))
        return F.transform(numbers, lambda i: F.slice(items, (i - 1) * STRETCH + 1, STRETCH))

    def placed(parts: Column) -> Column:
        ats = F.aggregate(parts, F.array(F.lit(0)), lambda a, x: F.array_append(a, after(F.element_at(a, -1), x)))
        return F.arrays_zip(parts.alias("items"), ats.alias("at"))

    return let(let(items, cut), placed)


def spans_of(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's non-overlapping matches, leftmost first; those with a short group are left out.

    The text between matches and the matches themselves add up to positions.
    """
    regex = F.lit(pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(group)), F.length).alias("group"),
    )
    none = F.array().cast(f"array<{SPAN}>")

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(x["group"] >= least, F.array_append(a["found"], span)).otherwise(
            a["found"]).alias("found"))

    def after(at: Column, items: Column) -> Column:
        return F.aggregate(items, at, lambda a, x: a + x["gap"] + F.coalesce(x["size"], F.lit(0)))

    found = F.transform(F.filter(stretches(parts, after), lambda s: s["items"].isNotNull()), lambda s: F.aggregate(
        s["items"], F.struct(s["at"].alias("at"), none.alias("found")), step)["found"])
    return F.when(text.rlike(pattern), F.flatten(found)).otherwise(none)


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Equal only for rows with equal id and text, so that rows that repeat an id keep their own spans."""
    parts = [F.coalesce(docs[f"`{c}`"].cast("string"), F.lit("")) for c in (id_col, text_col)]
    return F.md5(F.concat(parts[0], F.lit("\n"), parts[1]))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text: (id, key, spans), one row per input row.

    ``spans`` holds (start, rank, end) in order; rank is the kind's place in
    KINDS.  ``key`` is the row's ``row_key``.  A null text counts as empty.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), row_key(docs, id_col, text_col).alias("key"), text.alias("text"))
    strong = F.concat(*(spans_of(F.col("text"), i, p, g, n) for i, (_, _, p, g, n) in enumerate(STRONG)))
    weak = F.concat(*(spans_of(F.col("text"), i, p, g, n) for i, (_, _, p, g, n) in enumerate(WEAK, len(STRONG))))
    found = store(rows.select("id", "key", strong.alias("strong"), weak.alias("weak")), "secret-parts")
    linked = link(found.where(F.size("weak") > 0)).groupBy("key").agg(F.collect_set("span").alias("linked"))
    none = F.array().cast(f"array<{SPAN}>")
    return found.join(linked, "key", "left").select(
        "id", "key", F.sort_array(F.concat("strong", F.coalesce("linked", none))).alias("spans"))


def link(found: DataFrame) -> DataFrame:
    """(key, span) of the weak candidates that have a complementary part within SCOPE.

    Parts meet in equal scopes of the text or in neighbouring ones; a semi
    join reports each candidate once, however many partners it has.
    """
    role = F.get(F.array(*(F.lit(ROLES[k]) for k in KINDS)), F.col("span.rank"))
    scope = F.floor(F.col("span.start") / SCOPE)
    parts = found.select("key", F.explode(F.concat("strong", "weak")).alias("span")).select(
        "key", "span", role.alias("role"), scope.alias("scope"))
    partners = F.get(F.array(*(F.array(*map(F.lit, PARTNERS[ROLES[k]])) for k in KINDS)), F.col("span.rank"))
    # A weak candidate that overlaps a strong span is reported already.
    within = F.explode(F.sequence(scope, F.floor((F.col("span.end") - 1) / SCOPE)))
    weak, strong = (found.select("key", F.explode(x).alias("span")) for x in ("weak", "strong"))
    sides = weak.withColumn("scope", within).alias("a"), strong.withColumn("scope", within).alias("b")
    both = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("key", "scope")]
    overlap = (F.col("a.span.start") < F.col("b.span.end")) & (F.col("b.span.start") < F.col("a.span.end"))
    told = sides[0].join(sides[1], [*both, overlap], "left_semi").select("key", "span")
    asking = weak.join(told, ["key", "span"], "left_anti").select("key", "span", F.explode(F.array(scope - 1, scope, scope + 1)).alias("scope"))
    asking = asking.withColumn("role", F.explode(partners))
    other = parts.select("key", "scope", "role", F.col("span").alias("other"))
    near = (F.abs(F.col("a.span.start") - F.col("b.other.start")) <= SCOPE) & (F.col("a.span.start") != F.col("b.other.start"))
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("key", "scope", "role")]
    return asking.alias("a").join(other.alias("b"), [*same, near], "left_semi").select("key", "span").distinct()


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           mark: str = "[secret]") -> DataFrame:
    """The documents with every span of ``found`` (from ``scan``) replaced by ``mark``; other columns stay."""
    spans = found.where(F.size("spans") > 0).select(F.col("key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"])
    spans = store(spans, "secret-spans")  # Spark knows its size and broadcasts it where it is small
    rows = docs.select(F.struct("*").alias("_row"), F.col(f"`{text_col}`").alias("_text"), row_key(docs, id_col, text_col).alias("_key"))

    def end_of(at: Column, items: Column) -> Column:
        return F.greatest(at, F.array_max(F.transform(items, lambda s: s["end"])))

    def cleaned(part: Column) -> Column:
        """The text from a part's position to its last end."""
        at, items = part["at"], part["items"]

        def joined(piece: Column) -> Column:
            def step(a: Column, s: Column) -> Column:
                gap = F.substring(piece, a["at"] - at + 1, s["start"] - a["at"])
                added = F.struct(s["end"].alias("at"), F.concat(a["out"], gap, F.lit(mark)).alias("out"))
                longer = F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))  # overlaps the span before
                return F.when(s["start"] >= a["at"], added).otherwise(longer)

            return F.aggregate(items, F.struct(at.alias("at"), F.lit("").alias("out")), step)["out"]

        return let(F.substring(F.col("_text"), at + 1, end_of(at, items) - at), joined)

    parts = stretches(F.col("_spans"), end_of)
    done = F.array_join(F.transform(F.filter(parts, lambda p: p["items"].isNotNull()), cleaned), "")
    rest = F.substring(F.col("_text"), F.element_at(parts, -1)["at"] + 1, F.length("_text"))
    text = F.when(F.col("_spans").isNull(), F.col("_text")).otherwise(F.concat(done, rest))
    joined = rows.join(spans, "_key", "left").withColumn("_text", text)
    return joined.select(*(F.col("_text").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns))
