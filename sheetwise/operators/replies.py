"""Parsing stored language-model replies into scores, as table expressions.

Modes: ``outer`` parses the text from the first '{' to the last '}'; ``flat`` takes the
longest substring '{...}' with no inner brace that parses, then the text without a
leading json code fence, else nothing. Confidence is score / 100, the score defaulting
to 50. Everything is built-in JSON and regex functions, evaluated per row in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SCORE = 50


def _as_object(text: Column) -> Column:
    """A VARIANT when the whole text is exactly one JSON object, else NULL.

    The JSON reader stops after the first complete value, so the text is parsed as the
    only element of an array: trailing content then makes the parse fail.
    """
    arr = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first = F.try_variant_get(arr, "$[0]", "variant")
    ok = F.schema_of_variant(arr).startswith("ARRAY") & F.schema_of_variant(first).startswith("OBJECT")
    return F.when(ok & F.try_variant_get(arr, "$[1]", "variant").isNull(), first)


def _score(obj: Column) -> Column:
    return F.try_variant_get(obj, "$.score", "int")


def outer_text(t: Column) -> Column:
    """Text from the first '{' to the last '}', NULL when there is no such span."""
    first = F.instr(t, "{")
    last = F.length(t) - F.instr(F.reverse(t), "}") + 1
    return F.when((first > 0) & (F.instr(t, "}") > 0) & (last >= first), F.substring(t, first, last - first + 1))


def outer_score(t: Column) -> tuple[Column, Column]:
    """(parsed, score) of the outer-braces rule."""
    obj = _as_object(outer_text(t))
    return obj.isNotNull(), F.coalesce(_score(obj), F.lit(DEFAULT_SCORE))


def parse_replies(df: DataFrame, text_col: str = "reply", id_col: str = "reply_id") -> DataFrame:
    """One row per reply and mode: parsed flag, integer score (50 default) and confidence."""
    t = F.col("_t")
    outer = _as_object(outer_text(t))
    # Flat candidates: brace-free objects, tried longest first (ties by position).
    cands = F.regexp_extract_all(t, F.lit(r"\{[^{}]*\}"), 0)
    parsed = F.filter(
        F.transform(cands, lambda c, i: F.struct(F.length(c).alias("len"), (-i).alias("pos"), c.alias("c"))),
        lambda s: _as_object(s["c"]).isNotNull(),
    )
    best = F.try_element_at(F.array_sort(parsed, lambda a, b: F.when(a["len"] > b["len"], -1)
                                     .when(a["len"] < b["len"], 1)
                                     .when(a["pos"] > b["pos"], -1)
                                     .when(a["pos"] < b["pos"], 1).otherwise(0)), F.lit(1))["c"]
    fenced = F.regexp_replace(F.regexp_replace(F.trim(t), r"^```json", ""), r"```$", "")
    flat = F.coalesce(_as_object(best), _as_object(fenced))
    base = df.select(F.col(id_col), F.col(text_col).alias("_t"))
    modes = base.select(
        id_col,
        F.explode(F.array(
            F.struct(F.lit("outer").alias("mode"), outer.alias("obj")),
            F.struct(F.lit("flat").alias("mode"), flat.alias("obj")),
        )).alias("m"),
    ).select(id_col, "m.mode", "m.obj")
    score = F.coalesce(_score(F.col("obj")), F.lit(DEFAULT_SCORE))
    return modes.select(
        id_col, "mode", F.col("obj").isNotNull().alias("parsed"), score.alias("score"),
        (score.cast("double") / 100).alias("confidence"),
    )


def first_lines(df: DataFrame, text_col: str = "reply", id_col: str = "reply_id", n: int = 5) -> DataFrame:
    """The first ``n`` lines that are non-blank after trimming and do not start with '#', trimmed."""
    lines = F.transform(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\r?\n"),
                        lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
    kept = F.filter(lines, lambda s: (s != "") & ~s.startswith("#"))
    return df.select(id_col, F.slice(kept, 1, n).alias("lines"))


def reported_problems(replies: DataFrame) -> DataFrame:
    """Data problems that replies report in their list ``problems``, per period, sheet and column.

    An element counts if it is an object whose ``table`` and ``column`` are text; other elements, and replies
    without an object by the outer-braces rule, give nothing. ``affected`` adds up the whole-number counts. A reply that
    repeats another's period, agent, prompt kind and text is a retry and counts once.
    """
    def member(element: Column, name: str, kind: str, as_type: str) -> Column:
        value = F.try_variant_get(element, f"$.{name}", "variant")
        return F.when(F.schema_of_variant(value) == kind, F.try_variant_get(value, "$", as_type))

    listed = F.try_variant_get(_as_object(outer_text(F.col("reply"))), "$.problems", "array<variant>")
    found = F.transform(listed, lambda e: F.struct(
        member(e, "table", "STRING", "string").alias("table_name"), member(e, "column", "STRING", "string").alias("column_name"),
        F.coalesce(member(e, "count", "BIGINT", "long"), F.lit(0)).alias("count")))
    named = F.filter(found, lambda r: r["table_name"].isNotNull() & r["column_name"].isNotNull())
    retry = ["period", "agent", "prompt_kind", "text"]
    # Only a digest of the text and the few reports are shuffled.
    reports = (replies.select(*retry[:3], F.sha2("reply", 256).alias("text"), named.alias("reports"))
               .filter(F.size("reports") > 0).dropDuplicates(retry).select(*retry, F.inline("reports")))
    per_reply = reports.groupBy(*retry, "table_name", "column_name").agg(F.count("*").alias("reports"), F.sum("count").alias("affected"))
    return per_reply.groupBy("period", "table_name", "column_name").agg(
        F.sum("reports").alias("reports"), F.count("*").alias("replies"), F.sum("affected").alias("affected"))
