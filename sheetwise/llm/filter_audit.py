"""What each of several document filters does, alone and in every order of use.

Documents are reduced to the set of filters that they fail, and counted by part and set. From these
few counts follows how many documents every coalition of filters removes, and from differences between
coalitions every step of every order. A filter's Shapley value is what it removes on average over all
orders; it solves a least-squares problem weighted by coalition size, with all removals shared out
exactly. The normal equations are solved in rational numbers, so no count is rounded.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.keys import with_group_facts
from sheetwise.sources.tables import read_table

_WHITE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """The standing filters on a text that isn't null, by letter; each is true where the text fails.

    A: under 50 words. B: under 65% distinct words. C: over 5% capital letters A-Z. D: holds one of #$%&*|.
    """
    words = F.array_remove(F.split(text, _WHITE), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals.cast("long") > 5 * F.length(text),
            "D": F.rlike(text, F.lit("[#$%&*|]"))}


def failed_set(failures: list[Column]) -> Column:
    """The failed filters as one number: bit k is set where the k-th filter fails; null doesn't fail."""
    number = F.lit(0)
    for bit, fails in enumerate(failures):
        number = number.bitwiseOR(F.when(fails, 1 << bit).otherwise(0))
    return number


def shapley_weights(filters: int) -> list[list[int]]:
    """For each coalition, what its removals add to each filter's Shapley value times ``filters``!.

    Minimises the squared differences between each coalition's removals and the sum of its filters'
    values, weighted by the Shapley kernel, while all values add up to the removals of all filters.
    """
    everyone = (1 << filters) - 1
    kernel = {c: Fraction(filters - 1, comb(filters, c.bit_count()) * c.bit_count() * (filters - c.bit_count()))
              for c in range(1, everyone)}
    # Normal equations with the constraint's multiplier as last unknown; one right side for each coalition.
    rows = []
    for i in range(filters):
        left = [sum((w for c, w in kernel.items() if c >> i & c >> j & 1), Fraction(0)) for j in range(filters)]
        rows.append([*left, Fraction(1), *(kernel.get(c, Fraction(0)) * (c >> i & 1) for c in range(everyone + 1))])
    rows.append([*[Fraction(1)] * filters, Fraction(0), *(Fraction(c == everyone) for c in range(everyone + 1))])
    for at in range(filters + 1):
        pivot = next(r for r in range(at, filters + 1) if rows[r][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for r in range(filters + 1):
            if r != at and rows[r][at]:
                rows[r] = [x - rows[r][at] * y for x, y in zip(rows[r], rows[at], strict=True)]
    return [[int(rows[i][filters + 1 + c] * factorial(filters)) for i in range(filters)] for c in range(everyone + 1)]


def coalition_removals(failed: DataFrame, filters: int) -> DataFrame:
    """For each part and coalition: all documents, and those that it removes, also good and toxic ones.

    ``failed`` has part, failed (a set of filters), good and toxic. Only counts by set are shuffled.
    """
    counted = failed.groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    every = counted.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit((1 << filters) - 1))))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    sums = [F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(name)
            for c, name in (("documents", "removed"), ("good", "good"), ("toxic", "toxic"))]
    return every.groupBy("part", "coalition").agg(F.sum("documents").alias("documents"), *sums)


def order_audit(failed: DataFrame, letters: str) -> DataFrame:
    """Each step of each order of the filters ``letters``, for each part of ``failed``.

    ``failed`` is as in ``coalition_removals``; bit k stands for the k-th letter. Returns part,
    filter_order, step, kept, removed, redundant (fail the step's filter, but are gone), unique_fails
    (fail no other filter), good_lost, toxic_lost and shapley (removals by the filter, summed over all
    orders). Up to 7 filters give a result of sensible size. An empty table has no parts.
    """
    spark, count = failed.sparkSession, len(letters)
    everyone = (1 << count) - 1
    removals = coalition_removals(failed, count).checkpoint()

    weights = [(c, i, row[i], int(c == 1 << i), int(c == everyone) - int(c == everyone ^ 1 << i))
               for c, row in enumerate(shapley_weights(count)) for i in range(count)]
    weighed = spark.createDataFrame(weights, "coalition int, filter int, weight long, own long, only long")
    by_filter = (removals.join(F.broadcast(weighed), "coalition").groupBy("part", "filter")
                 .agg(*[F.sum(F.col(c) * F.col("removed")).alias(name)
                        for c, name in (("weight", "shapley"), ("own", "fails"), ("only", "unique_fails"))]))

    steps = []
    for order in permutations(range(count)):
        gone = 0
        for step, i in enumerate(order, start=1):
            steps.append(("".join(letters[j] for j in order), step, i, gone, gone | 1 << i))
            gone |= 1 << i
    orders = spark.createDataFrame(steps, "filter_order string, step int, filter int, coalition int, next int")
    before = removals.select("part", "coalition", *[F.col(c).alias(f"{c}_before") for c in ("removed", "good", "toxic")])
    after = removals.withColumnRenamed("coalition", "next")
    removed = F.col("removed") - F.col("removed_before")
    return (before.join(F.broadcast(orders), "coalition").join(after, ["part", "next"]).join(by_filter, ["part", "filter"])
            .select("part", "filter_order", "step", (F.col("documents") - F.col("removed")).alias("kept"),
                    removed.alias("removed"), (F.col("fails") - removed).alias("redundant"), "unique_fails",
                    (F.col("good") - F.col("good_before")).alias("good_lost"),
                    (F.col("toxic") - F.col("toxic_before")).alias("toxic_lost"), "shapley"))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Part (source), failed filters and labels of each document (doc_id, text, source).

    Filters A to D are those of ``text_failures``; E fails where a smaller doc_id has the same text.
    Null texts count as empty, null sources as ''. A null id has no smaller one and no label. Repeated
    rows count each; a document is good or toxic if any of its labels says so. Other columns aren't read.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
                         failed_set(list(text_failures(text).values())).alias("failed")).checkpoint()
    grouped = with_group_facts(judged, ["digest"], F.col("doc_id"), "first_id", "copies", "doc_id")
    copy = F.when(F.col("doc_id") > F.col("first_id"), 1 << 4).otherwise(0)
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return (grouped.withColumn("failed", F.col("failed").bitwiseOR(copy)).join(marks, "doc_id", "left")
            .select("part", "failed", "good", "toxic"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit the five standing filters over all documents of a folder, source by source."""
    return order_audit(failed_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels")), "ABCDE")
