"""How far the sources of each language differ in their words.

Terms are counted by sorting pointers to their starts in the texts' own buffers: nothing is copied or
looked up, and equal terms end up side by side. Each slice gives the occurrences and documents of its
terms for each language and source; Spark adds them up, keeps the terms of enough documents, and compares the sources'
smoothed term shares in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.sources.tables import read_table

#: Every byte of a term as it is compared (A-Z lower-cased); 0 for bytes that stand in no term.
_TERM_BYTES = np.array([b | 32 if 65 <= b & ~32 <= 90 else b * (b >= 128) for b in range(256)], dtype=np.uint8)
_COUNTS = "lang string, source string, term string, n long, docs long"


def term_order(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rank of the term at each pointer; equal terms have equal ranks.

    A multikey quicksort that takes eight letters at a time: pointers are sorted by their next letters, and
    only runs that are still equal and not at their end are sorted on. ``letters`` ends with eight zeros.
    """
    ranks, going, depth = np.zeros(len(starts), dtype=np.int64), np.arange(len(starts)), 0
    while len(going):
        # Letters behind a term's end count as 0, so a term stands before its continuations.
        left = np.clip(sizes[going] - depth, 0, 8)
        keys = letters[(starts[going] + depth)[:, None] + np.arange(8)].view(">u8")[:, 0].astype(np.uint64)
        shift = (8 * (8 - np.maximum(left, 1))).astype(np.uint64)
        keys = np.where(left > 0, keys >> shift << shift, np.uint64(0))
        order = np.lexsort((keys, ranks[going])) if depth else np.argsort(keys)
        going, keys, before = going[order], keys[order], ranks[going[order]]
        old = np.append(True, before[1:] != before[:-1])
        runs = np.flatnonzero(old | np.append(True, keys[1:] != keys[:-1]))
        lengths = np.diff(np.append(runs, len(going)))
        # A rank is the first place of the run in the sorted order, so parts of a run keep between its neighbours.
        opened = np.flatnonzero(old)
        ranks[going] = before + np.repeat(runs, lengths) - np.repeat(opened, np.diff(np.append(opened, len(going))))
        depth += 8
        goes_on = (lengths > 1) & (np.maximum.reduceat(sizes[going], runs) > depth)
        going = going[np.repeat(goes_on, lengths)]
    return ranks


def slice_terms(text: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> tuple[list[str], np.ndarray, ...]:
    """Count the terms of neighbouring texts: bytes of all, the end of each, and each one's group.

    Returns the distinct terms and, for each term and group that meet, the number of the term, the
    group, the occurrences and the documents.
    """
    letters = np.append(_TERM_BYTES[text], np.zeros(8, dtype=np.uint8))
    inside = letters[:len(text)] != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = ends[(ends > 0) & (ends < len(text))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(opens)
    sizes = np.flatnonzero(closes) + 1 - starts
    ranks = term_order(letters, starts, sizes)

    # Documents in the order of their groups, so that a term's places in one group lie together.
    by_group = np.argsort(groups, kind="stable")
    place = np.empty(len(groups), dtype=np.int64)
    place[by_group] = np.arange(len(groups))
    met = np.sort(ranks * len(groups) + place[np.searchsorted(ends, starts, side="right")])
    rank, group = met // max(len(groups), 1), groups[by_group][met % max(len(groups), 1)]
    fresh = np.append(True, met[1:] != met[:-1])[:len(met)]
    cuts = np.flatnonzero(np.append(True, (rank[1:] != rank[:-1]) | (group[1:] != group[:-1]))[:len(met)])
    bounds = np.append(cuts, len(met))
    documents = np.diff(np.append(0, np.cumsum(fresh))[bounds])
    known, first = np.unique(ranks, return_index=True)
    terms = [letters[a:a + n].tobytes().decode() for a, n in zip(starts[first].tolist(), sizes[first].tolist(), strict=True)]
    return terms, np.searchsorted(known, rank[cuts]), group[cuts], np.diff(bounds), documents


def term_counts(docs: DataFrame, slice_bytes: int = 8 << 20) -> DataFrame:
    """Occurrences and documents of each (lang, source, term) of ``docs`` (lang, source, text; no nulls).

    Texts are taken in slices of about ``slice_bytes``; longer texts are cut between terms.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary())
            edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
            names = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"])
            kinds = {}
            groups = np.array([kinds.setdefault((x["lang"], x["source"]), len(kinds)) for x in names.to_pylist()], dtype=np.int64)
            langs, sources = (pa.array([kind[i] for kind in kinds], pa.string()) for i in (0, 1))
            row = 0
            while row < len(texts):
                end = max(row + 1, int(np.searchsorted(edges, edges[row] + slice_bytes, side="right")) - 1)
                if edges[row + 1] - edges[row] > slice_bytes:
                    found = _long_text_terms(data[edges[row]:edges[row + 1]], groups[row], slice_bytes)
                else:
                    found = slice_terms(data[edges[row]:edges[end]], edges[row + 1:end + 1] - edges[row], groups[row:end])
                terms, term, group, n, documents = found
                yield pa.record_batch([langs.take(pa.array(group)), sources.take(pa.array(group)),
                                       pa.array(terms, pa.string()).take(pa.array(term)), pa.array(n, pa.int64()),
                                       pa.array(documents, pa.int64())], names=["lang", "source", "term", "n", "docs"])
                row = end

    return (docs.select("lang", "source", "text").mapInArrow(counted, _COUNTS)
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _long_text_terms(text: np.ndarray, group: int, slice_bytes: int) -> tuple[list[str], np.ndarray, ...]:
    """The terms of one text, counted stretch by stretch."""
    counts: Counter[str] = Counter()
    start = 0
    while start < len(text):
        end = min(start + slice_bytes, len(text))
        while end < len(text) and _TERM_BYTES[text[end]]:
            end += 1
        terms, term, _, n, _ = slice_terms(text[start:end], np.array([end - start]), np.zeros(1, dtype=np.int64))
        for number, times in zip(term.tolist(), n.tolist(), strict=True):
            counts[terms[number]] += times
        start = end
    size = len(counts)
    return list(counts), np.arange(size), np.full(size, group), np.fromiter(counts.values(), np.int64, size), np.ones(size, dtype=np.int64)


def term_share(n: str, total: str) -> Column:
    """A term's smoothed share in billionths, plus one, of ``total`` occurrences among ``terms`` terms."""
    return F.expr(f"1 + (1000000000 * cast({n} + 2 as decimal(20, 0))) div cast({total} + 2 * terms as decimal(20, 0))")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _pair_distances(cells: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances between all sources of a language over one slice of its terms.

    ``cells`` holds the shares of the terms that a source has; ``sources`` each source's share of terms it lacks.
    """
    sources = sources.sort_by("source")
    names, count = sources["source"].combine_chunks(), sources.num_rows
    terms = pc.unique(cells["term"])
    shares = np.repeat(sources["absent"].to_numpy()[:, None], len(terms), axis=1)
    shares[pc.index_in(cells["source"], names).to_numpy(), pc.index_in(cells["term"], terms).to_numpy()] = cells["p"].to_numpy()
    values = [np.empty(0, dtype=np.int64)]
    for i in range(count - 1):
        apart = shares[i + 1:] - shares[i]
        values.append((apart * apart // (shares[i + 1:] + shares[i])).sum(axis=1))
    one, other = np.triu_indices(count, 1)
    return pa.table({"lang": sources["lang"].combine_chunks().take(pa.array(one)), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": np.concatenate(values)})


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, slice_cells: int = 200_000) -> DataFrame:
    """Compare the sources of each language of ``docs`` (lang, source, text) by their terms.

    Terms are runs of letters A-Z, a-z and of characters beyond ASCII, A-Z lower-cased; those in ``least_docs``
    documents of a language count. Part ``pair`` gives every other source with its distance; part ``term``
    the ``top`` terms that a source uses more than its language does. Ranks count from 1, larger values first,
    then by the item's bytes. Null texts, languages and sources count as ''. Every row counts as a document,
    repeated ones too. Sources without terms are compared as well; an empty table gives an empty result.
    Other columns aren't read.
    """
    chosen = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    same_term = Window.partitionBy("lang", "term")
    # A term has one row for each source of its language here, however often it occurs.
    kept = (term_counts(chosen).withColumn("all_docs", F.sum("docs").over(same_term)).filter(F.col("all_docs") >= least_docs)
            .withColumn("lang_n", F.sum("n").over(same_term)).withColumn("first", F.col("source") == F.min("source").over(same_term))
            .select("lang", "source", "term", "n", "lang_n", "first").checkpoint())
    langs = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    pairs_of = chosen.select("lang", "source").distinct()
    facts = (pairs_of.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
             .withColumn("slices", 1 + (F.col("terms") * F.count("*").over(Window.partitionBy("lang")) / slice_cells).cast("int"))
             .checkpoint())

    shares = (kept.join(facts, ["lang", "source"]).withColumn("p", term_share("n", "total"))
              .withColumn("q", term_share("lang_n", "lang_total")))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    words = (shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))
             .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top))

    cells = shares.select("lang", F.pmod(F.xxhash64("term"), "slices").cast("int").alias("slice"), "source", "term", "p")
    absent = F.when(F.col("terms") > 0, term_share("0", "total")).otherwise(1)
    sources = facts.select("lang", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "source", absent.alias("absent"))
    apart = (cells.groupBy("lang", "slice").cogroup(sources.groupBy("lang", "slice"))
             .applyInArrow(_pair_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = (apart.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
             .withColumn("rank", F.row_number().over(ranked)))
    return pairs.unionByName(words)


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of all documents of a folder, language by language."""
    return source_divergence(read_table(spark, root, "documents"))
