"""Exploratory statistics of the survival study, as aggregations.

Row-level inputs are always reduced first (per value, per group or per bin) with
partial aggregation; windows run only over such reduced rows, whose number is
bounded by the distinct values of a column, never by the row count. P-values come
from the Commons Math special functions bundled with Spark, called through
``reflect`` on the single statistic row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.operators.common import union_all

COARSE_EDGES = (0.0, 12.0, 18.0, 30.0, 50.0, 80.0)
FINE_EDGES = (0.0, 5.0, 12.0, 18.0, 25.0, 35.0, 50.0, 65.0, 100.0)


def _stack(df: DataFrame, cols: Sequence[str], name: str = "column", value: str = "value", cast: str = "string",
           keep: Sequence[str] = ()) -> DataFrame:
    pairs = ", ".join(f"'{c}', cast(`{c}` as {cast})" for c in cols)
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(cols)}, {pairs}) as ({name}, {value})")


def frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and share of each non-NULL value (as text) per column."""
    long = _stack(df, cols).filter(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("column").agg(F.sum("count").alias("_n"))
    return counts.join(totals, "column").select("column", "value", "count",
                                                (F.col("count") / F.col("_n")).alias("share"))


def target_rate(df: DataFrame, dimensions: dict[str, Column], target: str = "survived") -> DataFrame:
    """Rows, positives and rate per dimension value, plus an 'all' row with a NULL value."""
    specs = list(dimensions.items()) + [("all", F.lit(None).cast("string"))]
    arr = F.array(*[F.struct(F.lit(n).alias("dimension"), c.cast("string").alias("value")) for n, c in specs])
    long = df.select(F.explode(arr).alias("d"), F.col(target).alias("_y")).select("d.*", "_y")
    agg = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.sum("_y").cast("bigint").alias("survivors"))
    return agg.withColumn("rate", F.col("survivors") / F.col("rows"))


def _band_label(lo: float, hi: float, closed_low: bool) -> str:
    return f"{'[' if closed_low else '('}{lo:g},{hi:g}]"


def band_index(x: Column, edges: Sequence[float], include_lowest: bool) -> Column:
    """Index of the right-closed band (edges[i], edges[i+1]] holding x, NULL outside."""
    idx = None
    for i in range(len(edges) - 2, -1, -1):
        lo, hi = edges[i], edges[i + 1]
        cond = ((x >= lo) if (i == 0 and include_lowest) else (x > lo)) & (x <= hi)
        idx = F.when(cond, F.lit(i)) if idx is None else F.when(cond, F.lit(i)).otherwise(idx)
    return idx


def binned_rate(df: DataFrame, col: str, edges: Sequence[float], band_set: str, include_lowest: bool,
                target: str = "survived") -> DataFrame:
    """Rows, positives, rate (NULL when empty) and mean value to 3 places per band; empty bands kept."""
    idx = band_index(F.col(col), edges, include_lowest)
    agg = df.select(idx.alias("_i"), F.col(col).alias("_x"), F.col(target).alias("_y")).filter(
        F.col("_i").isNotNull()).groupBy("_i").agg(F.count(F.lit(1)).alias("rows"),
                                                   F.sum("_y").cast("bigint").alias("survivors"),
                                                   F.avg("_x").alias("_mean"))
    spark = df.sparkSession
    bands = spark.createDataFrame(
        [(i, _band_label(edges[i], edges[i + 1], i == 0 and include_lowest), float(edges[i]), float(edges[i + 1]))
         for i in range(len(edges) - 1)], "_i int, band string, lo double, hi double")
    out = F.broadcast(bands).join(agg, "_i", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return out.select(F.lit(band_set).alias("band_set"), "band", "lo", "hi", rows.alias("rows"),
                      F.coalesce("survivors", F.lit(0)).cast("bigint").alias("survivors"),
                      F.try_divide(F.col("survivors").cast("double"), F.col("rows").cast("double")).alias("rate"),
                      F.round("_mean", 3).alias("mean_age"))


def age_band_survival(df: DataFrame) -> DataFrame:
    return binned_rate(df, "age", COARSE_EDGES, "coarse", False).unionByName(
        binned_rate(df, "age", FINE_EDGES, "fine", True))


def equal_width_bins(df: DataFrame, col: str, n: int = 5, target: str = "survived") -> DataFrame:
    """n right-closed equal-width bins between min and max (the first also holding min)."""
    vals = df.filter(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_x"), F.col(target).alias("_y"))
    rng = vals.agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    w = (F.col("_max") - F.col("_min")) / n

    def edge(i):
        return F.col("_min") + F.lit(i) * w

    idx = F.lit(n - 1)
    for i in range(n - 2, -1, -1):
        idx = F.when(F.col("_x") <= edge(i + 1), F.lit(i)).otherwise(idx)
    agg = vals.join(F.broadcast(rng), F.lit(True)).groupBy(idx.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_y").cast("bigint").alias("survivors"))
    grid = rng.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bin"))
    out = grid.join(agg, "bin", "left")
    return out.select("bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce("survivors", F.lit(0)).cast("bigint").alias("survivors"),
                      F.try_divide(F.col("survivors").cast("double"), F.col("rows").cast("double")).alias("rate"))


def histogram(df: DataFrame, col: str, by: str, bins: int = 30) -> DataFrame:
    """Counts per group in ``bins`` equal-width left-closed bins over [min, max], the last bin closed."""
    vals = df.filter(F.col(col).isNotNull()).select(F.col(by).alias("_g"), F.col(col).cast("double").alias("_x"))
    rng = vals.agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    w = (F.col("_max") - F.col("_min")) / bins

    def lo(i):
        return F.col("_min") + i * w

    raw = F.least(F.lit(bins - 1), F.floor(F.try_divide(F.col("_x") - F.col("_min"), w)).cast("int"))
    raw = F.coalesce(raw, F.lit(0))
    fixed = (F.when(F.col("_x") < lo(F.col("_r")), F.col("_r") - 1)
             .when((F.col("_r") < bins - 1) & (F.col("_x") >= lo(F.col("_r") + 1)), F.col("_r") + 1)
             .otherwise(F.col("_r")))
    placed = vals.join(F.broadcast(rng), F.lit(True)).withColumn("_r", raw).withColumn("bin", F.greatest(F.lit(0), fixed))
    counts = placed.groupBy("_g", "bin").agg(F.count(F.lit(1)).alias("count"))
    groups = vals.select("_g").distinct()
    grid = groups.join(F.broadcast(rng), F.lit(True)).select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["_g", "bin"], "left")
    return out.select(F.col("_g").alias(by), "bin", lo(F.col("bin")).alias("lo"), lo(F.col("bin") + 1).alias("hi"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def describe_by(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group."""
    x = F.col(col)
    return df.filter(x.isNotNull()).groupBy(*keys).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
        F.percentile(x, 0.25).alias("q1"), F.percentile(x, 0.5).alias("median"), F.percentile(x, 0.75).alias("q3"),
        F.max(x).alias("max"))


def box_stats(df: DataFrame, col: str, by: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within k IQR, and the count outside them, per group."""
    vals = df.filter(F.col(col).isNotNull()).select(by, F.col(col).alias("_x"))
    q = vals.groupBy(by).agg(F.percentile("_x", 0.25).alias("q1"), F.percentile("_x", 0.5).alias("median"),
                             F.percentile("_x", 0.75).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(by, "q1", "median", "q3", (F.col("q1") - k * iqr).alias("_lf"), (F.col("q3") + k * iqr).alias("_uf"))
    j = vals.join(fences, by)
    whisk = j.groupBy(by).agg(
        F.min(F.when(F.col("_x") >= F.col("_lf"), F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= F.col("_uf"), F.col("_x"))).alias("upper_whisker"))
    j2 = j.join(whisk, by)
    outl = j2.groupBy(by).agg(F.count_if((F.col("_x") < F.col("lower_whisker")) |
                                         (F.col("_x") > F.col("upper_whisker"))).alias("outliers"))
    return fences.join(whisk, by).join(outl, by).select(by, "q1", "median", "q3", "lower_whisker", "upper_whisker",
                                                        F.col("outliers").cast("bigint").alias("outliers"))


def kernel_density(df: DataFrame, col: str, by: str, grid_lo: int = 0, grid_hi: int = 80) -> DataFrame:
    """Gaussian kernel density per group on an integer grid, bandwidth s * n^(-1/5).

    Rows are first counted per distinct value; each distinct value then contributes to
    every grid point through an ``explode`` of the fixed grid.
    """
    vals = df.filter(F.col(col).isNotNull()).select(F.col(by).alias("_g"), F.col(col).cast("double").alias("_x"))
    stats = vals.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    per_value = vals.groupBy("_g", "_x").agg(F.count(F.lit(1)).alias("_c"))
    pts = per_value.join(F.broadcast(stats), "_g").select(
        "*", F.explode(F.sequence(F.lit(grid_lo), F.lit(grid_hi))).alias("_grid"))
    u = F.try_divide(F.col("_grid") - F.col("_x"), F.col("_h"))
    phi = F.exp(-0.5 * u * u) / F.sqrt(F.lit(2 * 3.141592653589793))
    dens = pts.groupBy("_g", "_grid", "_n", "_h").agg(F.sum(F.col("_c") * phi).alias("_sum"))
    return dens.select(F.col("_g").alias(by), F.col("_grid").cast("double").alias(col),
                       F.try_divide(F.col("_sum"), F.col("_n") * F.col("_h")).alias("density"))


def _per_value(df: DataFrame, col: str, target: str) -> DataFrame:
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(target).cast("bigint").alias("_pos"))


def smoothed_rate(df: DataFrame, col: str = "age", target: str = "survived", radius: float = 2.0,
                  min_count: int = 5) -> DataFrame:
    """Rate over rows within +-radius of each distinct value, kept with at least ``min_count`` rows.

    The range frame runs over distinct values only (one row per value).
    """
    pv = _per_value(df, col, target)
    frame = f"over (order by `{col}` range between {float(radius)!r} preceding and {float(radius)!r} following)"
    out = pv.select(col, F.expr(f"sum(_rows) {frame}").alias("rows"), F.expr(f"sum(_pos) {frame}").alias("survivors"))
    return out.filter(F.col("rows") >= min_count).select(
        col, F.col("rows").cast("bigint"), F.col("survivors").cast("bigint"),
        (F.col("survivors") / F.col("rows")).alias("rate"))


def cumulative_rate(df: DataFrame, col: str = "age", target: str = "survived") -> DataFrame:
    """Running rows, positives and ratio by ascending distinct value."""
    pv = _per_value(df, col, target)
    w = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = pv.select(col, F.sum("_rows").over(w).alias("cum_rows"), F.sum("_pos").over(w).alias("cum_survivors"))
    return out.select(col, F.col("cum_rows").cast("bigint"), F.col("cum_survivors").cast("bigint"),
                      (F.col("cum_survivors") / F.col("cum_rows")).alias("cum_rate"))


def contrast(df: DataFrame, segments: dict[str, Column], scope: str, col: str = "age",
             target: str = "survived") -> DataFrame:
    """Size and rate of each segment against the other non-NULL rows, overall and per scope value."""
    base = df.filter(F.col(col).isNotNull())
    scoped = base.select(F.explode(F.array(F.lit("all"), F.col(scope).cast("string"))).alias("scope"), "*")
    parts = []
    for name, pred in segments.items():
        agg = scoped.groupBy("scope").agg(
            F.count_if(pred).alias("rows"), F.avg(F.when(pred, F.col(target))).alias("rate"),
            F.avg(F.when(~pred, F.col(target))).alias("rest_rate"))
        parts.append(agg.select(F.lit(name).alias("segment"), "scope", F.col("rows").cast("bigint"), "rate",
                                "rest_rate", (F.col("rate") - F.col("rest_rate")).alias("gap")))
    return union_all(parts)


def chi_square_2x2(df: DataFrame, a: Column, b: Column) -> DataFrame:
    """Independence test of two binary columns with Yates' correction (one degree of freedom)."""
    cells = df.select(a.cast("int").alias("_a"), b.cast("int").alias("_b")).groupBy("_a", "_b").count()
    grid = cells.agg(
        *[F.coalesce(F.sum(F.when((F.col("_a") == i) & (F.col("_b") == j), F.col("count"))), F.lit(0)).alias(f"o{i}{j}")
          for i in (0, 1) for j in (0, 1)])
    n = F.col("o00") + F.col("o01") + F.col("o10") + F.col("o11")
    terms = []
    for i in (0, 1):
        for j in (0, 1):
            row = F.col(f"o{i}0") + F.col(f"o{i}1")
            colm = F.col(f"o0{j}") + F.col(f"o1{j}")
            e = F.try_divide((row * colm).cast("double"), n.cast("double"))
            terms.append(F.try_divide(F.pow(F.greatest(F.lit(0.0), F.abs(F.col(f"o{i}{j}") - e) - 0.5), 2), e))
    stat = terms[0] + terms[1] + terms[2] + terms[3]
    out = grid.select(stat.alias("statistic"))
    p = F.expr("cast(reflect('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ', 0.5D, statistic / 2D) as double)")
    return out.select("statistic", F.lit(1).alias("dof"), F.when(F.col("statistic").isNotNull(), p).alias("p_value")).withColumn(
        "significant", F.col("p_value") < 0.05)


def pooled_t_test(df: DataFrame, col: str, group: str) -> DataFrame:
    """Two-sided pooled-variance t-test of the mean of ``col``, group 1 minus group 0."""
    x = F.col(col)
    g = df.filter(x.isNotNull()).agg(
        F.count_if(F.col(group) == 1).alias("n1"), F.count_if(F.col(group) == 0).alias("n0"),
        F.avg(F.when(F.col(group) == 1, x)).alias("mean1"), F.avg(F.when(F.col(group) == 0, x)).alias("mean0"),
        F.var_samp(F.when(F.col(group) == 1, x)).alias("v1"), F.var_samp(F.when(F.col(group) == 0, x)).alias("v0"))
    dof = F.col("n1") + F.col("n0") - 2
    sp2 = F.try_divide((F.col("n1") - 1) * F.col("v1") + (F.col("n0") - 1) * F.col("v0"), dof.cast("double"))
    both = F.try_divide(F.lit(1.0), F.col("n1").cast("double")) + F.try_divide(F.lit(1.0), F.col("n0").cast("double"))
    t = F.try_divide(F.col("mean1") - F.col("mean0"), F.sqrt(sp2) * F.sqrt(both))
    out = g.select("n1", "n0", "mean1", "mean0", t.alias("t"), dof.cast("bigint").alias("dof"))
    p = F.expr("cast(reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
               "cast(dof as double) / (cast(dof as double) + t * t), cast(dof as double) / 2D, 0.5D) as double)")
    return out.withColumn("p_value", F.when(F.col("t").isNotNull(), p))


def pairwise_correlations(df: DataFrame, cols: Sequence[str], group: Column | None = None) -> DataFrame:
    """Pearson correlation for every ordered pair over pairwise-complete rows, per group.

    NULL when either side is constant or fewer than two rows pair up. One aggregation
    computes all pairs; the matrix is symmetric by construction.
    """
    g = F.lit("all") if group is None else group
    base = df.select(g.alias("group"), *[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count_if(both).alias(f"n{k}"), F.covar_samp(xa, xb).alias(f"c{k}"),
                 F.stddev_samp(xa).alias(f"sa{k}"), F.stddev_samp(xb).alias(f"sb{k}")]
    agg = base.groupBy("group").agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        corr = F.when((F.col(f"sa{k}") > 0) & (F.col(f"sb{k}") > 0),
                      F.col(f"c{k}") / (F.col(f"sa{k}") * F.col(f"sb{k}")))
        corr = F.when(F.lit(a == b) & corr.isNotNull(), F.lit(1.0)).otherwise(corr)
        rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n{k}").cast("bigint").alias("n"),
                             corr.alias("corr")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(f"n{k}").cast("bigint").alias("n"),
                                 corr.alias("corr")))
    return agg.select("group", F.explode(F.array(*rows)).alias("p")).select("group", "p.*")


def feature_label_correlation(features: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Mean of each feature, its correlation with the label, and rank by |corr| (ties by name)."""
    corr = pairwise_correlations(features.select(*cols, label), [label, *cols]).filter(
        (F.col("a") == label) & (F.col("b") != label)).select(F.col("b").alias("feature"), "corr")
    means = _stack(features, cols, "feature", "value", "double").groupBy("feature").agg(F.avg("value").alias("mean"))
    j = means.join(corr, "feature")
    w = Window.orderBy(F.round(F.abs("corr"), 12).desc_nulls_last(), F.col("feature"))
    return j.select("feature", "mean", "corr", F.row_number().over(w).alias("rank"))


def null_and_quartiles(df: DataFrame, stage: str, numeric: Sequence[str], other: Sequence[str]) -> DataFrame:
    """Per column: NULL count, and interpolated quartiles for numeric columns."""
    aggs = []
    for c in list(numeric) + list(other):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__n"))
    for c in numeric:
        aggs.append(F.percentile(c, [0.25, 0.5, 0.75]).alias(f"{c}__q"))
    agg = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").cast("bigint").alias("nulls"),
                     F.col(f"{c}__q")[0].alias("q1"), F.col(f"{c}__q")[1].alias("median"),
                     F.col(f"{c}__q")[2].alias("q3")) for c in numeric]
    rows += [F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").cast("bigint").alias("nulls"),
                      F.lit(None).cast("double").alias("q1"), F.lit(None).cast("double").alias("median"),
                      F.lit(None).cast("double").alias("q3")) for c in other]
    return agg.select(F.lit(stage).alias("stage"), F.explode(F.array(*rows)).alias("r")).select("stage", "r.*")
