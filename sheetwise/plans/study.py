"""Jobs of the passenger survival study: features per passenger and exploratory statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators import features as fe
from sheetwise.operators import profiling
from sheetwise.operators import stats as st
from sheetwise.session import run_dir
from sheetwise.sources.tables import read_table

ID = ["split", "passenger_id"]


def train_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "passengers_train")


def both(spark: SparkSession, root: str) -> tuple[DataFrame, fe.StudyFit]:
    """Both splits stacked, and the values fitted on training rows."""
    train = train_table(spark, root)
    test = read_table(spark, root, "passengers_test")
    return fe.passengers(train, test), fe.fit_study(train)


def impute_age_fare_port(spark: SparkSession, root: str) -> DataFrame:
    df, fit = both(spark, root)
    return fe.impute(df, fit).select(*ID, "age", "fare", "embarked")


def household_features(spark: SparkSession, root: str) -> DataFrame:
    df, _ = both(spark, root)
    return fe.household(df).select(*ID, "family_size", "is_alone", "family_class", "fare_per_person")


def indicator_flags(spark: SparkSession, root: str) -> DataFrame:
    df, fit = both(spark, root)
    x = fe.indicators(fe.impute(df, fit))
    return x.select(*ID, "has_cabin", "is_male", *[n for n, _, _ in fe.AGE_FLAGS],
                    "embarked_c", "embarked_q", "embarked_s", "pclass_norm")


def fare_tiers(spark: SparkSession, root: str) -> DataFrame:
    df, fit = both(spark, root)
    return fe.impute(df, fit).select(*ID, "fare", fe.fare_tier(fit).alias("tier"))


def title_groups(spark: SparkSession, root: str) -> DataFrame:
    df, _ = both(spark, root)
    return fe.titles(df).select(*ID, "title", "title_group", "ticket_prefix")


def deck_collapse(spark: SparkSession, root: str) -> DataFrame:
    df, fit = both(spark, root)
    return df.select(*ID, fe.collapsed_deck(fit).alias("deck"))


def status_labels(spark: SparkSession, root: str) -> DataFrame:
    df, fit = both(spark, root)
    x = fe.titles(fe.impute(df, fit))
    return x.select(*ID, fe.status_label(F.col("pclass"), F.col("title_group")).alias("status"),
                    fe.flag((F.col("sex") == "female") | (F.col("age") < 12)).alias("female_or_child"))


def name_length_flag(spark: SparkSession, root: str) -> DataFrame:
    df, fit = both(spark, root)
    n = F.length("name")
    return df.select(*ID, n.alias("name_length"), fe.flag(n > fit.name_q3).alias("long_name"))


def ticket_frequency(spark: SparkSession, root: str) -> DataFrame:
    df, _ = both(spark, root)
    return fe.ticket_counts(df).select(*ID, "ticket_count", "shared_ticket")


def interaction_power_features(spark: SparkSession, root: str) -> DataFrame:
    df, fit = both(spark, root)
    return fe.interactions(fe.impute(df, fit)).select(
        *ID, "age_class", "fpp_class", "fam_class", "child_female", "age_sq", "fare_sq", "age_log", "fare_log")


def basic_feature_set(spark: SparkSession, root: str) -> DataFrame:
    """Basic features of both splits; the training and test feature tables are written first."""
    df, fit = both(spark, root)
    out = run_dir(spark, "basic_feature_set")
    fe.basic_features(df, fit).write.mode("errorifexists").partitionBy("split").parquet(out)
    return spark.read.parquet(out).select(*ID, *fe.BASIC_FEATURES)


def extended_feature_set(spark: SparkSession, root: str) -> DataFrame:
    df, fit = both(spark, root)
    return fe.extended_features(df, fit)


def study_feature_build(spark: SparkSession, root: str) -> DataFrame:
    """Fit on training rows, write basic and extended tables for both splits; report rows and widths."""
    df, fit = both(spark, root)
    out = run_dir(spark, "study_feature_build")
    sets = {"basic": fe.basic_features(df, fit), "extended": fe.extended_features(df, fit)}
    parts = []
    for name, table in sets.items():
        table.write.mode("errorifexists").partitionBy("split").parquet(f"{out}/{name}")
        written = spark.read.parquet(f"{out}/{name}")
        parts.append(written.groupBy("split").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("feature_set"), "split", "rows",
            F.lit(len(written.columns) - 2).alias("features"), F.lit(f"{out}/{name}").alias("path")))
    return parts[0].unionByName(parts[1])


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return st.frequencies(train_table(spark, root), ["pclass", "sex", "embarked", "sibsp", "parch", "survived"])


def survival_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    dims = {"pclass": F.col("pclass"), "sex": F.col("sex"), "embarked": F.col("embarked"),
            "family_size": fe.family_size()}
    return st.target_rate(train_table(spark, root), dims)


def age_band_survival(spark: SparkSession, root: str) -> DataFrame:
    return st.age_band_survival(train_table(spark, root))


def equal_width_age_bins(spark: SparkSession, root: str) -> DataFrame:
    return st.equal_width_bins(train_table(spark, root), "age", 5)


def survival_pivot(spark: SparkSession, root: str) -> DataFrame:
    return train_table(spark, root).groupBy("pclass").pivot("sex", ["female", "male"]).avg("survived")


CORR_COLUMNS = ("survived", "pclass", "age", "sibsp", "parch", "fare")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    df = train_table(spark, root)
    grouped = df.select("*", F.explode(F.array(F.lit("all"), F.col("sex"))).alias("_group"))
    return st.pairwise_correlations(grouped, list(CORR_COLUMNS), F.col("_group"))


def describe_age_by_group(spark: SparkSession, root: str) -> DataFrame:
    return st.describe_by(train_table(spark, root), ["survived", "pclass"], "age")


def age_histogram(spark: SparkSession, root: str) -> DataFrame:
    return st.histogram(train_table(spark, root), "age", "survived", 30)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return st.box_stats(train_table(spark, root), "age", "pclass")


def age_density(spark: SparkSession, root: str) -> DataFrame:
    return st.kernel_density(train_table(spark, root), "age", "survived", 0, 80)


def smoothed_age_rate(spark: SparkSession, root: str) -> DataFrame:
    return st.smoothed_rate(train_table(spark, root), "age", "survived", 2.0, 5)


def cumulative_age_rate(spark: SparkSession, root: str) -> DataFrame:
    return st.cumulative_rate(train_table(spark, root), "age", "survived")


def child_contrast(spark: SparkSession, root: str) -> DataFrame:
    segs = {"child": F.col("age") <= 12, "elderly": F.col("age") >= 60}
    return st.contrast(train_table(spark, root), segs, "pclass")


def chi_square_child_survival(spark: SparkSession, root: str) -> DataFrame:
    df = train_table(spark, root).filter(F.col("age").isNotNull())
    return st.chi_square_2x2(df, F.col("age") <= 12, F.col("survived"))


def age_t_test(spark: SparkSession, root: str) -> DataFrame:
    return st.pooled_t_test(train_table(spark, root), "age", "survived")


def feature_label_correlation(spark: SparkSession, root: str) -> DataFrame:
    train = train_table(spark, root)
    labelled = fe.basic_features_with(train.withColumn("split", F.lit("train")), fe.fit_study(train), ["survived"])
    return st.feature_label_correlation(labelled, list(fe.BASIC_FEATURES), "survived")


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    return profiling.zscore_outliers(train_table(spark, root), ["age", "fare", "sibsp", "parch", "pclass", "passenger_id"],
                                     "passenger_id")


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return profiling.iqr_outliers(train_table(spark, root), "fare", "passenger_id")


def before_after_profile(spark: SparkSession, root: str) -> DataFrame:
    train = train_table(spark, root)
    fit = fe.fit_study(train)
    before = st.null_and_quartiles(train, "before", ["age", "fare"], ["embarked"])
    after = st.null_and_quartiles(fe.impute(train, fit), "after", ["age", "fare"], ["embarked"])
    return before.unionByName(after)
