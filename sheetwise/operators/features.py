"""Feature engineering for the passenger survival study.

Fitted values (medians, mode, means, deviations, quartiles, frequent decks) come
from training rows only and are computed in one aggregation; the handful of
scalars are collected like any estimator's fitted parameters and applied to both
splits as literals, so the transform side is a pure projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Honorifics grouped into title groups; any other honorific is 'Other'.
TITLE_GROUPS: dict[str, str] = {
    "Mr": "Mr", "Master": "Master",
    "Miss": "Miss", "Ms": "Miss", "Mlle": "Miss",
    "Mrs": "Mrs", "Mme": "Mrs",
    "Lady": "Noble", "Sir": "Noble", "Countess": "Noble", "Don": "Noble", "Dona": "Noble", "Jonkheer": "Noble",
    "Dr": "Professional", "Rev": "Professional",
    "Col": "Military", "Major": "Military", "Capt": "Military",
}
GROUP_ORDER = ("Mr", "Master", "Miss", "Mrs", "Noble", "Professional", "Military", "Other")
PORTS = ("C", "Q", "S")
TIERS = ("Economy", "Standard", "Premium", "Luxury")
FAMILY_CLASSES = ("Alone", "Small", "Medium", "Large")
STATUSES = ("Upper", "Middle", "Lower")

# Age flags: name, lower bound (inclusive) and upper bound (exclusive); they overlap and leave gaps.
AGE_FLAGS: tuple[tuple[str, float | None, float | None], ...] = (
    ("is_child", None, 12.0), ("is_baby", None, 3.0), ("is_toddler", 3.0, 6.0), ("is_teen", 13.0, 18.0),
    ("is_young_adult", 18.0, 30.0), ("is_middle_age", 30.0, 50.0), ("is_elderly", 60.0, None),
)
RARE_DECK_MIN = 10

BASIC_FEATURES: tuple[str, ...] = (
    "pclass", "sex_encoded", "age", "age_scaled", "sibsp", "parch", "fare", "fare_scaled",
    "has_cabin", "embarked_c", "embarked_q", "embarked_s", "pclass_norm",
)


@dataclass(frozen=True)
class StudyFit:
    """Values fitted on training passengers (repeats included)."""

    age_median: float
    fare_median: float
    port_mode: str | None
    age_mean: float
    age_sd: float
    fare_mean: float
    fare_sd: float
    fare_q1: float
    fare_q2: float
    fare_q3: float
    name_q3: float
    frequent_decks: tuple[str, ...] = field(default_factory=tuple)


def passengers(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both tables stacked with a ``split`` column; test rows have a NULL label."""
    t = train.withColumn("split", F.lit("train"))
    s = test.withColumn("survived", F.lit(None).cast("int")).withColumn("split", F.lit("test"))
    return t.unionByName(s)


def deck_of(cabin: Column) -> Column:
    return F.coalesce(F.substring(cabin, 1, 1), F.lit("Unknown"))


def fit_study(train: DataFrame) -> StudyFit:
    """Fit imputation, scaling, tier and rare-deck values on training rows in two small jobs."""
    age_med = F.percentile("age", 0.5)
    fare_med = F.percentile("fare", 0.5)
    first = train.agg(age_med.alias("am"), fare_med.alias("fm"), F.mode("embarked", True).alias("pm"),
                      F.percentile(F.length("name"), 0.75).alias("nq")).first()
    am, fm = first["am"], first["fm"]
    imputed = train.select(F.coalesce("age", F.lit(am)).alias("age"), F.coalesce("fare", F.lit(fm)).alias("fare"))
    s = imputed.agg(F.avg("age").alias("a_mean"), F.stddev_samp("age").alias("a_sd"),
                    F.avg("fare").alias("f_mean"), F.stddev_samp("fare").alias("f_sd"),
                    F.percentile("fare", [0.25, 0.5, 0.75]).alias("fq")).first()
    decks = (train.groupBy(deck_of(F.col("cabin")).alias("deck")).count()
             .filter(F.col("count") >= RARE_DECK_MIN).select("deck").orderBy("deck"))
    frequent = tuple(r["deck"] for r in decks.collect())
    return StudyFit(
        age_median=am, fare_median=fm, port_mode=first["pm"], age_mean=s["a_mean"], age_sd=s["a_sd"],
        fare_mean=s["f_mean"], fare_sd=s["f_sd"], fare_q1=s["fq"][0], fare_q2=s["fq"][1], fare_q3=s["fq"][2],
        name_q3=first["nq"], frequent_decks=frequent,
    )


def imputed(fit: StudyFit) -> dict[str, Column]:
    port = F.col("embarked") if fit.port_mode is None else F.coalesce("embarked", F.lit(fit.port_mode))
    return {
        "age": F.coalesce(F.col("age"), F.lit(fit.age_median)),
        "fare": F.coalesce(F.col("fare"), F.lit(fit.fare_median)),
        "embarked": port,
    }


def impute(df: DataFrame, fit: StudyFit) -> DataFrame:
    """Age and fare filled with training medians, port with the training mode."""
    return df.withColumns(imputed(fit))


def family_size() -> Column:
    return F.col("sibsp") + F.col("parch") + 1


def household(df: DataFrame) -> DataFrame:
    fs = family_size()
    cls = (F.when(fs == 1, "Alone").when(fs <= 3, "Small").when(fs <= 6, "Medium").when(fs >= 7, "Large")
           .otherwise("Unknown"))
    return df.withColumns({
        "family_size": fs.cast("int"),
        "is_alone": (fs == 1).cast("int"),
        "family_class": cls,
        "fare_per_person": F.try_divide(F.col("fare").cast("double"), fs.cast("double")),
    })


def flag(cond: Column) -> Column:
    """0/1 integer flag; a NULL comparison gives 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def indicators(df: DataFrame) -> DataFrame:
    """Cabin and sex indicators, age-range flags on the given age, port one-hot, normalised class."""
    cols = {"has_cabin": flag(F.col("cabin").isNotNull()), "is_male": flag(F.col("sex") == "male")}
    for name, lo, hi in AGE_FLAGS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("age") >= lo)
        if hi is not None:
            cond = cond & (F.col("age") < hi)
        cols[name] = flag(cond)
    for p in PORTS:
        cols[f"embarked_{p.lower()}"] = flag(F.col("embarked") == p)
    cols["pclass_norm"] = (F.col("pclass") - 1).cast("double") / 2.0
    return df.withColumns(cols)


def fare_tier(fit: StudyFit, fare: Column | None = None) -> Column:
    f = F.col("fare") if fare is None else fare
    return (F.when(f <= fit.fare_q1, "Economy").when(f <= fit.fare_q2, "Standard")
            .when(f <= fit.fare_q3, "Premium").otherwise("Luxury"))


def title_of(name: Column) -> Column:
    return F.regexp_extract(name, r" ([A-Za-z]+)\.", 1)


def title_group(title: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in TITLE_GROUPS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, title), F.lit("Other"))


def ticket_prefix(ticket: Column) -> Column:
    return F.coalesce(F.nullif(F.regexp_extract(ticket, r"([A-Za-z]+)", 1), F.lit("")), F.lit("None"))


def titles(df: DataFrame) -> DataFrame:
    t = title_of(F.col("name"))
    return df.withColumns({"title": t}).withColumns({
        "title_group": title_group(F.col("title")), "ticket_prefix": ticket_prefix(F.col("ticket"))})


def collapsed_deck(fit: StudyFit) -> Column:
    d = deck_of(F.col("cabin"))
    return F.when(d.isin(list(fit.frequent_decks)), d).otherwise(F.lit("Rare"))


def status_label(pclass: Column, group: Column) -> Column:
    special = group.isin("Noble", "Professional")
    return F.when((pclass == 1) & special, "Upper").when((pclass <= 2) | special, "Middle").otherwise("Lower")


def ticket_counts(df: DataFrame, keys: tuple[str, ...] = ("split", "ticket"), salt: int = 16) -> DataFrame:
    """Rows sharing each key, joined back with a salted join.

    One ticket may be shared by a large share of rows; counting is a map-side-combining
    aggregation, and the join back spreads every key over ``salt`` buckets so the hot
    ticket's rows are split across tasks while the count side is replicated ``salt`` times.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("ticket_count"))
    replicated = counts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    big = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salt)))
    joined = big.join(replicated, [*keys, "_salt"], "left").drop("_salt")
    return joined.withColumn("shared_ticket", (F.col("ticket_count") > 1).cast("int"))


def interactions(df: DataFrame) -> DataFrame:
    """Products with class, child times female, squares and log1p of age and fare (imputed inputs)."""
    fs = family_size()
    return df.withColumns({
        "age_class": F.col("age") * F.col("pclass"),
        "fpp_class": F.col("fare") / fs * F.col("pclass"),
        "fam_class": (fs * F.col("pclass")).cast("int"),
        "child_female": flag((F.col("age") < 12) & (F.col("sex") == "female")),
        "age_sq": F.pow(F.col("age"), 2), "fare_sq": F.pow(F.col("fare"), 2),
        "age_log": F.log1p(F.col("age")), "fare_log": F.log1p(F.col("fare")),
    })


def one_hot(df: DataFrame, col: str, levels, prefix: str | None = None) -> DataFrame:
    """One named 0/1 column per level; an unseen value is all zeros."""
    p = prefix or col
    return df.withColumns({f"{p}_{lvl.lower()}": flag(F.col(col) == lvl) for lvl in levels})


def basic_features(df: DataFrame, fit: StudyFit) -> DataFrame:
    """The thirteen basic features per row of both splits."""
    return basic_features_with(df, fit, [])


def basic_features_with(df: DataFrame, fit: StudyFit, extra: list[str]) -> DataFrame:
    """Basic features with extra input columns (such as the label) carried along."""
    x = indicators(impute(df, fit))
    return x.select(
        "split", "passenger_id", *extra, "pclass", flag(F.col("sex") == "male").alias("sex_encoded"),
        "age", ((F.col("age") - fit.age_mean) / fit.age_sd).alias("age_scaled"), "sibsp", "parch",
        "fare", ((F.col("fare") - fit.fare_mean) / fit.fare_sd).alias("fare_scaled"),
        "has_cabin", "embarked_c", "embarked_q", "embarked_s", "pclass_norm",
    )


def extended_features(df: DataFrame, fit: StudyFit) -> DataFrame:
    """Basic features plus household, age flags, tiers, titles, decks, status, interactions, powers and tickets."""
    x = impute(df, fit)
    x = household(x)
    x = indicators(x)
    x = titles(x)
    x = x.withColumns({
        "fare_tier": fare_tier(fit), "deck": collapsed_deck(fit),
        "status": status_label(F.col("pclass"), F.col("title_group")),
        "female_or_child": flag((F.col("sex") == "female") | (F.col("age") < 12)),
        "name_length": F.length("name"),
    })
    x = x.withColumn("long_name", flag(F.col("name_length") > fit.name_q3))
    x = interactions(x)
    x = ticket_counts(x)
    x = one_hot(x, "family_class", FAMILY_CLASSES, "family")
    x = one_hot(x, "fare_tier", TIERS, "tier")
    x = one_hot(x, "title_group", GROUP_ORDER, "title")
    x = one_hot(x, "deck", tuple(fit.frequent_decks) + ("Rare",), "deck")
    x = one_hot(x, "status", STATUSES, "status")
    x = x.withColumns({
        "sex_encoded": flag(F.col("sex") == "male"),
        "age_scaled": (F.col("age") - fit.age_mean) / fit.age_sd,
        "fare_scaled": (F.col("fare") - fit.fare_mean) / fit.fare_sd,
        "fare_per_person": F.col("fare") / F.col("family_size"),
    })
    return x.select("split", "passenger_id", *extended_columns(fit))


def extended_columns(fit: StudyFit) -> list[str]:
    cols = list(BASIC_FEATURES)
    cols += ["family_size", "is_alone", "fare_per_person", "is_male"]
    cols += [n for n, _, _ in AGE_FLAGS]
    cols += [f"family_{c.lower()}" for c in FAMILY_CLASSES]
    cols += [f"tier_{t.lower()}" for t in TIERS]
    cols += [f"title_{g.lower()}" for g in GROUP_ORDER]
    cols += [f"deck_{d.lower()}" for d in tuple(fit.frequent_decks) + ("Rare",)]
    cols += [f"status_{s.lower()}" for s in STATUSES]
    cols += ["female_or_child", "name_length", "long_name", "age_class", "fpp_class", "fam_class",
             "child_female", "age_sq", "fare_sq", "age_log", "fare_log", "ticket_count", "shared_ticket"]
    return cols
