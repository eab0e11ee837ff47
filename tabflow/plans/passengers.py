"""Passenger-survival jobs over the ``passengers`` table.

One row per passenger on a ship's manifest; ``survived`` is the label. The
jobs count gaps, drop passengers missing a required value, fill age with the
median and the free-text columns with ``Unknown``, cap the fare's upper
tail, one-hot encode sex and port, scale, and fit a logistic model on a
hash-keyed split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tabflow.operators import columns as cols_ops
from tabflow.operators import features as feat
from tabflow.operators import impute
from tabflow.operators import metrics as met
from tabflow.operators import models, outliers, profile
from tabflow.operators.quantiles import exact_quantiles
from tabflow.operators.split import keyed_split, random_split_label
from tabflow.plans import sql_parts
from tabflow.runtime import write_table
from tabflow.sources.tables import read_table

TABLE = "passengers"
KEY = "passenger_id"
LABEL = "survived"
SPLIT_SEED = 42
RENAMES = {"home_dest": "destination"}
DROPPED = ["body"]
# Columns a passenger must have (not NULL, not NaN) to be kept.
REQUIRED = ["pclass", "survived", "name", "sex", "sibsp", "parch", "ticket", "fare", "embarked"]
# Free-text columns whose gaps are filled with a constant.
CONSTANT_FILLS = {"cabin": "Unknown", "boat": "Unknown", "destination": "Unknown"}
NUMERIC_FEATURES = ["pclass", "age", "sibsp", "parch", "fare"]
CATEGORICAL = ["sex", "embarked"]
FARE_CAP_QUANTILE = 0.95
MEDIAN_RELATIVE_ERROR = 0.001


def raw_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw passengers table."""
    return read_table(spark, data_dir, TABLE)


def renamed(df: DataFrame) -> DataFrame:
    """``home_dest`` renamed ``destination`` and ``body`` dropped."""
    return cols_ops.drop_columns(cols_ops.rename_columns(df, RENAMES), DROPPED)


def complete_rows(df: DataFrame) -> DataFrame:
    """Passengers with every required value present (empty text counts as present)."""
    return cols_ops.drop_missing(df, REQUIRED)


def fare_cap(df: DataFrame) -> tuple[int, float | None]:
    """Exact 95th percentile of fare (rank ceil(0.95 n)) and the fare count."""
    n, vals = exact_quantiles(df, ["fare"], [FARE_CAP_QUANTILE])["fare"]
    return n, vals[0]


def clean_passengers(
    df: DataFrame,
    median_age: float | None = None,
    cap: float | None = None,
    median_relative_error: float = MEDIAN_RELATIVE_ERROR,
) -> tuple[DataFrame, dict]:
    """Rename, drop incomplete rows, fill age and text gaps, cap the fare.

    The median (approximate at ``median_relative_error``, exact lower
    median at 0) and the cap are learned from ``df`` unless given.
    """
    kept = complete_rows(renamed(df))
    filled, medians = impute.impute_median(
        kept, ["age"], median_relative_error, None if median_age is None else {"age": median_age}
    )
    filled = impute.fill_constants(filled, CONSTANT_FILLS)
    if cap is None:
        _, cap = fare_cap(kept)
    capped, cap = outliers.cap_at_quantile(filled, "fare", cap=cap, as_type="float")
    return capped, {"median_age": medians.get("age"), "fare_cap": cap}


# ------------------------------------------------------------ simple views


def passenger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 passengers by id, all columns unchanged."""
    return cols_ops.preview(raw_passengers(spark, data_dir), 20, [KEY])


def passenger_selected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns used to plot age and fare against survival."""
    return cols_ops.select_columns(raw_passengers(spark, data_dir), ["survived", "age", "fare"])


def passenger_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``home_dest`` renamed ``destination``, ``body`` dropped, all else unchanged."""
    return renamed(raw_passengers(spark, data_dir))


def passenger_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-NULL count of every column."""
    return cols_ops.column_catalog(raw_passengers(spark, data_dir))


def passenger_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column in one row, with ``home_dest`` named ``destination``."""
    df = cols_ops.rename_columns(raw_passengers(spark, data_dir), RENAMES)
    return profile.null_counts(df)


def passenger_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with every required value present: id and the required columns."""
    return complete_rows(raw_passengers(spark, data_dir)).select(KEY, *REQUIRED)


def passenger_constant_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cabin, boat and destination replaced with ``Unknown``."""
    df = cols_ops.rename_columns(raw_passengers(spark, data_dir), RENAMES)
    return impute.fill_constants(df, CONSTANT_FILLS).select(KEY, "cabin", "boat", "destination")


def passenger_median_age_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages of complete passengers filled with an approximate median."""
    kept = complete_rows(raw_passengers(spark, data_dir))
    filled, _ = impute.impute_median(kept, ["age"], MEDIAN_RELATIVE_ERROR)
    return filled.select(KEY, "age")


def passenger_fare_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 95th fare percentile among complete passengers: the survival job's cap."""
    n, cap = fare_cap(complete_rows(raw_passengers(spark, data_dir)))
    schema = StructType([StructField("n", LongType()), StructField("p95", DoubleType())])
    return spark.createDataFrame([(n, cap)], schema)


def passenger_fare_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passenger's fare capped at that percentile (NULL kept, NaN capped)."""
    raw = raw_passengers(spark, data_dir)
    _, cap = fare_cap(complete_rows(raw))
    capped, _ = outliers.cap_at_quantile(raw, "fare", cap=cap, as_type="float")
    return capped.select(KEY, "fare")


def passenger_fare_cap_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same cap applied through a user's scalar function closing over it."""
    raw = raw_passengers(spark, data_dir)
    _, cap = fare_cap(complete_rows(raw))

    def cap_fare(x: float) -> float:
        return min(x, cap)

    return cols_ops.map_column(raw, "fare", cap_fare, "float").select(KEY, "fare")


def passenger_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table: required values present, gaps filled, fare capped.

    The age fill here is the exact lower median of present ages.
    """
    cleaned, _ = clean_passengers(raw_passengers(spark, data_dir), median_relative_error=0.0)
    return write_table(cleaned, "passenger_clean_table")


def passenger_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column before and after the survival job's cleaning."""
    before = cols_ops.rename_columns(raw_passengers(spark, data_dir), RENAMES).drop(*DROPPED)
    after, _ = clean_passengers(raw_passengers(spark, data_dir), median_relative_error=0.0)
    nb = profile.null_count_rows(before)
    na = profile.null_count_rows(after)
    rows_before = before.count()
    rows_after = after.count()
    return (
        nb.withColumnRenamed("nulls", "nulls_before")
        .join(
            na.withColumnRenamed("nulls", "nulls_after"),
            on="column_name",
            how="left",
        )
        .select(
            "column_name",
            "nulls_before",
            F.coalesce("nulls_after", F.lit(0)).cast("bigint").alias("nulls_after"),
            F.lit(rows_before).cast("bigint").alias("rows_before"),
            F.lit(rows_after).cast("bigint").alias("rows_after"),
        )
    )


def passenger_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded (42) random 80/20 split, repeatable for the same partitioning."""
    return random_split_label(raw_passengers(spark, data_dir), (0.8, 0.2), SPLIT_SEED).select(
        KEY, "split"
    )


def passenger_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of age and fare by survival, before the cap."""
    kept = complete_rows(renamed(raw_passengers(spark, data_dir)))
    filled, _ = impute.impute_median(kept, ["age"], 0.0)
    stats = profile.boxplot_stats(filled, ["age", "fare"], by=LABEL)
    return stats.select(
        "column_name",
        F.col("group").cast("int").alias("survived"),
        "n",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "outliers_low",
        "outliers_high",
    )


# ------------------------------------------------------------------ features


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and port of complete passengers as indices and one-hot arrays (n - 1 slots)."""
    kept = complete_rows(raw_passengers(spark, data_dir))
    indexed, _ = feat.string_index(kept, CATEGORICAL, "_index")
    encoded, _ = feat.one_hot(indexed, ["sex_index", "embarked_index"])
    return encoded.select(
        KEY,
        "sex_index",
        "embarked_index",
        feat.to_array("sex_index_encoded").alias("sex_encoded"),
        feat.to_array("embarked_index_encoded").alias("embarked_encoded"),
    )


def assembled_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Cleaned passengers with their assembled feature vector and slot names."""
    cleaned, _ = clean_passengers(raw_passengers(spark, data_dir), median_relative_error=0.0)
    indexed, indexer = feat.string_index(cleaned, CATEGORICAL, "_index")
    encoded, _ = feat.one_hot(
        indexed, ["sex_index", "embarked_index"], ["sex_encoded", "embarked_encoded"]
    )
    inputs = NUMERIC_FEATURES + ["sex_encoded", "embarked_encoded"]
    assembled = feat.assemble_features(encoded, inputs, "features")
    names = feat.slot_names(NUMERIC_FEATURES, CATEGORICAL, indexer, "onehot")
    return assembled, names


def feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survival job's feature vector as an array, with the name of each slot."""
    assembled, names = assembled_features(spark, data_dir)
    return assembled.select(
        KEY,
        feat.to_array("features").alias("features"),
        F.array(*[F.lit(n) for n in names]).alias("feature_names"),
    )


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot divided by its sample deviation, not centred (0 for a constant slot)."""
    assembled, _ = assembled_features(spark, data_dir)
    scaled, _ = feat.standard_scale(assembled, "features", "scaled_features")
    return scaled.select(KEY, feat.to_array("scaled_features").alias("scaled_features"))


# ------------------------------------------------------------------ the model

METRIC_COLUMNS = ["auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]


def passenger_survival(
    df: DataFrame,
    *,
    fit_on: str = "all",
    split_seed: int = SPLIT_SEED,
    write_outputs: bool = True,
) -> dict:
    """The passenger-survival workflow.

    ``fit_on="all"``: clean all rows (median, cap), encode and scale, then
    split by the keyed md5 rule. ``fit_on="train"``: split after the
    required-column drop; median, cap, encoders and scaler come from the
    training rows; unseen test categories become all-zero vectors.
    """
    spark = df.sparkSession
    if write_outputs:
        write_table(profile.null_count_rows(renamed(df)), "passenger_nulls_before_cleaning")
    invalid = "error"
    if fit_on == "train":
        labelled = keyed_split(complete_rows(renamed(df)), KEY, split_seed)
        train_raw = labelled.where(F.col("split") == "train")
        test_raw = labelled.where(F.col("split") == "test")
        train, state = clean_passengers(train_raw)
        test, _ = clean_passengers(test_raw, state["median_age"], state["fare_cap"])
        data = train.unionByName(test)
        invalid = "keep"
        if write_outputs:
            schema = StructType(
                [StructField("median_age", DoubleType()), StructField("fare_cap", DoubleType())]
            )
            write_table(
                spark.createDataFrame([(state["median_age"], state["fare_cap"])], schema),
                "passenger_fit_on_train_fills",
            )
    else:
        cleaned, state = clean_passengers(df)
        data = keyed_split(cleaned, KEY, split_seed)
    if write_outputs:
        # Several passes follow; the raw table is cleaned once for all of them.
        data = write_table(data, "passenger_clean_rows")
    pipe = feat.feature_pipeline(NUMERIC_FEATURES, CATEGORICAL, "onehot", "_index", invalid)
    fit_rows = data.where(F.col("split") == "train") if fit_on == "train" else data
    feat.check_category_counts(fit_rows, CATEGORICAL)
    prep = pipe.fit(fit_rows)
    if write_outputs and fit_on == "train":
        models.save_model(prep, spark, "passenger_preparation")
    prepared = prep.transform(data)
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    model = models.fit_logistic(train, LABEL, "scaled_features")
    keep = [KEY, LABEL, "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
    keep += ["cabin", "boat", "destination"]
    scored = models.predict_logistic(model, test).select(
        *keep, F.col("p_positive").alias("probability"), "prediction"
    )
    if write_outputs:
        scored = write_table(scored, "passenger_predictions")
    quality = met.classification_metrics(scored, LABEL, "prediction", "probability")
    sizes = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    report = quality.select(
        *METRIC_COLUMNS,
        F.lit(sizes.get("train", 0)).cast("bigint").alias("train_rows"),
        F.lit(sizes.get("test", 0)).cast("bigint").alias("test_rows"),
    )
    if write_outputs:
        report = write_table(report, "passenger_metrics")
    names = feat.slot_names(
        NUMERIC_FEATURES, CATEGORICAL, feat.fitted_indexer(prep), "onehot", "_index", invalid
    )
    return {
        "model": model,
        "preparation": prep,
        "predictions": scored,
        "metrics": report,
        "feature_names": names,
        "state": state,
    }


def passenger_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout quality of the survival logistic model."""
    return passenger_survival(raw_passengers(spark, data_dir))["metrics"]


def passenger_survival_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survival model with all preparation learned from training rows only."""
    return passenger_survival(raw_passengers(spark, data_dir), fit_on="train")["metrics"]


def survival_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients per scaled feature slot; the model is saved."""
    run = passenger_survival(raw_passengers(spark, data_dir), write_outputs=False)
    models.save_model(run["model"], spark, "passenger_logistic_model")
    return models.logistic_coefficients(run["model"], run["feature_names"], spark)


def passenger_survival_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test passengers scored by the fitted model: probability and predicted class."""
    run = passenger_survival(raw_passengers(spark, data_dir))
    return run["predictions"].select(KEY, LABEL, "probability", "prediction")


# ------------------------------------------------------- fixed-rule metrics


def fixed_rule_scores(df: DataFrame) -> DataFrame:
    """A fixed score for checking metric code: 0.9 for 'female' else 0.3,
    minus 0.1 per class step; predicted positive above 0.5."""
    score = F.coalesce(
        F.when(F.col("sex") == "female", F.lit(0.9)), F.lit(0.3)
    ) - F.lit(0.1) * (F.col("pclass") - 1)
    return df.select(
        score.alias("score"),
        F.col(LABEL).alias("label"),
        F.when(score > 0.5, 1).otherwise(0).alias("prediction"),
    )


def classification_metrics_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five classification metrics over the fixed-rule scores."""
    scored = fixed_rule_scores(raw_passengers(spark, data_dir))
    return met.classification_metrics(scored, "label", "prediction", "score")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (label, predicted class) of the fixed-rule scores."""
    scored = fixed_rule_scores(raw_passengers(spark, data_dir))
    return met.confusion_counts(scored, "label", "prediction")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1, support and weight per class of the fixed-rule scores."""
    scored = fixed_rule_scores(raw_passengers(spark, data_dir))
    per = met.per_class_metrics(met.confusion_counts(scored, "label", "prediction"))
    return per.select(
        F.col("cls").cast("int").alias("class_label"),
        F.col("support").cast("bigint").alias("support"),
        "weight",
        "precision",
        "recall",
        "f1",
    )


# ------------------------------------------------- DuckDB reference queries

_COMPLETE = (
    "SELECT * FROM passengers WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED)
    + " AND NOT isnan(fare)"
)

PASSENGER_CONSTANT_FILL_SQL = """
SELECT passenger_id, coalesce(cabin, 'Unknown') AS cabin, coalesce(boat, 'Unknown') AS boat,
  coalesce(home_dest, 'Unknown') AS destination
FROM passengers
"""

PASSENGER_PREVIEW_SQL = "SELECT * FROM passengers ORDER BY passenger_id LIMIT 20"

PASSENGER_SELECTED_COLUMNS_SQL = "SELECT survived, age, fare FROM passengers"

PASSENGER_RENAMED_COLUMNS_SQL = """
SELECT passenger_id, pclass, survived, name, sex, age, sibsp, parch, ticket, fare, cabin,
  embarked, boat, home_dest AS destination
FROM passengers
"""

PASSENGER_NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS {'destination' if c == 'home_dest' else c}"
    for c in [
        "passenger_id", "pclass", "survived", "name", "sex", "age", "sibsp", "parch",
        "ticket", "fare", "cabin", "embarked", "boat", "body", "home_dest",
    ]
) + " FROM passengers"

PASSENGER_COMPLETE_ROWS_SQL = f"SELECT passenger_id, {', '.join(REQUIRED)} FROM ({_COMPLETE})"

PASSENGER_FARE_PERCENTILE_SQL = f"""
SELECT count(fare)::BIGINT AS n, quantile_disc(fare, 0.95) AS p95 FROM ({_COMPLETE})
"""

PASSENGER_FARE_CAP_SQL = f"""
WITH c AS (SELECT quantile_disc(fare, 0.95) AS cap FROM ({_COMPLETE}))
SELECT passenger_id,
  (CASE WHEN fare IS NULL THEN NULL WHEN isnan(fare) OR fare > cap THEN cap ELSE fare END)::FLOAT
    AS fare
FROM passengers, c
"""

PASSENGER_CLEAN_TABLE_SQL = f"""
WITH k AS ({_COMPLETE}),
s AS (SELECT quantile_disc(age, 0.5) FILTER (WHERE NOT isnan(age)) AS median_age,
             quantile_disc(fare, 0.95) AS cap FROM k)
SELECT passenger_id, pclass, survived, name, sex,
  CASE WHEN age IS NULL OR isnan(age) THEN median_age ELSE age END AS age,
  sibsp, parch, ticket,
  (CASE WHEN fare > cap THEN cap ELSE fare END)::FLOAT AS fare,
  coalesce(cabin, 'Unknown') AS cabin, embarked, coalesce(boat, 'Unknown') AS boat,
  coalesce(home_dest, 'Unknown') AS destination
FROM k, s
"""

_FIXED = """
SELECT survived AS label,
  CASE WHEN sex = 'female' THEN 0.9 ELSE 0.3 END - 0.1 * (pclass - 1) AS score,
  CASE WHEN CASE WHEN sex = 'female' THEN 0.9 ELSE 0.3 END - 0.1 * (pclass - 1) > 0.5
       THEN 1 ELSE 0 END AS prediction
FROM passengers
"""

CONFUSION_COUNTS_SQL = f"""
SELECT label, prediction, count(*)::BIGINT AS rows FROM ({_FIXED}) GROUP BY ALL
"""

PER_CLASS_METRICS_SQL = f"""
WITH f AS ({_FIXED}),
c AS (SELECT l.v AS class_label,
        count(*) FILTER (WHERE f.label = l.v) AS support,
        count(*) FILTER (WHERE f.prediction = l.v) AS predicted,
        count(*) FILTER (WHERE f.label = l.v AND f.prediction = l.v) AS tp,
        count(*) AS total
      FROM f, (SELECT DISTINCT label AS v FROM f) l GROUP BY l.v),
p AS (SELECT class_label, support::BIGINT AS support, support / total AS weight,
        CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
        CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM c)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
               ELSE 0 END AS f1
FROM p
"""

CLASSIFICATION_METRICS_FIXED_SCORE_SQL = f"""
WITH f AS ({_FIXED}),
s AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM f GROUP BY score),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                                AND 1 PRECEDING), 0) AS neg_below FROM s),
auc AS (SELECT CASE WHEN sum(pos) = 0 THEN 0.0 WHEN sum(neg) = 0 THEN 1.0
                    ELSE sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM r),
m AS ({PER_CLASS_METRICS_SQL})
SELECT (SELECT auc FROM auc) AS auc,
  sum(weight * recall) AS accuracy,
  sum(weight * precision) AS weighted_precision,
  sum(weight * recall) AS weighted_recall,
  sum(weight * f1) AS weighted_f1
FROM m
"""

_AGE_FILLED = f"""SELECT k.*, CASE WHEN age IS NULL OR isnan(age) THEN s.m ELSE age END AS age_filled
FROM ({_COMPLETE}) k,
     (SELECT quantile_disc(age, 0.5) FILTER (WHERE NOT isnan(age)) AS m FROM ({_COMPLETE})) s"""

PASSENGER_BOXPLOT_STATS_SQL = "WITH v AS (" + sql_parts.union_all(
    [
        f"SELECT '{name}' AS column_name, survived, {expr}::DOUBLE AS x FROM ({_AGE_FILLED}) "
        f"WHERE {expr} IS NOT NULL AND NOT isnan({expr})"
        for name, expr in [("age", "age_filled"), ("fare", "fare")]
    ]
) + """),
q AS (SELECT column_name, survived, count(*)::BIGINT AS n, quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY ALL)
SELECT q.column_name, q.survived, n, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1))::BIGINT AS outliers_low,
  count(*) FILTER (WHERE x > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers_high
FROM q JOIN v USING (column_name, survived)
GROUP BY q.column_name, q.survived, n, q1, median, q3
"""

# (column, Spark type name) of the passengers table, in table order.
PASSENGER_SCHEMA = [
    ("passenger_id", "bigint"), ("pclass", "int"), ("survived", "int"), ("name", "string"),
    ("sex", "string"), ("age", "double"), ("sibsp", "int"), ("parch", "int"),
    ("ticket", "string"), ("fare", "double"), ("cabin", "string"), ("embarked", "string"),
    ("boat", "string"), ("body", "int"), ("home_dest", "string"),
]

PASSENGER_COLUMN_CATALOG_SQL = sql_parts.union_all(
    [
        f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, '{t}' AS data_type, "
        f"count({c})::BIGINT AS non_null FROM passengers"
        for i, (c, t) in enumerate(PASSENGER_SCHEMA)
    ]
)

PASSENGER_FILL_REPORT_SQL = sql_parts.union_all(
    [
        f"SELECT '{'destination' if c == 'home_dest' else c}' AS column_name, "
        f"(SELECT count(*) FROM passengers WHERE {c} IS NULL)::BIGINT AS nulls_before, "
        f"0::BIGINT AS nulls_after, (SELECT count(*) FROM passengers)::BIGINT AS rows_before, "
        f"(SELECT count(*) FROM ({_COMPLETE}))::BIGINT AS rows_after"
        for c, _ in PASSENGER_SCHEMA
        if c != "body"
    ]
)
