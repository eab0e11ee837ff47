"""Listing-price jobs over the ``listings`` table.

One row per short-let listing as exported, before any cast; ``price``
(nightly price, as text) is the label. The jobs cast every column to its
declared type without failing on junk, fill numeric gaps with column means
and category gaps with the most frequent joint combination, trim outliers
one column at a time, one-hot encode and scale the features, and fit a
random-forest regressor on a hash-keyed split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tabflow.functions.casts import cast_column
from tabflow.operators import columns as cols_ops
from tabflow.operators import features as feat
from tabflow.operators import impute, models, outliers
from tabflow.operators.quantiles import grouped_exact_quantiles
from tabflow.operators.split import keyed_split
from tabflow.plans import sql_parts
from tabflow.runtime import write_table
from tabflow.sources.tables import read_table

TABLE = "listings"
KEY = "id"
LABEL = "price"
SPLIT_SEED = 1234
FOREST_SEED = 1234
# Declared column types of the price job, in table order.
DECLARED_TYPES = {
    "id": DoubleType(),
    "name": StringType(),
    "host_id": DoubleType(),
    "host_name": StringType(),
    "neighbourhood_group": StringType(),
    "neighbourhood": StringType(),
    "latitude": FloatType(),
    "longitude": FloatType(),
    "room_type": StringType(),
    "price": IntegerType(),
    "minimum_nights": IntegerType(),
    "number_of_reviews": IntegerType(),
    "last_review": StringType(),
    "reviews_per_month": FloatType(),
    "calculated_host_listings_count": IntegerType(),
    "availability_365": IntegerType(),
}
# Numeric columns filled with their mean and trimmed, in trimming order.
NUMERIC = [
    "latitude",
    "longitude",
    "price",
    "minimum_nights",
    "number_of_reviews",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability_365",
]
# Category columns filled from the joint mode and one-hot encoded.
CATEGORICAL = ["neighbourhood_group", "neighbourhood", "room_type"]
NUMERIC_FEATURES = [c for c in NUMERIC if c != LABEL]
# Text columns cast to integers, whose failures are reported.
TEXT_TO_INT = ["price", "minimum_nights"]


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listings table."""
    return read_table(spark, data_dir, TABLE)


def typed_listings(df: DataFrame, keep_key: bool = False) -> DataFrame:
    """Cast every column to its declared type; junk becomes NULL.

    With ``keep_key`` the listing id stays an exact bigint (for hashing).
    """
    types = dict(DECLARED_TYPES)
    if keep_key:
        types.pop(KEY)
    return cols_ops.cast_columns(df, types)


def listing_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column cast to the declared types, junk turned into NULL."""
    return typed_listings(raw_listings(spark, data_dir))


def listing_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text-to-integer column: present raw values, failed casts, distinct
    failures and the smallest failed text; failed values go to a quarantine
    table with the listing id."""
    raw = raw_listings(spark, data_dir)
    failed = {
        c: F.col(c).isNotNull() & cast_column(F.col(c), StringType(), IntegerType()).isNull()
        for c in TEXT_TO_INT
    }
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.when(failed[c], F.col(c)).alias("raw_value"))
            for c in TEXT_TO_INT
        ]
    )
    quarantine = (
        raw.select(F.col(KEY), F.explode(cells).alias("cell"))
        .select(KEY, "cell.column_name", "cell.raw_value")
        .where(F.col("raw_value").isNotNull())
    )
    write_table(quarantine, "listing_cast_quarantine")
    aggs = []
    for i, c in enumerate(TEXT_TO_INT):
        bad = F.when(failed[c], F.col(c))
        aggs += [
            F.count(F.col(c)).alias(f"p{i}"),
            F.count(bad).alias(f"f{i}"),
            F.count_distinct(bad).alias(f"d{i}"),
            F.min(bad).alias(f"e{i}"),
        ]
    one = raw.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"p{i}").alias("present"),
            F.col(f"f{i}").alias("failed"),
            F.col(f"d{i}").alias("distinct_failed"),
            F.col(f"e{i}").alias("example"),
        )
        for i, c in enumerate(TEXT_TO_INT)
    ]
    return one.select(F.inline(F.array(*structs)))


def listing_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column after the declared casts, and how many the cast made."""
    raw = raw_listings(spark, data_dir)
    fields = raw.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        cast = cast_column(F.col(f.name), f.dataType, DECLARED_TYPES[f.name])
        aggs += [
            F.count_if(cast.isNull()).alias(f"n{i}"),
            F.count_if(cast.isNull() & F.col(f.name).isNotNull()).alias(f"c{i}"),
        ]
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").alias("nulls"),
            F.col(f"c{i}").alias("cast_nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return raw.agg(*aggs).select(F.inline(F.array(*structs)))


def listing_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric column the price job fills, skipping NULLs."""
    return impute.column_means(typed_listings(raw_listings(spark, data_dir)), NUMERIC)


def listing_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight numeric columns as double, NULLs filled with the column mean."""
    typed = typed_listings(raw_listings(spark, data_dir), keep_key=True)
    filled, _ = impute.impute_mean(typed, NUMERIC)
    return filled.select(KEY, *NUMERIC)


def listing_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per (district, neighbourhood, room type); NULL is its own group."""
    return impute.group_counts(raw_listings(spark, data_dir), CATEGORICAL, "listings")


def listing_joint_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent (district, neighbourhood, room type) combination."""
    return impute.joint_mode(raw_listings(spark, data_dir), CATEGORICAL, count_name="listings")


def listing_joint_mode_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joint mode counting only combinations without NULL."""
    return impute.joint_mode(
        raw_listings(spark, data_dir), CATEGORICAL, complete_only=True, count_name="listings"
    )


def listing_joint_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category NULLs filled from the joint mode; text is not normalised."""
    filled, _ = impute.impute_joint_mode(raw_listings(spark, data_dir), CATEGORICAL)
    return filled.select(KEY, *CATEGORICAL)


def listing_sequential_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-filled numeric columns trimmed one at a time, in order."""
    typed = typed_listings(raw_listings(spark, data_dir), keep_key=True)
    filled, _ = impute.impute_mean(typed, NUMERIC)
    trimmed, _ = outliers.remove_outliers_iqr(filled.select(KEY, *NUMERIC), NUMERIC)
    return trimmed


def listing_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, non-interpolated price percentiles per room type."""
    typed = typed_listings(raw_listings(spark, data_dir)).select("room_type", "price")
    probs = [0.01, 0.25, 0.5, 0.75, 0.95, 0.99]
    names = ["p01", "p25", "p50", "p75", "p95", "p99"]
    return grouped_exact_quantiles(typed, "price", "room_type", probs).filter("n > 0").select(
        F.col("g").alias("room_type"), "n", *[F.col("quantiles")[i].cast("int").alias(name) for i, name in enumerate(names)]
    )


def listing_price_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose cast price lies in [50, 500]."""
    typed = typed_listings(raw_listings(spark, data_dir), keep_key=True)
    return cols_ops.filter_range(typed, "price", 50, 500).select(KEY, "room_type", "price")


def price_rmse_group_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting price by its room type's mean price.

    The squared error around each group mean is the group's population
    variance times its size, so one grouped aggregation (partial, skew-proof)
    gives the answer without joining the means back to the rows.
    """
    typed = typed_listings(raw_listings(spark, data_dir)).where(F.col("price").isNotNull())
    return _rmse_row(typed)


def _rmse_row(typed: DataFrame) -> DataFrame:
    price = F.col("price").cast("double")
    per_group = typed.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(price).alias("v"),
        F.sum(price).alias("s"),
    )
    # Total squared error around the group means is sum(n * var_pop) per
    # group; the overall sum of squares adds the between-group part.
    return per_group.agg(
        F.sum("n").alias("rows"),
        F.sqrt(F.sum(F.col("n") * F.col("v")) / F.sum("n")).alias("rmse"),
        F.sqrt(
            (
                F.sum(F.col("n") * F.col("v"))
                + F.sum(F.col("s") * F.col("s") / F.col("n"))
                - F.sum("s") * F.sum("s") / F.sum("n")
            )
            / (F.sum("n") - 1)
        ).alias("label_stddev"),
    )


# --------------------------------------------------------- cleaning and model


def clean_listings(
    df: DataFrame,
    means: dict | None = None,
    mode: dict | None = None,
    trim: bool = True,
) -> tuple[DataFrame, dict]:
    """Cast, mean-fill, joint-mode-fill and (optionally) trim the listings.

    Keeps the bigint id, the three categories and the eight numeric columns
    as double. Fill values are learned from ``df`` unless given.
    """
    typed = typed_listings(df, keep_key=True).select(KEY, *CATEGORICAL, *NUMERIC)
    filled, fitted_means = impute.impute_mean(typed, NUMERIC, means)
    filled, fitted_mode = impute.impute_joint_mode(filled, CATEGORICAL, mode)
    state = {"means": fitted_means, "mode": fitted_mode, "fences": []}
    if trim:
        filled, fences = outliers.remove_outliers_iqr(filled, NUMERIC)
        state["fences"] = fences
    return filled, state


FILL_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("kind", StringType()),
        StructField("numeric_value", DoubleType()),
        StructField("text_value", StringType()),
    ]
)


def record_state(spark: SparkSession, state: dict, name: str) -> None:
    """Write the fill values and fences a cleaning used, for audit and reuse."""
    rows = [(c, "mean", v, None) for c, v in state["means"].items()]
    rows += [(c, "joint_mode", None, v) for c, v in state["mode"].items()]
    write_table(spark.createDataFrame(rows, FILL_SCHEMA), f"{name}_fills")
    write_table(outliers.fences_table(spark, state["fences"]), f"{name}_fences")


# Columns of the cleaned table, in the listings table's order.
CLEAN_COLUMNS = [c for c in DECLARED_TYPES if c == KEY or c in CATEGORICAL or c in NUMERIC]


def listing_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed, filled and trimmed table the price model trains on."""
    cleaned, state = clean_listings(raw_listings(spark, data_dir))
    record_state(spark, state, "listing_clean")
    return write_table(cleaned.select(*CLEAN_COLUMNS), "listing_clean_table")


def listing_price(
    df: DataFrame,
    *,
    fit_on: str = "all",
    split_seed: int = SPLIT_SEED,
    forest_seed: int = FOREST_SEED,
    write_outputs: bool = True,
) -> dict:
    """The listing-price workflow.

    ``fit_on="all"``: clean (cast, fill, trim) all rows, encode and scale,
    then split by the keyed md5 rule. ``fit_on="train"``: split first; means,
    joint mode, fences, category indices and scale factors come from
    training rows only; test rows get the training fills, are never trimmed,
    and unseen categories become all-zero vectors.
    """
    spark = df.sparkSession
    if fit_on == "train":
        labelled = keyed_split(df, KEY, split_seed)
        train_raw = labelled.where(F.col("split") == "train")
        test_raw = labelled.where(F.col("split") == "test")
        train, state = clean_listings(train_raw)
        test, _ = clean_listings(test_raw, state["means"], state["mode"], trim=False)
        if write_outputs:
            record_state(spark, state, "listing_fit_on_train")
        data = train.withColumn("split", F.lit("train")).unionByName(
            test.withColumn("split", F.lit("test"))
        )
        if write_outputs:
            data = write_table(data, "listing_fit_on_train_rows")
        invalid = "keep"
    else:
        cleaned, state = clean_listings(df)
        if write_outputs:
            record_state(spark, state, "listing_price")
            cleaned = write_table(cleaned, "listing_price_clean_table")
        data = keyed_split(cleaned, KEY, split_seed)
        invalid = "error"
    pipe = feat.feature_pipeline(NUMERIC_FEATURES, CATEGORICAL, "onehot", "_indexed", invalid)
    fit_rows = data.where(F.col("split") == "train") if fit_on == "train" else data
    feat.check_category_counts(fit_rows, CATEGORICAL)
    prep = pipe.fit(fit_rows)
    if write_outputs and fit_on == "train":
        models.save_model(prep, spark, "listing_preparation")
    prepared = prep.transform(data).select(KEY, LABEL, "split", "scaled_features")
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    forest = models.fit_forest_regressor(train, LABEL, "scaled_features", seed=forest_seed)
    predictions = models.predict_forest(forest, test).select(
        KEY, F.col(LABEL).cast("double").alias(LABEL), "prediction"
    )
    if write_outputs:
        models.save_model(forest, spark, "listing_forest")
        predictions = write_table(predictions, "listing_predictions")
    sizes = {r["split"]: r["count"] for r in prepared.groupBy("split").count().collect()}
    err = F.col(LABEL) - F.col("prediction")
    metrics = predictions.where(F.col(LABEL).isNotNull()).agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.stddev_samp(LABEL).alias("label_stddev"),
    ).select(
        "rmse",
        "label_stddev",
        F.lit(sizes.get("train", 0)).cast("bigint").alias("train_rows"),
        F.lit(sizes.get("test", 0)).cast("bigint").alias("test_rows"),
    )
    if write_outputs:
        metrics = write_table(metrics, "listing_metrics")
    names = feat.slot_names(
        NUMERIC_FEATURES, CATEGORICAL, feat.fitted_indexer(prep), "onehot", "_indexed", invalid
    )
    return {
        "forest": forest,
        "preparation": prep,
        "predictions": predictions,
        "metrics": metrics,
        "feature_names": names,
        "state": state,
    }


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the listing-price forest."""
    return listing_price(raw_listings(spark, data_dir))["metrics"]


def listing_price_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price model with every fill, fence, index and scale learned from training rows."""
    return listing_price(raw_listings(spark, data_dir), fit_on="train")["metrics"]


def listing_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the price forest (the forest is saved)."""
    return listing_price(raw_listings(spark, data_dir))["predictions"]


def listing_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the price forest by feature name."""
    run = listing_price(raw_listings(spark, data_dir), write_outputs=False)
    return models.forest_importances(run["forest"], run["feature_names"], spark)


def listing_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write scaled listing feature vectors with the price label and id."""
    cleaned, _ = clean_listings(raw_listings(spark, data_dir))
    pipe = feat.feature_pipeline(NUMERIC_FEATURES, CATEGORICAL, "onehot", "_indexed")
    prepared = pipe.fit(cleaned).transform(cleaned)
    table = prepared.select(
        KEY,
        F.col(LABEL).cast("double").alias("label"),
        feat.to_array("scaled_features").alias("features"),
    )
    return write_table(table, "listing_feature_table")


def one_hot_keep_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories learned on training rows applied to test rows; unseen or
    NULL values become all-zero vectors and every known category has a slot."""
    labelled = keyed_split(raw_listings(spark, data_dir), KEY, SPLIT_SEED)
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    feat.check_category_counts(train, CATEGORICAL)
    indexer = feat.string_indexer(CATEGORICAL, "_indexed", "keep").fit(train)
    idx = [c + "_indexed" for c in CATEGORICAL]
    enc = [c + "_encoded" for c in CATEGORICAL]
    encoder = feat.one_hot_encoder(idx, enc).fit(indexer.transform(train))
    out = encoder.transform(indexer.transform(test))
    return out.select(KEY, *[feat.to_array(c).alias(c) for c in enc])


# ------------------------------------------------- DuckDB reference queries

_TYPED = f"""SELECT id, name, host_id, host_name, neighbourhood_group, neighbourhood,
  latitude::FLOAT::DOUBLE AS latitude, longitude::FLOAT::DOUBLE AS longitude, room_type,
  {sql_parts.int_text('price')} AS price, {sql_parts.int_text('minimum_nights')} AS minimum_nights,
  number_of_reviews, last_review, reviews_per_month::FLOAT::DOUBLE AS reviews_per_month,
  calculated_host_listings_count, availability_365
FROM listings"""

LISTING_TYPED_COLUMNS_SQL = f"""
SELECT id::DOUBLE AS id, name, host_id::DOUBLE AS host_id, host_name, neighbourhood_group,
  neighbourhood, latitude::FLOAT AS latitude, longitude::FLOAT AS longitude, room_type,
  {sql_parts.int_text('price')} AS price, {sql_parts.int_text('minimum_nights')} AS minimum_nights,
  number_of_reviews, last_review, reviews_per_month::FLOAT AS reviews_per_month,
  calculated_host_listings_count, availability_365
FROM listings
"""

LISTING_COLUMN_MEANS_SQL = "SELECT " + ", ".join(
    f"avg({c}::DOUBLE) AS mean_{c}" for c in NUMERIC
) + f" FROM ({_TYPED})"

_FILLED = (
    f"SELECT id, neighbourhood_group, neighbourhood, room_type, "
    + ", ".join(f"coalesce(t.{c}::DOUBLE, m.{c}) AS {c}" for c in NUMERIC)
    + f" FROM ({_TYPED}) t, (SELECT "
    + ", ".join(f"avg({c}::DOUBLE) AS {c}" for c in NUMERIC)
    + f" FROM ({_TYPED})) m"
)

LISTING_MEAN_IMPUTE_SQL = f"SELECT id, {', '.join(NUMERIC)} FROM ({_FILLED})"

_LTRIM_CTES, _LTRIM_LAST = sql_parts.sequential_trim("base", NUMERIC)
LISTING_SEQUENTIAL_TRIM_SQL = (
    f"WITH base AS (SELECT id, {', '.join(NUMERIC)} FROM ({_FILLED})){_LTRIM_CTES} "
    f"SELECT * FROM {_LTRIM_LAST}"
)

LISTING_NULL_COUNTS_SQL = sql_parts.union_all(
    [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE t.{c} IS NULL)::BIGINT AS nulls, "
        f"count(*) FILTER (WHERE t.{c} IS NULL AND r.{c} IS NOT NULL)::BIGINT AS cast_nulls "
        f"FROM ({_TYPED}) t POSITIONAL JOIN listings r"
        for c in DECLARED_TYPES
    ]
)

LISTING_CATEGORY_COUNTS_SQL = """
SELECT neighbourhood_group, neighbourhood, room_type, count(*)::BIGINT AS listings
FROM listings GROUP BY ALL
"""

LISTING_JOINT_MODE_SQL = """
SELECT neighbourhood_group, neighbourhood, room_type, count(*)::BIGINT AS listings
FROM listings GROUP BY ALL
ORDER BY listings DESC, neighbourhood_group NULLS LAST, neighbourhood NULLS LAST, room_type NULLS LAST
LIMIT 1
"""

LISTING_JOINT_MODE_COMPLETE_SQL = """
SELECT neighbourhood_group, neighbourhood, room_type, count(*)::BIGINT AS listings
FROM listings
WHERE neighbourhood_group IS NOT NULL AND neighbourhood IS NOT NULL AND room_type IS NOT NULL
GROUP BY ALL
ORDER BY listings DESC, neighbourhood_group, neighbourhood, room_type
LIMIT 1
"""

LISTING_JOINT_MODE_FILL_SQL = f"""
WITH m AS ({LISTING_JOINT_MODE_SQL})
SELECT l.id, coalesce(l.neighbourhood_group, m.neighbourhood_group) AS neighbourhood_group,
  coalesce(l.neighbourhood, m.neighbourhood) AS neighbourhood,
  coalesce(l.room_type, m.room_type) AS room_type
FROM listings l, m
"""

LISTING_PRICE_RANGE_ROWS_SQL = f"""
SELECT id, room_type, price FROM ({_TYPED}) WHERE price BETWEEN 50 AND 500
"""

LISTING_PRICE_PERCENTILES_SQL = f"""
SELECT room_type, count(price)::BIGINT AS n,
  quantile_disc(price, 0.01)::INTEGER AS p01, quantile_disc(price, 0.25)::INTEGER AS p25,
  quantile_disc(price, 0.5)::INTEGER AS p50, quantile_disc(price, 0.75)::INTEGER AS p75,
  quantile_disc(price, 0.95)::INTEGER AS p95, quantile_disc(price, 0.99)::INTEGER AS p99
FROM ({_TYPED}) WHERE price IS NOT NULL GROUP BY room_type
"""

PRICE_RMSE_GROUP_BASELINE_SQL = f"""
WITH p AS (SELECT price::DOUBLE AS price, avg(price::DOUBLE) OVER (PARTITION BY room_type) AS prediction
           FROM ({_TYPED}) WHERE price IS NOT NULL)
SELECT count(*)::BIGINT AS rows, sqrt(avg((price - prediction) ^ 2)) AS rmse,
  stddev_samp(price) AS label_stddev
FROM p
"""

LISTING_CAST_FAILURES_SQL = sql_parts.union_all(
    [
        f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS present,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {sql_parts.int_text(c)} IS NULL)::BIGINT AS failed,
  count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND {sql_parts.int_text(c)} IS NULL)::BIGINT
    AS distinct_failed,
  min({c}) FILTER (WHERE {c} IS NOT NULL AND {sql_parts.int_text(c)} IS NULL) AS example
FROM listings"""
        for c in TEXT_TO_INT
    ]
)

_CLEAN_BASE = f"""SELECT f.id,
  coalesce(f.neighbourhood_group, m.neighbourhood_group) AS neighbourhood_group,
  coalesce(f.neighbourhood, m.neighbourhood) AS neighbourhood, f.latitude, f.longitude,
  coalesce(f.room_type, m.room_type) AS room_type,
  {', '.join('f.' + c for c in NUMERIC if c not in ('latitude', 'longitude'))}
FROM ({_FILLED}) f, ({LISTING_JOINT_MODE_SQL}) m"""
_CTRIM_CTES, _CTRIM_LAST = sql_parts.sequential_trim("base", NUMERIC)
LISTING_CLEAN_TABLE_SQL = (
    f"WITH base AS ({_CLEAN_BASE}){_CTRIM_CTES} SELECT {', '.join(CLEAN_COLUMNS)} FROM {_CTRIM_LAST}"
)


# ------------------------------------------------------- host concentration

TOP_HOSTS = 20


def listing_host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hosts holding the most listings, with their share of all listing rows.

    A top-k report (the limit is the feature): one host can hold a large
    share of the table, which is the skew every per-host job must absorb.
    The per-host counts aggregate partially before the shuffle, so the hot
    host costs one partial row per task; the top k is chosen without a full
    sort. Ties go to the smaller host id; repeated rows count each time.
    """
    raw = raw_listings(spark, data_dir)
    total = raw.count()
    per_host = raw.groupBy("host_id").agg(F.count(F.lit(1)).alias("listings"))
    top = per_host.orderBy(F.col("listings").desc(), F.col("host_id").asc_nulls_last()).limit(TOP_HOSTS)
    return top.select(
        "host_id",
        "listings",
        (F.col("listings") / F.lit(float(total) if total else None)).alias("share"),
    )


LISTING_HOST_CONCENTRATION_SQL = f"""
SELECT host_id, count(*)::BIGINT AS listings,
  count(*) / (SELECT count(*) FROM listings)::DOUBLE AS share
FROM listings GROUP BY host_id
ORDER BY listings DESC, host_id NULLS LAST LIMIT {TOP_HOSTS}
"""


# ---------------------------------------------------------- review recency

# Last-review dates are stored as year-month-day text, some as month/day/year.
REVIEW_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy"]


def review_date(text: Column) -> Column:
    """Last-review date from text in either stored format; NULL when neither fits."""
    return F.coalesce(*[F.to_date(F.try_to_timestamp(text, F.lit(fmt))) for fmt in REVIEW_FORMATS])


def listing_review_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and their mean price per whole year since the last review.

    Years count back from the newest review date in the table (learned with
    one aggregation and applied as a literal). Listings without a review, or
    with a date in neither stored format, form the NULL band. Prices are
    cast as in the typed table; repeated rows count each time.
    """
    typed = typed_listings(raw_listings(spark, data_dir), keep_key=True).select(
        review_date(F.col("last_review")).alias("reviewed"), "price"
    )
    newest = typed.agg(F.max("reviewed")).first()[0]
    years = F.floor(F.datediff(F.lit(newest), F.col("reviewed")) / F.lit(365.25)).cast("int")
    return typed.groupBy(years.alias("years_since_review")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price").alias("priced"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
    )


LISTING_REVIEW_RECENCY_SQL = f"""
WITH t AS (
  SELECT coalesce(try_strptime(last_review, '%Y-%m-%d'), try_strptime(last_review, '%m/%d/%Y'))::DATE
           AS reviewed,
         {sql_parts.int_text('price')} AS price
  FROM listings)
SELECT floor(datediff('day', reviewed, (SELECT max(reviewed) FROM t)) / 365.25)::INTEGER
         AS years_since_review,
  count(*)::BIGINT AS listings, count(price)::BIGINT AS priced, avg(price::DOUBLE) AS mean_price
FROM t GROUP BY 1
"""
