"""Campaign-response jobs over the ``campaign_contacts`` table.

The contacts table holds one row per contacted customer of a retail
campaign; ``Response`` (1 when the offer was accepted) is the label. These
jobs profile the table, require a present income, trim outliers, encode the
two categories, scale the features, fit a logistic model on a reproducible
hash-keyed split and report holdout quality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabflow.operators import columns as cols_ops
from tabflow.operators import features as feat
from tabflow.operators import metrics as met
from tabflow.operators import models
from tabflow.operators import outliers
from tabflow.operators import profile
from tabflow.operators.quantiles import approx_quantiles
from tabflow.operators.split import keyed_split
from tabflow.plans import sql_parts
from tabflow.runtime import write_table
from tabflow.sources.tables import read_table

TABLE = "campaign_contacts"
KEY = "ID"
LABEL = "Response"
SPLIT_SEED = 1234
# Constant columns dropped before modelling; the identifier ID is kept aside
# for the keyed split and for tracing rows.
CONSTANT_COLUMNS = ["Z_CostContact", "Z_Revenue"]
CATEGORICAL = ["Education", "Marital_Status"]
SPEND = [
    "MntWines",
    "MntFruits",
    "MntMeatProducts",
    "MntFishProducts",
    "MntSweetProducts",
    "MntGoldProds",
]
PURCHASES = [
    "NumDealsPurchases",
    "NumWebPurchases",
    "NumCatalogPurchases",
    "NumStorePurchases",
    "NumWebVisitsMonth",
]
# The sixteen numeric features trimmed for outliers, in trimming order.
TRIMMED = ["Year_Birth", "Income", "Kidhome", "Teenhome", "Recency"] + SPEND + PURCHASES
# Numeric model features, in vector order.
NUMERIC_FEATURES = TRIMMED + ["Complain"]

def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw contacts table."""
    return read_table(spark, data_dir, TABLE)


def with_income(df: DataFrame) -> DataFrame:
    """Contacts whose Income is neither NULL nor NaN."""
    return cols_ops.present_rows(df, "Income")


def total_spend(df: DataFrame) -> DataFrame:
    """Add ``spend``, the sum of the six product-line spend columns."""
    total = F.lit(0)
    for c in SPEND:
        total = total + F.col(c)
    return df.withColumn("spend", total)


# ---------------------------------------------------------------- inspection


def campaign_income_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts whose income is NULL (NaN is not missing here), for inspection."""
    df = contacts(spark, data_dir)
    return cols_ops.null_rows(df, "Income").select(
        "ID", "Education", "Marital_Status", "Income", "Response"
    )


def campaign_income_present_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts kept and dropped by requiring a present income."""
    df = contacts(spark, data_dir)
    present = ~(F.col("Income").isNull() | F.isnan("Income"))
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(present).alias("present"),
        F.count_if(~present).alias("missing"),
    )


def campaign_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns only, in schema order, without the identifier."""
    return cols_ops.select_numeric(contacts(spark, data_dir), exclude=[KEY])


def campaign_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table: income required, constant columns dropped, ID kept."""
    df = cols_ops.drop_columns(with_income(contacts(spark, data_dir)), CONSTANT_COLUMNS)
    return write_table(df, "campaign_clean_table")


# ------------------------------------------------------------------ profiling


def campaign_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column."""
    return profile.describe(contacts(spark, data_dir))


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics for every column; approximate quartiles and text min/max."""
    return profile.summary(contacts(spark, data_dir), relative_error=1e-4)


def campaign_approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (relative error 0.01) of the sixteen trimmed columns."""
    q = approx_quantiles(contacts(spark, data_dir), TRIMMED, [0.25, 0.75], 0.01)
    return q.select(
        "column_name",
        F.col("quantiles")[0].alias("q1"),
        F.col("quantiles")[1].alias("q3"),
        "n",
    )


def campaign_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the sixteen feature columns on the raw table."""
    stats = profile.boxplot_stats(contacts(spark, data_dir), TRIMMED)
    return stats.drop("group")


def campaign_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one profiling row per column: type, NULLs, distinct values,
    statistics, exact quartiles and outlier counts."""
    return write_table(profile.profile_report(contacts(spark, data_dir)), "campaign_profile_report")


# ------------------------------------------------------------------- outliers


def campaign_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 1.5 IQR fences of the sixteen columns, from the same rows."""
    df = with_income(contacts(spark, data_dir))
    fences = outliers.iqr_fences(df, TRIMMED, k=1.5)
    return outliers.fences_table(spark, fences).select("column_name", "q1", "q3", "lower", "upper")


def campaign_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows outside any column's one-pass fences, naming the offending columns."""
    df = with_income(contacts(spark, data_dir))
    fences = outliers.iqr_fences(df, TRIMMED, k=1.5)
    flagged = df.select(F.col("ID"), outliers.outlier_columns(fences).alias("outlier_columns"))
    return flagged.withColumn("n_outliers", F.size("outlier_columns")).where(
        F.col("n_outliers") > 0
    )


def campaign_sequential_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the sixteen columns one at a time, each on the rows left so far.

    The fences are recorded, in order, as a table next to the result.
    """
    df = with_income(contacts(spark, data_dir))
    trimmed, fences = outliers.remove_outliers_iqr(df, TRIMMED, k=1.5)
    write_table(outliers.fences_table(spark, fences), "campaign_trim_fences")
    return trimmed


def trim_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and responders left by trimming income and spend in either order,
    and with one-pass fences."""
    df = total_spend(with_income(contacts(spark, data_dir))).select("Income", "spend", "Response")
    plans = {
        "income_then_spend": outliers.remove_outliers_iqr(df, ["Income", "spend"])[0],
        "spend_then_income": outliers.remove_outliers_iqr(df, ["spend", "Income"])[0],
        "one_pass": outliers.one_pass_trim(df, ["Income", "spend"])[0],
    }
    parts = [
        kept.agg(
            F.lit(mode).alias("mode"),
            F.count(F.lit(1)).alias("kept"),
            F.coalesce(F.sum("Response"), F.lit(0)).cast("bigint").alias("responses"),
        )
        for mode, kept in plans.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def education_breakdown(df: DataFrame, education: str, response: str, income: str) -> DataFrame:
    """Contacts, responders and mean income per education value (exact text)."""
    return df.groupBy(F.col(education).alias("education")).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.coalesce(F.sum(response), F.lit(0)).cast("bigint").alias("responses"),
        F.avg(income).alias("mean_income"),
    )


def education_response_after_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responders and mean income per education after requiring income and
    trimming income, then total spend."""
    df = total_spend(with_income(contacts(spark, data_dir)))
    trimmed, _ = outliers.remove_outliers_iqr(df, ["Income", "spend"])
    return education_breakdown(trimmed, "Education", "Response", "Income")


# ------------------------------------------------------------------- features


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index Education and Marital_Status by descending frequency, ties by text."""
    df = contacts(spark, data_dir)
    indexed = feat.index_categories(df, CATEGORICAL)
    return indexed.select("ID", "Education_indexed", "Marital_Status_indexed")


def campaign_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split by the md5 of seed 1234 and the contact id."""
    return keyed_split(contacts(spark, data_dir), KEY, SPLIT_SEED).select("ID", "split")


# ------------------------------------------------------------------ the model


def campaign_response(
    df: DataFrame,
    *,
    trim_outliers: bool = False,
    encoding: str = "index",
    fit_on: str = "all",
    split_seed: int = SPLIT_SEED,
    write_outputs: bool = True,
) -> dict:
    """The campaign-response workflow.

    Requires a present income, optionally trims the sixteen columns
    sequentially, indexes (or one-hot encodes) the two categories, scales
    the features by their sample deviation, splits by the keyed md5 rule,
    fits an unpenalised logistic regression and scores the test rows.

    ``fit_on="train"`` learns indices (unseen test categories get an extra
    index, or the all-zero vector when one-hot) and scale factors from
    training rows only. Returns a dict with the model, fitted pipeline,
    predictions, metrics and the feature names.
    """
    spark = df.sparkSession
    data = with_income(df)
    if trim_outliers:
        data, _ = outliers.remove_outliers_iqr(data, TRIMMED)
        if write_outputs:
            data = write_table(data, "campaign_trimmed_training_table")
    data = keyed_split(data, KEY, split_seed)
    invalid = "keep" if fit_on == "train" else "error"
    pipe = feat.feature_pipeline(NUMERIC_FEATURES, CATEGORICAL, encoding, "_indexed", invalid)
    fit_rows = data.where(F.col("split") == "train") if fit_on == "train" else data
    feat.check_category_counts(fit_rows, CATEGORICAL)
    prep = pipe.fit(fit_rows)
    if write_outputs and fit_on == "train":
        models.save_model(prep, spark, "campaign_preparation")
    prepared = prep.transform(data).select("ID", LABEL, "split", "scaled_features")
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    model = models.fit_logistic(train, LABEL, "scaled_features")
    scored = models.predict_logistic(model, test).select(
        "ID",
        F.col(LABEL).cast("double").alias("label"),
        F.col("p_positive").alias("probability"),
        "prediction",
    )
    if write_outputs:
        scored = write_table(scored, "campaign_predictions")
    quality = met.classification_metrics(scored, "label", "prediction", "probability")
    counts = prepared.groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in counts}
    report = quality.select(
        "*",
        F.lit(sizes.get("train", 0)).cast("bigint").alias("train_rows"),
        F.lit(sizes.get("test", 0)).cast("bigint").alias("test_rows"),
    )
    if write_outputs:
        report = write_table(report, "campaign_metrics")
    names = feat.slot_names(
        NUMERIC_FEATURES, CATEGORICAL, feat.fitted_indexer(prep), encoding, "_indexed", invalid
    )
    return {
        "model": model,
        "preparation": prep,
        "prepared": prepared,
        "predictions": scored,
        "metrics": report,
        "feature_names": names,
    }


def scaled_contacts(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Contacts with income, all their columns, ``split`` and the model's ``scaled_features``."""
    data = keyed_split(with_income(df), KEY, seed)
    feat.check_category_counts(data, CATEGORICAL)
    return feat.feature_pipeline(NUMERIC_FEATURES, CATEGORICAL, "index", "_indexed").fit(data).transform(data)


def campaign_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout quality of the campaign-response logistic model."""
    df = cols_ops.drop_columns(contacts(spark, data_dir), CONSTANT_COLUMNS)
    return campaign_response(df)["metrics"]


def campaign_response_trimmed_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign model trained on sequentially trimmed rows with one-hot categories."""
    df = contacts(spark, data_dir)
    return campaign_response(df, trim_outliers=True, encoding="onehot")["metrics"]


def campaign_response_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign model with indices and scale factors learned from training rows only."""
    return campaign_response(contacts(spark, data_dir), fit_on="train")["metrics"]


def campaign_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients (on scaled features) of the campaign model.

    The fitted model is saved next to the other job outputs.
    """
    run = campaign_response(contacts(spark, data_dir), write_outputs=False)
    models.save_model(run["model"], spark, "campaign_logistic_model")
    return models.logistic_coefficients(run["model"], run["feature_names"], spark)


def campaign_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write scaled feature vectors with label and id, before the split."""
    df = with_income(contacts(spark, data_dir))
    pipe = feat.feature_pipeline(NUMERIC_FEATURES, CATEGORICAL, "index", "_indexed")
    prepared = pipe.fit(df).transform(df)
    table = prepared.select(
        "ID",
        F.col(LABEL).cast("double").alias("label"),
        feat.to_array("scaled_features").alias("features"),
    )
    return write_table(table, "campaign_feature_table")


def campaign_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of a spend-minus-recency score: thinned (about 1,000 bins) and exact."""
    df = total_spend(with_income(contacts(spark, data_dir)))
    scored = df.select(
        (F.col("spend") - 10 * F.col("Recency")).cast("double").alias("score"),
        F.col(LABEL).cast("double").alias("label"),
    ).persist()
    try:
        binned = met.roc_auc(scored, "label", "score", num_bins=1000)
        exact = met.roc_auc(scored, "label", "score", num_bins=0)
    finally:
        scored.unpersist()
    schema = StructType([StructField("auc", DoubleType()), StructField("auc_exact", DoubleType())])
    return spark.createDataFrame([(binned, exact)], schema)


# ------------------------------------------------- DuckDB reference queries

# Columns of the contacts table in table order, with numeric ones marked.
COLUMNS = [
    ("ID", True),
    ("Year_Birth", True),
    ("Education", False),
    ("Marital_Status", False),
    ("Income", True),
    ("Kidhome", True),
    ("Teenhome", True),
    ("Dt_Customer", False),
    ("Recency", True),
] + [(c, True) for c in SPEND + PURCHASES] + [
    ("Complain", True),
    ("Z_CostContact", True),
    ("Z_Revenue", True),
    ("Response", True),
]

_WITH_INCOME = f"SELECT * FROM campaign_contacts WHERE {sql_parts.present('Income')}"
_SPEND_SUM = " + ".join(SPEND)

CAMPAIGN_INCOME_MISSING_ROWS_SQL = """
SELECT ID, Education, Marital_Status, Income, Response FROM campaign_contacts WHERE Income IS NULL
"""

CAMPAIGN_INCOME_PRESENT_COUNT_SQL = """
SELECT count(*)::BIGINT AS total,
  count(*) FILTER (WHERE Income IS NOT NULL AND NOT isnan(Income))::BIGINT AS present,
  count(*) FILTER (WHERE Income IS NULL OR isnan(Income))::BIGINT AS missing
FROM campaign_contacts
"""

CAMPAIGN_NUMERIC_COLUMNS_SQL = """
SELECT * EXCLUDE (ID, Education, Marital_Status, Dt_Customer) FROM campaign_contacts
"""

CAMPAIGN_CLEAN_TABLE_SQL = f"SELECT * EXCLUDE (Z_CostContact, Z_Revenue) FROM ({_WITH_INCOME})"

CAMPAIGN_KEYED_SPLIT_SQL = f"""
SELECT ID, CASE WHEN {sql_parts.keyed_test('ID', SPLIT_SEED)} THEN 'test' ELSE 'train' END AS split
FROM campaign_contacts
"""

CAMPAIGN_DESCRIBE_SQL = sql_parts.union_all(
    [
        f"SELECT '{c}' AS column_name, {i + 1}::INTEGER AS position, count({c})::BIGINT AS n, "
        f"avg({c}) AS mean, stddev_samp({c}) AS stddev, min({c})::DOUBLE AS min_value, "
        f"max({c})::DOUBLE AS max_value FROM campaign_contacts"
        for i, c in enumerate([c for c, numeric in COLUMNS if numeric])
    ]
)

CAMPAIGN_IQR_FENCES_SQL = sql_parts.union_all(
    [
        f"SELECT '{c}' AS column_name, q1::DOUBLE AS q1, q3::DOUBLE AS q3, "
        f"q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM ("
        f"SELECT quantile_disc({c}, 0.25) AS q1, quantile_disc({c}, 0.75) AS q3 "
        f"FROM ({_WITH_INCOME}) WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))"
        for c in TRIMMED
    ]
)

_TRIM_CTES, _TRIM_LAST = sql_parts.sequential_trim("base", TRIMMED)
CAMPAIGN_SEQUENTIAL_TRIM_SQL = f"WITH base AS ({_WITH_INCOME}){_TRIM_CTES} SELECT * FROM {_TRIM_LAST}"

_SPEND_BASE = f"SELECT Income, {_SPEND_SUM} AS spend, Response, Education FROM ({_WITH_INCOME})"
_IS_CTES, _IS_LAST = sql_parts.sequential_trim("base", ["Income", "spend"])
_SI_CTES, _SI_LAST = sql_parts.sequential_trim("base", ["spend", "Income"], prefix="s")

EDUCATION_RESPONSE_AFTER_TRIM_SQL = f"""
WITH base AS ({_SPEND_BASE}){_IS_CTES}
SELECT Education AS education, count(*)::BIGINT AS contacts, sum(Response)::BIGINT AS responses,
  avg(Income) AS mean_income
FROM {_IS_LAST} GROUP BY Education
"""

TRIM_ORDER_COMPARISON_SQL = f"""
WITH base AS ({_SPEND_BASE}){_IS_CTES}{_SI_CTES},
ff AS (SELECT quantile_disc(Income, 0.25) AS iq1, quantile_disc(Income, 0.75) AS iq3,
              quantile_disc(spend, 0.25) AS sq1, quantile_disc(spend, 0.75) AS sq3 FROM base),
one AS (SELECT base.* FROM base, ff
        WHERE Income BETWEEN iq1 - 1.5 * (iq3 - iq1) AND iq3 + 1.5 * (iq3 - iq1)
          AND spend BETWEEN sq1 - 1.5 * (sq3 - sq1) AND sq3 + 1.5 * (sq3 - sq1))
SELECT 'income_then_spend' AS mode, count(*)::BIGINT AS kept,
  coalesce(sum(Response), 0)::BIGINT AS responses FROM {_IS_LAST}
UNION ALL SELECT 'spend_then_income', count(*)::BIGINT, coalesce(sum(Response), 0)::BIGINT FROM {_SI_LAST}
UNION ALL SELECT 'one_pass', count(*)::BIGINT, coalesce(sum(Response), 0)::BIGINT FROM one
"""

CATEGORY_INDEX_SQL = """
WITH e AS (SELECT Education AS v, (row_number() OVER (ORDER BY count(*) DESC, Education) - 1)::DOUBLE AS i
           FROM campaign_contacts WHERE Education IS NOT NULL GROUP BY Education),
m AS (SELECT Marital_Status AS v, (row_number() OVER (ORDER BY count(*) DESC, Marital_Status) - 1)::DOUBLE AS i
      FROM campaign_contacts WHERE Marital_Status IS NOT NULL GROUP BY Marital_Status)
SELECT c.ID, e.i AS Education_indexed, m.i AS Marital_Status_indexed
FROM campaign_contacts c LEFT JOIN e ON c.Education = e.v LEFT JOIN m ON c.Marital_Status = m.v
"""

CAMPAIGN_BOXPLOT_STATS_SQL = sql_parts.union_all(
    [
        f"""SELECT '{c}' AS column_name, n, q1, median, q3,
  (SELECT min(x) FROM v{i} WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(x) FROM v{i} WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM v{i} WHERE x < q1 - 1.5 * (q3 - q1))::BIGINT AS outliers_low,
  (SELECT count(*) FROM v{i} WHERE x > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers_high
FROM (SELECT count(x)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v{i})"""
        for i, c in enumerate(TRIMMED)
    ]
)
CAMPAIGN_BOXPLOT_STATS_SQL = (
    "WITH "
    + ", ".join(
        f"v{i} AS (SELECT {c}::DOUBLE AS x FROM campaign_contacts "
        f"WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))"
        for i, c in enumerate(TRIMMED)
    )
    + "\n"
    + CAMPAIGN_BOXPLOT_STATS_SQL
)

CAMPAIGN_OUTLIER_ROWS_SQL = f"""
WITH base AS ({_WITH_INCOME}),
f AS ({CAMPAIGN_IQR_FENCES_SQL}),
flags AS (
  SELECT base.ID, list_filter([
    {', '.join(
        f"CASE WHEN {c} < (SELECT lower FROM f WHERE column_name = '{c}') "
        f"OR {c} > (SELECT upper FROM f WHERE column_name = '{c}') THEN '{c}' END"
        for c in TRIMMED
    )}
  ], lambda x: x IS NOT NULL) AS outlier_columns
  FROM base)
SELECT ID, outlier_columns, len(outlier_columns)::INTEGER AS n_outliers FROM flags
WHERE len(outlier_columns) > 0
"""

CAMPAIGN_PROFILE_REPORT_SQL = sql_parts.union_all(
    [
        (
            f"""SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, '{t}' AS data_type,
  count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, count(DISTINCT {c})::BIGINT AS distinct_values,
  avg({c}) AS mean, stddev_samp({c}) AS stddev, min({c})::DOUBLE AS min_value,
  max({c})::DOUBLE AS max_value,
  (SELECT quantile_disc({c}, 0.25) FROM campaign_contacts WHERE NOT isnan({c}::DOUBLE))::DOUBLE AS q1,
  (SELECT quantile_disc({c}, 0.5) FROM campaign_contacts WHERE NOT isnan({c}::DOUBLE))::DOUBLE AS median,
  (SELECT quantile_disc({c}, 0.75) FROM campaign_contacts WHERE NOT isnan({c}::DOUBLE))::DOUBLE AS q3,
  (SELECT count(*) FROM campaign_contacts, (SELECT quantile_disc({c}, 0.25) AS a,
       quantile_disc({c}, 0.75) AS b FROM campaign_contacts WHERE NOT isnan({c}::DOUBLE)) q
   WHERE NOT isnan({c}::DOUBLE) AND ({c} < a - 1.5 * (b - a) OR {c} > b + 1.5 * (b - a)))::BIGINT AS outliers
FROM campaign_contacts"""
            if numeric
            else f"""SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, 'string' AS data_type,
  count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, count(DISTINCT {c})::BIGINT AS distinct_values,
  NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3, NULL::BIGINT AS outliers
FROM campaign_contacts"""
        )
        for i, (c, numeric) in enumerate(COLUMNS)
        for t in [{"ID": "bigint", "Income": "double"}.get(c, "int")]
    ]
)


# -------------------------------------------------------- enrolment months

# Enrolment dates are stored as day-month-year text, some as year-month-day.
ENROLMENT_FORMATS = ["dd-MM-yyyy", "yyyy-MM-dd"]


def enrolment_date(text: F.Column) -> F.Column:
    """Enrolment date from text in either stored format; NULL when neither fits."""
    parsed = [F.to_date(F.try_to_timestamp(text, F.lit(fmt))) for fmt in ENROLMENT_FORMATS]
    return F.coalesce(*parsed)


def campaign_enrolment_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts, responders and response rate per enrolment month.

    Both stored date formats are read; text in neither format forms the
    NULL month. Repeated rows count each time.
    """
    df = contacts(spark, data_dir)
    month = F.trunc(enrolment_date(F.col("Dt_Customer")), "month")
    return df.groupBy(month.alias("enrol_month")).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.coalesce(F.sum("Response"), F.lit(0)).cast("bigint").alias("responses"),
        F.avg(F.col("Response").cast("double")).alias("response_rate"),
    )


CAMPAIGN_ENROLMENT_MONTHS_SQL = """
SELECT date_trunc('month', coalesce(try_strptime(Dt_Customer, '%d-%m-%Y'),
                                    try_strptime(Dt_Customer, '%Y-%m-%d')))::DATE AS enrol_month,
  count(*)::BIGINT AS contacts, coalesce(sum(Response), 0)::BIGINT AS responses,
  avg(Response::DOUBLE) AS response_rate
FROM campaign_contacts GROUP BY 1
"""
