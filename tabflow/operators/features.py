"""Feature preparation: category indexing, one-hot encoding, assembly, scaling.

These wrap MLlib's multi-column stages so a whole table is indexed in one
job, and so the fitted stages can be learned on training rows and applied to
other rows. Vectors convert to ``array<double>`` with :func:`to_array` for
tables written for use elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.names import qcol
from tabflow.operators.ordering import sorted_ranges, with_positions
from tabflow.runtime import write_table


def to_array(col: str | Column) -> Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(qcol(col) if isinstance(col, str) else col, "float64")


MAX_CATEGORIES = 100_000


def check_category_counts(
    df: DataFrame, cols: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> None:
    """Refuse to index columns with too many distinct values.

    An indexer collects every category label to the driver and ships the
    labels inside the model, so its size must stay bounded. One pass of
    approximate distinct counts (HyperLogLog, a few percent error) checks
    it before any label is collected.
    """
    if not cols:
        return
    row = df.agg(*[F.approx_count_distinct(qcol(c), 0.05).alias(c) for c in cols]).first()
    too_many = {c: row[c] for c in cols if row[c] > max_categories}
    if too_many:
        raise ValueError(f"too many categories to index (limit {max_categories}): {too_many}")


def string_indexer(
    cols: Sequence[str], suffix: str = "_indexed", handle_invalid: str = "error"
) -> StringIndexer:
    """Indexer numbering categories 0, 1, ... by descending frequency, ties by text.

    With ``handle_invalid="keep"``, values unseen when fitting (and NULL)
    get one extra index after the known ones.
    """
    return StringIndexer(
        inputCols=list(cols),
        outputCols=[c + suffix for c in cols],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def string_index(
    df: DataFrame,
    cols: Sequence[str],
    suffix: str = "_indexed",
    handle_invalid: str = "error",
) -> tuple[DataFrame, StringIndexerModel]:
    """Fit and apply a multi-column indexer (one job for all columns).

    The model holds every label; :func:`index_categories` has no such limit.
    """
    check_category_counts(df, cols)
    model = string_indexer(cols, suffix, handle_invalid).fit(df)
    return model.transform(df), model


def index_categories(df: DataFrame, cols: Sequence[str], suffix: str = "_indexed") -> DataFrame:
    """Add each text column's category index, for any number of categories.

    Categories are numbered 0, 1, ... by descending frequency, ties by text, and
    joined back to the rows; no label reaches the driver. NULL stays NULL.
    """
    cells = F.array(*[F.struct(F.lit(j).alias("column"), qcol(c).alias("category")) for j, c in enumerate(cols)])
    counts = df.select(F.inline(cells)).filter("category IS NOT NULL").groupBy("column", "category").agg(F.count("*").alias("n"))
    order = [F.desc("n"), F.col("category")]
    numbered = with_positions(*sorted_ranges(counts.withColumn("one", F.lit(1)), ["column"], order, "one"), order, "one")
    indices = write_table(numbered.select("column", "category", F.col("before").cast("double").alias("index")), "category-indices")
    for j, c in enumerate(cols):
        own = indices.filter(F.col("column") == j).select(F.col("category").alias(f"_category_{j}"), F.col("index").alias(c + suffix))
        df = df.join(own, qcol(c) == F.col(f"_category_{j}"), "left").drop(f"_category_{j}")
    return df


def one_hot_encoder(
    index_cols: Sequence[str], output_cols: Sequence[str], drop_last: bool = True
) -> OneHotEncoder:
    """Encoder turning an index over n categories into n - 1 slots (drop_last)."""
    return OneHotEncoder(
        inputCols=list(index_cols), outputCols=list(output_cols), dropLast=drop_last
    )


def one_hot(
    df: DataFrame,
    index_cols: Sequence[str],
    output_cols: Sequence[str] | None = None,
    drop_last: bool = True,
) -> tuple[DataFrame, OneHotEncoderModel]:
    """Fit and apply one-hot encoding; the last (least frequent) category is all zeros."""
    outputs = list(output_cols) if output_cols else [c + "_encoded" for c in index_cols]
    model = one_hot_encoder(index_cols, outputs, drop_last).fit(df)
    return model.transform(df), model


def assembler(cols: Sequence[str], output: str = "features", missing: str = "error") -> VectorAssembler:
    """Concatenate scalars and vectors in order; NULL or NaN input raises, or stays as NaN with ``"keep"``."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid=missing)


def assemble_features(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Apply :func:`assembler`."""
    return assembler(cols, output).transform(df)


def standard_scaler(
    col: str = "features", output: str = "scaled_features", with_mean: bool = False
) -> StandardScaler:
    """Divide every slot by its sample standard deviation, without centring.

    A constant slot (deviation 0) becomes 0.0.
    """
    return StandardScaler(inputCol=col, outputCol=output, withMean=with_mean, withStd=True)


def standard_scale(
    df: DataFrame, col: str = "features", output: str = "scaled_features", with_mean: bool = False
) -> tuple[DataFrame, StandardScalerModel]:
    """Fit and apply :func:`standard_scaler`."""
    model = standard_scaler(col, output, with_mean).fit(df)
    return model.transform(df), model


def feature_pipeline(
    numeric: Sequence[str],
    categorical: Sequence[str],
    encoding: str = "onehot",
    index_suffix: str = "_indexed",
    handle_invalid: str = "error",
    features: str = "features",
    scaled: str = "scaled_features",
    missing: str = "error",
) -> Pipeline:
    """Index (and optionally one-hot encode) categories, assemble, then scale.

    ``encoding`` is ``"onehot"`` (n - 1 slots per category column, or n with
    ``handle_invalid="keep"``, unknowns all zeros) or ``"index"`` (the index
    itself is the feature). ``missing`` says what :func:`assembler` does with gaps.
    """
    stages = []
    inputs = list(numeric)
    if categorical:
        stages.append(string_indexer(categorical, index_suffix, handle_invalid))
        idx = [c + index_suffix for c in categorical]
        if encoding == "onehot":
            enc = [c + "_encoded" for c in categorical]
            stages.append(one_hot_encoder(idx, enc))
            inputs += enc
        elif encoding == "index":
            inputs += idx
        else:
            raise ValueError(f"unknown encoding {encoding!r}")
    stages += [assembler(inputs, features, missing), standard_scaler(features, scaled)]
    return Pipeline(stages=stages)


def fitted_indexer(model: PipelineModel) -> StringIndexerModel | None:
    """The fitted indexer of a feature pipeline, if any."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return stage
    return None


def slot_names(
    numeric: Sequence[str],
    categorical: Sequence[str],
    indexer: StringIndexerModel | None,
    encoding: str = "onehot",
    index_suffix: str = "_indexed",
    handle_invalid: str = "error",
) -> list[str]:
    """Name of every feature slot: the column name, or ``<column>_<category>``.

    Scaling strips slot names from the vector metadata, so names are built
    from the fitted indexer's labels (small driver-side metadata).
    """
    names = list(numeric)
    if not categorical:
        return names
    if encoding == "index":
        return names + [c + index_suffix for c in categorical]
    labels = indexer.labelsArray if indexer is not None else [[] for _ in categorical]
    for c, labs in zip(categorical, labels):
        kept = list(labs) if handle_invalid == "keep" else list(labs)[:-1]
        names += [f"{c}_{v}" for v in kept]
    return names
