"""The learned cleaning steps as Pipeline stages: fit on one frame, apply to
another, save and load."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel

from tabflow.operators.stages import (
    IqrTrimmer,
    JointModeImputer,
    MeanImputer,
    MedianImputer,
    QuantileCapper,
)

TRAIN = [
    (1.0, 10, "a", "x"),
    (2.0, None, "a", "x"),
    (3.0, 30, None, "y"),
    (4.0, 40, "b", None),
    (100.0, 50, "a", "x"),
    (None, 20, "b", "y"),
]
TEST = [(None, None, None, None), (200.0, 99, "c", "z")]
SCHEMA = "x double, n int, g string, h string"


def test_pipeline_learns_on_train_and_applies_to_test(spark, tmp_path):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    test = spark.createDataFrame(TEST, SCHEMA)
    pipe = Pipeline(
        stages=[
            MeanImputer(inputCols=["n"]),
            MedianImputer(inputCols=["x"], relativeError=0.0),
            JointModeImputer(inputCols=["g", "h"]),
            QuantileCapper(inputCol="x", quantile=0.8),
        ]
    )
    model = pipe.fit(train)
    out = model.transform(test).collect()
    # Mean of n over 10, 30, 40, 50, 20; lower median of x over 1, 2, 3, 4, 100.
    assert out[0].n == 30.0 and out[0].x == 3.0 and (out[0].g, out[0].h) == ("a", "x")
    # The cap (rank ceil(0.8 * 5) = 4 of the training x values) is 4.0.
    assert out[1].x == 4.0 and out[1].n == 99.0 and (out[1].g, out[1].h) == ("c", "z")
    path = str(tmp_path / "prep")
    model.write().save(path)
    again = PipelineModel.load(path).transform(test).collect()
    assert again == out


def test_trimmer_keeps_learned_fences(spark, tmp_path):
    train = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "x double")
    model = IqrTrimmer(inputCols=["x"]).fit(train)
    test = spark.createDataFrame([(0.0,), (5.0,), (50.0,), (None,)], "x double")
    assert [r.x for r in model.transform(test).collect()] == [0.0, 5.0]
    path = str(tmp_path / "trim")
    model.write().save(path)
    loaded = type(model).load(path)
    assert [r.x for r in loaded.transform(test).collect()] == [0.0, 5.0]
