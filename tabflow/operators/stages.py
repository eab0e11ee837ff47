"""The learned cleaning steps as ``pyspark.ml`` Estimator and Model pairs.

Each estimator learns its small state (means, medians, joint mode, fences,
cap) with the operators of this package; the model applies it as literal
expressions. The pairs fit into a ``Pipeline``, so preparation learned on
training rows applies unchanged to test rows, and they save and load with
the standard ML writers (the fitted state is kept in Params).

NULL fitted values (a column with no present value) are stored as NaN and
read back as "no fill".
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasRelativeError
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tabflow.operators import impute, outliers
from tabflow.operators.quantiles import exact_quantiles


def _to_floats(values) -> list[float]:
    return [float("nan") if v is None else float(v) for v in values]


def _from_floats(values) -> list[float | None]:
    return [None if v is None or math.isnan(v) else v for v in values]


class _Fills(Params):
    fills = Param(Params._dummy(), "fills", "fitted fill value per input column", TypeConverters.toListFloat)


class MeanImputerModel(Model, HasInputCols, _Fills, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULL with the learned means; the columns become double."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        means = dict(zip(cols, _from_floats(self.getOrDefault(self.fills))))
        return impute.impute_mean(dataset, cols, means)[0]


class MeanImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each column's mean over present values (NULL skipped)."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MeanImputerModel:
        cols = self.getInputCols()
        means = impute.fit_means(dataset, cols)
        model = MeanImputerModel()
        model._set(inputCols=cols, fills=_to_floats(means[c] for c in cols))
        return model


class MedianImputerModel(Model, HasInputCols, _Fills, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULL and NaN with the learned medians; each column keeps its type."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        medians = dict(zip(cols, _from_floats(self.getOrDefault(self.fills))))
        return impute.impute_median(dataset, cols, medians=medians)[0]


class MedianImputer(Estimator, HasInputCols, HasRelativeError, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each column's median: exact lower median at relative error 0."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, relativeError: float = 0.001):
        super().__init__()
        self._setDefault(relativeError=0.001)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        medians = impute.fit_medians(dataset, cols, self.getRelativeError())
        model = MedianImputerModel()
        model._set(inputCols=cols, fills=_to_floats(medians[c] for c in cols))
        return model


class JointModeImputerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills each NULL with that column's part of the learned joint mode."""

    modeValues = Param(Params._dummy(), "modeValues", "joint mode as text", TypeConverters.toListString)
    modePresent = Param(Params._dummy(), "modePresent", "whether each part is present", TypeConverters.toListInt)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        values = self.getOrDefault(self.modeValues)
        present = self.getOrDefault(self.modePresent)
        mode = {c: (v if p else None) for c, v, p in zip(cols, values, present)}
        return impute.impute_joint_mode(dataset, cols, mode)[0]


class JointModeImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the most frequent combination of the columns (text columns)."""

    completeOnly = Param(
        Params._dummy(), "completeOnly", "count only rows without NULL", TypeConverters.toBoolean
    )

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, completeOnly: bool = False):
        super().__init__()
        self._setDefault(completeOnly=False)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> JointModeImputerModel:
        cols = self.getInputCols()
        mode = impute.fit_joint_mode(dataset, cols, self.getOrDefault(self.completeOnly))
        model = JointModeImputerModel()
        model._set(
            inputCols=cols,
            modeValues=["" if mode.get(c) is None else str(mode[c]) for c in cols],
            modePresent=[0 if mode.get(c) is None else 1 for c in cols],
        )
        return model


class IqrTrimmerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps rows inside every learned fence (one filter, pushed to the scan)."""

    lowers = Param(Params._dummy(), "lowers", "lower fences", TypeConverters.toListFloat)
    uppers = Param(Params._dummy(), "uppers", "upper fences", TypeConverters.toListFloat)

    def fences(self) -> list[outliers.Fence]:
        out = []
        for c, lo, hi in zip(
            self.getInputCols(), self.getOrDefault(self.lowers), self.getOrDefault(self.uppers)
        ):
            lo_v, hi_v = _from_floats([lo, hi])
            out.append(outliers.Fence(c, 0, None, None, lo_v, hi_v))
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return outliers.apply_fences(dataset, self.fences())


class IqrTrimmer(Estimator, HasInputCols, HasRelativeError, DefaultParamsReadable, DefaultParamsWritable):
    """Learns ``k * IQR`` fences one column at a time (sequential) or all at once."""

    k = Param(Params._dummy(), "k", "fence width in IQRs", TypeConverters.toFloat)
    sequential = Param(
        Params._dummy(), "sequential", "learn each fence on the rows kept so far", TypeConverters.toBoolean
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: list[str] | None = None,
        k: float = 1.5,
        relativeError: float = 0.0,
        sequential: bool = True,
    ):
        super().__init__()
        self._setDefault(k=1.5, relativeError=0.0, sequential=True)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> IqrTrimmerModel:
        cols = self.getInputCols()
        k = self.getOrDefault(self.k)
        err = self.getRelativeError()
        if self.getOrDefault(self.sequential):
            _, fences = outliers.remove_outliers_iqr(dataset, cols, k, err)
        else:
            fences = outliers.iqr_fences(dataset, cols, k, err)
        # A column never reached (no rows left) keeps nothing.
        fences += [outliers.Fence(c, 0, None, None, None, None) for c in cols[len(fences) :]]
        model = IqrTrimmerModel()
        model._set(
            inputCols=cols,
            lowers=_to_floats(f.lower for f in fences),
            uppers=_to_floats(f.upper for f in fences),
        )
        return model


class QuantileCapperModel(Model, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Caps values above the learned cap (and NaN) at the cap; NULL stays NULL; float result."""

    cap = Param(Params._dummy(), "cap", "learned cap", TypeConverters.toFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cap = _from_floats([self.getOrDefault(self.cap)])[0]
        return outliers.cap_at_quantile(dataset, self.getInputCol(), cap=cap)[0] if cap is not None else dataset


class QuantileCapper(Estimator, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the exact ``quantile`` of the column (rank ``ceil(p * n)``) as a cap."""

    quantile = Param(Params._dummy(), "quantile", "quantile to cap at", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, quantile: float = 0.95):
        super().__init__()
        self._setDefault(quantile=0.95)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> QuantileCapperModel:
        col = self.getInputCol()
        value = exact_quantiles(dataset, [col], [self.getOrDefault(self.quantile)])[col][1][0]
        model = QuantileCapperModel()
        model._set(inputCol=col, cap=float("nan") if value is None else float(value))
        return model
