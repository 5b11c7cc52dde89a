"""Pipeline stages that travel inside a saved ``PipelineModel``.

They are plain Python transformers built from JVM-side expressions (no
Python UDF), persisted with their params, so a reloaded pipeline scores
exactly as the fitted one did.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ClassOneProbability(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Extracts P(class 1) from a probability vector into a double column."""

    @keyword_only
    def __init__(self, inputCol: str = "probability", outputCol: str = "p1"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), vector_to_array(F.col(self.getInputCol()))[1])


class FillMissing(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces missing and non-finite values of the input columns by a
    constant (``-1`` by default), cast to double, into ``{column}{suffix}``
    (in place when the suffix is empty)."""

    value = Param(Params._dummy(), "value", "fill value", typeConverter=TypeConverters.toFloat)
    suffix = Param(Params._dummy(), "suffix", "suffix of the filled copies", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, value: float = -1.0, suffix: str = ""):
        super().__init__()
        self._setDefault(value=-1.0, suffix="")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        v = F.lit(float(self.getOrDefault(self.value)))
        sfx = self.getOrDefault(self.suffix)
        repl = {}
        for c in self.getInputCols():
            x = F.col(c).cast("double")
            repl[f"{c}{sfx}"] = F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), v).otherwise(x)
        return df.withColumns(repl)
