"""Model matrices: sanitised feature names, -1 for missing values, key and
label set aside, and features assembled into one vector column."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol
from riskforge.operators.table import sanitized_names

KEY, LABEL, FILL = "SK_ID_CURR", "TARGET", -1.0


@dataclass
class ModelMatrix:
    """A wide numeric frame ready for a learner.

    ``frame`` holds the key, the label and the features (all doubles, missing
    replaced by ``fill``); ``features`` lists the feature names in order."""
    frame: DataFrame
    key: str
    label: str
    features: list[str] = field(default_factory=list)

    def labelled(self) -> DataFrame:
        return self.frame.where(F.col(self.label).isNotNull())

    def unlabelled(self) -> DataFrame:
        return self.frame.where(F.col(self.label).isNull())

    def assembler(self, output: str = "features") -> VectorAssembler:
        return VectorAssembler(inputCols=self.features, outputCol=output, handleInvalid="keep")

    def vectors(self, df: DataFrame | None = None, output: str = "features") -> DataFrame:
        """Key, label and the assembled feature vector."""
        src = self.frame if df is None else df
        return self.assembler(output).transform(src).select(self.key, self.label, output)


def model_matrix(table: DataFrame, key: str = KEY, label: str = LABEL, fill: float = FILL,
                 features: list[str] | None = None) -> ModelMatrix:
    """Sanitise names (keeping ``[A-Za-z0-9_]``, suffixing collisions), cast
    features to double and replace missing values by ``fill``; the label is
    never filled. ``features`` restricts the feature set."""
    names = sanitized_names(table.columns)
    renamed = dict(zip(table.columns, names))
    key_s, label_s = renamed[key], renamed[label]
    chosen = [c for c in table.columns if c not in (key, label)]
    if features is not None:
        wanted = set(features)
        chosen = [c for c in chosen if renamed[c] in wanted or c in wanted]
    cols = [qcol(key).alias(key_s), qcol(label).cast("int").alias(label_s)]
    cols += [F.coalesce(qcol(c).cast("double"), F.lit(fill)).alias(renamed[c]) for c in chosen]
    return ModelMatrix(table.select(*cols), key_s, label_s, [renamed[c] for c in chosen])
