"""The wide feature table: one row per applicant.

Applicant features are left-joined with the bureau, point-of-sale, card,
earlier-application and instalment rollups (each already one row per
applicant, so every join keeps the applicant count), non-finite values are
nulled, and numbers are min-max scaled once, fitted over all applicants.

All rollups come out of an aggregation hash-partitioned by ``SK_ID_CURR``,
so the chain of joins shuffles each side at most once and reuses the
partitioning from join to join.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskforge.functions.columns import qcol
from riskforge.operators import encoding
from riskforge.operators.rollup import finite_or_null, star_join
from riskforge.plans import applicant, balances, bureau, installments, previous
from riskforge.session import cut_lineage

KEY, LABEL = "SK_ID_CURR", "TARGET"


def rollups(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """The five per-applicant rollups, in join order."""
    return [
        bureau.bureau_features(tables["bureau"], tables["bureau_balance"]),
        balances.pos_features(tables["pos_cash_balance"], null_nonfinite=False),
        balances.card_features(tables["credit_card_balance"], null_nonfinite=False),
        previous.previous_application_features(tables["previous_application"], null_nonfinite=False),
        installments.installment_features(tables["installments_payments"]),
    ]


@dataclass
class FeaturePlan:
    """What the feature table learned from its applicants, to code new rows alike."""
    levels: dict[str, dict[str, list[str]]]
    ranges: dict[str, tuple[float, float] | None]
    #: Key and unscaled history columns of every applicant.
    history: DataFrame

    def features(self, rows: DataFrame) -> DataFrame:
        """Feature-table rows for application rows that name their applicant; other columns stay."""
        coded = applicant.code_applicants(rows, self.levels)
        return encoding.minmax_scale(finite_or_null(coded.join(self.history, KEY, "left")), self.ranges)

    def save(self, path: str) -> None:
        self.history.write.mode("overwrite").parquet(f"{path}/history")
        fitted = json.dumps({"levels": self.levels, "ranges": self.ranges})
        self.history.sparkSession.createDataFrame([(fitted,)], "fitted string").write.mode("overwrite").parquet(f"{path}/fitted")

    @staticmethod
    def load(spark: SparkSession, path: str) -> FeaturePlan:
        return FeaturePlan(**json.loads(spark.read.parquet(f"{path}/fitted").first()["fitted"]),
                           history=spark.read.parquet(f"{path}/history"))


def fit_features(tables: Mapping[str, DataFrame], parts: list[DataFrame] | None = None) -> tuple[DataFrame, FeaturePlan]:
    """The feature table and its plan, from the applicants and the ``rollups`` of
    their histories, or from ``parts`` that already hold these.

    The joined table is checkpointed to the shared checkpoint folder before
    the ranges are fitted, so these passes and later model fits read it
    instead of recomputing every rollup.
    """
    levels = applicant.fit_levels(tables["application"])
    base = applicant.code_applicants(tables["application"], levels)
    joined = cut_lineage(finite_or_null(star_join(base, rollups(tables) if parts is None else parts, KEY)))
    ranges = encoding.fit_minmax(joined, [c for c in joined.columns if c not in (KEY, LABEL)])
    own = set(base.columns) - {KEY}
    history = joined.select(*(qcol(c) for c in joined.columns if c not in own))
    return encoding.minmax_scale(joined, ranges), FeaturePlan(levels, ranges, history)


def feature_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join, null non-finite values, then min-max scale every numeric column
    (key and label excluded) with more than two distinct values."""
    return fit_features(tables)[0]
