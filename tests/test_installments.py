"""Instalment features: checked against SQL on real tables and on hand-made rows."""

from __future__ import annotations

import math

import pytest

from riskforge.jobs import features as jobs
from riskforge.plans.installments import installment_features
from tests.oracle import check_against_sql

PAY_SCHEMA = ("SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION int, NUM_INSTALMENT_NUMBER int, "
              "DAYS_INSTALMENT int, DAYS_ENTRY_PAYMENT int, AMT_INSTALMENT double, AMT_PAYMENT double")


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    check_against_sql(jobs.installment_features(spark, d), jobs.INSTALLMENT_FEATURES_SQL, d)


def test_division_by_zero_flows_through_aggregates(spark):
    # 50/100, 10/0, 0/0 in one group; a second key with only missing payments.
    rows = [
        (1, 1, 1, 1, -10, -12, 100.0, 50.0),
        (1, 1, 1, 2, -10, -5, 0.0, 10.0),
        (1, 1, 2, 3, -10, -10, 0.0, 0.0),
        (2, 2, 1, 1, -10, None, 10.0, None),
        (3, None, 1, 1, -10, -10, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, PAY_SCHEMA)
    out = {r.SK_ID_CURR: r for r in installment_features(df).collect()}
    assert set(out) == {1, 2}
    k1 = out[1]
    assert k1.NEW_INSTAL_NEW_PAYMENT_PERC_MAX is None
    assert k1.NEW_INSTAL_NEW_PAYMENT_PERC_MEAN is None
    assert k1.NEW_INSTAL_NEW_PAYMENT_PERC_SUM is None
    assert k1.NEW_INSTAL_NEW_PAYMENT_PERC_VAR is None
    assert k1.NEW_INSTAL_COUNT == 3
    assert k1.NEW_INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE == 2
    assert k1.NEW_INSTAL_NEW_DPD_MAX == 5 and k1.NEW_INSTAL_NEW_DBD_MAX == 2
    k2 = out[2]
    assert k2.NEW_INSTAL_AMT_PAYMENT_SUM == 0
    assert k2.NEW_INSTAL_AMT_PAYMENT_MEAN is None
    assert k2.NEW_INSTAL_NEW_DPD_SUM == 0
    assert k2.NEW_INSTAL_NEW_PAYMENT_PERC_SUM == 0
    assert k2.NEW_INSTAL_NEW_PAYMENT_DIFF_VAR is None


def test_min_survives_infinity(spark):
    rows = [(1, 1, 1, 1, 0, 0, 100.0, 50.0), (1, 1, 1, 2, 0, 0, 0.0, 10.0)]
    out = installment_features(spark.createDataFrame(rows, PAY_SCHEMA)).collect()[0]
    # MIN is not part of the paid-share spec; the payment minimum is finite.
    assert math.isclose(out.NEW_INSTAL_AMT_PAYMENT_MIN, 10.0)
    assert out.NEW_INSTAL_NEW_PAYMENT_PERC_MAX is None
