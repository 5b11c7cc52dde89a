"""Feature plans on hand-made rows with answers computed by hand."""

import pytest
from pyspark.sql import functions as F

from riskforge.operators import encoding
from riskforge.plans import balances, bureau
from riskforge.sources.tables import schema_of


def table(spark, name, rows):
    """Rows of a declared table from dictionaries; columns not given are null."""
    schema = schema_of(name)
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema)


def test_card_features(spark):
    month = {"SK_ID_CURR": 1, "NAME_CONTRACT_STATUS": "Active"}
    cards = table(spark, "credit_card_balance", [
        month | {"AMT_BALANCE": 50.0, "AMT_CREDIT_LIMIT_ACTUAL": 200.0, "AMT_DRAWINGS_CURRENT": 40.0,
                 "AMT_DRAWINGS_ATM_CURRENT": 10.0, "AMT_DRAWINGS_OTHER_CURRENT": 4.0, "AMT_DRAWINGS_POS_CURRENT": 26.0},
        month | {"AMT_BALANCE": 150.0, "AMT_CREDIT_LIMIT_ACTUAL": 200.0, "AMT_DRAWINGS_CURRENT": 20.0,
                 "AMT_DRAWINGS_ATM_CURRENT": 20.0, "NAME_CONTRACT_STATUS": None},
        {"SK_ID_CURR": 2, "AMT_BALANCE": 5.0, "AMT_CREDIT_LIMIT_ACTUAL": 0.0}, {"AMT_BALANCE": 9.0}])
    out = {r["SK_ID_CURR"]: r.asDict() for r in balances.card_features(cards).collect()}
    assert set(out) == {1, 2}
    want = {"CC_COUNT": 2, "CC_BAL_AMT_BALANCE_SUM": 200, "CC_BAL_AMT_BALANCE_VAR": 5000, "CC_BAL_used_limit_MEAN": 50,
            "CC_BAL_used_limit_MAX": 75, "CC_BAL_atm_ratio_MIN": 25, "CC_BAL_atm_ratio_MAX": 100, "CC_BAL_other_ratio_SUM": 100,
            "CC_BAL_pos_ratio_MEAN": 65, "CC_BAL_NAME_CONTRACT_STATUS_Active_MEAN": 0.5, "CC_BAL_NAME_CONTRACT_STATUS_nan_SUM": 1}
    assert {k: out[1][k] for k in want} == pytest.approx(want)
    assert out[2]["CC_BAL_used_limit_MAX"] is None and out[2]["CC_BAL_AMT_BALANCE_VAR"] is None and out[2]["CC_COUNT"] == 1


def test_pos_features(spark):
    loan = lambda key, total, left, status: {"SK_ID_CURR": key, "CNT_INSTALMENT": total, "CNT_INSTALMENT_FUTURE": left,
                                             "NAME_CONTRACT_STATUS": status}
    pos = table(spark, "pos_cash_balance", [
        loan(1, 12.0, 9.0, "Active"), loan(1, 12.0, 0.0, "Completed"), loan(2, 6.0, 0.0, "Active"), loan(3, 6.0, 2.0, "Active"),
        loan(4, None, None, "Active"), loan(None, 6.0, 0.0, "Active")])
    out = {r["SK_ID_CURR"]: r.asDict() for r in balances.pos_features(pos).collect()}
    flag = "POS_NEW_IS_CREDIT_NOT_COMPLETED_ON_TIME"
    assert {k: r[flag] for k, r in out.items()} == {1: 0, 2: 1, 3: 0, 4: 0}
    assert (out[1]["POS_cnt_ins_curr_MIN"], out[1]["POS_cnt_ins_curr_SUM"], out[1]["POS_COUNT"]) == (3, 15, 2)
    assert out[4]["POS_cnt_ins_curr_SUM"] == 0 and out[4]["POS_cnt_ins_curr_MAX"] is None


def test_bureau_features(spark):
    credit = lambda i, key, state, days, **more: {"SK_ID_BUREAU": i, "SK_ID_CURR": key, "CREDIT_ACTIVE": state, "DAYS_CREDIT": days,
                                                  "CREDIT_TYPE": "Credit card", **more}
    credits = table(spark, "bureau", [
        credit(1, 1, "Sold", -100, AMT_CREDIT_SUM=100.0, AMT_CREDIT_SUM_DEBT=50.0, AMT_CREDIT_SUM_OVERDUE=10.0),
        credit(2, 1, "Closed", -400, AMT_CREDIT_SUM=300.0, AMT_CREDIT_SUM_OVERDUE=0.0, CREDIT_TYPE="Microloan"),
        credit(3, 2, "Closed", -30, AMT_CREDIT_SUM=0.0)])
    months = table(spark, "bureau_balance", [{"SK_ID_BUREAU": 1, "MONTHS_BALANCE": -i, "STATUS": s} for i, s in enumerate("00235C")])
    out = {r["SK_ID_CURR"]: r.asDict() for r in bureau.bureau_features(credits, months).collect()}
    want = {"BB_SK_ID_CURR_COUNT": 2, "BB_DAYS_CREDIT_VAR": 45000, "BB_MONTHS_BALANCE_COUNT_SUM": 6, "BB_STATUS_0_SUM_SUM": 2,
            "BB_NEW_STATUS_SCORE_SUM": 3, "BB_NEW_CRITICAL_STATUS_SUM": 4, "BB_CREDIT_ACTIVE_Active_MEAN": 0.5,
            "BB_CREDIT_TYPE_Rare_SUM": 1, "BB_NEW_ACTIVE_AMT_CREDIT_SUM_SUM": 100, "BB_NEW_CLOSED_AMT_CREDIT_SUM_MAX": 300,
            "BB_NEW_DAYS_CREDIT_RANGE": 5, "BB_NEW_RATIO_AMTSUM_AMTOVERDUE": 0.025, "BB_NEW_RATIO_AMTSUM_AMTDEBT": 0.125,
            "BB_NEW_RATIO_OVERDUE_AMTDEBT": 0.2}
    assert {k: out[1][k] for k in want} == pytest.approx(want)
    assert out[2]["BB_NEW_ACTIVE_AMT_CREDIT_SUM_SUM"] is None and out[2]["BB_NEW_RATIO_AMTSUM_AMTDEBT"] is None


def test_missing_counts_as_a_value_of_text(spark):
    df = spark.createDataFrame([("a", "x", "x"), ("b", None, "x"), ("a", "y", None)], "two string, three string, one string")
    assert encoding.two_valued_levels(df, df.columns) == {"two": ["a", "b"], "one": ["x"]}
    assert df.where(F.col("two") == "a").count() == 2
