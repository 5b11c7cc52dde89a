"""Declared schemas of the lending tables and a reader that enforces them.

Tables are stored one per ``{name}.parquet`` below a tables folder. Reading
with a declared schema (rather than inferring one) keeps the column types
fixed whatever a file happens to contain, and lets Parquet prune columns and
push filters down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column names and types of the lending tables, as DDL.
SCHEMAS: dict[str, str] = {
    "application": (
        "SK_ID_CURR BIGINT, TARGET INT, NAME_CONTRACT_TYPE STRING, CODE_GENDER STRING, "
        "FLAG_OWN_CAR STRING, FLAG_OWN_REALTY STRING, CNT_CHILDREN INT, AMT_INCOME_TOTAL DOUBLE, "
        "AMT_CREDIT DOUBLE, AMT_ANNUITY DOUBLE, AMT_GOODS_PRICE DOUBLE, NAME_TYPE_SUITE STRING, "
        "NAME_INCOME_TYPE STRING, NAME_EDUCATION_TYPE STRING, NAME_FAMILY_STATUS STRING, "
        "NAME_HOUSING_TYPE STRING, REGION_POPULATION_RELATIVE DOUBLE, DAYS_BIRTH INT, "
        "DAYS_EMPLOYED INT, DAYS_REGISTRATION DOUBLE, DAYS_ID_PUBLISH INT, OWN_CAR_AGE DOUBLE, "
        "FLAG_MOBIL INT, FLAG_WORK_PHONE INT, FLAG_CONT_MOBILE INT, FLAG_PHONE INT, FLAG_EMAIL INT, "
        "FLAG_EMP_PHONE INT, OCCUPATION_TYPE STRING, CNT_FAM_MEMBERS INT, REGION_RATING_CLIENT INT, "
        "WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START INT, REG_CITY_NOT_WORK_CITY INT, "
        "ORGANIZATION_TYPE STRING, EXT_SOURCE_1 DOUBLE, EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE, "
        "APARTMENTS_AVG DOUBLE, BASEMENTAREA_AVG DOUBLE, YEARS_BUILD_AVG DOUBLE, COMMONAREA_AVG DOUBLE, "
        "ELEVATORS_AVG DOUBLE, ENTRANCES_AVG DOUBLE, FLOORSMAX_AVG DOUBLE, FLOORSMIN_AVG DOUBLE, "
        "LANDAREA_AVG DOUBLE, LIVINGAPARTMENTS_AVG DOUBLE, LIVINGAREA_AVG DOUBLE, "
        "NONLIVINGAPARTMENTS_AVG DOUBLE, NONLIVINGAREA_AVG DOUBLE, HOUSETYPE_MODE STRING, "
        "WALLSMATERIAL_MODE STRING, EMERGENCYSTATE_MODE STRING, OBS_30_CNT_SOCIAL_CIRCLE DOUBLE, "
        "DEF_30_CNT_SOCIAL_CIRCLE DOUBLE, DAYS_LAST_PHONE_CHANGE INT, FLAG_DOCUMENT_2 INT, "
        "FLAG_DOCUMENT_3 INT, FLAG_DOCUMENT_4 INT, FLAG_DOCUMENT_5 INT, FLAG_DOCUMENT_6 INT, "
        "FLAG_DOCUMENT_7 INT, FLAG_DOCUMENT_8 INT, FLAG_DOCUMENT_9 INT, FLAG_DOCUMENT_10 INT, "
        "FLAG_DOCUMENT_11 INT, FLAG_DOCUMENT_12 INT, FLAG_DOCUMENT_13 INT, FLAG_DOCUMENT_14 INT, "
        "FLAG_DOCUMENT_15 INT, FLAG_DOCUMENT_16 INT, FLAG_DOCUMENT_17 INT, FLAG_DOCUMENT_18 INT, "
        "FLAG_DOCUMENT_19 INT, FLAG_DOCUMENT_20 INT, FLAG_DOCUMENT_21 INT, "
        "AMT_REQ_CREDIT_BUREAU_HOUR DOUBLE, AMT_REQ_CREDIT_BUREAU_DAY DOUBLE, "
        "AMT_REQ_CREDIT_BUREAU_WEEK DOUBLE, AMT_REQ_CREDIT_BUREAU_MON DOUBLE, "
        "AMT_REQ_CREDIT_BUREAU_QRT DOUBLE, AMT_REQ_CREDIT_BUREAU_YEAR DOUBLE"
    ),
    "bureau": (
        "SK_ID_CURR BIGINT, SK_ID_BUREAU BIGINT, CREDIT_ACTIVE STRING, CREDIT_CURRENCY STRING, "
        "DAYS_CREDIT INT, CREDIT_DAY_OVERDUE INT, DAYS_CREDIT_ENDDATE INT, DAYS_ENDDATE_FACT INT, "
        "AMT_CREDIT_MAX_OVERDUE DOUBLE, CNT_CREDIT_PROLONG INT, AMT_CREDIT_SUM DOUBLE, "
        "AMT_CREDIT_SUM_DEBT DOUBLE, AMT_CREDIT_SUM_LIMIT DOUBLE, AMT_CREDIT_SUM_OVERDUE DOUBLE, "
        "CREDIT_TYPE STRING, DAYS_CREDIT_UPDATE INT, AMT_ANNUITY DOUBLE"
    ),
    "bureau_balance": "SK_ID_BUREAU BIGINT, MONTHS_BALANCE INT, STATUS STRING",
    "previous_application": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, AMT_ANNUITY DOUBLE, "
        "AMT_APPLICATION DOUBLE, AMT_CREDIT DOUBLE, AMT_DOWN_PAYMENT DOUBLE, AMT_GOODS_PRICE DOUBLE, "
        "WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START INT, "
        "FLAG_LAST_APPL_PER_CONTRACT STRING, NFLAG_LAST_APPL_IN_DAY INT, RATE_DOWN_PAYMENT DOUBLE, "
        "NAME_CASH_LOAN_PURPOSE STRING, NAME_CONTRACT_STATUS STRING, DAYS_DECISION INT, "
        "NAME_PAYMENT_TYPE STRING, CODE_REJECT_REASON STRING, NAME_TYPE_SUITE STRING, "
        "NAME_CLIENT_TYPE STRING, NAME_GOODS_CATEGORY STRING, NAME_PORTFOLIO STRING, "
        "NAME_PRODUCT_TYPE STRING, CHANNEL_TYPE STRING, SELLERPLACE_AREA INT, "
        "NAME_SELLER_INDUSTRY STRING, CNT_PAYMENT DOUBLE, NAME_YIELD_GROUP STRING, "
        "PRODUCT_COMBINATION STRING, DAYS_FIRST_DRAWING DOUBLE, DAYS_FIRST_DUE DOUBLE, "
        "DAYS_LAST_DUE_1ST_VERSION DOUBLE, DAYS_LAST_DUE DOUBLE, DAYS_TERMINATION DOUBLE, "
        "NFLAG_INSURED_ON_APPROVAL DOUBLE"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, CNT_INSTALMENT DOUBLE, "
        "CNT_INSTALMENT_FUTURE DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD INT, SK_DPD_DEF INT"
    ),
    "credit_card_balance": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, AMT_BALANCE DOUBLE, "
        "AMT_CREDIT_LIMIT_ACTUAL DOUBLE, AMT_DRAWINGS_ATM_CURRENT DOUBLE, AMT_DRAWINGS_CURRENT DOUBLE, "
        "AMT_DRAWINGS_OTHER_CURRENT DOUBLE, AMT_DRAWINGS_POS_CURRENT DOUBLE, "
        "AMT_INST_MIN_REGULARITY DOUBLE, AMT_PAYMENT_CURRENT DOUBLE, AMT_PAYMENT_TOTAL_CURRENT DOUBLE, "
        "AMT_RECEIVABLE_PRINCIPAL DOUBLE, AMT_RECIVABLE DOUBLE, AMT_TOTAL_RECEIVABLE DOUBLE, "
        "CNT_DRAWINGS_ATM_CURRENT DOUBLE, CNT_DRAWINGS_CURRENT INT, CNT_DRAWINGS_OTHER_CURRENT DOUBLE, "
        "CNT_DRAWINGS_POS_CURRENT DOUBLE, CNT_INSTALMENT_MATURE_CUM DOUBLE, "
        "NAME_CONTRACT_STATUS STRING, SK_DPD INT, SK_DPD_DEF INT"
    ),
    "installments_payments": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NUM_INSTALMENT_VERSION INT, "
        "NUM_INSTALMENT_NUMBER INT, DAYS_INSTALMENT INT, DAYS_ENTRY_PAYMENT INT, "
        "AMT_INSTALMENT DOUBLE, AMT_PAYMENT DOUBLE"
    ),
    "prediction_files": "file_name STRING, SK_ID_CURR BIGINT, TARGET DOUBLE",
    "scoring_requests": (
        "request_id BIGINT, requested_at TIMESTAMP, received_at TIMESTAMP, AMT_ANNUITY DOUBLE, "
        "AMT_CREDIT DOUBLE, DAYS_EMPLOYED DOUBLE, EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE, "
        "DAYS_BIRTH DOUBLE, DAYS_LAST_PHONE_CHANGE DOUBLE, AMT_GOODS_PRICE DOUBLE, "
        "DAYS_ID_PUBLISH DOUBLE, EXT_SOURCE_1 DOUBLE"
    ),
    "column_descriptions": (
        "entry_id INT, `Table` STRING, `Row` STRING, Description STRING, Special STRING"
    ),
}

# The seven raw lending tables: the applicant table and its six histories.
LENDING_TABLES = (
    "application",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name`` as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir``; declared tables use their schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(tables_dir, name))


def read_csv(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read CSV with a header. A declared schema is preferred; without one the
    types are inferred, which costs an extra pass over the data."""
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_limited(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows. With ``order_by`` the same rows come back on every
    run (a top-n sort, planned as ``TakeOrderedAndProject``); without it any
    ``n`` rows are returned, which is cheaper."""
    if order_by:
        from pyspark.sql import functions as F

        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)


def columns_of(name: str) -> list[tuple[str, str]]:
    """``(column, type)`` pairs of a declared table, in order (no JVM needed)."""
    out = []
    for part in SCHEMAS[name].split(","):
        col, typ = part.strip().rsplit(" ", 1)
        out.append((col.strip("`"), typ.lower()))
    return out


def column_names(name: str, kind: str | None = None) -> list[str]:
    """Column names of a declared table; ``kind`` 'string' or 'numeric'
    restricts them."""
    cols = columns_of(name)
    if kind == "string":
        return [c for c, t in cols if t == "string"]
    if kind == "numeric":
        return [c for c, t in cols if t in ("int", "bigint", "double", "float", "smallint", "tinyint")]
    return [c for c, _ in cols]
