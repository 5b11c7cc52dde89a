"""Jobs whose result SQL can state, checked against DuckDB on the tables and
on the odd copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from riskforge.jobs import cleaning, features, profiling, reports, evaluation, ensembles
from tests.oracle import check_against_sql

CASES = [
    (features.installment_features, features.INSTALLMENT_FEATURES_SQL),
    (profiling.null_profile, profiling.NULL_PROFILE_SQL),
    (profiling.column_roles, profiling.COLUMN_ROLES_SQL),
    (profiling.column_roles_merged, profiling.COLUMN_ROLES_MERGED_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.columns_containing, profiling.COLUMNS_CONTAINING_SQL),
    (profiling.rare_report, profiling.RARE_REPORT_SQL),
    (profiling.target_summary, profiling.TARGET_SUMMARY_SQL),
    (profiling.category_summary, profiling.CATEGORY_SUMMARY_SQL),
    (profiling.zero_profile, profiling.ZERO_PROFILE_SQL),
    (profiling.missing_patterns, profiling.MISSING_PATTERNS_SQL),
    (profiling.duplicate_rows, profiling.DUPLICATE_ROWS_SQL),
    (profiling.drop_sparse_binary, profiling.DROP_SPARSE_BINARY_SQL),
    (profiling.drop_constant, profiling.DROP_CONSTANT_SQL),
    (profiling.drop_incomplete_rows, profiling.DROP_INCOMPLETE_ROWS_SQL),
    (profiling.narrow_types, profiling.NARROW_TYPES_SQL),
    (profiling.describe_column, profiling.DESCRIBE_COLUMN_SQL),
    (profiling.read_limited, profiling.READ_LIMITED_SQL),
    (cleaning.sentinel_to_null, cleaning.SENTINEL_TO_NULL_SQL),
    (cleaning.yes_no_flag, cleaning.YES_NO_FLAG_SQL),
    (cleaning.recode_levels, cleaning.RECODE_LEVELS_SQL),
    (cleaning.impute_median, cleaning.IMPUTE_MEDIAN_SQL),
    (cleaning.impute_mode, cleaning.IMPUTE_MODE_SQL),
    (cleaning.outlier_fences, cleaning.OUTLIER_FENCES_SQL),
    (cleaning.cap_outliers, cleaning.CAP_OUTLIERS_SQL),
    (cleaning.collapse_rare, cleaning.COLLAPSE_RARE_SQL),
    (cleaning.collapse_rare_auto, cleaning.COLLAPSE_RARE_AUTO_SQL),
    (cleaning.label_encode, cleaning.LABEL_ENCODE_SQL),
    (cleaning.minmax_scale, cleaning.MINMAX_SCALE_SQL),
    (cleaning.standard_scale, cleaning.STANDARD_SCALE_SQL),
    (cleaning.robust_scale, cleaning.ROBUST_SCALE_SQL),
]
CASES += reports.SQL_CASES + evaluation.SQL_CASES + ensembles.SQL_CASES


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    check_against_sql(job(spark, d), sql, d, rel=1e-7)
