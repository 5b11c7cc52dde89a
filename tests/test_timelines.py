"""Monthly timelines against SQL."""

import pytest

from riskforge.jobs import timelines
from tests.oracle import check_against_sql


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(timelines.monthly_history, timelines.MONTHLY_HISTORY_SQL),
                                     (timelines.arrears_survival, timelines.ARREARS_SURVIVAL_SQL)])
def test_timelines_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    check_against_sql(job(spark, folder), sql, folder)
