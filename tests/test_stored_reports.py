"""Reports answered from the marts of a published build, without the tables it was built from."""

import pytest

from starloom import jobs
from starloom.plans.build import WarehouseBuild
from starloom.sources.tables import read_order_lines


def test_reports_read_the_published_marts(spark, sf_small, workdir):
    reports = (jobs.month_over_month_trend, jobs.top_five_categories, jobs.late_rate_ranking)
    expected = [sorted(map(str, report(spark, sf_small).collect())) for report in reports]
    WarehouseBuild(spark, workdir).run(read_order_lines(spark, sf_small))
    spark.conf.set("spark.starloom.warehouse", workdir)
    try:
        assert [sorted(map(str, report(spark, "/no/such/folder").collect())) for report in reports] == expected
    finally:
        spark.conf.unset("spark.starloom.warehouse")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.top_five_categories(spark, "/no/such/folder")
