"""Every job that has a SQL statement of its result beside it returns the same rows as DuckDB running that SQL
over the same Parquet tables, on the regular tables and on the copy with nulls, repeated rows
and repeated keys."""

import pytest

from tests.oracle import assert_same, duck_rows
from tillcast.plans import  stats


@pytest.mark.parametrize(
    "job,sql",
    [
        (stats.promo_effect_test, stats.PROMO_EFFECT_MOMENTS_SQL),
        (stats.holiday_effect_test, stats.HOLIDAY_EFFECT_MOMENTS_SQL),
        (stats.item_seasonality_test, stats.ITEM_SEASONALITY_STATISTIC_SQL),
    ],
)
def test_statistics_match_expected_sql(spark, odd, job, sql):
    cols = duck_rows(odd, sql)[0]
    assert_same(job(spark, odd).select(*cols), odd, sql)
