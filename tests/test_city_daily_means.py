"""The city daily means against plain SQL over the same Parquet files."""

import duckdb
import pandas as pd
import pytest

from airshed.operators.daily import (AQI_CATEGORY_DAY_COUNTS_SQL, CITY_MONTHLY_SUMMARY_SQL,
                                     CITY_SERIES_GAPS_SQL, EXCEEDANCE_STREAKS_SQL,
                                     WORST_DAYS_PER_CITY_SQL)
from airshed.operators.readings import CITY_DAILY_MEANS_SQL
from airshed.plans import catalog
from conftest import rows_equal


def _frame(df) -> pd.DataFrame:
    pdf = df.toPandas()
    for c in pdf.columns:
        if pdf[c].dtype == object and len(pdf) and hasattr(pdf[c].iloc[0], "isoformat"):
            pdf[c] = pd.to_datetime(pdf[c])
    return pdf


def _sql(con, sql) -> pd.DataFrame:
    pdf = con.sql(sql).df()
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime"):
            pdf[c] = pd.to_datetime(pdf[c])
    return pdf


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _con(folder):
    con = duckdb.connect()
    for name in ("air_quality", "station_meta"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def test_city_daily_means_matches_sql(spark, folder):
    got = _frame(catalog.city_daily_means(spark, folder))
    want = _sql(_con(folder), CITY_DAILY_MEANS_SQL)
    rows_equal(got, want[got.columns], ["city", "date"], tol=0)


@pytest.mark.parametrize("query,sql,key", [
    ("city_monthly_summary", CITY_MONTHLY_SUMMARY_SQL, ["city", "month_start"]),
    ("worst_days_per_city", WORST_DAYS_PER_CITY_SQL, ["city", "rank"]),
    ("exceedance_streaks", EXCEEDANCE_STREAKS_SQL, ["city", "start_date"]),
    ("city_series_gaps", CITY_SERIES_GAPS_SQL, ["city", "gap_start"]),
    ("aqi_category_day_counts", AQI_CATEGORY_DAY_COUNTS_SQL, ["city", "aqi_category"]),
])
def test_daily_reports_match_sql(spark, folder, query, sql, key):
    con = _con(folder)
    con.sql(f"CREATE VIEW city_daily_means AS {CITY_DAILY_MEANS_SQL}")
    got = _frame(getattr(catalog, query)(spark, folder))
    want = _sql(con, sql)
    rows_equal(got, want[got.columns], key, tol=1e-12)
