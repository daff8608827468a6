from barflow.plans import marts
from barflow.plans.marts_sql import (CRYPTO_TOP_MOVERS_SQL, DAILY_CANDLES_SQL,
                                     TOP_MOVERS_SQL)
from tests.helpers import assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_daily_candles_match_sql(spark, sf001):
    got = rows_of_spark(marts.agg_daily_ohlcv(spark, sf001))
    want = rows_of_sql(duck(sf001), DAILY_CANDLES_SQL)
    assert_same_rows(got, want)


def test_top_movers_match_sql(spark, sf001):
    got = rows_of_spark(marts.top_movers(spark, sf001))
    want = rows_of_sql(duck(sf001), TOP_MOVERS_SQL)
    assert_same_rows(got, want)


def test_crypto_movers_match_sql(spark, sf001):
    got = rows_of_spark(marts.crypto_top_movers(spark, sf001))
    want = rows_of_sql(duck(sf001), CRYPTO_TOP_MOVERS_SQL)
    assert_same_rows(got, want)


def test_odd_tables(spark, odd):
    con = duck(odd)
    assert_same_rows(rows_of_spark(marts.agg_daily_ohlcv(spark, odd)),
                     rows_of_sql(con, DAILY_CANDLES_SQL))
    assert_same_rows(rows_of_spark(marts.top_movers(spark, odd)),
                     rows_of_sql(con, TOP_MOVERS_SQL))
