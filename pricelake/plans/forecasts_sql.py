"""DuckDB SQL equivalents of the models with closed-form solutions."""

from pricelake.plans.shared_sql import DAILY_CTE

PRICE_TREND_FIT = f"""
    WITH {DAILY_CTE}
    SELECT commodity, count(*) AS n_days, regr_intercept(price, t) AS intercept,
        regr_slope(price, t) AS slope,
        CASE WHEN min(price) < max(price) THEN corr(price, t) ** 2 END AS r2
    FROM (SELECT *, data_ref - min(data_ref) OVER (PARTITION BY commodity) AS t FROM daily)
    GROUP BY commodity HAVING count(*) >= 30
"""

AUTOREGRESSIVE_PRICE_FORECAST = f"""
    WITH RECURSIVE {DAILY_CTE},
    pairs AS (
        SELECT *, lag(ret) OVER (PARTITION BY commodity ORDER BY data_ref) AS earlier
        FROM plausible),
    fitted AS (
        SELECT commodity, arg_max(ret, data_ref) AS last_return,
            if(min(earlier) < max(earlier), regr_slope(ret, earlier), 0) AS phi,
            if(min(earlier) < max(earlier), regr_intercept(ret, earlier), regr_avgy(ret, earlier))
                AS drift
        FROM pairs GROUP BY commodity HAVING count(*) >= 60),
    last_prices AS (SELECT commodity, arg_max(price, data_ref) AS price FROM daily GROUP BY ALL),
    steps (commodity, horizon, drift, phi, ret, forecast) AS (
        SELECT commodity, 0, drift, phi, last_return, price
        FROM fitted JOIN last_prices USING (commodity)
        UNION ALL
        SELECT commodity, horizon + 1, drift, phi, drift + phi * ret,
            forecast * exp(drift + phi * ret)
        FROM steps WHERE horizon < 5)
    SELECT * EXCLUDE (ret) FROM steps WHERE horizon > 0
"""
