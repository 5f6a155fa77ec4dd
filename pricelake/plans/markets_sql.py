"""DuckDB reference SQL for the market queries."""

from pricelake.plans.shared_sql import DAILY_CTE, FACTS_CTE, MONTH_EXPR

MONTHLY_VOLATILITY = f"""
    WITH {DAILY_CTE}
    SELECT commodity, {MONTH_EXPR} AS mes, count(*) AS n_returns, stddev_samp(ret) AS volatility,
        max(abs(ret)) AS largest_move
    FROM returns GROUP BY ALL
"""

PRICE_RANGE_DRAWDOWN = f"""
    WITH {DAILY_CTE}
    SELECT commodity, min(price) AS low_price, first(data_ref ORDER BY price, data_ref) AS low_date,
        max(price) AS high_price, first(data_ref ORDER BY price DESC, data_ref) AS high_date,
        100 * (max(price) / min(price) - 1) AS range_pct,
        100 * (arg_max(price, data_ref) / arg_min(price, data_ref) - 1) AS change_pct,
        max(100 * (1 - price / peak)) AS drawdown_pct
    FROM (SELECT *, max(price) OVER (PARTITION BY commodity ORDER BY data_ref) AS peak FROM daily)
    GROUP BY commodity
"""

HEDGE_WINDOWS = f"""
    WITH {DAILY_CTE},
    days AS (
        SELECT *, row_number() OVER (PARTITION BY commodity ORDER BY data_ref) AS i FROM daily),
    marked AS (
        SELECT today.commodity, today.data_ref, today.price, today.i > 60 AND count(*) FILTER (
            today.total * earlier.quotes > earlier.total * today.quotes) >= 54 AS favourable
        FROM days today JOIN days earlier
            ON earlier.commodity = today.commodity AND earlier.i BETWEEN today.i - 60 AND today.i
        GROUP BY today.commodity, today.data_ref, today.price, today.i),
    runs AS (
        SELECT *, count(*) FILTER (NOT favourable)
            OVER (PARTITION BY commodity ORDER BY data_ref) AS run
        FROM marked)
    SELECT commodity, min(data_ref) AS start_date, max(data_ref) AS end_date, count(*) AS n_days,
        avg(price) AS mean_price, max(price) AS best_price
    FROM runs WHERE favourable GROUP BY commodity, run
"""

_SHARED_DAYS_CTE = f"""{FACTS_CTE},
    markets AS (
        SELECT commodity, nome AS regiao, estado, data_ref, sum(cents) / count(*) AS cents
        FROM facts JOIN dim_regiao USING (id_regiao) WHERE preco > 0
        GROUP BY commodity, nome, estado, data_ref),
    shared AS (
        SELECT spot.*, futures.cents AS futures_cents
        FROM markets spot JOIN markets futures USING (commodity, data_ref)
        WHERE futures.regiao = 'Chicago / CBOT' AND spot.regiao <> futures.regiao)"""

REGIONAL_BASIS = f"""
    WITH {_SHARED_DAYS_CTE}
    SELECT commodity, regiao, {MONTH_EXPR} AS mes, estado, count(*) AS n_days,
        avg(cents) / 100 AS local_mean, avg(futures_cents) / 100 AS futures_mean,
        avg(cents - futures_cents) / 100 AS basis
    FROM shared GROUP BY ALL
"""

HEDGE_RATIO_FIT = f"""
    WITH {_SHARED_DAYS_CTE},
    changes AS (
        SELECT commodity, regiao, round(cents - lag(cents) OVER days, 9) AS y,
            round(futures_cents - lag(futures_cents) OVER days, 9) AS x
        FROM shared WINDOW days AS (PARTITION BY commodity, regiao ORDER BY data_ref))
    SELECT commodity, regiao, count(x) AS n_changes, regr_slope(y, x) AS hedge_ratio,
        CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS effectiveness
    FROM changes GROUP BY ALL HAVING count(x) >= 30 AND min(x) < max(x)
"""

DAILY_PRICE_PANEL = f"""
    WITH {DAILY_CTE},
    calendar AS (
        SELECT data_ref, row_number() OVER (ORDER BY data_ref) AS day_no
        FROM daily GROUP BY data_ref),
    known AS (SELECT * FROM daily JOIN calendar USING (data_ref)),
    spans AS (SELECT commodity, min(day_no) AS low, max(day_no) AS high FROM known GROUP BY ALL),
    wanted AS (SELECT * FROM spans JOIN calendar ON day_no BETWEEN low AND high)
    SELECT w.commodity, w.data_ref, price, k.data_ref AS price_date,
        w.day_no - k.day_no AS stale_days
    FROM wanted w ASOF JOIN known k ON w.commodity = k.commodity AND w.day_no >= k.day_no
"""
