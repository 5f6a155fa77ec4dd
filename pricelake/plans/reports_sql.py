"""DuckDB reference SQL for the standard reports."""

from pricelake.plans.shared_sql import (
    CHANGE_REPORT_SELECT,
    FACTS_CTE,
    MEAN_CENTS,
    MEAN_PRICE,
    MONTH_EXPR,
    MONTHLY_AGGREGATES,
    STDDEV_CENTS,
    exceeds_three_sigma,
    divide_half_up,
    window_moments,
    price,
)

MONTHLY_CHANGE = f"""
    WITH {FACTS_CTE},
    monthly AS (
        SELECT commodity, strftime(data_ref, '%Y-%m') AS mes,
            {divide_half_up("sum(cents)", "count(cents)")} AS mean_cents
        FROM facts GROUP BY ALL)
    {CHANGE_REPORT_SELECT}
"""

MONTHLY_CHANGE_WITHOUT_ANOMALIES = f"""
    WITH {FACTS_CTE},
    marked AS (
        SELECT *, if(cents < 0 OR {exceeds_three_sigma()}, NULL, cents) AS kept
        FROM (SELECT *, {window_moments("PARTITION BY commodity")} FROM facts)),
    monthly AS (
        SELECT commodity, strftime(data_ref, '%Y-%m') AS mes,
            {divide_half_up("sum(kept)", "count(kept)")} AS mean_cents,
            count(cents) - count(kept) AS left_out
        FROM marked GROUP BY ALL HAVING count(kept) > 0)
    {CHANGE_REPORT_SELECT}
"""

CURATED_MONTHLY = f"""
    WITH {FACTS_CTE} SELECT commodity, {MONTH_EXPR} AS mes, {MONTHLY_AGGREGATES} FROM facts GROUP BY ALL
"""

_TRAILING_YEAR_CTE = f"""{FACTS_CTE},
    activity AS (
        SELECT commodity, count(*) AS total_registros,
            CAST(round(sum(volume)) AS DECIMAL(24,0)) AS volume_total, {MEAN_PRICE} AS preco_medio
        FROM facts WHERE volume IS NOT NULL AND data_ref >= DATE '2023-12-20' GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER (ORDER BY volume_total DESC, commodity) AS posicao
        FROM activity)"""

TOP_VOLUME_TRAILING_YEAR = f"""
    WITH {_TRAILING_YEAR_CTE}
    SELECT * REPLACE (CAST(posicao AS INTEGER) AS posicao) FROM ranked WHERE posicao <= 5
"""

LIQUIDITY_RANKING = f"""
    WITH {_TRAILING_YEAR_CTE}
    SELECT *, volume_total / nullif(CAST(sum(volume_total) OVER () AS DOUBLE), 0) AS volume_share,
        sum(volume_total) OVER (ORDER BY posicao)
            / nullif(CAST(sum(volume_total) OVER () AS DOUBLE), 0) AS cumulative_share
    FROM ranked
"""

TOP_VOLUME_HISTORY = f"""
    WITH {FACTS_CTE},
    months AS (SELECT DISTINCT {MONTH_EXPR} AS mes FROM facts),
    totals AS (
        SELECT mes, commodity, CAST(round(sum(volume)) AS DECIMAL(24,0)) AS volume_total
        FROM months JOIN facts ON {MONTH_EXPR} BETWEEN mes - INTERVAL 11 MONTH AND mes
        WHERE volume IS NOT NULL GROUP BY ALL)
    SELECT *, CAST(row_number() OVER (PARTITION BY mes ORDER BY volume_total DESC, commodity)
        AS INTEGER) AS posicao
    FROM totals QUALIFY posicao <= 5
"""

CLASSIFY_ANOMALIES = f"""
    WITH {FACTS_CTE}
    SELECT id_preco, commodity, data_ref, preco, {price(divide_half_up("s", "n"))} AS media_historica,
        {price(f"round(round({MEAN_CENTS} + 3 * {STDDEV_CENTS}, 7))", 12)} AS limite_superior,
        {price(f"round(round({MEAN_CENTS} - 3 * {STDDEV_CENTS}, 7))", 12)} AS limite_inferior,
        CASE WHEN cents < 0 THEN 'Preço negativo' WHEN n * cents > s THEN 'Acima 3-sigma'
            ELSE 'Abaixo 3-sigma' END AS tipo_anomalia
    FROM (SELECT *, {window_moments("PARTITION BY commodity")} FROM facts)
    WHERE cents < 0 OR {exceeds_three_sigma()}
"""
