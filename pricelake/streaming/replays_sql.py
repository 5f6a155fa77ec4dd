"""DuckDB reference queries for each streaming job's output once all input is processed."""

from pricelake.plans.dashboard_sql import standing
from pricelake.plans.shared_sql import (
    COLLECTED_CTE,
    FACTS_CTE,
    MEAN_CENTS,
    MONTH_EXPR,
    MONTHLY_AGGREGATES,
    QUOTES_CTE,
    STDDEV_CENTS,
    STAGED_CTE,
    exceeds_three_sigma,
    percent_change,
    window_moments,
)

STREAM_COLLECT_QUOTES = f"WITH {COLLECTED_CTE} SELECT DISTINCT * FROM collected"

STREAM_CLEAN_QUOTES = f"""
    WITH {QUOTES_CTE}
    SELECT name AS commodity, day AS data_ref, ticker, 'Chicago / CBOT' AS regiao, price AS preco,
        traded AS volume, fonte, snapshot_date
    FROM winners
"""

STREAM_SNAPSHOT_QUALITY = f"""
    WITH {QUOTES_CTE}
    SELECT p.snapshot_date, p.fonte, count(*) AS rows_read,
        count(*) - count(p.name) AS no_commodity,
        count(*) - count(p.day) AS bad_date, count(*) - count(p.price) AS bad_price,
        count(*) - count(p.traded) AS bad_volume, count(turn) AS rows_valid,
        max(valid.day) AS latest_date
    FROM parsed p LEFT JOIN valid USING (ingest_seq) GROUP BY ALL
"""

STREAM_LOAD_FACTS = f"WITH {STAGED_CTE} SELECT * FROM inserted"

STREAM_CURATED_MONTHLY = f"""
    WITH {FACTS_CTE}
    SELECT commodity, {MONTH_EXPR} AS mes, {MONTHLY_AGGREGATES}, count(*) AS registros
    FROM facts GROUP BY ALL
"""

STREAM_PRICE_BOARD = f"""
    WITH {FACTS_CTE}, {standing("facts", "commodity")}
    SELECT commodity, last_date, preco_atual, mm30, preco_ant,
        {percent_change("preco_atual", "preco_ant")} AS delta_pct
    FROM standing
"""

_PRECEDING_ROWS_WINDOW = "PARTITION BY commodity ORDER BY id_preco ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

STREAM_ANOMALY_ALERTS = f"""
    WITH {FACTS_CTE}
    SELECT id_preco, commodity, data_ref, preco, CAST(n AS BIGINT) AS history_size,
        CASE WHEN n >= 30 THEN {MEAN_CENTS} / 100 END AS media,
        CASE WHEN n >= 30 THEN {STDDEV_CENTS} / 100 END AS desvio,
        CASE WHEN cents < 0 THEN 'Preço negativo' WHEN n * cents > s THEN 'Acima 3-sigma'
            ELSE 'Abaixo 3-sigma' END AS tipo_anomalia
    FROM (SELECT *, {window_moments(_PRECEDING_ROWS_WINDOW)} FROM facts)
    WHERE cents < 0 OR (n >= 30 AND {exceeds_three_sigma()})
"""
