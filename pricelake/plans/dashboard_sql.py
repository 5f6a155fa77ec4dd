"""DuckDB SQL equivalents of the dashboard queries across all commodities."""

from pricelake.plans.shared_sql import (
    FACTS_CTE,
    exceeds_three_sigma,
    percent_change,
    window_moments,
)


def standing(table: str, keys: str) -> str:
    """Build the `standing` CTE: the latest price and trailing 30-row stats per key in `table`."""
    return f"""
    standing AS (
        SELECT {keys}, count(*) AS facts, count(cents) AS prices, sum(cents) AS total,
            max(data_ref) AS last_date, arg_min(preco, age) AS preco_atual,
            max(data_ref) FILTER (preco IS NOT NULL) AS data_atual,
            max(preco) FILTER (age = 30) AS preco_ant,
            CASE WHEN count(cents) FILTER (age <= 30) = 30
                THEN avg(cents) FILTER (age <= 30) / 100 END AS mm30
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY {keys} ORDER BY data_ref DESC, id_preco DESC) AS age
            FROM {table})
        GROUP BY ALL)"""


def moving_average_sql(keys: str) -> str:
    """Return SQL for a 30-row moving average per key, null unless all 30 rows have a price."""
    window = f"(PARTITION BY {keys} ORDER BY data_ref, id_preco ROWS 29 PRECEDING)"
    return f"CASE WHEN count(cents) OVER {window} = 30 THEN avg(cents) OVER {window} / 100 END"


KPI_COLUMNS = f"""
    CAST(coalesce(sum(facts), 0) AS BIGINT) AS registros, count(commodity) AS commodities,
    sum(total) / sum(prices) / 100 AS preco_medio, avg(standing.preco_atual) AS preco_atual,
    avg(standing.preco_ant) AS preco_ant,
    {percent_change("avg(standing.preco_atual)", "avg(standing.preco_ant)")} AS delta_pct"""

_DEFAULT_SLICE_CTE = f"""{FACTS_CTE},
    slice AS (
        SELECT * FROM facts
        WHERE data_ref >= (SELECT max(data_ref) - 365 FROM facts)
            AND commodity IN (SELECT DISTINCT commodity FROM facts ORDER BY commodity LIMIT 4))"""

DASHBOARD_DEFAULT_VIEW = f"""
    WITH {_DEFAULT_SLICE_CTE}, {standing("slice", "commodity")}
    SELECT (SELECT max(data_ref) - 365 FROM facts) AS date_from,
        (SELECT max(data_ref) FROM facts) AS date_to, {KPI_COLUMNS},
        (SELECT count(*) FROM (SELECT cents, {window_moments("PARTITION BY commodity")} FROM slice)
            WHERE {exceeds_three_sigma()}) AS anomalias
    FROM standing
"""

DEFAULT_SLICE = f"""
    WITH {_DEFAULT_SLICE_CTE}
    SELECT id_preco, commodity, data_ref, preco, volume, {moving_average_sql("commodity")} AS mm30
    FROM slice
"""

FILTER_OPTIONS = f"""
    WITH {FACTS_CTE}
    SELECT commodity, ticker, row_number() OVER (ORDER BY commodity) AS posicao,
        row_number() OVER (ORDER BY commodity) <= 4 AS preselected,
        min(min(data_ref)) OVER () AS data_min, max(max(data_ref)) OVER () AS data_max,
        max(max(data_ref)) OVER () - 365 AS default_from
    FROM facts GROUP BY commodity, ticker
"""

PRICE_TIMELINE = f"""
    WITH {FACTS_CTE}
    SELECT row_number() OVER (ORDER BY data_ref, commodity, id_preco) AS posicao, id_preco,
        commodity, ticker, data_ref, preco, volume
    FROM facts
"""

MOVING_AVERAGE = f"""
    WITH {FACTS_CTE}
    SELECT id_preco, commodity, data_ref, preco, {moving_average_sql("commodity")} AS mm30 FROM facts
"""

RANK_MEAN_PRICE = f"""
    WITH {FACTS_CTE},
    means AS (
        SELECT commodity, sum(cents) / (100 * count(cents)) AS preco_medio FROM facts
        WHERE data_ref >= (SELECT max(data_ref) - 365 FROM facts) GROUP BY ALL)
    SELECT *, row_number() OVER (ORDER BY preco_medio NULLS LAST, commodity) AS posicao FROM means
"""

LATEST_PRICE_CHANGE = f"""
    WITH {FACTS_CTE}, {standing("facts", "commodity")}
    SELECT commodity, data_atual, preco_atual, preco_ant,
        {percent_change("preco_atual", "preco_ant")} AS delta_pct
    FROM standing
"""
