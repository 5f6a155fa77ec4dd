"""DuckDB reference SQL for the dashboard panels of each selection."""

from pricelake.plans.dashboard_sql import KPI_COLUMNS, moving_average_sql, standing
from pricelake.plans.shared_sql import (
    FACTS_CTE,
    MEAN_CENTS,
    STDDEV_CENTS,
    exceeds_three_sigma,
    boxplots,
    cents_to_price_half_even,
    fences_cte,
    histogram,
    window_moments,
)

_SLICES_CTE = f"""{FACTS_CTE},
    members AS (SELECT *, unnest(list_distinct(commodities)) AS commodity FROM selections),
    slices AS (
        SELECT selection_id, hist_commodity, facts.* FROM members JOIN facts USING (commodity)
        WHERE date_from IS NULL OR date_to IS NULL OR data_ref BETWEEN date_from AND date_to)"""

SELECTION_SLICES = f"""
    WITH {_SLICES_CTE}
    SELECT selection_id, id_preco, commodity, data_ref, preco, volume,
        {moving_average_sql("selection_id, commodity")} AS mm30
    FROM slices
"""

SELECTION_KPIS = f"""
    WITH {_SLICES_CTE}, {standing("slices", "selection_id, commodity")}
    SELECT selection_id, {KPI_COLUMNS}
    FROM (SELECT selection_id FROM selections) LEFT JOIN standing USING (selection_id)
    GROUP BY selection_id
"""

SELECTION_MEAN_PRICES = f"""
    WITH {_SLICES_CTE},
    means AS (
        SELECT selection_id, commodity, sum(cents) / (100 * count(cents)) AS preco_medio
        FROM slices GROUP BY ALL)
    SELECT *, CAST(row_number() OVER (
        PARTITION BY selection_id ORDER BY preco_medio NULLS LAST, commodity) AS INTEGER) AS posicao
    FROM means
"""

SELECTION_BOXPLOTS = f"""
    WITH {_SLICES_CTE}, {fences_cte("slices", "selection_id, commodity")}
    {boxplots("slices", "selection_id, commodity")}
"""

SELECTION_OUTLIER_POINTS = f"""
    WITH {_SLICES_CTE}, {fences_cte("slices", "selection_id, commodity")}
    SELECT selection_id, id_preco, commodity, data_ref, preco, low / 100 AS limite_inf,
        high / 100 AS limite_sup
    FROM slices JOIN fences USING (selection_id, commodity) WHERE cents NOT BETWEEN low AND high
"""

SELECTION_TOP_VOLUME = f"""
    WITH {_SLICES_CTE},
    totals AS (
        SELECT selection_id, commodity,
            CAST(coalesce(sum(volume), 0) AS DECIMAL(25,2)) AS volume_total
        FROM slices GROUP BY ALL)
    SELECT *, CAST(row_number() OVER (
        PARTITION BY selection_id ORDER BY volume_total DESC, commodity) AS INTEGER) AS posicao
    FROM totals QUALIFY posicao <= 5
"""

SELECTION_HISTOGRAM = f"""
    WITH {_SLICES_CTE},
    picked AS (SELECT * FROM slices WHERE commodity = hist_commodity),
    {histogram("picked", "selection_id, commodity", 40)}
    SELECT * FROM binned
"""

SELECTION_ANOMALIES = f"""
    WITH {_SLICES_CTE}
    SELECT selection_id, id_preco, commodity, data_ref, preco,
        row_number() OVER (PARTITION BY selection_id ORDER BY data_ref DESC, commodity, id_preco)
            - 1 AS posicao,
        {cents_to_price_half_even(MEAN_CENTS)} AS media, {cents_to_price_half_even(f"{MEAN_CENTS} + 3 * {STDDEV_CENTS}")} AS limite_sup,
        {cents_to_price_half_even(f"{MEAN_CENTS} - 3 * {STDDEV_CENTS}")} AS limite_inf
    FROM (SELECT *, {window_moments("PARTITION BY selection_id, commodity")} FROM slices)
    WHERE {exceeds_three_sigma()}
"""
