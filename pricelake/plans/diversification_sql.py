"""DuckDB SQL equivalents of the correlation queries."""

from pricelake.plans.shared_sql import DAILY_CTE, connected_components_cte

_CORRELATION_EXPR = """
    CASE WHEN min(x.ret) < max(x.ret) AND min(y.ret) < max(y.ret) THEN corr(x.ret, y.ret) END"""


def _top_volume_cte(top_n: int) -> str:
    return f"""{DAILY_CTE},
    leaders AS (
        SELECT commodity FROM facts GROUP BY commodity HAVING count(volume) > 0
        ORDER BY sum(volume) DESC, commodity LIMIT {top_n}),
    leader_returns AS (SELECT * FROM plausible JOIN leaders USING (commodity))"""


CORRELATION_MATRIX = f"""
    WITH {_top_volume_cte(50)},
    measured AS (
        SELECT x.commodity AS commodity_a, y.commodity AS commodity_b, count(*) AS n_days,
            {_CORRELATION_EXPR} AS correlation
        FROM leader_returns x JOIN leader_returns y USING (data_ref) GROUP BY ALL),
    pairs AS (
        SELECT a.commodity AS commodity_a, b.commodity AS commodity_b
        FROM leaders a JOIN leaders b ON a.commodity < b.commodity)
    SELECT commodity_a, commodity_b, coalesce(n_days, 0) AS n_days,
        CASE WHEN n_days >= 30 THEN correlation END AS correlation
    FROM pairs LEFT JOIN measured USING (commodity_a, commodity_b)
"""

CORRELATION_GROUPS = f"""
    WITH RECURSIVE {_top_volume_cte(200)},
    links AS MATERIALIZED (
        SELECT x.commodity AS a, y.commodity AS b
        FROM leader_returns x JOIN leader_returns y USING (data_ref)
        WHERE x.commodity <> y.commodity
        GROUP BY ALL HAVING count(*) >= 100 AND {_CORRELATION_EXPR} >= 0.4),
    {connected_components_cte("leaders", "links")}
    SELECT *, (SELECT count(*) FROM links WHERE a = commodity) AS links FROM grouped
"""

CROSS_HEDGE_CANDIDATES = f"""
    WITH {_top_volume_cte(5)},
    candidates AS (
        SELECT x.commodity, y.commodity AS leader, count(*) AS n_days, {_CORRELATION_EXPR} AS correlation
        FROM plausible x JOIN leader_returns y USING (data_ref)
        WHERE x.commodity <> y.commodity GROUP BY ALL)
    SELECT * FROM candidates WHERE n_days >= 30 AND correlation IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY commodity ORDER BY round(correlation, 12) DESC, leader) = 1
"""

# Brute-force baseline of all qualifying pairs. The approximate query is allowed to miss a few.
ALL_CORRELATED_PAIRS = f"""
    WITH {DAILY_CTE},
    recent AS (
        SELECT * FROM plausible WHERE data_ref >= DATE '2023-12-20'
        QUALIFY count(*) OVER (PARTITION BY commodity) >= 200)
    SELECT x.commodity AS commodity_a, y.commodity AS commodity_b, count(*) AS n_days,
        {_CORRELATION_EXPR} AS correlation
    FROM recent x JOIN recent y USING (data_ref) WHERE x.commodity < y.commodity
    GROUP BY ALL HAVING n_days >= 200 AND correlation >= 0.9
"""
