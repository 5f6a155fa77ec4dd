"""DuckDB SQL for the expected result of an uninterrupted load."""

from pricelake.plans.shared_sql import AFTER_LOAD_CTE

ETL_RESTART = f"""
    WITH {AFTER_LOAD_CTE}
    SELECT commodity, count(*) FILTER (NOT inserted) AS facts_before, count(*) AS facts_after,
        max(data_ref) AS last_date
    FROM after_load WHERE commodity IS NOT NULL GROUP BY commodity
"""
