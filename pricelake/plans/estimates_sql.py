"""DuckDB SQL equivalent of the only approximate query that returns exact results."""

from pricelake.plans.shared_sql import NORMALIZED_NAME_EXPR

APPROX_FREQUENT_COMMODITIES = f"""
    SELECT name AS commodity, count(*) AS rows_estimate,
        CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
    FROM (SELECT {NORMALIZED_NAME_EXPR} AS name FROM raw_quotes WHERE commodity IS NOT NULL)
    GROUP BY name QUALIFY 500 * rows_estimate >= total_rows
"""
