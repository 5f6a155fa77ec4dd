"""DuckDB reference SQL for the results of the load jobs."""

from pricelake.plans.shared_sql import (
    AFTER_LOAD_CTE,
    CHANGE_REPORT_SELECT,
    COLLECTED_CTE,
    FACTS_CTE,
    LOADABLE_CTE,
    MONTH_EXPR,
    MONTHLY_AGGREGATES,
    NORMALIZED_NAME_EXPR,
    QUOTES_CTE,
    STAGED_CTE,
    divide_half_up,
    stored,
)

ETL_RUN = f"WITH {AFTER_LOAD_CTE} SELECT * FROM after_load"

ETL_FIRST_LOAD = f"""
    WITH {LOADABLE_CTE},
    ids AS (
        SELECT name AS commodity, row_number() OVER (ORDER BY name) AS id_commodity
        FROM winners WHERE length(name) <= 50 GROUP BY name)
    SELECT * EXCLUDE (snapshot_date), CAST(1 AS BIGINT) AS id_regiao,
        row_number() OVER (ORDER BY {MONTH_EXPR}, id_commodity, data_ref) AS id_preco
    FROM loadable JOIN ids USING (commodity)
"""

BARS_TO_MONTHLY_CHANGE = f"""
    WITH {COLLECTED_CTE},
    winners AS (
        SELECT {NORMALIZED_NAME_EXPR} AS name, data_ref, first(preco_raw ORDER BY ticker, preco_raw) AS close_price
        FROM collected WHERE preco_raw IS NOT NULL GROUP BY ALL),
    prices AS (
        SELECT *, CAST({stored("round_even(close_price * 10000, 0) / 10000", 10)} * 100 AS HUGEINT)
            AS cents
        FROM winners),
    monthly AS (
        SELECT name AS commodity, strftime(data_ref, '%Y-%m') AS mes,
            {divide_half_up("sum(cents)", "count(cents)")} AS mean_cents
        FROM prices WHERE length(name) <= 50 AND cents IS NOT NULL GROUP BY ALL)
    {CHANGE_REPORT_SELECT}
"""

SNAPSHOT_BACKFILL = f"""
    WITH {AFTER_LOAD_CTE}
    SELECT snapshot_date, rows_read,
        (SELECT count(*) FROM valid WHERE snapshot_date = s.snapshot_date) AS rows_valid,
        (SELECT count(*) FROM winners WHERE snapshot_date = s.snapshot_date) AS winners,
        (SELECT count(*) FROM added WHERE snapshot_date = s.snapshot_date) AS inserted,
        (SELECT count(*) FROM added WHERE snapshot_date <= s.snapshot_date)
            + (SELECT count(*) FROM fato_preco) AS facts_after
    FROM (SELECT snapshot_date, count(*) AS rows_read FROM raw_quotes GROUP BY ALL) s
"""

LOAD_DIM_COMMODITY = f"""
    WITH {QUOTES_CTE},
    unseen AS (
        SELECT name, first(ticker ORDER BY snapshot_date, ingest_seq) AS ticker FROM valid
        WHERE length(name) <= 50 AND name NOT IN (SELECT nome FROM dim_commodity) GROUP BY name)
    SELECT nome, id_commodity, ticker, unidade, false AS inserted FROM dim_commodity
    UNION ALL
    SELECT name, row_number() OVER (ORDER BY name)
        + (SELECT coalesce(max(id_commodity), 0) FROM dim_commodity), ticker, NULL, true
    FROM unseen
"""

LOAD_DIM_REGION = f"""
    WITH {QUOTES_CTE}
    SELECT nome, id_regiao, estado, false AS inserted FROM dim_regiao
    UNION ALL
    SELECT 'Chicago / CBOT', (SELECT coalesce(max(id_regiao), 0) + 1 FROM dim_regiao), NULL, true
    WHERE EXISTS (SELECT 1 FROM valid) AND 'Chicago / CBOT' NOT IN (SELECT nome FROM dim_regiao)
"""

LOAD_STAGED_FACTS = f"""
    WITH {STAGED_CTE}
    SELECT stage_id,
        CASE WHEN stage_id NOT IN (SELECT stage_id FROM acceptable) THEN 'rejected'
            WHEN stage_id NOT IN (SELECT stage_id FROM unstored) THEN 'already_stored'
            WHEN inserted.data_ref IS NULL THEN 'duplicate' ELSE 'inserted' END AS outcome,
        inserted.preco, inserted.volume
    FROM staged LEFT JOIN inserted USING (stage_id)
"""

UPSERT_REVISED_FACTS = f"""
    WITH {STAGED_CTE},
    newest AS (
        SELECT * FROM acceptable
        QUALIFY stage_id = max(stage_id) OVER (PARTITION BY id_commodity, id_regiao, data_ref))
    SELECT id_preco AS stored_id, id_commodity, id_regiao, data_ref,
        if(stage_id IS NULL, f.preco, n.preco) AS preco,
        if(stage_id IS NULL, f.volume, n.volume) AS volume,
        if(stage_id IS NULL, f.fonte, n.fonte) AS fonte,
        CASE WHEN id_preco IS NULL THEN 'inserted'
            WHEN stage_id IS NOT NULL AND (f.preco IS DISTINCT FROM n.preco
                OR f.volume IS DISTINCT FROM n.volume OR f.fonte IS DISTINCT FROM n.fonte)
            THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM fato_preco f FULL JOIN newest n USING (id_commodity, id_regiao, data_ref)
"""

_AFTER_STAGED_LOAD_CTE = f"""{STAGED_CTE},
    after_load AS (
        SELECT nome AS commodity, data_ref, preco, volume, is_new,
            CAST(preco * 100 AS HUGEINT) AS cents
        FROM (SELECT *, false AS is_new FROM fato_preco
            UNION ALL BY NAME SELECT *, true AS is_new FROM inserted)
        JOIN dim_commodity USING (id_commodity))"""

VIEW_REFRESH_AFTER_LOAD = f"""
    WITH {_AFTER_STAGED_LOAD_CTE}
    SELECT commodity, count(*) FILTER (NOT is_new) AS rows_before, count(*) AS rows_after,
        max(data_ref) FILTER (NOT is_new) AS last_before, max(data_ref) AS last_after
    FROM after_load GROUP BY commodity
"""

CURATED_INCREMENTAL_REFRESH = f"""
    WITH {_AFTER_STAGED_LOAD_CTE}
    SELECT commodity, {MONTH_EXPR} AS mes, {MONTHLY_AGGREGATES}
    FROM after_load GROUP BY ALL HAVING bool_or(is_new)
"""

DATABASE_ROUND_TRIP = f"""
    WITH {FACTS_CTE} SELECT id_preco, commodity, ticker, data_ref, preco, volume FROM facts
"""

CURATED_AFTER_CORRECTIONS = f"""
    WITH states AS (
        SELECT *, CAST(preco * 100 AS HUGEINT) AS cents FROM (
            SELECT *, false AS merged FROM fato_preco
            UNION ALL BY NAME SELECT *, true AS merged FROM ({UPSERT_REVISED_FACTS}))),
    monthly AS (
        SELECT merged, nome AS commodity, {MONTH_EXPR} AS mes, {MONTHLY_AGGREGATES}
        FROM states JOIN dim_commodity USING (id_commodity) GROUP BY ALL),
    earlier AS (SELECT * EXCLUDE (merged) FROM monthly WHERE NOT merged),
    changed AS (SELECT * EXCLUDE (merged) FROM monthly WHERE merged EXCEPT FROM earlier)
    SELECT changed.*, if(earlier.mes IS NULL, 'added', 'updated') AS outcome
    FROM changed LEFT JOIN earlier USING (commodity, mes)
"""
