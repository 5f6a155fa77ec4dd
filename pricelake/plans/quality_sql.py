"""DuckDB reference SQL for the data quality queries."""

from pricelake.plans.shared_sql import (
    FACTS_CTE,
    NORMALIZED_NAME_EXPR,
    QUOTES_CTE,
    connected_components_cte,
    stored,
    overflows_decimal,
)

ORPHAN_FACTS = """
    WITH checked AS (
        SELECT 'fato_preco' AS table_name, id_preco AS row_id, id_commodity, id_regiao
        FROM fato_preco
        UNION SELECT 'staged_facts', stage_id, id_commodity, id_regiao FROM staged_facts)
    SELECT table_name, row_id, 'id_commodity' AS id_column, id_commodity AS missing_id
    FROM checked ANTI JOIN dim_commodity USING (id_commodity) WHERE id_commodity IS NOT NULL
    UNION ALL
    SELECT table_name, row_id, 'id_regiao', id_regiao
    FROM checked ANTI JOIN dim_regiao USING (id_regiao) WHERE id_regiao IS NOT NULL
"""

_KEY_COLUMNS = "id_commodity, id_regiao, data_ref"
_KEY_NOT_NULL = (
    "id_commodity IS NOT NULL AND id_regiao IS NOT NULL AND data_ref IS NOT NULL"
)

CONSTRAINT_REPORT = f"""
    WITH staged AS (SELECT DISTINCT * FROM staged_facts)
    SELECT 'staged_facts' AS table_name, 'id_repeated' AS rule,
        count(*) - count(DISTINCT stage_id) AS violations FROM staged_facts
    UNION ALL SELECT 'staged_facts', 'key_repeated', count(*) - count(DISTINCT ({_KEY_COLUMNS}))
        FROM staged WHERE {_KEY_NOT_NULL}
    UNION ALL SELECT 'staged_facts', 'key_stored', count(*)
        FROM staged SEMI JOIN fato_preco USING ({_KEY_COLUMNS})
    UNION ALL SELECT 'staged_facts', 'data_ref_null', count(*) FROM staged WHERE data_ref IS NULL
    UNION ALL SELECT 'staged_facts', 'fonte_too_long', count(*) FROM staged WHERE length(fonte) > 50
    UNION ALL SELECT 'staged_facts', 'preco_overflow', count(*)
        FROM staged WHERE {overflows_decimal("preco", 10)}
    UNION ALL SELECT 'staged_facts', 'volume_overflow', count(*)
        FROM staged WHERE {overflows_decimal("volume", 15)}
    UNION ALL SELECT 'fato_preco', 'key_repeated', count(*) - count(DISTINCT ({_KEY_COLUMNS}))
        FROM fato_preco WHERE {_KEY_NOT_NULL}
    UNION ALL SELECT 'fato_preco', 'fonte_too_long', count(*)
        FROM fato_preco WHERE length(fonte) > 50
    UNION ALL SELECT 'dim_commodity', 'nome_too_long', count(*)
        FROM dim_commodity WHERE length(nome) > 50
    UNION ALL SELECT 'dim_regiao', 'nome_too_long', count(*)
        FROM dim_regiao WHERE length(nome) > 100
    UNION ALL SELECT 'dim_regiao', 'estado_too_long', count(*)
        FROM dim_regiao WHERE length(estado) > 2
"""

QUOTE_REVISIONS = f"""
    WITH {QUOTES_CTE}
    SELECT name AS commodity, day AS data_ref, count(*) AS deliveries,
        count(DISTINCT price) AS versions, arg_min(price, turn) AS first_price,
        min(snapshot_date) AS first_snapshot, arg_max(price, turn) AS last_price,
        max(snapshot_date) AS last_snapshot
    FROM valid GROUP BY name, day HAVING versions > 1
"""

RECONCILE_RAW_WAREHOUSE = f"""
    WITH {QUOTES_CTE}, {FACTS_CTE},
    cleaned AS (SELECT name AS commodity, day AS data_ref, price AS clean_price FROM winners),
    futures AS (
        SELECT commodity, data_ref, first(preco ORDER BY id_preco) AS stored_price, count(*) AS n
        FROM facts JOIN dim_regiao USING (id_regiao) WHERE nome = 'Chicago / CBOT' GROUP BY ALL)
    SELECT commodity, data_ref,
        CASE WHEN n IS NULL THEN 'only_raw' WHEN clean_price IS NULL THEN 'only_stored'
            ELSE 'price_differs' END AS status,
        clean_price, stored_price
    FROM cleaned FULL JOIN futures USING (commodity, data_ref)
    WHERE ({stored("clean_price", 10)} = stored_price) IS NOT TRUE
"""

TRADING_DAY_GAPS = f"""
    WITH {FACTS_CTE},
    priced AS (SELECT DISTINCT commodity, data_ref FROM facts WHERE preco IS NOT NULL),
    steps AS (
        SELECT commodity, data_ref AS last_before,
            lead(data_ref) OVER (PARTITION BY commodity ORDER BY data_ref) AS first_after
        FROM priced)
    SELECT commodity, last_before, first_after, count(*) AS missing_days
    FROM steps JOIN (SELECT DISTINCT data_ref FROM priced)
        ON data_ref > last_before AND data_ref < coalesce(first_after, DATE 'infinity')
    GROUP BY ALL
"""

TICKER_ALIAS_GROUPS = f"""
    WITH RECURSIVE listings AS (
        SELECT DISTINCT {NORMALIZED_NAME_EXPR} AS name, ticker FROM raw_quotes
        WHERE ticker IS NOT NULL AND name <> ''),
    names AS (SELECT name AS commodity, count(*) AS tickers FROM listings GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT x.name AS a, y.name AS b FROM listings x JOIN listings y USING (ticker)),
    {connected_components_cte("names", "links")}
    SELECT * FROM names JOIN grouped USING (commodity)
"""
