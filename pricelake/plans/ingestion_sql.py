"""DuckDB SQL equivalents of the collection and cleaning queries."""

from pricelake.plans.shared_sql import (
    COLLECTED_CTE,
    QUOTES_CTE,
    parse_leading_date,
    number,
)

_BARS_CTE = rf"""
    downloads AS (
        SELECT *, string_split_regex(csv_text, '\r?\n') AS lines,
            string_split(lines[1], ',') AS header,
            coalesce(list_contains(header, 'Close'), false) AS readable
        FROM bar_files),
    split AS (
        SELECT file_id, ticker, header, string_split(unnest(lines), ',') AS cells,
            generate_subscripts(lines, 1) AS line_no
        FROM downloads WHERE readable),
    bars AS (
        SELECT *, {parse_leading_date("cells[1]")} AS bar_date FROM split
        WHERE line_no > 1 AND len(cells) = len(header) AND bar_date IS NOT NULL)"""


def _numeric_field_sql(column_name: str) -> str:
    return number(f"cells[list_position(header, '{column_name}')]")


FLATTEN_BAR_FILES = f"""
    WITH {_BARS_CTE}
    SELECT file_id, CAST(line_no AS INTEGER) AS line_no, ticker, bar_date,
        {_numeric_field_sql("Open")} AS open_price, {_numeric_field_sql("High")} AS high_price,
        {_numeric_field_sql("Low")} AS low_price, {_numeric_field_sql("Close")} AS close_price, {_numeric_field_sql("Volume")} AS volume
    FROM bars
"""

COLLECTION_STATUS = f"""
    WITH {_BARS_CTE}
    SELECT commodity, ticker,
        (SELECT count(*) FROM downloads WHERE ticker = i.ticker) AS files,
        (SELECT count(*) FROM downloads WHERE ticker = i.ticker AND NOT readable) AS failed_files,
        (SELECT count(*) FROM bars WHERE ticker = i.ticker) AS bars,
        (SELECT max(bar_date) FROM bars WHERE ticker = i.ticker) AS last_date,
        EXISTS (SELECT 1 FROM bars WHERE ticker = i.ticker) AS ok
    FROM instruments i
"""

COLLECT_DOWNLOADS = f"""
    WITH {_BARS_CTE},
    recent AS (
        SELECT file_id, bar_date AS data_ref, {_numeric_field_sql("Close")} AS preco_raw,
            {_numeric_field_sql("Volume")} AS volume
        FROM bars WHERE bar_date BETWEEN DATE '2022-12-20' AND DATE '2024-12-20')
    SELECT commodity, ticker, file_id, data_ref, preco_raw, volume,
        CASE WHEN file_id IS NULL THEN 'missing' WHEN NOT readable THEN 'failed'
            WHEN data_ref IS NULL THEN 'empty' ELSE 'landed' END AS status
    FROM instruments LEFT JOIN downloads USING (ticker) LEFT JOIN recent USING (file_id)
"""

COLLECT_QUOTES = f"WITH {COLLECTED_CTE} SELECT * FROM collected"

PREVIEW_ROWS = f"""
    WITH {COLLECTED_CTE}
    SELECT * FROM collected
    ORDER BY ticker, data_ref, preco_raw NULLS FIRST, volume NULLS FIRST, commodity LIMIT 5
"""

_FLAGGED_CTE = f"""{QUOTES_CTE},
    flagged AS (
        SELECT *, price < 0 OR coalesce(
            round(abs(price - avg(price) OVER own) / nullif(stddev_samp(price) OVER own, 0), 9) > 3,
            false) AS anomalia
        FROM winners WINDOW own AS (PARTITION BY name))"""

CLEAN_QUOTES = f"""
    WITH {_FLAGGED_CTE}
    SELECT name AS commodity, ticker, 'Chicago / CBOT' AS regiao, day AS data_ref, price AS preco,
        traded AS volume, anomalia, fonte
    FROM flagged
"""

REJECTED_QUOTES = f"""
    WITH {QUOTES_CTE}
    SELECT ingest_seq, p.snapshot_date, p.commodity, p.data_ref, p.preco_raw,
        CASE WHEN p.name IS NULL THEN 'no_commodity' WHEN p.day IS NULL THEN 'bad_date'
            WHEN p.price IS NULL THEN 'bad_price' ELSE 'duplicate' END AS reason,
        first_seq AS kept_seq
    FROM parsed p LEFT JOIN valid USING (ingest_seq) WHERE turn IS DISTINCT FROM 1
"""

ETL_RUN_METRICS = f"""
    WITH {_FLAGGED_CTE}
    SELECT (SELECT count(DISTINCT snapshot_date) FROM raw_quotes) AS snapshots,
        (SELECT count(*) FROM raw_quotes) AS rows_read,
        (SELECT count(*) FROM raw_quotes ANTI JOIN valid USING (ingest_seq)) AS rows_invalid,
        (SELECT count(*) FROM valid WHERE turn > 1) AS rows_duplicate,
        count(*) AS rows_clean, count(DISTINCT name) AS commodities,
        count(*) FILTER (anomalia) AS anomalies
    FROM flagged
"""

LAKE_BY_MONTH = f"""
    WITH {QUOTES_CTE}
    SELECT name AS commodity, day AS data_ref, price AS preco, traded AS volume,
        CAST(year(day) AS INTEGER) AS ano, CAST(month(day) AS INTEGER) AS mes
    FROM winners WHERE day BETWEEN DATE '2024-03-15' AND DATE '2024-09-16'
"""
