"""DuckDB SQL fragments shared by the `_sql` modules.

The reference SQL favors simplicity, using integer cents and 128-bit arithmetic and ignoring data
volume and skew. It shares no logic with the Spark code, so it serves as an independent check.
"""


def divide_half_up(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers, rounding ties away from zero."""
    return (
        f"(sign({numerator}) * sign({denominator}) * "
        f"((2 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)))"
    )


def price(cents: str, precision: int = 10) -> str:
    """Return SQL that converts integer cents to a decimal price."""
    return f"CAST(CAST({cents} AS DECIMAL(30,0)) * 0.01 AS DECIMAL({precision},2))"


def stored(expr: str, precision: int) -> str:
    """Return SQL that rounds a double to two decimals via its string form, or null on overflow."""
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL({precision},2))"


def overflows_decimal(expr: str, precision: int) -> str:
    """Return a predicate for whether a finite double overflows a decimal of the given precision."""
    return f"coalesce(isfinite({expr}) AND {stored(expr, precision)} IS NULL, false)"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(TRY_CAST({expr} AS DOUBLE))
        THEN TRY_CAST({expr} AS DOUBLE) END"""


def parse_leading_date(expr: str) -> str:
    """Return SQL that parses the ISO date at the start of a string, or null if invalid."""
    return rf"""CASE WHEN regexp_matches({expr}, '^\d{{4}}-\d\d-\d\d') AND {expr} NOT LIKE '0000%'
        THEN TRY_CAST(left({expr}, 10) AS DATE) END"""


def window_moments(window: str, suffix: str = "") -> str:
    """Return SQL for the count, sum and sum of squares of `cents` over a window."""
    return (
        f"CAST(count(cents) OVER ({window}) AS HUGEINT) AS n{suffix}, "
        f"sum(cents) OVER ({window}) AS s{suffix}, sum(cents * cents) OVER ({window}) AS q{suffix}"
    )


def exceeds_three_sigma(suffix: str = "") -> str:
    """Return a predicate for `cents` more than three sample standard deviations from the mean.

    The comparison is rearranged to avoid division.
    """
    n = f"n{suffix}"
    total = f"s{suffix}"
    sum_squares = f"q{suffix}"
    scaled_deviation = f"({n} * cents - {total})"
    scaled_variance = f"({n} * {sum_squares} - {total} * {total})"
    return f"coalesce({scaled_deviation} * {scaled_deviation} * ({n} - 1) > 9 * {n} * {scaled_variance}, false)"


def cents_to_price_half_even(cents: str) -> str:
    """Return SQL that converts cents to a price with half-even rounding.

    Rounding to seven decimal places first removes floating-point noise.
    """
    return f"round_even(round({cents}, 7), 0) / 100"


def percent_change(new: str, old: str) -> str:
    """Return SQL for the dashboard's percent change, which is 0 when `old` is 0."""
    return f"CASE WHEN {old} = 0 THEN 0 ELSE 100 * ({new} - {old}) / CAST({old} AS DOUBLE) END"


def histogram(table: str, keys: str, num_bins: int) -> str:
    """Return CTEs ending in `binned`, a histogram of `cents` in `table` per key."""
    return f"""
    ranges AS (
        SELECT {keys}, avg(cents) / 100 AS media,
            min(cents) - if(min(cents) = max(cents), 50, 0) AS lo,
            max(cents) + if(min(cents) = max(cents), 50, 0) AS hi
        FROM {table} WHERE cents IS NOT NULL GROUP BY ALL),
    bins AS (SELECT *, unnest(generate_series(1, {num_bins})) AS bin FROM ranges),
    binned AS (
        SELECT {keys}, CAST(bin AS INTEGER) AS bin,
            (lo + (hi - lo) * (bin - 1) / {num_bins}) / 100 AS bin_low,
            (lo + (hi - lo) * bin / {num_bins}) / 100 AS bin_high,
            count(*) FILTER (
                (cents - lo) * {num_bins} >= (hi - lo) * (bin - 1)
                AND ((cents - lo) * {num_bins} < (hi - lo) * bin OR bin = {num_bins})) AS frequencia,
            media
        FROM bins JOIN {table} USING ({keys}) GROUP BY {keys}, bin, lo, hi, media)"""


def fences_cte(table: str, keys: str) -> str:
    """Return the `quartiles` and `fences` (1.5 * IQR) CTEs for `cents` in `table` per key."""
    return f"""
    quartiles AS (
        SELECT {keys}, quantile_cont(CAST(cents AS DOUBLE), 0.25) AS q1,
            quantile_cont(CAST(cents AS DOUBLE), 0.5) AS q2,
            quantile_cont(CAST(cents AS DOUBLE), 0.75) AS q3
        FROM {table} GROUP BY ALL),
    fences AS (
        SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quartiles)"""


def boxplots(table: str, keys: str) -> str:
    """Return a SELECT of box plot statistics per key in `table`. Requires the `fences` CTE."""
    return f"""
    SELECT {keys}, f.q1 / 100 AS q1, q2 / 100 AS mediana, f.q3 / 100 AS q3,
        least(f.q1, min(cents) FILTER (cents BETWEEN low AND high)) / 100 AS whisker_low,
        greatest(f.q3, max(cents) FILTER (cents BETWEEN low AND high)) / 100 AS whisker_high,
        count(*) FILTER (cents NOT BETWEEN low AND high) AS outliers
    FROM {table} JOIN fences f USING ({keys})
    WHERE cents IS NOT NULL GROUP BY {keys}, f.q1, q2, f.q3"""


def connected_components_cte(nodes: str, edges: str) -> str:
    """Return recursive CTEs ending in `grouped`, the connected component of each `commodity`."""
    return f"""
    reached (commodity, other) AS (
        SELECT commodity, commodity FROM {nodes}
        UNION SELECT commodity, b FROM reached JOIN {edges} ON a = other),
    grouped AS (
        SELECT commodity, min(other) AS group_name, count(*) AS group_size
        FROM reached GROUP BY ALL)"""


MEAN_CENTS = "(s / n)"
STDDEV_CENTS = "sqrt((n * q - s * s) / nullif(n * (n - 1), 0))"
MEAN_PRICE = price(divide_half_up("sum(cents)", "count(cents)"))
MONTH_EXPR = "CAST(date_trunc('month', data_ref) AS DATE)"
MONTHLY_AGGREGATES = f"""{MEAN_PRICE} AS preco_medio, min(preco) AS preco_min, max(preco) AS preco_max,
    CAST(sum(volume) AS DECIMAL(25,2)) AS volume_total"""

FACTS_CTE = """
    facts AS (
        SELECT f.*, c.nome AS commodity, c.ticker, CAST(f.preco * 100 AS HUGEINT) AS cents
        FROM fato_preco f JOIN dim_commodity c USING (id_commodity))"""

FENCES_CTE = fences_cte("facts", "commodity")

DAILY_CTE = f"""{FACTS_CTE},
    daily AS (
        SELECT commodity, data_ref, sum(cents) AS total, count(*) AS quotes,
            sum(cents) / (100 * count(*)) AS price
        FROM facts WHERE preco > 0 GROUP BY ALL),
    returns AS (
        SELECT commodity, data_ref,
            ln(total * lag(quotes) OVER days / (lag(total) OVER days * quotes)) AS ret
        FROM daily WINDOW days AS (PARTITION BY commodity ORDER BY data_ref)
        QUALIFY ret IS NOT NULL),
    plausible AS (SELECT * FROM returns WHERE abs(ret) <= 0.1)"""

NORMALIZED_NAME_EXPR = (
    r"lower(regexp_replace(commodity, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))"
)

QUOTES_CTE = f"""
    parsed AS (
        SELECT *, {NORMALIZED_NAME_EXPR} AS name, {parse_leading_date("data_ref")} AS day,
            round_even({number("preco_raw")} * 10000, 0) / 10000 AS price,
            {number("volume")} AS traded
        FROM raw_quotes),
    valid AS (
        SELECT *, row_number() OVER arrival AS turn, first(ingest_seq) OVER arrival AS first_seq
        FROM parsed WHERE name IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL
        WINDOW arrival AS (PARTITION BY name, day ORDER BY snapshot_date, ingest_seq)),
    winners AS (SELECT * FROM valid WHERE turn = 1)"""

LOADABLE_CTE = f"""{QUOTES_CTE},
    loadable AS (
        SELECT name AS commodity, 'Chicago / CBOT' AS regiao, day AS data_ref,
            {stored("price", 10)} AS preco, {stored("traded", 15)} AS volume, fonte, snapshot_date
        FROM winners
        WHERE length(name) <= 50 AND coalesce(length(fonte), 0) <= 50
            AND NOT {overflows_decimal("price", 10)} AND NOT {overflows_decimal("traded", 15)})"""

AFTER_LOAD_CTE = f"""{LOADABLE_CTE},
    stored AS (
        SELECT c.nome AS commodity, r.nome AS regiao, data_ref, preco, volume, fonte
        FROM fato_preco LEFT JOIN dim_commodity c USING (id_commodity)
            LEFT JOIN dim_regiao r USING (id_regiao)),
    added AS (SELECT * FROM loadable ANTI JOIN stored USING (commodity, regiao, data_ref)),
    after_load AS (
        SELECT *, false AS inserted FROM stored
        UNION ALL SELECT * EXCLUDE (snapshot_date), true FROM added)"""

STAGED_CTE = f"""
    staged AS (SELECT DISTINCT * FROM staged_facts),
    acceptable AS (
        SELECT id_commodity, id_regiao, data_ref, stage_id, {stored("preco", 10)} AS preco,
            {stored("volume", 15)} AS volume, fonte
        FROM staged s SEMI JOIN dim_commodity USING (id_commodity)
            SEMI JOIN dim_regiao USING (id_regiao)
        WHERE data_ref IS NOT NULL AND coalesce(length(fonte), 0) <= 50
            AND NOT {overflows_decimal("s.preco", 10)} AND NOT {overflows_decimal("s.volume", 15)}),
    unstored AS (
        SELECT * FROM acceptable ANTI JOIN fato_preco USING (id_commodity, id_regiao, data_ref)),
    inserted AS (
        SELECT * FROM unstored
        QUALIFY stage_id = min(stage_id) OVER (PARTITION BY id_commodity, id_regiao, data_ref))"""

COLLECTED_CTE = """
    collected AS (
        SELECT bar_date AS data_ref, commodity, ticker,
            CASE WHEN isfinite(close_price) THEN close_price END AS preco_raw, volume,
            'Yahoo Finance / CBOT' AS fonte, DATE '2024-12-20' AS data_coleta
        FROM daily_bars JOIN instruments USING (ticker)
        WHERE bar_date BETWEEN DATE '2022-12-20' AND DATE '2024-12-20')"""

# Final SELECT of the change report. Requires a `monthly` CTE with commodity, mes and mean_cents.
CHANGE_REPORT_SELECT = f"""
    SELECT * EXCLUDE (mean_cents, base), {price("mean_cents")} AS preco_medio,
        {price("base")} AS preco_mes_anterior,
        {price(divide_half_up("10000 * (mean_cents - base)", "base"), 18)} AS variacao_pct
    FROM (SELECT *, lag(mean_cents) OVER (PARTITION BY commodity ORDER BY mes) AS base FROM monthly)
"""
