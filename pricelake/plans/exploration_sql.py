"""DuckDB SQL equivalents of the exploratory queries."""

from pricelake.plans.shared_sql import (
    FACTS_CTE,
    FENCES_CTE,
    MEAN_CENTS,
    STDDEV_CENTS,
    exceeds_three_sigma,
    boxplots,
    cents_to_price_half_even,
    histogram,
    window_moments,
)

EDA_REPORT = f"""
    WITH {FACTS_CTE}, {FENCES_CTE},
    sums AS (
        SELECT commodity, count(cents) AS n, sum(cents) AS s, sum(cents * cents) AS q,
            CAST(min(preco) AS DOUBLE) AS minimo, CAST(max(preco) AS DOUBLE) AS maximo
        FROM facts GROUP BY ALL)
    SELECT commodity, {cents_to_price_half_even(MEAN_CENTS)} AS media, {cents_to_price_half_even("q2")} AS mediana,
        {cents_to_price_half_even(STDDEV_CENTS)} AS desvio_padrao, minimo, maximo, {cents_to_price_half_even("q1")} AS q1, {cents_to_price_half_even("q3")} AS q3
    FROM sums JOIN quartiles USING (commodity)
"""

BOXPLOT_STATS = f"""
    WITH {FACTS_CTE}, {FENCES_CTE} {boxplots("facts", "commodity")}
"""

HISTOGRAM_BY_COMMODITY = f"""
    WITH {FACTS_CTE}, {histogram("facts", "commodity", 30)}
    SELECT *, upper(commodity) AS titulo FROM binned
"""

NORMALIZED_PRICES = f"""
    WITH {FACTS_CTE}
    SELECT id_preco, commodity, data_ref, 100 * (cents - min(cents) OVER own)
        / nullif(max(cents) OVER own - min(cents) OVER own, 0) AS preco_norm
    FROM facts WINDOW own AS (PARTITION BY commodity)
"""

OUTLIER_BOUNDS = f"""
    WITH {FACTS_CTE}, {FENCES_CTE},
    sums AS (
        SELECT commodity, count(cents) AS n, sum(cents) AS s, sum(cents * cents) AS q
        FROM facts GROUP BY ALL)
    SELECT commodity, n AS n_prices, {MEAN_CENTS} / 100 AS media, {STDDEV_CENTS} / 100 AS desvio,
        media - 3 * desvio AS sigma_low, media + 3 * desvio AS sigma_high,
        low / 100 AS fence_low, high / 100 AS fence_high
    FROM sums JOIN fences USING (commodity) WHERE n > 0
"""

IQR_OUTLIERS = f"""
    WITH {FACTS_CTE}, {FENCES_CTE}
    SELECT id_preco, commodity, data_ref, preco, volume, low / 100 AS limite_inf,
        high / 100 AS limite_sup
    FROM facts JOIN fences USING (commodity) WHERE cents NOT BETWEEN low AND high
"""

IQR_OUTLIER_COUNTS = f"""
    WITH {FACTS_CTE}, {FENCES_CTE}
    SELECT commodity, grouping(commodity) = 1 AS is_total, count(*) AS registros,
        count(*) FILTER (cents NOT BETWEEN low AND high) AS outliers
    FROM facts JOIN fences USING (commodity) GROUP BY ROLLUP (commodity)
"""

ANOMALY_RULE_COMPARISON = f"""
    WITH {FACTS_CTE}, {FENCES_CTE},
    marked AS (
        SELECT *, data_ref >= max(data_ref) OVER () - 365 AS in_period
        FROM facts JOIN fences USING (commodity)),
    measured AS (
        SELECT *, {window_moments("PARTITION BY commodity")},
            {window_moments("PARTITION BY commodity, in_period", "_period")}
        FROM marked),
    flagged AS (
        SELECT id_preco, commodity, data_ref, preco, cents < 0 AS is_negative,
            {exceeds_three_sigma()} AS sigma_history,
            in_period AND {exceeds_three_sigma("_period")} AS sigma_period,
            cents NOT BETWEEN low AND high AS outside_iqr
        FROM measured)
    SELECT * FROM flagged WHERE is_negative OR sigma_history OR sigma_period OR outside_iqr
"""

SIGMA_CLIPPING = f"""
    WITH RECURSIVE {FACTS_CTE},
    remaining (commodity, cents, pass, n, s, q) AS (
        SELECT commodity, cents, 0, {window_moments("PARTITION BY commodity")}
        FROM facts WHERE cents IS NOT NULL
        UNION ALL
        SELECT commodity, cents, pass + 1, {window_moments("PARTITION BY commodity", "_left")}
        FROM remaining WHERE NOT {exceeds_three_sigma()}
        QUALIFY n_left < n)
    SELECT commodity, max(pass) AS rounds, CAST(max(n) - min(n) AS BIGINT) AS removed,
        CAST(min(n) AS BIGINT) AS kept, arg_max({MEAN_CENTS}, pass) / 100 AS media,
        arg_max({STDDEV_CENTS}, pass) / 100 AS desvio
    FROM remaining GROUP BY commodity
"""

PRICE_REGIMES = f"""
    WITH RECURSIVE {FACTS_CTE},
    prices AS (
        SELECT commodity, cents FROM facts WHERE cents > 0 WINDOW own AS (PARTITION BY commodity)
        QUALIFY min(cents) OVER own < max(cents) OVER own),
    thresholds (commodity, pass, numerator, denominator) AS (
        SELECT commodity, 0, sum(cents), CAST(count(*) AS HUGEINT) FROM prices GROUP BY commodity
        UNION ALL
        SELECT commodity, pass + 1, low_sum * high_n + high_sum * low_n, 2 * low_n * high_n
        FROM (
            SELECT commodity, pass, numerator, denominator,
                sum(cents) FILTER (cents * denominator <= numerator) AS low_sum,
                count(*) FILTER (cents * denominator <= numerator) AS low_n,
                sum(cents) FILTER (cents * denominator > numerator) AS high_sum,
                count(*) FILTER (cents * denominator > numerator) AS high_n
            FROM thresholds JOIN prices USING (commodity) GROUP BY ALL)
        WHERE (low_sum * high_n + high_sum * low_n) * denominator
            <> 2 * low_n * high_n * numerator),
    settled AS (SELECT * FROM thresholds QUALIFY pass = max(pass) OVER (PARTITION BY commodity))
    SELECT commodity, numerator / denominator / 100 AS threshold,
        count(*) FILTER (is_low) AS low_count, avg(cents) FILTER (is_low) / 100 AS low_mean,
        count(*) FILTER (NOT is_low) AS high_count,
        avg(cents) FILTER (NOT is_low) / 100 AS high_mean
    FROM (SELECT *, cents * denominator <= numerator AS is_low
        FROM settled JOIN prices USING (commodity))
    GROUP BY ALL
"""
