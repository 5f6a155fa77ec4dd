"""Detect level shifts in commodity prices.

The moving-sum (MOSUM) method (Eichinger and Kirch, 2018) compares the mean log price of the window
starting at each date with that of the preceding window. Every local maximum of the difference that
is large relative to the commodity's normal volatility is a change point, so the number of change
points need not be known in advance.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, log, median, min_by

from pricelake.functions.statistics import MAD_TO_SIGMA
from pricelake.operators.returns import daily_window, smooth_spikes

# Weight, in windows, of the random-walk prior that each series' shift variance is shrunk towards.
PRIOR_WINDOWS = 5
# Minimum log-price shift for a new regime, regardless of how low the series' volatility is.
MIN_SHIFT = 0.02


def detect_change_points(
    daily: DataFrame, window_days: int = 10, min_score: float = 5.0
) -> DataFrame:
    """Return one row per change point with its date, `score`, and mean prices before and after.

    The date is the first day of the new regime, and the score is the shift in standard deviations.
    Change points are more than `window_days` apart. A single-day regime, including on the first or
    last day, is indistinguishable from a bad price.
    """
    date_window = daily_window()
    exceeds_preceding = col("score") > F.max("score").over(
        date_window.rowsBetween(-window_days, -1)
    )
    is_forward_max = col("score") >= F.max("score").over(
        date_window.rowsBetween(0, window_days)
    )
    regimes_df = (
        _with_shift_scores(smooth_spikes(daily), window_days)
        .withColumn(
            "is_change",
            (col("score") >= min_score) & exceeds_preceding & is_forward_max,
        )
        .withColumn("regime", count_if("is_change").over(date_window).cast("int") + 1)
        .groupBy("id_commodity", "regime")
        .agg(
            F.min("data_ref").alias("change_date"),
            min_by("score", "data_ref").alias("score"),
            count("*").alias("days_after"),
            avg("price").alias("mean_after"),
        )
    )
    regime_window = Window.partitionBy("id_commodity").orderBy("regime")
    mean_before = lag("mean_after").over(regime_window)
    return regimes_df.select(
        "id_commodity",
        "change_date",
        "regime",
        "score",
        lag("days_after").over(regime_window).alias("days_before"),
        mean_before.alias("mean_before"),
        "days_after",
        "mean_after",
        ((col("mean_after") / mean_before - 1) * 100).alias("change_pct"),
    ).where(col("regime") > 1)


def _with_shift_scores(daily: DataFrame, window_days: int) -> DataFrame:
    """Add `score`. Windows are truncated at the ends of a series, and the first day scores 0."""
    date_window = daily_window()
    commodity_window = Window.partitionBy("id_commodity")
    mean_after = avg("level").over(date_window.rowsBetween(0, window_days - 1))
    mean_before = avg("level").over(date_window.rowsBetween(-window_days, -1))
    shifts_df = daily.withColumn("level", log("price")).withColumns(
        {
            "step": F.abs(col("level") - lag("level").over(date_window)),
            "shift": F.abs(mean_after - mean_before),
        }
    )

    # Standard deviation of the difference between adjacent window means of a unit random walk.
    random_walk_factor = math.sqrt((2 * window_days**2 + 1) / (3 * window_days))
    volatility_df = shifts_df.withColumns(
        {
            "walk": median("step").over(commodity_window)
            * (MAD_TO_SIGMA * random_walk_factor),
            "seen": median("shift").over(commodity_window) * MAD_TO_SIGMA,
            "windows": count("shift").over(commodity_window) / window_days,
        }
    )
    # In a short series a real change can inflate the observed scale (`seen`), so cap it at twice
    # the random-walk scale (`walk`).
    weighted_variance_sum = (
        f"(windows * pow(least(seen, 2 * walk), 2) + {PRIOR_WINDOWS} * walk * walk)"
    )
    sigma = (
        f"greatest(sqrt({weighted_variance_sum} / (windows + {PRIOR_WINDOWS})), 1e-4)"
    )
    return volatility_df.selectExpr(
        *daily.columns, f"if(shift >= {MIN_SHIFT}, shift / {sigma}, 0D) AS score"
    )
