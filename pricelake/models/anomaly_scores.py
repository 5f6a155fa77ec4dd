"""Score each fact row for anomalies relative to the neighbouring days in the same market.

The three-sigma band spans a commodity's entire history, so it misses incorrect prices within that
range. This model estimates the expected price and volume from neighbouring days instead. The scale
of the residuals is estimated per market, and the correlation between price and volume residuals is
estimated across all markets. The score is the Mahalanobis distance under that model.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    median,
    percentile_approx,
    sort_array,
    sqrt,
    stddev,
)

from pricelake.functions.statistics import MAD_TO_SIGMA, median_of, pearson
from pricelake.operators.joins import lookup_join
from pricelake.operators.returns import daily_window
from pricelake.runtime import checkpoint

MARKET_KEY = ["id_commodity", "market"]

NEIGHBOUR_DAYS = 3
# Weight, in days, of the global prior that each market's residual scale is shrunk towards.
PRIOR_DAYS = 10
# Lower bound on the residual scale, so a single tick on a flat series isn't flagged as an anomaly.
MIN_SPREAD = {"price": 0.002, "volume": 0.05}
# Days whose absolute z-score reaches this threshold are excluded when fitting the joint model.
TRIM_Z_SCORE = 4
ANOMALY_THRESHOLD = 8.0

# The price residual is symmetric and bounded by [-2, 2], so it handles zero and negative prices.
_RESIDUAL_EXPRS = {
    "price": "2 * (price - expected_price) / greatest(abs(price) + abs(expected_price), 0.01D)",
    "volume": "log_volume - expected_log_volume",
}


def score_facts(
    facts: DataFrame,
    anomaly_threshold: float = ANOMALY_THRESHOLD,
    trim_z_score: float = TRIM_Z_SCORE,
) -> DataFrame:
    """Add `expected_price`, `price_z`, `volume_z`, `score` and `is_anomaly` to every fact row.

    Values that are null or have no baseline do not contribute to the score. Days whose absolute
    z-score reaches `trim_z_score` are scored, but excluded when fitting the joint model.
    """
    observed_df = facts.selectExpr(
        "*",
        "struct(id_regiao) AS market",
        "double(preco) AS price",
        "signum(volume) * log1p(abs(volume)) AS log_volume",
    )
    baselines_df = checkpoint(_daily_market_baselines(observed_df))
    mad_aggs = [
        percentile_approx(F.abs(expr(residual)), 0.5).alias(n)
        for n, residual in _RESIDUAL_EXPRS.items()
    ]
    global_stats = baselines_df.agg(count("*").alias("days"), *mad_aggs).first()

    def with_z_scores(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            *(
                _z_score_expr(name, global_stats[name] or 0.0)
                for name in _RESIDUAL_EXPRS
            ),
        )

    price_sd, volume_sd, rho = _fit_joint_model(
        with_z_scores(baselines_df), trim_z_score
    )
    join_keys = [*MARKET_KEY, "data_ref"]
    lookup_df = baselines_df.drop("price", "log_volume", "count")
    scored_df = with_z_scores(
        lookup_join(
            observed_df,
            lookup_df,
            join_keys,
            max_rows=global_stats.days,
            sizes=baselines_df,
        )
    )
    price_z = col("price_z") / price_sd
    volume_z = col("volume_z") / volume_sd
    mahalanobis = sqrt(price_z**2 + (volume_z - price_z * rho) ** 2 / (1 - rho**2))
    return scored_df.select(
        *facts.columns,
        "expected_price",
        price_z.alias("price_z"),
        volume_z.alias("volume_z"),
        coalesce(mahalanobis, F.abs(price_z), F.abs(volume_z), lit(0.0)).alias("score"),
    ).withColumn("is_anomaly", col("score") >= anomaly_threshold)


def _daily_market_baselines(observed_df: DataFrame) -> DataFrame:
    """Return expected values per market and day, with the market's median absolute residuals."""
    date_window = daily_window(MARKET_KEY)
    market_window = Window.partitionBy(*MARKET_KEY)
    offsets = [
        offset for offset in range(-NEIGHBOUR_DAYS, NEIGHBOUR_DAYS + 1) if offset
    ]
    metrics = ("price", "log_volume")
    neighbour_cols = {
        f"around_{metric}": sort_array(
            array_compact(
                array(*(lag(metric, offset).over(date_window) for offset in offsets))
            )
        )
        for metric in metrics
    }
    residual_stats = {}
    for name, residual in _RESIDUAL_EXPRS.items():
        residual_stats[f"usual_{name}_gap"] = median(F.abs(expr(residual))).over(
            market_window
        )
        residual_stats[f"{name}_days"] = count(expr(residual)).over(market_window)
    return (
        observed_df.groupBy(*MARKET_KEY, "data_ref")
        .agg(
            count("*").alias("count"),
            *(avg(metric).alias(metric) for metric in metrics),
        )
        .withColumns(neighbour_cols)
        .withColumns(
            {f"expected_{metric}": median_of(f"around_{metric}") for metric in metrics}
        )
        .drop(*neighbour_cols)
        .withColumns(residual_stats)
    )


def _z_score_expr(name: str, global_mad: float) -> str:
    weighted_market_mad = f"{name}_days * coalesce(usual_{name}_gap, 0)"
    blended_mad = f"({weighted_market_mad} + {PRIOR_DAYS * global_mad}D) / ({name}_days + {PRIOR_DAYS})"
    sigma = f"greatest({MAD_TO_SIGMA}D * {blended_mad}, {MIN_SPREAD[name]}D)"
    return f"({_RESIDUAL_EXPRS[name]}) / {sigma} AS {name}_z"


def _fit_joint_model(
    z_scores_df: DataFrame, trim_z_score: float
) -> tuple[float, float, float]:
    """Return the standard deviations and correlation of `price_z` and `volume_z` over inliers."""
    inliers_df = z_scores_df.where(
        (F.abs("price_z") < trim_z_score) & (F.abs("volume_z") < trim_z_score)
    )
    price_sd, volume_sd, rho = inliers_df.agg(
        stddev("price_z"), stddev("volume_z"), pearson("price_z", "volume_z")
    ).first()
    return (
        max(price_sd or 0, 1.0),
        max(volume_sd or 0, 1.0),
        max(-0.9, min(rho or 0.0, 0.9)),
    )
