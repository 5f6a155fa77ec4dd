"""Price outlier detection using sigma bands and IQR fences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from pricelake.functions.labels import anomaly_label
from pricelake.functions.numbers import to_cents
from pricelake.operators.distributions import even_cents
from pricelake.operators.moments import SIGMAS, is_outside_band, compute_sigma_bands
from pricelake.operators.series import Series


def band_anomaly_label() -> Column:
    """Return the anomaly type of a row with sigma band columns, or null for a normal price."""
    return anomaly_label(to_cents("preco"), col("low_cents"), col("high_cents"))


def label_anomalies(series: Series, sigmas: float = SIGMAS) -> DataFrame:
    """Add the series' band and `tipo_anomalia` to each row. Negative prices are always anomalous."""
    return series.attach(compute_sigma_bands(series, sigmas)).withColumn(
        "tipo_anomalia", band_anomaly_label()
    )


def filter_sigma_outliers(series: Series, sigmas: float = SIGMAS) -> DataFrame:
    """Return rows strictly outside their series' band. Negative prices are not special-cased."""
    outliers_df = series.attach(compute_sigma_bands(series, sigmas)).where(
        is_outside_band()
    )
    return outliers_df.select(*series.rows.columns, *band_display_columns())


def band_display_columns() -> list[Column]:
    """Return the band's mean and bounds for the dashboard, rounded half-even to the cent."""
    return [
        even_cents("mean_cents").alias("media"),
        even_cents("high_cents").alias("limite_sup"),
        even_cents("low_cents").alias("limite_inf"),
    ]


def fence_display_columns() -> list[Column]:
    """Return the IQR fences converted from cents to prices, without rounding."""
    return [
        expr("low_fence / 100 AS limite_inf"),
        expr("high_fence / 100 AS limite_sup"),
    ]


def is_outside_fences() -> Column:
    """Return whether the price is strictly outside the row's fences from `compute_quartile_fences`."""
    return is_outside_band("low_fence", "high_fence")


def filter_iqr_outliers(series: Series, fences_df: DataFrame) -> DataFrame:
    """Return rows strictly outside the fences from `compute_quartile_fences`, with both bounds."""
    return (
        series.attach(fences_df.select(*series.keys, "low_fence", "high_fence"))
        .where(is_outside_fences())
        .select("*", *fence_display_columns())
        .drop("low_fence", "high_fence")
    )
