"""Streaming jobs that maintain a price board and emit alerts from incoming facts.

Both store their state in tables and update it with regular aggregations to avoid skew: Spark's
per-key state would send all of a commodity's rows in a batch to one task, regardless of volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.joins import union_by_name
from pricelake.operators.moments import (
    MOMENT_COLUMNS,
    merged_moments,
    moment_terms,
    with_sigma_band,
)
from pricelake.operators.ordering import with_running_totals
from pricelake.operators.outliers import band_anomaly_label
from pricelake.operators.rolling import TIME_ORDER, latest_prices, recent_rows
from pricelake.operators.series import Series
from pricelake.runtime import checkpoint, run_concurrently
from pricelake.schemas import FACTS
from pricelake.sources.files import write_parquet
from pricelake.sources.star import Star
from pricelake.sources.table import Table
from pricelake.streaming.inbox import Inbox

BOARD_SCHEMA = (
    "commodity STRING, last_date DATE, preco_atual DECIMAL(10,2), mm30 DOUBLE, "
    "preco_ant DECIMAL(10,2), delta_pct DOUBLE, "
    "recent ARRAY<STRUCT<data_ref: DATE, id_preco: BIGINT, preco: DECIMAL(10,2)>>"
)
ALERT_SCHEMA = (
    "id_preco BIGINT, commodity STRING, data_ref DATE, preco DECIMAL(10,2), history_size BIGINT, "
    "media DOUBLE, desvio DOUBLE, tipo_anomalia STRING"
)

# With fewer preceding prices than this, the sigma band is too unreliable for alerting.
MIN_HISTORY = 30
HISTORY_STATE_NAME = "price-history"


def board_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the `maintain_price_board` output table. `recent` holds its metrics' input rows."""
    path = f"{output_dir}/price_board.parquet"
    return Table(spark, path, BOARD_SCHEMA, by_hash="commodity").create()


def alerts_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of alerts written by `emit_price_alerts`, partitioned by batch."""
    return Table(spark, f"{output_dir}/alerts.parquet", ALERT_SCHEMA).create()


def maintain_price_board(
    inbox: Inbox, warehouse_dir: str, output_dir: str
) -> StreamingQuery:
    """Maintain each commodity's latest price, 30-row moving average and 30-row change.

    Late facts are merged into the recent rows in time order, and duplicates are dropped.
    Only the hash buckets containing the batch's commodities are read and rewritten.
    """
    board = board_table(inbox.spark, output_dir)

    def process_batch(facts: DataFrame, batch_id: int) -> None:
        recent = recent_rows(
            facts.select("id_commodity", *TIME_ORDER, "preco"), ["id_commodity"]
        )
        incoming = checkpoint(Star(inbox.spark, warehouse_dir).named(recent))
        existing = board.read(board.folders_of(incoming)).select(
            "commodity", inline("recent")
        )
        combined = incoming.unionByName(existing)
        board.replace(
            latest_prices(combined.repartition("commodity").distinct(), ["commodity"])
        )

    return inbox.start(inbox.read(FACTS.schema), process_batch)


def emit_price_alerts(
    inbox: Inbox, warehouse_dir: str, output_dir: str
) -> StreamingQuery:
    """Alert on prices that are negative or outside the three-sigma band of the preceding prices.

    Facts are expected in `id_preco` order. A retried batch starts from the same history state.
    """
    spark = inbox.spark
    table = alerts_table(spark, output_dir)

    def process_batch(facts: DataFrame, batch_id: int) -> None:
        moments = facts.dropna(subset=["id_commodity", "preco"]).select(
            "id_commodity",
            *TIME_ORDER,
            "preco",
            *(term.alias(name) for name, term in moment_terms().items()),
        )
        if batch_id:
            moments = union_by_name(
                moments,
                spark.read.parquet(inbox.state_path(HISTORY_STATE_NAME, batch_id - 1)),
            )
        series = Series(moments, "id_commodity")

        def write_alerts() -> None:
            alerts = Star(spark, warehouse_dir).with_commodity(
                _detect_alerts(series), origin=moments
            )
            write_parquet(alerts.drop("id_commodity"), f"{table.path}/batch={batch_id}")

        history = series.summarize(*merged_moments())
        state_path = inbox.state_path(HISTORY_STATE_NAME, batch_id)
        run_concurrently(
            spark, write_alerts, lambda: write_parquet(history, state_path)
        )

    return inbox.start(inbox.read(FACTS.schema), process_batch)


def _detect_alerts(series: Series) -> DataFrame:
    """Check each fact against the preceding rows' moments. The null-id history row sorts first."""
    cumulative = with_running_totals(
        series, ["id_preco"], {f"all_{name}": col(name) for name in MOMENT_COLUMNS}
    )
    prior_moments = cumulative.where("id_preco IS NOT NULL").selectExpr(
        "id_commodity",
        *TIME_ORDER,
        "preco",
        "all_n - 1 AS history_size",
        f"if(all_n > {MIN_HISTORY}, all_n - 1, NULL) AS n",
        "all_total - total AS total",
        "all_squares - squares AS squares",
    )
    return (
        with_sigma_band(prior_moments)
        .select(
            "id_commodity",
            *TIME_ORDER,
            "preco",
            "history_size",
            (col("mean_cents") / 100).alias("media"),
            (col("sd_cents") / 100).alias("desvio"),
            band_anomaly_label().alias("tipo_anomalia"),
        )
        .where("tipo_anomalia IS NOT NULL")
    )
