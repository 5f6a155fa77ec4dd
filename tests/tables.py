"""Build small input tables for tests."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from pricelake.schemas import COMMODITIES, FACTS, FEED_SCHEMAS, REGIONS
from pricelake.settings import FUTURES_REGION

SCHEMAS = {
    **FEED_SCHEMAS,
    **{spec.name: spec.schema for spec in (COMMODITIES, REGIONS, FACTS)},
}

FIRST_DAY = date(2024, 1, 1)
RUN_DATE = date(2024, 12, 20)


def day(offset: int) -> date:
    """Return the date `offset` days after 1 January 2024."""
    return FIRST_DAY + timedelta(int(offset))


def to_decimal(amount) -> Decimal | None:
    """Convert an amount to a Decimal with two decimal places, preserving None."""
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every table as Parquet in `output_dir`. Tables not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    connection = duckdb.connect()
    for name, ddl in SCHEMAS.items():
        connection.execute(
            f"CREATE TABLE {name} ({ddl.replace('ARRAY<STRING>', 'STRING[]')})"
        )
        schema = pa.table(connection.table(name)).schema
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_star_tables(facts: list[tuple]) -> dict[str, list[tuple]]:
    """Build a futures star schema from (commodity, date, price, volume), with IDs in input order."""
    commodity_ids = {
        name: index
        for index, name in enumerate(dict.fromkeys(row[0] for row in facts), 1)
    }
    return {
        "dim_commodity": [
            (commodity_id, name, name.upper(), None)
            for name, commodity_id in commodity_ids.items()
        ],
        "dim_regiao": [(1, FUTURES_REGION, None)],
        "fato_preco": [
            (
                fact_id,
                commodity_ids[name],
                1,
                quote_date,
                to_decimal(price),
                to_decimal(volume),
                "test",
            )
            for fact_id, (name, quote_date, price, volume) in enumerate(facts, 1)
        ],
    }


def write_prices(
    output_dir: Path, prices: dict[str, list], **tables: list[tuple]
) -> str:
    """Write a star schema with daily prices for each commodity, starting on 1 January 2024."""
    facts = [
        (name, day(offset), price, 100)
        for name, series in prices.items()
        for offset, price in enumerate(series)
    ]
    return write_tables(output_dir, **make_star_tables(facts), **tables)


def make_raw_rows(
    *quotes: tuple, snapshot: date = RUN_DATE, first_seq: int = 1
) -> list[tuple]:
    """Build the rows of one raw snapshot from (commodity, date, price[, volume]) tuples."""
    return [
        (
            seq,
            snapshot,
            quote_date,
            name,
            "T",
            price,
            volume[0] if volume else "1000",
            "test",
            None,
        )
        for seq, (name, quote_date, price, *volume) in enumerate(quotes, first_seq)
    ]
