"""Schema definitions for the input feeds and the star schema tables."""

import re
from dataclasses import dataclass

from pricelake.settings import DEFAULT_SOURCE

PRICE_TYPE = "DECIMAL(10,2)"
VOLUME_TYPE = "DECIMAL(15,2)"

# Header of a raw CSV snapshot.
RAW_COLUMNS = (
    "data_ref",
    "commodity",
    "ticker",
    "preco_raw",
    "volume",
    "fonte",
    "data_coleta",
)
RAW_STRING_SCHEMA = ", ".join(f"{name} STRING" for name in RAW_COLUMNS)

FEED_SCHEMAS = {
    "instruments": "commodity STRING, ticker STRING",
    "daily_bars": "ticker STRING, bar_date DATE, close_price DOUBLE, volume BIGINT",
    "bar_files": "file_id BIGINT, ticker STRING, csv_text STRING",
    "snapshot_files": "file_path STRING, csv_text STRING",
    "raw_quotes": f"ingest_seq BIGINT, snapshot_date DATE, {RAW_STRING_SCHEMA}",
    "staged_facts": (
        "stage_id BIGINT, batch_date DATE, id_commodity BIGINT, id_regiao BIGINT, data_ref DATE, "
        "preco DOUBLE, volume DOUBLE, fonte STRING"
    ),
    "selections": (
        "selection_id BIGINT, commodities ARRAY<STRING>, date_from DATE, date_to DATE, "
        "hist_commodity STRING"
    ),
}


@dataclass(frozen=True)
class Field:
    """SQL definition of a warehouse column."""

    name: str
    sql_type: str
    required: bool = False
    default: str | None = None

    @property
    def max_length(self) -> int | None:
        """The maximum length of a VARCHAR column, or None for other types."""
        match = re.fullmatch(r"VARCHAR\((\d+)\)", self.sql_type)
        return int(match[1]) if match else None

    @property
    def storage_type(self) -> str:
        """The Parquet storage type. VARCHAR maps to STRING, as Parquet has no length constraints."""
        return "STRING" if self.max_length else self.sql_type

    @property
    def declaration(self) -> str:
        """The column's DDL for a CREATE TABLE statement."""
        not_null_clause = " NOT NULL" if self.required else ""
        default_clause = f" DEFAULT '{self.default}'" if self.default else ""
        return f"{self.name} {self.sql_type}{not_null_clause}{default_clause}"


@dataclass(frozen=True)
class TableSpec:
    """Definition of a warehouse table.

    The first column is the generated surrogate key; `key` is the natural key that loads match on.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.storage_type}" for field in self.fields)

    @property
    def declaration(self) -> str:
        return ", ".join(field.declaration for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


COMMODITIES = TableSpec(
    "dim_commodity",
    (
        Field("id_commodity", "BIGINT", required=True),
        Field("nome", "VARCHAR(50)", required=True),
        Field("ticker", "STRING"),
        Field("unidade", "VARCHAR(20)"),
    ),
    key=("nome",),
)

REGIONS = TableSpec(
    "dim_regiao",
    (
        Field("id_regiao", "BIGINT", required=True),
        Field("nome", "VARCHAR(100)", required=True),
        Field("estado", "VARCHAR(2)"),
    ),
    key=("nome",),
)

FACTS = TableSpec(
    "fato_preco",
    (
        Field("id_preco", "BIGINT", required=True),
        Field("id_commodity", "BIGINT"),
        Field("id_regiao", "BIGINT"),
        Field("data_ref", "DATE", required=True),
        Field("preco", PRICE_TYPE),
        Field("volume", VOLUME_TYPE),
        Field("fonte", "VARCHAR(50)", default=DEFAULT_SOURCE),
    ),
    key=("id_commodity", "id_regiao", "data_ref"),
)
