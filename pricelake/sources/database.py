"""Read and write the star schema in a relational database over JDBC."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from pricelake.schemas import COMMODITIES, FACTS, REGIONS, Field, TableSpec
from pricelake.sources.star import Star

logger = logging.getLogger(__name__)

JDBC_CONF_PREFIX = "spark.pricelake.jdbc."

JDBC_BATCH_SIZE = 1000
MAX_WRITE_ATTEMPTS = 3
# In an embedded database, additional connections only add lock contention.
EMBEDDED_CONNECTIONS = 2

VIEW_QUERY = """
    SELECT f."id_preco", c."nome" AS "commodity", c."ticker", f."data_ref", f."preco", f."volume"
    FROM fato_preco f JOIN dim_commodity c ON c."id_commodity" = f."id_commodity"
"""


@dataclass(frozen=True)
class Database:
    """A JDBC database client with a limit on concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    credentials: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> Self | None:
        """Return the database configured by `spark.pricelake.jdbc.url`, or None if it is unset.

        `user`, `password` and `connections` are optional settings under the same prefix.
        """
        setting_names = ("url", "user", "password", "connections")
        settings = {
            name: spark.conf.get(JDBC_CONF_PREFIX + name, None)
            for name in setting_names
        }
        if not settings["url"]:
            return None
        credentials = {
            name: settings[name] for name in ("user", "password") if settings[name]
        }
        return cls(
            spark,
            settings["url"],
            credentials,
            int(settings["connections"] or cls.connections),
        )

    def send_star(self, star: Star) -> None:
        """Insert all rows missing from the database, loading dimensions before facts."""
        self.send(COMMODITIES, star.commodities)
        self.send(REGIONS, star.regions)
        self.send(FACTS, star.facts)

    def send(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert rows whose id isn't already in the table, creating the table if needed.

        An executor may be lost after committing its rows. The retried task then fails on the
        primary key instead of writing duplicates, and the next attempt inserts the remaining rows.
        """
        self._create(spec)
        for attempt in range(1, MAX_WRITE_ATTEMPTS + 1):
            try:
                self._insert(spec, self._missing(spec, df))
                return
            except Py4JJavaError:
                if attempt == MAX_WRITE_ATTEMPTS:
                    raise
                logger.warning(
                    "Sending %s failed; sending what is still missing.", spec.name
                )

    def read_query(
        self,
        sql: str,
        partition_column: str | None = None,
        bounds: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Read the result of a query written in the database's SQL dialect.

        If an integer `partition_column` is given, the read is range-partitioned across multiple
        connections. Pass its `bounds` to avoid querying the database for them.
        """
        reader = self.spark.read.options(fetchsize=JDBC_BATCH_SIZE)
        subquery = f"({sql}) AS result"
        if partition_column is None:
            return reader.jdbc(self.url, subquery, properties=self.credentials)
        lower, upper = bounds or self._range(subquery, partition_column) or (0, 0)
        return reader.jdbc(
            self.url,
            subquery,
            partition_column,
            lower,
            upper,
            self.connections,
            properties=self.credentials,
        )

    def read_view(self) -> DataFrame:
        """Read the analysis view, pushing the join down to the database."""
        return self.read_query(
            VIEW_QUERY, FACTS.id_column, self._range(FACTS.name, FACTS.id_column)
        )

    def read_star(self) -> Star:
        """Read the database's star schema, which any report accepts instead of a data directory."""
        return Star.of(
            *(
                self.read_query(f"SELECT * FROM {spec.name}", spec.id_column)
                for spec in (FACTS, COMMODITIES, REGIONS)
            )
        )

    def _missing(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        id_range = self._range(spec.name, spec.id_column)
        if id_range is None:
            return df
        id_query = f'SELECT "{spec.id_column}" FROM {spec.name}'
        return df.join(
            self.read_query(id_query, spec.id_column, id_range), spec.id_column, "anti"
        )

    def _insert(self, spec: TableSpec, df: DataFrame) -> None:
        (
            df.select(*spec.columns)
            .repartitionByRange(self.connections, spec.id_column)
            .sortWithinPartitions(spec.id_column)
            .write.options(batchsize=JDBC_BATCH_SIZE)
            .jdbc(self.url, spec.name, mode="append", properties=self.credentials)
        )

    def _range(self, table: str, column: str) -> tuple[int, int] | None:
        # Query MIN and MAX separately so that each is a single primary key index lookup.
        min_value, max_value = (
            self._scalar(f'SELECT {aggregate}("{column}") FROM {table}')
            for aggregate in ("MIN", "MAX")
        )
        return None if min_value is None else (min_value, max_value)

    def _scalar(self, query: str) -> int | None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            result_set.next()
            return result_set.getObject(1)

    def _create(self, spec: TableSpec) -> None:
        columns_ddl = ", ".join(self._declaration(column) for column in spec.fields)
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            metadata = connection.getMetaData()
            name = (
                spec.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else spec.name
            )
            with closing(
                metadata.getTables(None, connection.getSchema(), name, None)
            ) as tables:
                table_exists = tables.next()
            if not table_exists:
                statement.execute(
                    f'CREATE TABLE {spec.name} ({columns_ddl}, PRIMARY KEY ("{spec.id_column}"))'
                )

    def _declaration(self, column: Field) -> str:
        # Use the unbounded text type that Spark binds strings to, so values of any length fit.
        text_type = "CLOB" if self.url.startswith("jdbc:derby:") else "TEXT"
        sql_type = text_type if column.storage_type == "STRING" else column.sql_type
        return f'"{column.name}" {sql_type}' + (" NOT NULL" if column.required else "")

    def _connect(self, url_options: str = "") -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)
        return closing(
            java.sql.DriverManager.getConnection(self.url + url_options, properties)
        )


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, or an empty in-memory database that is dropped on exit.

    The fallback is Spark's bundled Derby. Other processes can't access it, so it needs local mode.
    """
    configured_db = Database.configured(spark)
    if configured_db:
        yield configured_db
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {JDBC_CONF_PREFIX}url to a database that all executors can reach."
        )

    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:pricelake_{uuid.uuid4().hex}"
    embedded_db = Database(spark, url, connections=EMBEDDED_CONNECTIONS)
    with embedded_db._connect(";create=true"):
        pass
    try:
        yield embedded_db
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            embedded_db._connect(";drop=true")
