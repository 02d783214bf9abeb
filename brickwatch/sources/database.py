"""Read and write relational database tables over JDBC."""

import datetime as dt
import logging
import threading
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from brickwatch.functions.dates import load_timestamp
from brickwatch.runtime import checkpoint, is_local
from brickwatch.tables import LOADED_AT, Table

logger = logging.getLogger(__name__)

URL_SETTING = "spark.brickwatch.jdbc.url"
BATCH_SIZE = 5_000

# Spark ships with Derby. This database runs in the application's memory and opens no port.
_EMBEDDED_URL = "jdbc:derby:memory:brickwatch;create=true"

# Connection test queries for databases that do not support SELECT without FROM.
_PROBE_QUERIES = {
    "derby": "SELECT 1 AS probe FROM SYSIBM.SYSDUMMY1",
    "db2": "SELECT 1 AS probe FROM SYSIBM.SYSDUMMY1",
}

# Rename statements for databases that do not support ALTER TABLE ... RENAME TO.
_RENAME_TEMPLATES = {"derby": "RENAME TABLE {} TO {}", "db2": "RENAME TABLE {} TO {}"}


class Database:
    """A JDBC client for a database that must be reachable from every executor.

    Args:
        url: The JDBC URL. The driver jar must be on Spark's classpath.
        options: Additional Spark JDBC options, such as ``user`` and ``password``.
        connections: The maximum number of concurrent connections per read or write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.options = {**(options or {}), "url": url}
        self.connections = connections
        self._product = url.removeprefix("jdbc:").partition(":")[0]
        # Dropping and creating tables concurrently can deadlock on the database's catalog.
        self._one_table_at_a_time = threading.Lock()

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Create a client for the database configured in ``spark.brickwatch.jdbc.url``.

        If it is unset, a single-process session falls back to an embedded database for trying out
        loads. That database is visible only to the current process and is lost when it exits.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_local(spark) or "cluster" in spark.sparkContext.master:
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        logger.warning("%s is unset; using an embedded in-memory database", URL_SETTING)
        return cls(spark, _EMBEDDED_URL, connections=4)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **{"fetchsize": BATCH_SIZE, **self.options}
        )

    def check_reachable(self) -> None:
        """Raise ``ConnectionError`` if the connection test query fails."""
        try:
            self._reader().load(
                query=_PROBE_QUERIES.get(self._product, "SELECT 1 AS probe")
            )
        except (Py4JJavaError, PySparkException) as error:
            raise ConnectionError(
                f"The {self._product} database cannot be reached"
            ) from error

    def load(
        self, table: Table, df: DataFrame, loaded_at: dt.datetime | None = None
    ) -> int:
        """Overwrite ``table`` with ``df``, adding a single load timestamp; return the row count.

        Empty input leaves the existing table unchanged. Rows are written in batches to a staging
        table, which is swapped in within one transaction. JDBC inserts are not idempotent: if an
        executor is lost after committing but before reporting success, its rows are inserted again.
        The staged row count is therefore validated first, and the load is retried once on mismatch.
        """
        timestamped_df = checkpoint(df.withColumn(LOADED_AT, load_timestamp(loaded_at)))
        expected_count = timestamped_df.count()
        if not expected_count:
            logger.warning("No rows for %s; the database table stays", table.name)
            return 0
        options = {
            "batchsize": BATCH_SIZE,
            "numPartitions": self.connections,
            **self.options,
        }
        staging = Table(f"{table.name}_incoming")
        with self._one_table_at_a_time:
            for _ in range(2):
                writer = timestamped_df.write.mode("overwrite")
                writer.save(format="jdbc", dbtable=staging.name, **options)
                if self.count(staging) == expected_count:
                    # Not every database supports DROP TABLE IF EXISTS, so ensure the target exists.
                    writer = timestamped_df.limit(0).write.mode("ignore")
                    writer.save(format="jdbc", dbtable=table.name, **options)
                    rename = _RENAME_TEMPLATES.get(
                        self._product, "ALTER TABLE {} RENAME TO {}"
                    )
                    self._run(
                        f"DROP TABLE {table.name}",
                        rename.format(staging.name, table.name),
                    )
                    return expected_count
        raise RuntimeError(
            f"{staging.name} does not hold the {expected_count} rows that were sent"
        )

    def _run(self, *statements: str) -> None:
        """Execute ``statements`` in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        connection = java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def count(self, table: Table) -> int:
        """Return the row count of ``table``, computed in the database."""
        query = f"SELECT COUNT(*) AS row_count FROM {table.name}"
        return int(self._reader().load(query=query).first()[0])

    def read(
        self, table: Table, split: tuple[str, object, object] | None = None
    ) -> DataFrame:
        """Read ``table`` into a DataFrame.

        Args:
            split: A numeric or date partition column and its approximate lower and upper bounds,
                for parallel reads. Rows with out-of-range or null values are still read.
        """
        reader = self._reader()
        if split:
            partition_column, lower_bound, upper_bound = split
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=self.connections,
            )
        return reader.load(dbtable=table.name, preferTimestampNTZ=True)
