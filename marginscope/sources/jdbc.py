"""Read and write relational databases over JDBC. The driver JAR must be on Spark's classpath."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from marginscope.session import is_local_mode
from marginscope.sources.files import require_value, validate_write_mode

SETTINGS_PREFIX = "spark.marginscope.jdbc."


@dataclass(frozen=True)
class ReadPartitioning:
    """Partitions a JDBC read into ``parts`` equal ranges of a numeric or date column.

    The bounds only set the partition stride; out-of-range rows and nulls are still read.
    """

    column: str
    lower: object
    upper: object
    parts: int


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, with concurrency and batch size limits.

    ``options`` are passed through to Spark's JDBC source unchanged. Fields that may contain
    secrets are excluded from ``repr``.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = 16
    fetch_size: int = 10_000
    batch_size: int = 100_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        require_value(self.url, "JDBC URL")

    def read(
        self,
        spark: SparkSession,
        table: str | None = None,
        query: str | None = None,
        split: ReadPartitioning | None = None,
    ) -> DataFrame:
        """Read a table, or the result of a query pushed down to the database.

        Pass ``split`` to partition large reads; otherwise all rows use a single connection.
        """
        if bool(table) == bool(query):
            raise ValueError("Give either a table name or a query")
        reader = spark.read.format("jdbc").options(
            dbtable=table or f"({query}) pushed_query", fetchsize=self.fetch_size
        )
        if split:
            reader = reader.options(
                partitionColumn=split.column,
                lowerBound=str(split.lower),
                upperBound=str(split.upper),
                numPartitions=min(split.parts, self.max_connections),
            )
        return reader.options(**self._connection()).load()

    def write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        """Write ``df`` in parallel batches using at most ``max_connections``. Errors propagate."""
        writer = df.write.format("jdbc").options(
            dbtable=require_value(table, "table name"),
            batchsize=self.batch_size,
            numPartitions=self.max_connections,
            isolationLevel="READ_COMMITTED",
        )
        writer.options(**self._connection()).mode(validate_write_mode(mode)).save()

    def replace(
        self,
        table: str,
        first_df: DataFrame,
        *other_dfs: DataFrame,
        max_attempts: int = 3,
    ) -> None:
        """Overwrite ``table`` with the given DataFrames, keeping the old table on failure.

        Rows are written to a staging table, which is swapped in within one transaction. Losing an
        executor just after it commits causes a task retry that duplicates rows, so the staged row
        count is verified first and the write is retried on a mismatch. The inputs are evaluated
        more than once and should be materialized.
        """
        spark = first_df.sparkSession
        staging_table = f"{require_value(table, 'table name')}_{uuid.uuid4().hex[:8]}"
        expected_count = sum(df.count() for df in (first_df, *other_dfs))
        try:
            for _ in range(max_attempts):
                self.write(first_df, staging_table, "overwrite")
                for df in other_dfs:
                    self.write(df, staging_table, "append")
                count_df = self.read(
                    spark, query=f"SELECT count(*) AS n FROM {staging_table}"
                )
                if count_df.first()[0] == expected_count:
                    self.write(first_df.limit(0), table, "ignore")
                    self._transact(
                        spark,
                        f"DROP TABLE {table}",
                        self._renaming(staging_table, table),
                    )
                    return
            raise RuntimeError(
                f"The {expected_count} rows for {table} could not be staged exactly once"
            )
        except Exception:
            with suppress(Py4JJavaError):
                self._transact(spark, f"DROP TABLE {staging_table}")
            raise

    def _renaming(self, table: str, new_name: str) -> str:
        unqualified_name = new_name.rpartition(".")[2]
        if self.url.startswith(("jdbc:derby:", "jdbc:db2:")):
            return f"RENAME TABLE {table} TO {unqualified_name}"
        return f"ALTER TABLE {table} RENAME TO {unqualified_name}"

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements in one transaction, which Spark's JDBC source does not support."""
        properties = spark._jvm.java.util.Properties()
        properties.update(self._connection())
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as conn:
            conn.setAutoCommit(False)
            try:
                for statement in statements:
                    conn.createStatement().execute(statement)
                conn.commit()
            finally:
                conn.rollback()

    def _connection(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        auth_options = {
            key: value for key, value in credentials.items() if value is not None
        }
        return {"url": self.url, **auth_options, **self.options}


def get_session_database(spark: SparkSession, or_in_memory: bool = False) -> Database:
    """Return the database set by ``spark.marginscope.jdbc.url``, ``.user`` and ``.password``.

    With ``or_in_memory`` and no URL, a local-mode session falls back to an embedded in-memory Derby
    database, which is visible only to this process and is lost when it exits.
    """
    url, user, password = (
        spark.conf.get(SETTINGS_PREFIX + key, None)
        for key in ("url", "user", "password")
    )
    if url:
        return Database(url, user, password)
    if not (or_in_memory and is_local_mode(spark)):
        raise ValueError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database("jdbc:derby:memory:marginscope;create=true")
