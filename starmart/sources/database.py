"""JDBC connections to relational databases and parallel table reads."""

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import dataclass, field
from itertools import zip_longest

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from starmart.runtime import is_local

SETTING_PREFIX = "spark.starmart.jdbc."

# Derby reports a successful database drop by raising an exception with this SQLSTATE.
_DROPPED_SQL_STATE = "08006"


@dataclass(frozen=True)
class Database:
    """A database whose JDBC driver is on Spark's classpath.

    ``properties`` holds the credentials. ``connections`` limits the number of tasks that connect concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def dialect(self):
        """Spark's ``JdbcDialect`` for this database."""
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def quote(self, column: str) -> str:
        return self.dialect.quoteIdentifier(column)

    def read(
        self,
        table: str,
        partition_cols: Sequence[str],
        bounds: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a whole table in parallel, range-partitioned on the indexed integer column ``partition_cols[0]``.

        ``bounds`` are the ranges' lower bounds, such as the column's quantiles; by default they are evenly spaced.
        A repeated bound indicates a hot key, so its range is further bucketed by a modulo of the other columns.
        """
        column, *bucket_cols = map(self.quote, partition_cols)
        if bounds is None:
            low, high = (
                self._number(f"SELECT {agg}({column}) FROM {table}")
                for agg in ("MIN", "MAX")
            )
            bounds = {
                low + (high - low) * i // self.connections
                for i in range(1, self.connections)
            }
        bound_counts = Counter(bounds or [0])
        lower_bounds = sorted(bound_counts)
        predicates = [f"{column} IS NULL", f"{column} < {lower_bounds[0]}"]
        for start, stop in zip_longest(lower_bounds, lower_bounds[1:]):
            range_filter = f"{column} >= {start}" + (
                "" if stop is None else f" AND {column} < {stop}"
            )
            num_buckets = bound_counts[start] if bucket_cols else 1
            hash_expr = " + ".join(
                f"MOD(COALESCE({name}, 0), {num_buckets})" for name in bucket_cols
            )
            buckets = [
                f"{range_filter} AND ABS(MOD({hash_expr}, {num_buckets})) = {i}"
                for i in range(num_buckets)
            ]
            predicates += buckets if num_buckets > 1 else [range_filter]
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )
        return df.coalesce(self.connections)

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction, rolling back and raising on any error."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def row_count(self, table: str) -> int:
        return self._number(f"SELECT COUNT(*) FROM {table}")

    def has_table(self, table: str) -> bool:
        """Return whether a table with this unquoted name exists in the connection's current schema."""
        with closing(self._connect()) as connection:
            tables = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            while tables.next():
                if tables.getString("TABLE_NAME").lower() == table.lower():
                    return True
            return False

    def _number(self, query: str) -> int:
        """Run a scalar query and return its integer result, or 0 if it is null."""
        with closing(self._connect()) as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getLong(1)

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.starmart.jdbc.url``.

    ``connections`` may be set under the same prefix. All other configs with that prefix, such as ``user`` and
    ``password``, are passed as connection properties.
    """
    keys = [key for key in spark.conf.getAll if key.startswith(SETTING_PREFIX)]
    settings = {key.removeprefix(SETTING_PREFIX): spark.conf.get(key) for key in keys}
    if "url" not in settings:
        raise RuntimeError(
            f"set {SETTING_PREFIX}url to a database that every executor can reach"
        )
    url = settings.pop("url")
    connections = int(settings.pop("connections", Database.connections))
    return Database(spark, url, settings, connections)


def session_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Use :func:`get_configured_database`, or :func:`embedded_database` in local mode if no JDBC URL is set."""
    if is_local(spark) and spark.conf.get(f"{SETTING_PREFIX}url", None) is None:
        return embedded_database(spark)
    return nullcontext(get_configured_database(spark))


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database. It opens no port and is visible only to the driver JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url, connections=4)
    finally:
        try:
            Database(spark, f"{url};drop=true").execute()
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _DROPPED_SQL_STATE:
                raise
