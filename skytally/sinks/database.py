"""Database tables, written and read over JDBC."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

_SPARK_SQL_PACKAGE = "org.apache.spark.sql"
# Self-join rows with ids in [low, high] on city and window. From each pair, delete the row with
# fewer readings, or the lower id on a tie.
# Keys are cast because some databases cannot compare the type in which Spark stores text.
_DELETE_SUPERSEDED_SQL = """
DELETE FROM {table} WHERE "message_id" IN (
    SELECT CASE
        WHEN a."readings" < b."readings"
            OR a."readings" = b."readings" AND a."message_id" < b."message_id"
        THEN a."message_id" ELSE b."message_id" END
    FROM {table} a JOIN {table} b ON a."window_start" = b."window_start"
        AND COALESCE(CAST(a."city_key" AS VARCHAR(3999)) || '.', '')
            = COALESCE(CAST(b."city_key" AS VARCHAR(3999)) || '.', '')
    WHERE a."message_id" BETWEEN {low} AND {high} AND a."message_id" <> b."message_id"
        AND a."readings" IS NOT NULL AND b."readings" IS NOT NULL
)"""


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection settings.

    `tables` maps logical table names to database table names where they differ. `options` holds
    additional JDBC options, such as credentials.
    """

    url: str = field(repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_insert: int = 1000


class DatabaseTable:
    """A JDBC table with idempotent appends, keyed on `message_id`.

    For each `city_key` and `window_start`, only the row with the most `readings` is kept.
    Create an index on those two columns and a primary key on `message_id`. A task rerun after its
    transaction commits then fails instead of inserting duplicates, and retrying the write adds
    the remaining rows.

    An existing table without `message_id` receives only the columns it has and may get duplicates.
    """

    def __init__(self, spark: SparkSession, database: DatabaseConfig, name: str):
        self.spark = spark
        self._options = {
            "url": database.url,
            "dbtable": database.tables.get(name, name),
            "numPartitions": database.connections,
            "batchsize": database.rows_per_insert,
            "preferTimestampNTZ": True,
            **database.options,
        }

    def write(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Append rows whose `message_id` is not yet in the table. `batch_id` is ignored."""
        self._writer(rows.limit(0)).mode("ignore").save()
        columns = self._columns()
        if "message_id" not in columns:
            self._writer(rows.drop(*set(rows.columns) - columns)).mode("append").save()
            return
        id_bounds = (F.min("message_id"), F.max("message_id"))
        min_id, max_id, windowed_count = rows.agg(
            *id_bounds, count("window_start")
        ).first()
        if min_id is not None:
            existing_ids = self._read_range(min_id, max_id).select("message_id")
            self._writer(rows.join(existing_ids, "message_id", "anti")).mode(
                "append"
            ).save()
        if windowed_count:
            table = self._options["dbtable"]
            self._execute(
                _DELETE_SUPERSEDED_SQL.format(table=table, low=min_id, high=max_id)
            )

    def read(self) -> DataFrame:
        """Read the whole table, using a partitioned JDBC read if it has a `message_id`."""
        if "message_id" not in self._columns():
            return self._reader().load()
        id_bounds = 'min("message_id") AS low, max("message_id") AS high'
        bounds_query = f"(SELECT {id_bounds} FROM {self._options['dbtable']}) bounds"
        min_id, max_id = self._reader().option("dbtable", bounds_query).load().first()
        return self._read_range(min_id or 0, max_id or 0)

    def _columns(self) -> set[str]:
        return {name.lower() for name in self._reader().load().columns}

    def _read_range(self, low: int, high: int) -> DataFrame:
        options = {
            "partitionColumn": "message_id",
            "lowerBound": low,
            "upperBound": high,
        }
        return (
            self._reader()
            .options(**options)
            .load()
            .where(col("message_id").between(low, high))
        )

    def _execute(self, statement: str) -> None:
        """Execute SQL with the same connection settings as Spark's writer, which cannot delete."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {k: str(v) for k, v in self._options.items()}
        )
        options = getattr(
            jvm, f"{_SPARK_SQL_PACKAGE}.execution.datasources.jdbc.JDBCOptions"
        )(settings)
        dialect = getattr(jvm, f"{_SPARK_SQL_PACKAGE}.jdbc.JdbcDialects").get(
            options.url()
        )
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.createStatement().executeUpdate(statement)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("jdbc").options(**self._options)
