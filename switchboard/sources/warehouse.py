"""Warehouse tables: catalog loads and JDBC reads and writes.

Connection details always come from the caller; nothing here names a server or a login.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, df: DataFrame, table: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Create ``table`` from ``df``; fail without writing anything if the table already exists."""
    if spark.catalog.tableExists(table):
        raise RuntimeError(f"table {table} already exists; refusing to load")
    writer = df.write.mode("errorifexists").format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def read_query(spark: SparkSession, text: str, parameters: dict[str, object] | None = None) -> DataFrame:
    """The result of a query text over catalog tables and views, with named parameters such as ``:first_day``.

    Parameters are passed as values and never become part of the text. The text has to be a query: it runs as a
    subquery, so a statement that would change data or tables is refused as a syntax error.
    """
    return spark.sql(f"SELECT * FROM (\n{text}\n)", args=parameters or {})


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Scan a whole database table or view; with a numeric partition column the scan runs in parallel."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """A query's result, run by the database, as a DataFrame."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "errorifexists") -> None:
    """Insert rows into a database table; by default fail if it already exists."""
    df.write.jdbc(url, table, mode=mode, properties=properties)
