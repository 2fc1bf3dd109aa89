"""CSV exports, the order export read of the training job and the typed
order table of the database."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schema import CSV_HEADER, ORDER_FIELDS, STORED_ORDER_SCHEMA
from orderlens.session import scratch_path
from orderlens.sources.csv_lines import ingest_csv_files, read_csv_lines

# Options that make a CSV round trip exact: quotes doubled inside quoted
# fields, line breaks and spaces kept, dates as yyyy-MM-dd. A file with line
# breaks in its fields is read by one task, so files are kept small.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "maxRecordsPerFile": "500000",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder, replacing an earlier one."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV folder with a fixed schema (never inferred)."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def export_orders_csv(clean: DataFrame, path: str) -> DataFrame:
    """Write clean order rows as a header CSV folder and read them back with
    the same schema."""
    write_csv(clean, path)
    return read_csv(clean.sparkSession, path, clean.schema)


def _holds_csv(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return any(status.getPath().getName().endswith(".csv") for status in fs.listStatus(hpath))


def read_order_export(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """The nine order fields of an export as text.

    Lines of a CSV export are checked as ``ingest_csv_files`` does: those with
    another number of fields, and all lines of a file with another header, go to
    ``quarantine_path`` (by default a new folder under the checkpoint folder)
    with a reason. A Parquet export's fields are cast to text. The files tell
    which it is, since a generated sample is CSV under whatever name the export has.
    """
    if not _holds_csv(spark, path):
        df = spark.read.parquet(path)
        return df.select(*[F.col(c).cast("string").alias(c) for c in ORDER_FIELDS])
    rows = ingest_csv_files(read_csv_lines(spark, path), quarantine_path or scratch_path(spark, "export-quarantine"))
    return rows.select(*ORDER_FIELDS)


def load_or_generate_orders(
    spark: SparkSession,
    path: str,
    catalog: DataFrame,
    factors: DataFrame,
    rows: int = 320,
    seed: int = 42,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read the order export at ``path``; when there is none, first write a
    generated sample there as a header CSV and read that. Bad lines go to
    ``quarantine_path``; see ``read_order_export``.

    The sample is written to a new staging folder beside ``path`` and renamed
    into place only if ``path`` is still absent, so an existing export is
    never overwritten and a stopped run never leaves a half-written export.
    """
    if not path_exists(spark, path):
        from orderlens.sources.generator import generate_sample_orders

        staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
        sample = generate_sample_orders(spark, catalog, factors, rows=rows, seed=seed)
        header_names = CSV_HEADER.split(",")
        sample = sample.toDF(*header_names)
        sample.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(staging)
        fs, target = _fs(spark, path)
        _, staged = _fs(spark, staging)
        if not fs.exists(target):
            fs.rename(staged, target)
        if fs.exists(staged):
            fs.delete(staged, True)
    return read_order_export(spark, path, quarantine_path)


def _stored_amount(name: str) -> Column:
    """The amount as decimal(10,2); one that is too large fails the job, naming
    its order, so no money vanishes from the table."""
    amount = F.round(F.col(name), 2).try_cast("decimal(10,2)")
    problem = F.concat(F.lit(f"{name} does not fit the stored table in order "), F.coalesce("order_id", F.lit("null")))
    return (
        F.when(amount.isNull() & F.col(name).isNotNull(), F.raise_error(problem).cast("decimal(10,2)"))
        .otherwise(amount)
        .alias(name)
    )


def to_stored_types(clean: DataFrame) -> DataFrame:
    """Clean orders in the stored table's types: money as decimal(10,2) and
    quantity as int, both rounded half up first."""
    return clean.select(
        "order_id",
        F.col("order_date").cast("date").alias("order_date"),
        "region",
        "category",
        "sub_category",
        "product_name",
        _stored_amount("sales"),
        _stored_amount("profit"),
        F.round(F.col("quantity"), 0).try_cast("int").alias("quantity"),
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
    )


def load_sales_table(
    clean: DataFrame,
    table: str = "retail_sales",
    database: str = "retail",
    location: str | None = None,
) -> DataFrame:
    """Replace the contents of the typed order table with ``clean``.

    Creates the database and the table when absent, then overwrites the
    table in one insert, so a rerun after a stop leaves exactly one copy of
    the rows. Returns the table as it is after the job.
    """
    spark = clean.sparkSession
    db_clause = f" LOCATION '{location.rstrip('/')}/{database}.db'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{db_clause}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORED_ORDER_SCHEMA.fields)
    name = f"`{database}`.`{table}`"
    table_clause = f" LOCATION '{location.rstrip('/')}/{database}.db/{table}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{table_clause}")
    to_stored_types(clean).write.insertInto(name, overwrite=True)
    return spark.table(name)


# Column types of the database table, as the reports expect them.
JDBC_COLUMN_TYPES = (
    "order_id VARCHAR(20), region VARCHAR(50), category VARCHAR(100), sub_category VARCHAR(100), "
    "product_name VARCHAR(400), sales DECIMAL(10,2), profit DECIMAL(10,2), quantity INT, "
    "order_year INT, order_month INT"
)


def write_sales_table_jdbc(
    clean: DataFrame, url: str, table: str = "retail_sales", properties: dict[str, str] | None = None
) -> None:
    """Replace the database's order table over JDBC with the typed clean rows.

    Each partition writes through its own connection; ``numPartitions`` in
    ``properties`` caps the connections opened against the database.
    """
    options = {"createTableColumnTypes": JDBC_COLUMN_TYPES, "truncate": "false", **(properties or {})}
    to_stored_types(clean).write.mode("overwrite").options(**options).jdbc(url, table)


def read_sales_table(
    spark: SparkSession,
    name: str = "retail.retail_sales",
    url: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The stored order table: from the catalog, or over JDBC when ``url`` is
    given (pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` in ``properties`` for a parallel read)."""
    if url is None:
        return spark.table(name)
    return spark.read.options(**(properties or {})).jdbc(url, name)
