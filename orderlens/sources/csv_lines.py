"""Reading raw order CSV files that arrive as lines of text.

Each line is split into fields with column expressions (a regular
expression that respects double quotes), so a file of any size is parsed
in parallel with no Python in the row path. The header check needs one
flag per file; it is an aggregate over the first lines, joined back on the
file name (a broadcast when the file list is small, a shuffle join with
skew splitting when it is not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.parsing import null_if_missing
from orderlens.schema import CSV_HEADER, ORDER_FIELDS
from orderlens.session import work_table

# One CSV field of a line that a comma was put in front of: any text up to the
# next comma outside double quotes. The possessive parts never backtrack, so
# fields may be of any length.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
QUOTED_PART = r'"((?:[^"]++|"")*+)(?:"|$)'

BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line_no and line of the CSV files under ``path``.

    Spark cuts large files into splits that several tasks read. A line's number
    is its place in its split plus the lines of the splits before it, which are
    counted first; only one row per split is needed for that.
    """
    text = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.csv").text(path)
    lines = work_table(
        text.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        ),
        "csv-lines",
    )
    splits = lines.groupBy("file_name", "split").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    upto = F.expr("sum(n) over (partition by file_name order by split)")
    splits = splits.select("file_name", "split", (upto - F.col("n") + 1 - F.col("first")).alias("shift"))
    return lines.join(splits, ["file_name", "split"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def _unquote(field):
    """The field without the quotes around its quoted parts; doubled quotes
    become one."""
    inner = F.regexp_replace(field, QUOTED_PART, "$1")
    return F.when(F.contains(field, F.lit('"')), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines with the carriage return and opening byte-order mark removed,
    the header flag of their file, a blank flag and the split fields."""
    text = F.regexp_replace("line", "\r$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, r"^\uFEFF", "")).otherwise(text)
    cleaned = lines.withColumn("text", text)
    headers = (
        cleaned.filter(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.min(F.col("text") == F.lit(CSV_HEADER)).alias("header_ok"))
    )
    return (
        cleaned.join(headers, "file_name", "left")
        .withColumn("header_ok", F.coalesce("header_ok", F.lit(False)))
        .withColumn("blank", F.col("text").rlike(r"^\s*$"))
        .withColumn("fields", F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(FIELD_PATTERN), 1))
    )


def ingest_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw CSV lines into order rows and quarantined lines.

    Returns ``(rows, quarantine)``. Rows: file_name, line_no and the nine
    order fields as text (empty fields and missing tokens become null;
    spaces and case kept). Quarantine: file_name, line_no, line, reason,
    where reason is 'bad_header' for every line of a file whose first line
    is not the expected header and 'field_count' for a line without exactly
    nine fields. Header and blank lines produce nothing.
    """
    split = split_lines(lines)
    good_file = split.filter(F.col("header_ok") & (F.col("line_no") > 1) & ~F.col("blank"))
    rows = good_file.filter(F.size("fields") == len(ORDER_FIELDS)).select(
        "file_name",
        "line_no",
        *[null_if_missing(_unquote(F.get("fields", F.lit(i)))).alias(c) for i, c in enumerate(ORDER_FIELDS)],
    )
    bad_file = split.filter(~F.col("header_ok")).select(
        "file_name", "line_no", "line", F.lit(BAD_HEADER).alias("reason")
    )
    bad_count = good_file.filter(F.size("fields") != len(ORDER_FIELDS)).select(
        "file_name", "line_no", "line", F.lit(FIELD_COUNT).alias("reason")
    )
    return rows, bad_file.unionByName(bad_count)


def ingest_csv_files(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse raw CSV lines, write quarantined lines to ``quarantine_path``
    (replacing earlier contents) and return the parsed order rows."""
    rows, quarantine = ingest_csv_lines(lines)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return rows
