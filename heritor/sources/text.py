"""Read text files as numbered lines and parse tab-separated fields using each file's header.

Spark's CSV source is not used because it does not number lines, and it maps the columns of all
files by position, which would silently swap ``Z`` and ``N`` between uploads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    split,
    try_element_at,
    when,
)

from heritor.functions.paths import source_file_path
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import Measured, checkpoint_and_measure
from heritor.scratch import stage
from heritor.sources.storage import expand_globs

# Strings that are parsed as null.
MISSING_VALUES = ("", ".", "NA", "NaN", "nan")
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
NUMBER_OR_INFINITY_PATTERN = rf"{DECIMAL_PATTERN}|-?(Infinity|inf)"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files as ``file_name, line_no, line_text``, numbering each file's lines from 0.

    Spark decompresses gzip and bzip2 by file extension, and splits plain and bzip2 files across
    tasks. The lines are staged, so each file is decompressed only once even if they are reused.
    """
    raw_lines_df = stage(
        spark.read.text(expand_globs(spark, paths)).select(
            source_file_path().alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets_df = (
        raw_lines_df.groupBy("file_name", "split")
        .agg(count("*").alias("n_lines"), F.min("serial").alias("first"))
        .select(
            "file_name",
            "split",
            (cumulative_lines - col("n_lines") - col("first")).alias("shift"),
        )
    )
    return skew_safe_join(
        raw_lines_df, checkpoint_and_measure(split_offsets_df), ["file_name", "split"]
    ).selectExpr("file_name", "serial + shift AS line_no", "line_text")


def find_headers(lines_df: DataFrame, fields: Sequence[str]) -> Measured:
    """Locate the requested fields in each file's header, which is its first non-empty line.

    Returns ``file_name``, ``header_no`` and one ``<field>_at`` column per field: its 1-based
    position, or null if the header does not contain the upper-case field name.
    """
    non_empty_line_no = when(col("line_text") != "", col("line_no"))
    # Selecting the text in the same aggregation would make every task sort all of its lines.
    header_line_nos = checkpoint_and_measure(
        lines_df.groupBy("file_name").agg(F.min(non_empty_line_no).alias("line_no"))
    )
    headers_df = (
        skew_safe_join(
            lines_df,
            header_line_nos,
            ["file_name", "line_no"],
            "left_semi",
            balanced=True,
        )
        .unionByName(header_line_nos.table, allowMissingColumns=True)
        .groupBy("file_name", col("line_no").alias("header_no"))
        .agg(split(F.max("line_text"), "\t").alias("names"))
    )
    position_exprs = [
        f"int(nullif(array_position(names, '{field.upper()}'), 0)) AS {field}_at"
        for field in fields
    ]
    return checkpoint_and_measure(
        headers_df.selectExpr("file_name", "header_no", *position_exprs)
    )


def split_fields(
    lines_df: DataFrame, headers: Measured, fields: Sequence[str]
) -> DataFrame:
    """Extract the requested fields of each data line as strings, null if absent or missing."""
    data_lines_df = (
        skew_safe_join(lines_df.where("line_text != ''"), headers, ["file_name"])
        .where("line_no > header_no")
        .withColumn("cells", split("line_text", "\t"))
    )

    def extract_field(field: str) -> Column:
        value = try_element_at("cells", col(f"{field}_at"))
        return when(~value.isin(*MISSING_VALUES), value).alias(field)

    return data_lines_df.select("file_name", "line_no", *map(extract_field, fields))


def is_invalid_field(field: str, pattern: str) -> Column:
    """Return a condition that is true if the field is non-null and does not fully match."""
    return col(field).isNotNull() & ~col(field).rlike(rf"\A(?:{pattern})\z")
