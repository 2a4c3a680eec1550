"""Readers for text summary statistics: converted exports and regression-ready munged files."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, isnull, when, zeroifnull

from heritor.functions.paths import SUMSTATS_SUFFIX_PATTERN, sumstats_study
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import Measured, checkpoint_and_measure
from heritor.reporting import report_problem
from heritor.scratch import stage
from heritor.sources.schemas import EXPORT_FIELDS, MUNGED_FIELDS, to_ddl
from heritor.sources.storage import Folder, expand_globs
from heritor.sources.studies import with_study_id_from_path
from heritor.sources.text import (
    DECIMAL_PATTERN,
    NUMBER_OR_INFINITY_PATTERN,
    find_headers,
    is_invalid_field,
    read_lines,
    split_fields,
)

IS_MALFORMED_SQL = "status IN ('missing_column', 'bad_number')"


@dataclass(frozen=True)
class TextFormat:
    """The fields to read from a text file, and which of them are required or numeric."""

    fields: Sequence[str]
    required: Sequence[str]
    numbers: Sequence[str]
    number_pattern: str = DECIMAL_PATTERN


MUNGED_FORMAT = TextFormat(
    MUNGED_FIELDS, required=("snp", "z", "n"), numbers=("z", "n")
)
MUNGED_WITH_ALLELES_FORMAT = replace(MUNGED_FORMAT, required=MUNGED_FIELDS)
# Exports pass a study's values through unchanged, so they may contain infinities.
EXPORT_FORMAT = TextFormat(
    EXPORT_FIELDS,
    required=("snp", "p", "a1", "a2", "n"),
    numbers=("p", "n", "n_cases", "b", "se", "eaf"),
    number_pattern=NUMBER_OR_INFINITY_PATTERN,
)


def validate_lines(
    lines_df: DataFrame, text_format: TextFormat = MUNGED_FORMAT
) -> DataFrame:
    """Return a validation report with the status and error details of each file.

    ``status`` is the first that applies of ``missing_column``, ``bad_number``, ``empty``, ``ok``.
    """
    headers = find_headers(lines_df, text_format.fields)
    return _build_validation_report(
        headers, _parse_typed_fields(lines_df, headers, text_format), text_format
    )


def parse_lines(
    lines_df: DataFrame,
    text_format: TextFormat = MUNGED_FORMAT,
    strict: bool = False,
    reports: str | None = None,
) -> DataFrame:
    """Parse well-formed files into typed columns, keeping ``file_name`` and ``line_no``.

    Malformed files are dropped entirely, since a partial study would silently bias its estimates.
    They are listed in ``malformed_files.tsv``, in the ``reports`` directory if one is given.
    With ``strict``, they also raise a ``ValueError``.
    """
    headers = find_headers(lines_df, text_format.fields)
    typed_df = stage(_parse_typed_fields(lines_df, headers, text_format))
    malformed = checkpoint_and_measure(
        _build_validation_report(headers, typed_df, text_format).where(IS_MALFORMED_SQL)
    )
    report_problem(
        malformed.table, "malformed_files", "Malformed files were left out", reports
    )
    if malformed.n_rows and strict:
        raise ValueError(
            f"Malformed summary statistics: {malformed.table.first().asDict()}"
        )
    return skew_safe_join(
        typed_df.drop("is_bad"),
        malformed.select("file_name"),
        ["file_name"],
        "left_anti",
    )


def read_sumstats(
    spark: SparkSession,
    path: str,
    alleles: bool = False,
    strict: bool = False,
    reports: str | None = None,
) -> DataFrame:
    """Read munged files as ``line_id, study_id, snp, z, n, a1, a2``, ready for any estimator.

    With ``alleles``, a file without ``A1`` and ``A2`` is treated as malformed.
    """
    text_format = MUNGED_WITH_ALLELES_FORMAT if alleles else MUNGED_FORMAT
    return _read_text_studies(spark, path, text_format, strict, reports)


def read_exports(
    spark: SparkSession, path: str, strict: bool = False, reports: str | None = None
) -> DataFrame:
    """Read converted files as ``line_id, study_id`` and the export fields."""
    return _read_text_studies(spark, path, EXPORT_FORMAT, strict, reports)


def read_input_study_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct ``study_id`` of the text files at a path, even if they yield no rows."""
    files_df = spark.read.format("binaryFile").load(
        expand_globs(spark, find_sumstats(spark, path))
    )
    return files_df.select(sumstats_study("path").alias("study_id")).distinct()


def read_written_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the output of ``write_exports`` in a single pass, since all files share one schema."""
    column_types = {
        field: "double" if field in EXPORT_FORMAT.numbers else "string"
        for field in EXPORT_FORMAT.fields
    }
    reader = spark.read.schema(to_ddl(column_types)).options(
        sep="\t", quote="", header=True
    )
    exports_df = reader.csv(
        _list_sumstats_paths(spark, export_dir), enforceSchema=False, mode="FAILFAST"
    )
    return with_study_id_from_path(exports_df, sumstats_study)


def find_sumstats(spark: SparkSession, path: str) -> list[str]:
    """List a directory's ``*.sumstats`` entries, compressed or not, falling back to ``[path]``."""
    return _list_sumstats_paths(spark, path) or [path]


def _list_sumstats_paths(spark: SparkSession, path: str) -> list[str]:
    folder = Folder(spark, path)
    names = [
        name
        for name in folder.names()
        if re.search(f"{SUMSTATS_SUFFIX_PATTERN}$", name)
    ]
    return [folder.path_of(name) for name in names]


def _read_text_studies(
    spark: SparkSession,
    path: str,
    text_format: TextFormat,
    strict: bool,
    reports: str | None,
) -> DataFrame:
    """Read studies, deriving ``study_id`` from the path and numbering lines across part files."""
    parsed_df = parse_lines(
        read_lines(spark, find_sumstats(spark, path)), text_format, strict, reports
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("study_id").orderBy("file_name")
    )
    file_offsets_df = (
        parsed_df.groupBy("file_name")
        .agg((F.max("line_no") + 1).alias("length"))
        .withColumn("study_id", sumstats_study("file_name"))
        .select(
            "file_name",
            "study_id",
            (cumulative_length - col("length")).alias("first_line_id"),
        )
    )
    return skew_safe_join(
        parsed_df, checkpoint_and_measure(file_offsets_df), ["file_name"]
    ).selectExpr("first_line_id + line_no AS line_id", "study_id", *text_format.fields)


def _parse_typed_fields(
    lines_df: DataFrame, headers: Measured, text_format: TextFormat
) -> DataFrame:
    """Parse each data line into typed fields, setting ``is_bad`` if a numeric field is invalid."""
    numeric_columns = {
        field: col(field).try_cast("double") for field in text_format.numbers
    }
    is_bad = reduce(
        or_,
        (
            is_invalid_field(field, text_format.number_pattern)
            for field in numeric_columns
        ),
    )
    fields_df = split_fields(lines_df, headers, text_format.fields)
    return fields_df.withColumns({**numeric_columns, "is_bad": is_bad})


def _build_validation_report(
    headers: Measured, typed_df: DataFrame, text_format: TextFormat
) -> DataFrame:
    file_stats_df = typed_df.groupBy("file_name").agg(
        expr("count(*) AS n_lines"),
        expr("count_if(is_bad) AS n_bad"),
        expr("min(line_no) FILTER (WHERE is_bad) AS first_bad_line"),
    )
    missing_columns = concat_ws(
        ",",
        *(when(isnull(f"{field}_at"), field.upper()) for field in text_format.required),
    )
    status = (
        when(missing_columns != "", "missing_column")
        .when(col("n_bad") > 0, "bad_number")
        .when(isnull("n_lines"), "empty")
        .otherwise("ok")
    )
    return headers.table.join(file_stats_df, "file_name", "left").select(
        "file_name",
        status.alias("status"),
        missing_columns.alias("missing_columns"),
        expr("a1_at IS NOT NULL AND a2_at IS NOT NULL").alias("has_alleles"),
        zeroifnull("n_lines").alias("n_lines"),
        zeroifnull("n_bad").alias("n_bad"),
        "first_bad_line",
    )
