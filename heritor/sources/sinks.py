"""Output writers. Executors write the data to one folder per study or request.

An output such as ``<folder>/<study>.sumstats`` is a folder of part files, each with a header.
Outputs are written to a staging folder and then renamed into place. Existing data is never
deleted: replaced outputs are archived under ``<folder>/_superseded-*``.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, replace, translate, when
from pyspark.sql.types import StructType

from heritor.functions.columns import as_column
from heritor.functions.paths import NULL_PARTITION, SUMSTATS_SUFFIX, escape_name
from heritor.operators.measuring import collect_with_limit
from heritor.sources.schemas import EXPORT_FIELDS, MUNGED_FIELDS
from heritor.sources.storage import Folder, map_in_parallel

OutputFormat = Callable[[DataFrame], DataFrameWriter]

# Writes twice as fast as the default compression level, at the cost of 20% larger files.
FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}

MAX_OUTPUTS_PER_JOB = 1_000_000

_OUTPUT_NAME_COLUMN = "output_name"


def tsv_format(compression: str = "none", header: bool = True) -> OutputFormat:
    """Return a TSV output format with no quoting or trimming that writes nulls as empty fields."""

    def create_writer(table: DataFrame) -> DataFrameWriter:
        return (
            _sanitise_text_columns(table)
            .write.format("csv")
            .options(sep="\t", header=header, quote="", emptyValue="")
            .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .options(compression=compression, extension="tsv", **FAST_GZIP)
        )

    return create_writer


def parquet(table: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer for the table."""
    return table.write.format("parquet")


def write_exports(
    exports_df: DataFrame,
    folder: str,
    compression: str = "gzip",
    studies: DataFrame | None = None,
    grouped: bool = False,
) -> list[str]:
    """Write converted rows as ``<study>.sumstats``, with the header ``SNP P A1 A2 N ...``.

    See ``write_rows`` for ``studies`` (passed as ``expected``), ``grouped`` and the return value.
    """
    output_df = _select_output_columns(exports_df, EXPORT_FIELDS)
    file_format = tsv_format(compression)
    return write_rows(
        output_df, folder, "study_id", SUMSTATS_SUFFIX, file_format, studies, grouped
    )


def write_munged(
    munged_df: DataFrame,
    folder: str,
    compression: str = "gzip",
    studies: DataFrame | None = None,
) -> list[str]:
    """Write regression-ready rows like ``write_exports``, with the header ``SNP Z N A1 A2``."""
    output_df = _select_output_columns(munged_df, MUNGED_FIELDS)
    return write_rows(
        output_df, folder, "study_id", SUMSTATS_SUFFIX, tsv_format(compression), studies
    )


def write_rows(
    df: DataFrame,
    folder: str,
    key: str,
    suffix: str,
    file_format: OutputFormat,
    expected: DataFrame | None = None,
    grouped: bool = False,
) -> list:
    """Write one ``<key value><suffix>`` output per key, with any number of rows per key.

    Rebalancing writes a small key to one part file and splits a large key across many tasks. Set
    ``grouped`` to skip the shuffle if the rows are already partitioned this way.

    Keys in ``expected`` that have no rows get an empty output, so that no stale output remains.
    Return the keys that got an empty output.
    """
    partitioned_df = df if grouped else df.hint("rebalance", key)
    return _write_per_key(
        partitioned_df, folder, key, suffix, file_format, expected=expected
    )


def write_results(
    results_df: DataFrame,
    folder: str,
    suffix: str,
    key: str = "study_id",
    expected: DataFrame | None = None,
) -> None:
    """Write estimates as one TSV ``<key value><suffix>`` per key, sorted by the other columns.

    Keys in ``expected`` that have no estimates get a header-only output.
    """
    # Opening files dominates the cost here, so use every core regardless of data size.
    n_partitions = results_df.sparkSession.sparkContext.defaultParallelism
    sort_columns = [name for name in results_df.columns if name != key]
    _write_per_key(
        results_df.repartition(n_partitions, key),
        folder,
        key,
        suffix,
        tsv_format(),
        sort_columns,
        expected,
    )


def archive_outputs(
    keys_df: DataFrame, folder: str, key: str, suffixes: Sequence[str]
) -> None:
    """Archive any ``<key value><suffix>`` outputs for these keys, even if none will be replaced."""
    target = Folder(keys_df.sparkSession, folder)
    existing_names = {name for name in target.names() if name.endswith(tuple(suffixes))}
    if not existing_names:
        return
    escaped_keys_df = keys_df.select(escape_name(col(key).cast("string")))
    stems = collect_with_limit(escaped_keys_df, MAX_OUTPUTS_PER_JOB, "outputs")
    _archive_entries(
        target,
        existing_names
        & {
            _escape_folder_name(stem + suffix)
            for (stem,) in stems
            for suffix in suffixes
        },
    )


def append_rows(df: DataFrame, folder: str, key: str) -> None:
    """Append rows to a Parquet table, as one new ``<key>=<value>/delivery=<id>`` per key value.

    Spark's built-in append mode would also commit files left behind by a failed attempt.
    """
    target = Folder(df.sparkSession, folder)
    delivery_partition = f"delivery={uuid.uuid4()}"
    with _staging_folder(target) as staging:
        parquet(df.hint("rebalance", key)).mode("append").partitionBy(key).save(
            staging.path
        )
        partitions = _list_partitions(staging, key)
        new_partitions = set(partitions).difference(target.names())
        map_in_parallel(
            lambda name: Folder(target.spark, target.path_of(name)).create(),
            new_partitions,
        )
        staging.move(
            {
                name: target.path_of(f"{name}/{delivery_partition}")
                for name in partitions
            }
        )


def read_appended(
    spark: SparkSession,
    folder: str,
    key: str,
    schema: StructType | str,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Read the rows, if any, that ``append_rows`` has written with a string partition key.

    If ``keys_df`` is given, only the partitions for its keys are listed and read.
    """
    table_folder = Folder(spark, folder)
    partitions = _list_partitions(table_folder, key)
    if keys_df is not None:
        key_values = collect_with_limit(
            keys_df.select(key).distinct(), MAX_OUTPUTS_PER_JOB, f"values of {key}"
        )
        requested_partitions = {
            f"{key}={value or NULL_PARTITION}" for (value,) in key_values
        }
        partitions = [
            name for name in partitions if unquote(name) in requested_partitions
        ]
    if not partitions:
        return spark.createDataFrame([], schema).where("false")
    reader = spark.read.schema(schema).option("basePath", folder)
    # Spark reads an empty partition value back as null.
    return (
        reader.parquet(*map(table_folder.path_of, partitions))
        .drop("delivery")
        .fillna({key: ""})
    )


def write_table(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table as ``<name>.parquet`` and return a DataFrame that reads it back."""
    path = _write_single_output(table, folder, f"{name}.parquet", parquet)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_report(report_df: DataFrame, folder: str, name: str) -> str:
    """Write a human-readable report as ``<name>.tsv`` and return its path."""
    return _write_single_output(report_df, folder, f"{name}.tsv", tsv_format())


def _select_output_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return df.select("study_id", *(col(name).alias(name.upper()) for name in fields))


def _sanitise_text_columns(table: DataFrame) -> DataFrame:
    """Replace tabs and line breaks in string columns with spaces, as the format has no quoting."""
    string_columns = [
        name
        for name, dtype in table.dtypes
        if dtype == "string" and name != _OUTPUT_NAME_COLUMN
    ]
    return table.withColumns(
        {name: _replace_separators(as_column(name)) for name in string_columns}
    )


def _replace_separators(text: Column) -> Column:
    has_separator = text.contains("\t") | text.contains("\r") | text.contains("\n")
    return when(has_separator, translate(text, "\t\r\n", "   ")).otherwise(text)


def _write_per_key(
    table: DataFrame,
    folder: str,
    key: str,
    suffix: str,
    file_format: OutputFormat,
    sort_columns: Sequence[str] = (),
    expected: DataFrame | None = None,
) -> list:
    # Spark would escape each "%" again, so use "+" as a placeholder until the output is published.
    escaped_key = replace(escape_name(col(key).cast("string")), lit("%"), lit("+"))
    output_df = table.withColumn(_OUTPUT_NAME_COLUMN, escaped_key).drop(key)
    writer = file_format(
        output_df.sortWithinPartitions(_OUTPUT_NAME_COLUMN, *sort_columns)
    )
    expected_keys = {}
    if expected is not None:
        expected_keys = dict(
            collect_with_limit(
                expected.select(escaped_key, key), MAX_OUTPUTS_PER_JOB, "outputs"
            )
        )
    target = Folder(table.sparkSession, folder)
    with _staging_folder(target) as staging:
        writer.mode("append").partitionBy(_OUTPUT_NAME_COLUMN).save(staging.path)
        written_outputs = {
            e: unquote(e.partition("=")[2])
            for e in _list_partitions(staging, _OUTPUT_NAME_COLUMN)
        }
        empty_outputs = {
            f"empty-{i}": name
            for i, name in enumerate(expected_keys.keys() - written_outputs.values())
        }
        if empty_outputs:
            file_format(table.drop(key).limit(0)).save(staging.path_of("empty"))
            map_in_parallel(lambda entry: staging.copy("empty", entry), empty_outputs)
        final_names = {
            entry: _escape_folder_name(name.replace("+", "%") + suffix)
            for entry, name in (written_outputs | empty_outputs).items()
        }
        _publish(staging, target, final_names)
    return sorted(expected_keys[name] for name in empty_outputs.values())


def _write_single_output(
    table: DataFrame, folder: str, name: str, file_format: OutputFormat
) -> str:
    target = Folder(table.sparkSession, folder)
    with _staging_folder(target) as staging:
        file_format(table).save(staging.path_of(name))
        _publish(staging, target, {name: name})
    return target.path_of(name)


@contextmanager
def _staging_folder(target: Folder) -> Iterator[Folder]:
    staging = target.make_own("_staging")
    try:
        yield staging
    finally:
        staging.remove()


def _list_partitions(folder: Folder, column: str) -> list[str]:
    return [name for name in folder.names() if name.startswith(f"{column}=")]


def _escape_folder_name(name: str) -> str:
    """Escape characters that would make Spark treat the folder as hidden or as a glob pattern."""
    return re.sub(r"^[._]|\*", lambda match: f"%{ord(match.group()):02X}", name)


def _publish(staging: Folder, target: Folder, final_names: Mapping[str, str]) -> None:
    """Move staged entries to their final names, archiving any previous versions."""
    _archive_entries(target, set(final_names.values()).intersection(target.names()))
    staging.move({entry: target.path_of(name) for entry, name in final_names.items()})


def _archive_entries(target: Folder, names: Collection[str]) -> None:
    if names:
        archive = target.make_own("_superseded")
        target.move({name: archive.path_of(name) for name in names})
