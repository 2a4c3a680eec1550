"""Readers and writers for raw studies (one Parquet dataset each) and variant reference tables."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    lit,
    nullif,
    regexp_extract,
    when,
)

from heritor.functions.columns import as_column
from heritor.functions.numeric import replace_nans_with_null
from heritor.functions.paths import (
    DATASET_SUFFIX,
    NULL_PARTITION,
    dataset_study,
    percent_decode,
    source_file_path,
    unescape_name,
)
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import collect_with_limit, checkpoint_and_measure
from heritor.reporting import log
from heritor.sources import schemas, sinks
from heritor.sources.layouts import FileLayout, group_by_layout
from heritor.sources.storage import Folder, exists

MAX_DISTINCT_SCHEMAS = 256

StudyIdExtractor = Callable[[Column], Column]


def read_variant_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet index of known variants and their rsIDs, or a lookup table built from it."""
    index_df = spark.read.parquet(path)
    required_schema = (
        schemas.LOOKUP_SCHEMA
        if "snpid" in index_df.columns
        else schemas.VARIANT_INDEX_SCHEMA
    )
    return schemas.conform_to_schema(index_df, required_schema, path)


def read_snp_list(spark: SparkSession, path: str, alleles: bool = False) -> DataFrame:
    """Read the allow-list TSV (with header) as ``snp``, plus ``a1, a2`` if ``alleles`` is set."""
    columns = ["snp", "a1", "a2"] if alleles else ["snp"]
    snp_list_df = spark.read.csv(path, sep="\t", header=True)
    schemas.require_columns(snp_list_df, [name.upper() for name in columns], path)
    return snp_list_df.select(*(col(name).alias(name) for name in columns))


def read_gwas(spark: SparkSession, path: str, study_id: str | None = None) -> DataFrame:
    """Read one study with all its columns. ``study_id`` defaults to the dataset name."""
    if not exists(spark, path):
        raise ValueError(f"There is no study at {path}")
    return read_studies(spark, [path], lambda _: resolve_study_id(path, study_id))


def resolve_study_id(path: str, study_id: str | None = None) -> Column:
    """Return ``study_id`` as a column, falling back to the dataset name in ``path``."""
    last_segment = lit(path.rstrip("/").rpartition("/")[2])
    return coalesce(lit(study_id), dataset_study(lit(path)), last_segment)


def read_studies(
    spark: SparkSession,
    paths: Iterable[str],
    extract_study_id: StudyIdExtractor = dataset_study,
) -> DataFrame:
    """Read ``<study>.parquet`` datasets into one DataFrame, deriving ``study_id`` from file paths.

    Every part file is validated, and files with the same schema share one scan. Columns present in
    only some files are kept, and required columns are cast to their standard types. A file missing
    a required column raises ``ValueError``. Paths without data are logged and skipped.
    """
    paths_by_layout = group_by_layout(spark, [path.rstrip("/") for path in paths])
    for path in paths_by_layout.pop(None, []):
        log.warning("No data at %s", path)
    dfs = [
        with_study_id_from_path(_scan(spark, *group), extract_study_id)
        for group in paths_by_layout.items()
    ]
    if not dfs:
        return spark.createDataFrame(
            [], schemas.to_ddl({**schemas.STUDY_SCHEMA, "study_id": "string"})
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_study_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``<study>.parquet`` in a folder, unescaping dataset names to get study IDs."""
    folder = Folder(spark, root)
    paths = [
        folder.path_of(name) for name in folder.names() if name.endswith(DATASET_SUFFIX)
    ]
    return read_studies(spark, paths, lambda path: unescape_name(dataset_study(path)))


def with_study_id_from_path(
    df: DataFrame, extract_study_id: StudyIdExtractor
) -> DataFrame:
    """Add ``study_id`` from each row's file path, evaluating ``extract_study_id`` once per file."""
    with_path_df = df.drop("study_id").withColumn(
        "file_path", col("_metadata.file_path")
    )
    files_df = with_path_df.select("file_path").distinct()
    study_ids_df = files_df.withColumn(
        "study_id", extract_study_id(percent_decode(col("file_path")))
    )
    return skew_safe_join(
        with_path_df, checkpoint_and_measure(study_ids_df), ["file_path"]
    ).drop("file_path")


def write_study_folders(gwas_df: DataFrame, root: str) -> None:
    """Write one ``<study>.parquet`` per study, dropping its all-null or NaN optional columns."""
    optional_columns = [
        name
        for name in gwas_df.columns
        if name not in {"study_id", *schemas.STUDY_SCHEMA}
    ]
    unused_column_exprs = [
        when(count(as_column(name)) == 0, name) for name in optional_columns
    ]
    unused_by_study = checkpoint_and_measure(
        replace_nans_with_null(gwas_df)
        .groupBy("study_id")
        .agg(
            array_compact(array(*unused_column_exprs).cast("array<string>")).alias(
                "unused"
            )
        )
    )
    distinct_unused_df = unused_by_study.table.select("unused").distinct()
    for (unused_columns,) in collect_with_limit(
        distinct_unused_df, MAX_DISTINCT_SCHEMAS, "sets of optional columns"
    ):
        matching_studies = unused_by_study.where(
            col("unused") == lit(unused_columns).cast("array<string>")
        )
        output_df = skew_safe_join(
            gwas_df, matching_studies, ["study_id"], "left_semi"
        ).drop(*unused_columns)
        sinks.write_rows(output_df, root, "study_id", DATASET_SUFFIX, sinks.parquet)


def _scan(spark: SparkSession, layout: FileLayout, paths: list[str]) -> DataFrame:
    """Read paths that share a layout in one scan, add partition columns and validate the schema."""
    df = spark.read.option("recursiveFileLookup", True).parquet(*paths)
    for key in layout.partition_keys:
        encoded_value = regexp_extract(source_file_path(), rf".*/\Q{key}\E=([^/]*)/", 1)
        df = df.withColumn(
            key, nullif(percent_decode(encoded_value), lit(NULL_PARTITION))
        )
    return schemas.conform_to_schema(df, schemas.STUDY_SCHEMA, paths[0])
