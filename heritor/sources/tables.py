"""Readers for a catalogue: a directory with one Parquet dataset ``<table>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from heritor.sources import schemas

TABLE_SCHEMAS = {
    "gwas": {"study_id": "string", **schemas.STUDY_SCHEMA},
    "variant_index": schemas.VARIANT_INDEX_SCHEMA,
    "snp_list": {"snp": "string"},
    "study_manifest": {"line_no": "bigint", "study_path": "string"},
    "sumstats": schemas.SUMSTATS_SCHEMA,
    "sumstats_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "ld_scores": schemas.PANEL_SITE_SCHEMA,
    "weight_ld": schemas.WEIGHT_LD_SCHEMA,
    "snp_annotations": schemas.PANEL_SITE_SCHEMA,
    "snp_counts": schemas.SNP_COUNTS_SCHEMA,
    "prevalence": schemas.PREVALENCE_SCHEMA,
    "h2_runs": schemas.REQUESTS_SCHEMA,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a catalogue table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a catalogue table and validate its schema."""
    path = get_table_path(data_dir, table_name)
    return schemas.conform_to_schema(
        spark.read.parquet(path), TABLE_SCHEMAS[table_name], path
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several catalogue tables."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
