"""Required schemas for each input type, and the header fields of the text formats."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

STUDY_SCHEMA = {
    "chrom": "string",
    "pos": "bigint",
    "ref": "string",
    "alt": "string",
    "beta": "double",
    "se": "double",
    "pval": "double",
    "n_total": "bigint",
    "n_cases": "bigint",
    "eaf": "double",
}
RELEASED_STUDY_SCHEMA = {
    "study_id": "string",
    **STUDY_SCHEMA,
    "released_at": "timestamp_ntz",
}
VARIANT_INDEX_SCHEMA = {
    "chr_id": "string",
    "position": "bigint",
    "ref_allele": "string",
    "alt_allele": "string",
    "rs_id": "string",
    "chr_id_b37": "string",
    "position_b37": "bigint",
}
LOOKUP_SCHEMA = {"snpid": "string", "rs_id": "string"}
SUMSTATS_SCHEMA = {
    "line_id": "bigint",
    "study_id": "string",
    "snp": "string",
    "z": "double",
    "n": "double",
}
# Any additional column in a panel table is a score or an annotation.
PANEL_SITE_SCHEMA = {"snp": "string", "chr": "int", "bp": "bigint"}
WEIGHT_LD_SCHEMA = {"snp": "string", "w_ld": "double"}
SNP_COUNTS_SCHEMA = {"annot": "string", "chr": "int", "m": "double"}
PREVALENCE_SCHEMA = {"study_id": "string", "samp_prev": "double", "pop_prev": "double"}
REQUESTS_SCHEMA = {
    "run_id": "bigint",
    "study_id": "string",
    "annots": "array<string>",
    "intercept_h2": "double",
    "no_intercept": "boolean",
    "n_blocks": "int",
    "chisq_max": "double",
    "two_step": "double",
    "print_cov": "boolean",
    "print_delete_vals": "boolean",
    "overlap_annot": "boolean",
    "print_coefficients": "boolean",
}

# The fields of the two text formats, in file order. Header names are uppercase in the files.
EXPORT_FIELDS = ("snp", "p", "a1", "a2", "n", "n_cases", "b", "se", "eaf")
MUNGED_FIELDS = ("snp", "z", "n", "a1", "a2")


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``source``."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in actual_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{source} lacks required columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], source: str
) -> DataFrame:
    """Validate the required columns and standardise their names and types. Keep other columns."""
    require_columns(df, schema, source)
    actual_types = dict(df.dtypes)
    casts = {
        name: col(name).cast(dtype)
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    }
    return df.withColumns(casts) if casts else df


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def get_annotation_names(panel_df: DataFrame) -> list[str]:
    """Return the annotation column names of an LD score or membership table, in order."""
    return [name for name in panel_df.columns if name not in PANEL_SITE_SCHEMA]
