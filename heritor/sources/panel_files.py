"""Readers and writers for an LD panel stored as per-chromosome files.

LD scores, weights and annotation memberships are TSV files with the header ``CHR SNP BP`` followed
by one column per score. Parquet with the same columns is also supported. SNP counts are headerless,
with one line per chromosome and one number per annotation. Each reader accepts a path, a glob
pattern such as ``panel/*.ldscore``, or a list of either.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    size,
    when,
)

from heritor.functions.columns import quoted
from heritor.functions.paths import DATASET_SUFFIX, source_file_path
from heritor.operators.measuring import checkpoint_and_measure
from heritor.sources import sinks
from heritor.sources.schemas import (
    PANEL_SITE_SCHEMA,
    get_annotation_names,
    require_columns,
)
from heritor.sources.storage import expand_globs

LD_SCORE_SUFFIX = ".ldscore"
WEIGHT_SUFFIX = ".weights"
ANNOTATION_SUFFIX = ".annot"
COUNT_SUFFIX = ".M"

# Captures the chromosome from a counts file or folder name, e.g. 7.M or baseline.7.l2.M_5_50.
CHROMOSOME_PATH_PATTERN = r"(?:[/._]|chr)([0-9]+)\.(?:l2\.)?M[^/]*(?:/[^/]*)?$"

Paths = str | Sequence[str]


def read_ld_scores(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read LD scores as ``snp, chr, bp`` and one column per annotation named in the header."""
    return _read_scores(spark, paths)


def read_annotations(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read annotation memberships as ``snp, chr, bp`` and one 0/1 column per annotation."""
    return _read_scores(spark, paths)


def read_weight_ld(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the LD scores for regression weights and rename the single score column to ``w_ld``."""
    weights_df = _read_scores(spark, paths)
    score_columns = get_annotation_names(weights_df)
    if len(score_columns) != 1:
        raise ValueError(
            f"Weights need exactly one score column, but {paths} has {score_columns}"
        )
    return weights_df.withColumnRenamed(score_columns[0], "w_ld")


def read_snp_counts(
    spark: SparkSession, paths: Paths, annots: Sequence[str]
) -> DataFrame:
    """Read SNP counts as ``annot, chr, m``. Each line must have one number per annotation."""
    is_valid = (size("counts") == len(annots)) & forall(
        "counts", lambda m: m.isNotNull()
    )
    tokens = regexp_extract_all("value", lit(r"\S+"), 0)
    measured_lines = checkpoint_and_measure(
        spark.read.text(expand_globs(spark, paths))
        .select(
            source_file_path().alias("file_name"),
            tokens.try_cast("array<double>").alias("counts"),
        )
        .where("size(counts) > 0"),
        malformed=F.min(when(~is_valid, col("file_name"))),
    )
    if measured_lines.figures["malformed"]:
        raise ValueError(
            f"{measured_lines.figures['malformed']} must hold one number for each of "
            f"{len(annots)} annotations"
        )
    chromosome = regexp_extract("file_name", CHROMOSOME_PATH_PATTERN, 1).try_cast("int")
    return measured_lines.table.select(
        chromosome.alias("chr"),
        explode(map_from_arrays(lit(list(annots)), "counts")).alias("annot", "m"),
    ).select("annot", "chr", "m")


def write_scores(scores_df: DataFrame, folder: str, suffix: str) -> None:
    """Write LD scores, weights or memberships as one TSV ``<chr><suffix>`` per chromosome."""
    output_df = scores_df.selectExpr(
        "chr AS chromosome",
        "chr AS CHR",
        "snp AS SNP",
        "bp AS BP",
        *map(quoted, get_annotation_names(scores_df)),
    )
    sinks.write_rows(output_df, folder, "chromosome", suffix, sinks.tsv_format())


def write_snp_counts(
    snp_counts_df: DataFrame, folder: str, annots: Sequence[str]
) -> None:
    """Write a one-line ``<chr>.M`` per chromosome with each annotation's count (0 if missing)."""
    pivoted_df = snp_counts_df.groupBy("chr").pivot("annot", list(annots)).sum("m")
    filled_df = pivoted_df.selectExpr(
        "chr", *(f"zeroifnull({quoted(a)}) AS {quoted(a)}" for a in annots)
    )
    sinks.write_rows(
        filled_df, folder, "chr", COUNT_SUFFIX, sinks.tsv_format(header=False)
    )


def _read_scores(spark: SparkSession, paths: Paths) -> DataFrame:
    files = expand_globs(spark, paths)
    if all(path.rstrip("/").endswith(DATASET_SUFFIX) for path in files):
        raw_df = spark.read.parquet(*files)
    else:
        # With enforceSchema=False, Spark fails if a file's header differs from the first file's.
        raw_df = spark.read.csv(
            files, sep="\t", quote="", header=True, enforceSchema=False
        )
    require_columns(raw_df, [name.upper() for name in PANEL_SITE_SCHEMA], files[0])
    score_columns = [
        name for name in raw_df.columns if name.lower() not in PANEL_SITE_SCHEMA
    ]
    return raw_df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in PANEL_SITE_SCHEMA.items()
        ),
        *(
            f"CAST({quoted(name)} AS DOUBLE) AS {quoted(name)}"
            for name in score_columns
        ),
    )
