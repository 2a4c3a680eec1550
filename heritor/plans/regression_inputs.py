"""Queries for regression inputs: merged rows, weights, jackknife blocks and panel diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from heritor.operators import merging, outliers, panel, quality
from heritor.operators.fit_rows import FIT_KEY
from heritor.operators.regression import enrichment, jackknife, partitioned
from heritor.operators.regression.weights import with_initial_weight
from heritor.plans.common import (
    BASE_ANNOTATION,
    CORE_ANNOTATIONS,
    load_base_panel,
    resolve_output_folder,
    get_standard_models,
)
from heritor.scratch import stage
from heritor.sources.schemas import get_annotation_names
from heritor.sources.sinks import write_report
from heritor.sources.tables import read_table, read_tables

MERGED_TABLES = ("sumstats", "ld_scores", "weight_ld")


def regression_input(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join every study with the core LD scores and the weights.

    Columns of constant annotations are null. ``row_accounting.tsv`` lists those annotations and
    counts the SNPs remaining after each step.
    """
    sumstats, ld_scores, weight_ld = read_tables(spark, data_dir, *MERGED_TABLES)
    varying_annots = panel.get_varying_annotations(ld_scores, CORE_ANNOTATIONS)
    dropped_annots = [name for name in CORE_ANNOTATIONS if name not in varying_annots]
    snps = merging.trace_snps(sumstats, ld_scores, weight_ld)
    report = merging.row_accounting(snps).withColumn(
        "dropped_annots", lit(",".join(dropped_annots))
    )
    write_report(report, resolve_output_folder(spark, output), "row_accounting")
    return (
        merging.build_regression_input(snps, ld_scores, weight_ld, varying_annots)
        .withColumns({name: lit(None).cast("double") for name in dropped_annots})
        .select("study_id", "snp", "chr", "bp", "z", "n", *CORE_ANNOTATIONS, "w_ld")
    )


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study's SNPs at every stage before the fit, and flag studies with too few."""
    return merging.row_accounting(
        merging.trace_snps(*read_tables(spark, data_dir, *MERGED_TABLES))
    )


def filter_chisq(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove outliers with each study's default cap, counting them in ``chisq_cap.tsv``."""
    merged = merging.build_regression_input(
        *read_tables(spark, data_dir, *MERGED_TABLES)
    )
    merged_with_cap = outliers.with_chisq_cap(
        stage(merged.select("study_id", "snp", "z", "n", "chisq"))
    )
    write_report(
        outliers.summarise_chisq_cap(merged_with_cap),
        resolve_output_folder(spark, output),
        "chisq_cap",
    )
    return outliers.filter_chisq(merged_with_cap)


def assign_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each study's merged SNPs to contiguous jackknife blocks of near-equal size."""
    sumstats, ld_scores, weight_ld = read_tables(spark, data_dir, *MERGED_TABLES)
    position_panel = panel.build_panel(ld_scores, weight_ld, annots=[])
    fit_rows = merging.merge_with_panel(sumstats, position_panel, ["snp", "chr", "bp"])
    rows_with_blocks = jackknife.assign_blocks(fit_rows.table, FIT_KEY)
    return fit_rows.named(
        rows_with_blocks.selectExpr(
            "fit", "snp", "chr", "bp", "rank AS snp_rank", "block"
        )
    )


def regression_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merged SNP's initial regression weight for the total heritability fit."""
    sumstats = read_table(spark, data_dir, "sumstats")
    fit_rows = merging.merge_with_panel(
        sumstats, load_base_panel(spark, data_dir), ["snp"]
    )
    return fit_rows.named(
        with_initial_weight(fit_rows.table).select("fit", "snp", "h_start", "weight")
    )


def ld_bin_chisq(spark: SparkSession, data_dir: str, n_bins: int = 50) -> DataFrame:
    """Compute mean chi-square per LD score bin for each study's diagnostic plot."""
    sumstats, ld_scores, weight_ld = read_tables(spark, data_dir, *MERGED_TABLES)
    ld_ordered_panel = panel.build_panel(
        ld_scores, weight_ld, [BASE_ANNOTATION], order=["ld", "snp"]
    )
    return quality.mean_chisq_by_ld_bin(
        merging.merge_with_panel(sumstats, ld_ordered_panel), n_bins
    )


def drop_constant_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag annotations with constant LD scores, and return the SNP counts of the others."""
    return panel.drop_constant_annotations(
        *read_tables(spark, data_dir, "ld_scores", "snp_counts")
    )


def annotation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SNPs that each pair of annotations shares."""
    annotations = read_table(spark, data_dir, "snp_annotations")
    return enrichment.annotation_overlap(
        annotations, get_annotation_names(annotations)
    ).selectExpr(
        "annot_i", "annot_j", "bigint(n_shared) AS n_shared", "bigint(m_tot) AS m_tot"
    )


def ld_condition_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the core and full panels for collinearity over each study's SNPs."""
    sumstats, ld_scores, weight_ld = read_tables(spark, data_dir, *MERGED_TABLES)
    full_panel = panel.build_panel(
        ld_scores, weight_ld, panel.get_varying_annotations(ld_scores)
    )
    models = {name: get_standard_models(full_panel)[name] for name in ("core", "full")}
    fit_rows = merging.merge_with_panel(sumstats, full_panel)
    return partitioned.ld_condition_number(
        fit_rows, full_panel, models
    ).withColumnRenamed("model", "panel")
