"""Entry points that read input paths and write output files, exposed by ``python -m heritor``."""

import inspect
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from heritor.jobs import conversion, heritability, munging
from heritor.jobs.heritability import FitOptions, PanelTables
from heritor.jobs.requests import run_requests
from heritor.operators.conversion import build_restricted_lookup, build_rsid_lookup
from heritor.operators.measuring import measure_as_parquet
from heritor.operators.munging import filter_by_snp_list
from heritor.plans.registry import get_named_queries
from heritor.scratch import checkpoint, stage
from heritor.sources import panel_files, schemas
from heritor.sources.manifest import (
    get_dataset_paths,
    get_manifest_studies,
    parse_manifest_entries,
    read_manifest,
    slice_manifest,
)
from heritor.sources.sinks import write_report, write_table
from heritor.sources.studies import (
    read_gwas,
    read_snp_list,
    read_studies,
    read_variant_index,
    resolve_study_id,
)
from heritor.sources.sumstats import (
    read_input_study_ids,
    find_sumstats,
    read_exports,
    read_sumstats,
    validate_lines,
)
from heritor.sources.text import read_lines
from heritor.streaming.conversion import append_exports, upsert_revisions
from heritor.streaming.feeds import run_available_now, read_parquet_stream
from heritor.streaming.heritability import refresh_h2
from heritor.streaming.monitors import chisq_monitor, release_monitor
from heritor.streaming.munging import upsert_first_snps

FILES_PER_BATCH = 1000


def build_lookup(
    spark: SparkSession, index: str, output: str, snp_list: str | None = None
) -> None:
    """Write the variant-to-rsID lookup table, which later conversions can use as the index."""
    write_table(_load_rsid_lookup(spark, index, snp_list), output, "lookup")


def convert_study(spark: SparkSession, study: str, index: str, output: str) -> None:
    """Annotate a single raw study with rsIDs and write it as uncompressed TSV."""
    gwas = read_gwas(spark, study)
    lookup = _load_rsid_lookup(spark, index)
    study_id_df = spark.range(1).select(resolve_study_id(study).alias("study_id"))
    conversion.export_studies(
        gwas, lookup, output, compression="none", studies=study_id_df
    )


def convert_studies(
    spark: SparkSession,
    manifest: str,
    index: str,
    snp_list: str,
    output: str,
    start: int = 0,
    stop: int | None = None,
    resume: bool = False,
) -> None:
    """Write the allow-listed SNPs of a manifest's studies as gzip TSV.

    ``start`` and ``stop`` select a half-open range of entries. With ``resume``, completed studies
    are recorded and skipped on subsequent runs.
    """
    entries = parse_manifest_entries(read_manifest(spark, manifest))
    entries = checkpoint(slice_manifest(entries, start, stop))
    paths = get_dataset_paths(entries)
    gwas = read_studies(spark, paths.values())
    lookup = _load_rsid_lookup(spark, index, snp_list)
    conversion.report_studies_without_data(gwas, get_manifest_studies(entries), output)
    if not resume:
        conversion.export_studies(gwas, lookup, output)
        return

    def load_studies(study_ids: Sequence[str]) -> DataFrame:
        return read_studies(spark, [paths[study_id] for study_id in study_ids])

    conversion.resume_conversion(
        load_studies, paths, measure_as_parquet(lookup), output
    )


def reconvert(
    spark: SparkSession, manifest: str, index: str, snp_list: str, output: str
) -> None:
    """Reconvert a manifest's studies, overwrite their exports and write changes.tsv."""
    conversion.reconvert(
        _read_manifest_studies(spark, manifest),
        _load_rsid_lookup(spark, index, snp_list),
        output,
    )


def harmonise(spark: SparkSession, manifest: str, index: str, output: str) -> None:
    """Align a manifest's raw studies to the index's genome build, strand and allele order."""
    variants = schemas.conform_to_schema(
        spark.read.parquet(index), schemas.VARIANT_INDEX_SCHEMA, index
    )
    conversion.harmonise_studies(
        _read_manifest_studies(spark, manifest), variants, output
    )


def munge(
    spark: SparkSession,
    exports: str,
    output: str,
    snp_list: str | None = None,
    signed: bool = False,
) -> None:
    """Munge exported files into regression-ready summary statistics and write a QC report."""
    exports_df = read_exports(spark, exports, reports=output).where("snp IS NOT NULL")
    if snp_list:
        exports_df = filter_by_snp_list(exports_df, read_snp_list(spark, snp_list))
    munging.munge_exports(
        exports_df, read_input_study_ids(spark, exports), output, signed
    )


def validate(spark: SparkSession, sumstats: str, output: str) -> None:
    """Check munged files, and write a verdict on each to validation.tsv."""
    lines = read_lines(spark, find_sumstats(spark, sumstats))
    write_report(validate_lines(lines), output, "validation")


def estimate_h2(
    spark: SparkSession,
    sumstats: str,
    ld_scores: str,
    weights: str,
    snp_counts: str,
    output: str,
    annots: Sequence[str] | None = None,
    prevalence: str | None = None,
    annotations: str | None = None,
    print_cov: bool = False,
    print_delete_vals: bool = False,
    print_coefficients: bool = False,
    **fit_options: float | bool | None,
) -> None:
    """Estimate total or partitioned heritability from munged files.

    ``fit_options`` are the fields of ``FitOptions``. Files are named ``<output>/<study>.<kind>``.
    """
    options = FitOptions(**fit_options)
    panel_tables = _read_panel_tables(spark, ld_scores, weights, snp_counts)
    sumstats_df = read_sumstats(spark, sumstats, reports=output)
    heritability.write_fit(
        heritability.estimate_h2(
            sumstats_df, panel_tables, annots, options, reports=output
        ),
        output,
        _read_prevalence(spark, prevalence),
        panel_files.read_annotations(spark, annotations) if annotations else None,
        print_cov,
        print_delete_vals,
        print_coefficients,
        read_input_study_ids(spark, sumstats),
    )


def estimate_requests(
    spark: SparkSession,
    requests: str,
    sumstats: str,
    ld_scores: str,
    weights: str,
    snp_counts: str,
    output: str,
    prevalence: str | None = None,
    annotations: str | None = None,
) -> None:
    """Run the heritability requests in a Parquet table, each with its own options."""
    run_requests(
        schemas.conform_to_schema(
            spark.read.parquet(requests), schemas.REQUESTS_SCHEMA, requests
        ),
        read_sumstats(spark, sumstats, reports=output),
        _read_panel_tables(spark, ld_scores, weights, snp_counts),
        output,
        _read_prevalence(spark, prevalence),
        panel_files.read_annotations(spark, annotations) if annotations else None,
    )


def raw_to_h2(
    spark: SparkSession,
    manifest: str,
    index: str,
    snp_list: str,
    ld_scores: str,
    weights: str,
    snp_counts: str,
    output: str,
    annot: str | None = None,
) -> None:
    """Convert and munge a manifest's raw studies, and estimate their total heritability."""
    heritability.estimate_h2_from_raw_studies(
        _read_manifest_studies(spark, manifest),
        _load_rsid_lookup(spark, index, snp_list),
        _read_panel_tables(spark, ld_scores, weights, snp_counts).build_total(annot),
        output,
    )


def follow_raw(
    spark: SparkSession,
    landing: str,
    index: str,
    snp_list: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Incrementally ingest raw rows added to the landing directory since the last run.

    Updates ``converted`` (deduplicated rows), ``revisions`` (latest revisions) and ``releases``
    (daily release statistics).
    """
    gwas = _read_landing_stream(
        spark, landing, schemas.RELEASED_STUDY_SCHEMA, files_per_batch
    )
    lookup = stage(_load_rsid_lookup(spark, index, snp_list))
    run_available_now(append_exports(gwas, lookup, f"{output}/converted"))
    run_available_now(upsert_revisions(gwas, lookup, f"{output}/revisions"))
    run_available_now(release_monitor(gwas, f"{output}/releases"))


def follow_munged(
    spark: SparkSession,
    landing: str,
    snp_list: str,
    ld_scores: str,
    weights: str,
    snp_counts: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    annot: str | None = None,
) -> None:
    """Incrementally ingest munged rows added to the landing directory since the last run.

    Updates ``snps`` (cleaned, allow-listed SNPs) and each study's ``signal`` and ``heritability``.
    """
    sumstats_df = _read_landing_stream(
        spark, landing, schemas.SUMSTATS_SCHEMA, files_per_batch
    )
    panel = _read_panel_tables(spark, ld_scores, weights, snp_counts).build_total(annot)
    run_available_now(
        upsert_first_snps(sumstats_df, read_snp_list(spark, snp_list), f"{output}/snps")
    )
    run_available_now(chisq_monitor(sumstats_df, f"{output}/signal"))
    run_available_now(refresh_h2(sumstats_df, panel, f"{output}/heritability"))


def query(spark: SparkSession, name: str, catalogue: str, output: str) -> None:
    """Run a named query on a catalogue and write the result to <name>.parquet."""
    query_fn = get_named_queries()[name]
    output_kwargs = (
        {"output": output} if "output" in inspect.signature(query_fn).parameters else {}
    )
    write_table(query_fn(spark, catalogue, **output_kwargs), output, name)


def _read_manifest_studies(spark: SparkSession, manifest: str) -> DataFrame:
    paths = get_dataset_paths(parse_manifest_entries(read_manifest(spark, manifest)))
    return read_studies(spark, paths.values())


def _load_rsid_lookup(
    spark: SparkSession, index: str, snp_list: str | None = None
) -> DataFrame:
    variants = read_variant_index(spark, index)
    if snp_list:
        return build_restricted_lookup(variants, read_snp_list(spark, snp_list))
    return (
        variants
        if "snpid" in variants.columns
        else build_rsid_lookup(variants, keep_b37=True)
    )


def _read_panel_tables(
    spark: SparkSession, ld_scores: str, weights: str, snp_counts: str
) -> PanelTables:
    ld_scores_df = panel_files.read_ld_scores(spark, ld_scores)
    return PanelTables(
        ld_scores_df,
        panel_files.read_weight_ld(spark, weights),
        panel_files.read_snp_counts(
            spark, snp_counts, schemas.get_annotation_names(ld_scores_df)
        ),
    )


def _read_landing_stream(
    spark: SparkSession,
    landing: str,
    required_schema: Mapping[str, str],
    files_per_batch: int,
) -> DataFrame:
    schema = spark.read.parquet(landing).schema
    return schemas.conform_to_schema(
        read_parquet_stream(spark, landing, schema, files_per_batch),
        required_schema,
        landing,
    )


def _read_prevalence(spark: SparkSession, path: str | None) -> DataFrame | None:
    return (
        schemas.conform_to_schema(
            spark.read.parquet(path), schemas.PREVALENCE_SCHEMA, path
        )
        if path
        else None
    )
