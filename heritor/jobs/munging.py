"""Munge converted studies into regression-ready files and write a quality control report."""

from pyspark.sql import DataFrame

from heritor.jobs.conversion import report_empty_outputs
from heritor.operators.conversion import Lookup, join_rsids, to_export_columns
from heritor.operators.munging import munge, dedup_by_min_p, to_munged
from heritor.operators.quality import MIN_MEAN_CHISQ, munge_report
from heritor.operators.selection import get_distinct_studies
from heritor.reporting import report_problem
from heritor.scratch import checkpoint, stage
from heritor.sources.sinks import write_munged, write_report


def munge_raw_studies(gwas: DataFrame, lookup: Lookup, output: str) -> DataFrame:
    """Write one gzip ``<study>.sumstats`` per raw study, and return the staged munged rows.

    Munging already deduplicates by SNP, so no separate shuffle is needed to drop exact duplicates.
    """
    munged = stage(munge(to_export_columns(join_rsids(gwas, lookup))))
    publish_munged(munged, get_distinct_studies(gwas), output)
    return munged


def munge_exports(
    exports: DataFrame, studies: DataFrame, output: str, signed: bool = False
) -> DataFrame:
    """Write the munged files of staged export rows, and write and return ``munge_qc.tsv``.

    Each of ``studies`` gets a file. Those with too little signal are listed in ``weak_signal.tsv``.
    """
    deduped_df = stage(dedup_by_min_p(exports, signed))
    publish_munged(to_munged(deduped_df, signed), studies, output)
    report = checkpoint(munge_report(exports, deduped_df))
    write_report(report, output, "munge_qc")
    weak_signal_df = report.where("low_mean_warning").select("study_id", "mean_chisq")
    report_problem(
        weak_signal_df,
        "weak_signal",
        f"Mean chi-square is below {MIN_MEAN_CHISQ}",
        output,
    )
    return report


def publish_munged(munged: DataFrame, studies: DataFrame, output: str) -> None:
    """Write a munged file for each of ``studies``, listing empty ones in ``empty_munged.tsv``."""
    empty_outputs = write_munged(munged, output, studies=studies)
    report_empty_outputs(munged.sparkSession, empty_outputs, output, "empty_munged")
