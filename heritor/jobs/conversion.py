"""Convert a catalogue of raw studies in a single pass or in resumable batches."""

from collections.abc import Callable, Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, current_timestamp, explode

from heritor.functions.columns import typed_literal
from heritor.functions.paths import DATASET_SUFFIX, escape_name, unescape_name
from heritor.operators.conversion import (
    Lookup,
    can_share_tasks,
    convert_by_study,
    diff_exports,
    compute_study_sizes,
)
from heritor.operators.harmonising import harmonise, build_site_candidates
from heritor.operators.measuring import (
    Measured,
    collect_with_limit,
    checkpoint_and_measure,
)
from heritor.operators.selection import get_distinct_studies
from heritor.reporting import log, report_problem
from heritor.scratch import checkpoint, stage
from heritor.sources import sinks
from heritor.sources.keyed_table import KeyedTable, keep_first
from heritor.sources.manifest import MAX_STUDIES_PER_JOB
from heritor.sources.sumstats import read_written_exports

STUDIES_PER_BATCH = 1000
PROGRESS_TABLE_NAME = "completed_studies"


def export_studies(
    gwas: DataFrame,
    lookup: Lookup,
    output: str,
    compression: str = "gzip",
    studies: DataFrame | None = None,
    keep: bool = False,
) -> DataFrame:
    """Convert all studies in ``gwas``, or the given ``studies``, and overwrite their exports.

    Studies with no matching rows get a header-only file and are listed in ``empty_exports.tsv``.
    Returns the exported rows. Set ``keep`` to materialise them for reuse by the caller.
    """
    exports, empty_study_ids = _write_study_exports(
        gwas, lookup, output, compression, studies, keep
    )
    report_empty_outputs(gwas.sparkSession, empty_study_ids, output, "empty_exports")
    return exports


def reconvert(gwas: DataFrame, lookup: Lookup, output: str) -> DataFrame:
    """Overwrite the exports in ``output``, then write and return the ``changes.tsv`` report.

    Changes are computed by diffing the old and new files. A study's ``status`` is ``exported`` if
    its new export has rows, ``emptied`` if only the old one did, or ``empty`` if neither did.
    """
    spark = gwas.sparkSession
    previous_exports = stage(
        read_written_exports(spark, output).select("study_id", "snp")
    )
    export_studies(gwas, lookup, output)
    changes = diff_exports(previous_exports, read_written_exports(spark, output))
    status_sql = "if(n_after > 0, 'exported', if(n_before > 0, 'emptied', 'empty'))"
    report = checkpoint(
        get_distinct_studies(gwas)
        .withColumn("as_written", unescape_name(escape_name(col("study_id"))))
        .join(changes.withColumnRenamed("study_id", "as_written"), "as_written", "left")
        .fillna(0)
        .selectExpr("study_id", f"{status_sql} AS status", *changes.columns[1:])
    )
    sinks.write_report(report, output, "changes")
    return report


def harmonise_studies(gwas: DataFrame, index: DataFrame, output: str) -> DataFrame:
    """Write each study's harmonised rows to ``<study>.parquet``, ready for conversion.

    Unmatched rows are written to ``unmatched/quarantine.parquet``. Returns all rows.

    If the index is too large to broadcast, the shuffle join already distributes rows evenly. They
    are then written without repartitioning, unless there are too many studies to share tasks.
    """
    candidates = build_site_candidates(index)
    studies = checkpoint_and_measure(get_distinct_studies(gwas))
    harmonised_df = harmonise(gwas, candidates)
    skip_repartition = not candidates.can_broadcast() and can_share_tasks(studies)
    matched_df = harmonised_df.where("action != 'unmatched'").drop("build", "action")
    sinks.write_rows(
        matched_df,
        output,
        "study_id",
        DATASET_SUFFIX,
        sinks.parquet,
        studies.table,
        grouped=skip_repartition,
    )
    sinks.write_table(
        harmonised_df.where("action = 'unmatched'"), f"{output}/unmatched", "quarantine"
    )
    return harmonised_df


def report_studies_without_data(
    gwas: DataFrame, expected_studies: DataFrame, output: str
) -> None:
    """Warn of listed studies that have no raw rows, and write ``studies_without_data.tsv``."""
    missing_studies = checkpoint(
        expected_studies.join(get_distinct_studies(gwas), "study_id", "left_anti")
    )
    report_problem(
        missing_studies, "studies_without_data", "Listed studies have no data", output
    )


def report_empty_outputs(
    spark: SparkSession, studies: list[str], output: str, report_name: str
) -> None:
    """Warn about studies with header-only output and list them in ``<report_name>.tsv``."""
    study_id_col = explode(typed_literal(studies, "array<string>")).alias("study_id")
    empty_studies = spark.range(1, numPartitions=1).select(study_id_col)
    report_problem(empty_studies, report_name, "No rows were left to write", output)


def resume_conversion(
    load_studies: Callable[[Sequence[str]], DataFrame],
    study_ids: Iterable[str],
    lookup: Measured,
    output: str,
    studies_per_wave: int = STUDIES_PER_BATCH,
) -> None:
    """Export the given studies, skipping those completed by a previous run into ``output``.

    ``load_studies`` returns the raw rows for a batch of study IDs. Each batch is converted as one
    Spark job and recorded in the progress table only after its exports are written. After an
    interruption, unrecorded studies are reconverted, overwriting any partial exports. Studies with
    no raw rows are not recorded, so a later run picks them up once their data arrives.
    """
    spark = lookup.table.sparkSession
    pending_ids = sorted(set(study_ids) - read_completed_studies(spark, output))
    progress_table = _get_progress_table(spark, output)
    n_exported = 0
    for batch in batched(pending_ids, studies_per_wave):
        gwas = load_studies(batch)
        loaded_studies = checkpoint_and_measure(get_distinct_studies(gwas))
        if loaded_studies.n_rows == 0:
            continue
        _, empty_study_ids = _write_study_exports(gwas, lookup, output)
        progress_columns = {
            "is_empty": col("study_id").isin(empty_study_ids),
            "completed_at": current_timestamp(),
        }
        progress_table.upsert(loaded_studies.table.withColumns(progress_columns))
        n_exported += loaded_studies.n_rows
        log.info("Exported %d studies, up to %s", loaded_studies.n_rows, batch[-1])
    if n_exported:
        empty_study_ids = [
            row.study_id for row in _entries(progress_table) if row.is_empty
        ]
        report_empty_outputs(spark, empty_study_ids, output, "empty_exports")


def read_completed_studies(spark: SparkSession, output: str) -> set[str]:
    """Return the IDs of fully exported studies from the progress table in ``output``."""
    return {row.study_id for row in _entries(_get_progress_table(spark, output))}


def _write_study_exports(
    gwas: DataFrame,
    lookup: Lookup,
    output: str,
    compression: str = "gzip",
    studies: DataFrame | None = None,
    keep: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Write the exports and return the exported rows and the IDs of studies with no rows."""
    study_sizes = compute_study_sizes(gwas)
    exports = convert_by_study(gwas, lookup, study_sizes)
    if keep:
        exports = stage(exports.sortWithinPartitions("study_id"))
    expected_studies = study_sizes.table if studies is None else studies
    return exports, sinks.write_exports(
        exports, output, compression, expected_studies, grouped=True
    )


def _entries(progress_table: KeyedTable) -> list[Row]:
    return (
        collect_with_limit(progress_table.read(), MAX_STUDIES_PER_JOB, "studies")
        if progress_table.exists()
        else []
    )


def _get_progress_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/{PROGRESS_TABLE_NAME}", keep_first(["study_id"])
    )
