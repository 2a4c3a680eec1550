"""Reports on studies, files or requests that need manual review."""

import logging

from pyspark.sql import DataFrame

from heritor.scratch import new_scratch_path
from heritor.sources.sinks import write_report

log = logging.getLogger("heritor")

MAX_NAMES_IN_LOG = 10


def report_problem(
    flagged_df: DataFrame, report_name: str, message: str, output: str | None
) -> None:
    """Write ``flagged_df`` to ``<report_name>.tsv`` and, if it has rows, log a warning with the path.

    The first column identifies each record. The report is written to ``output`` even if empty, to
    overwrite one from an earlier run. Without ``output``, only a non-empty report is written, to a
    new scratch folder.
    """
    key_col = flagged_df.columns[0]
    first_keys = [
        str(row[key_col])
        for row in flagged_df.select(key_col)
        .orderBy(key_col)
        .take(MAX_NAMES_IN_LOG + 1)
    ]
    if not first_keys and output is None:
        return
    folder = output or new_scratch_path(flagged_df.sparkSession, "report")
    path = write_report(
        flagged_df if first_keys else flagged_df.limit(0), folder, report_name
    )
    if first_keys:
        logged_keys = (
            first_keys
            if len(first_keys) <= MAX_NAMES_IN_LOG
            else [*first_keys[:MAX_NAMES_IN_LOG], "..."]
        )
        log.warning(
            "%s: %s (all are listed in %s)", message, ", ".join(logged_keys), path
        )
