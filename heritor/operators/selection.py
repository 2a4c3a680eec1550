"""Filter a table by study, using predicate pushdown where possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from heritor.operators.fit_rows import STUDY_KEY
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import checkpoint_and_measure

MAX_NAMES_IN_FILTER = 5000


def get_distinct_studies(rows: DataFrame) -> DataFrame:
    """Return the distinct ``study_id`` values in ``rows``."""
    return rows.select(*STUDY_KEY).distinct()


def filter_by_studies(rows: DataFrame, studies: DataFrame) -> DataFrame:
    """Return the rows whose ``study_id`` is in ``studies``.

    Uses an ``IN`` filter for up to ``MAX_NAMES_IN_FILTER`` studies, which enables partition and
    row group pruning. Falls back to a semi join for larger sets.
    """
    collected_studies = (
        studies.select(*STUDY_KEY).limit(MAX_NAMES_IN_FILTER + 1).collect()
    )
    if len(collected_studies) > MAX_NAMES_IN_FILTER:
        return skew_safe_join(
            rows, checkpoint_and_measure(studies), STUDY_KEY, "left_semi"
        )
    return rows.where(col("study_id").isin([row.study_id for row in collected_studies]))
