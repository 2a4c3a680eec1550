"""The LD reference panel: scores, weights and SNP counts shared by all study regressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    try_divide,
    when,
)

from heritor.functions.columns import to_double_array, typed_literal
from heritor.functions.numeric import array_sum
from heritor.operators.measuring import Measured, checkpoint_and_measure
from heritor.operators.ordering import assign_site_ids
from heritor.reporting import log
from heritor.sources.schemas import get_annotation_names, require_columns

GENOME_ORDER = ("chr", "bp", "snp")


@dataclass(frozen=True)
class Panel:
    """SNPs that have both LD scores and a regression weight, indexed in genomic order.

    ``sites`` has ``site, snp, chr, bp, w_ld``, the array ``scores`` with one LD score for each of
    ``annots``, and their sum ``ld``. ``m`` is the number of SNPs in each annotation, where known.
    """

    sites: Measured
    annots: Sequence[str]
    m: Mapping[str, float]

    def sizes(self, annots: Sequence[str]) -> list[float]:
        """Return the SNP count (M) of each annotation, defaulting to zero if it has no counts."""
        return [self.m.get(name, 0.0) for name in annots]

    def summed_scores(self, annots: Sequence[str]) -> Column:
        """Return the sum of a site's LD scores over the given annotations."""
        if set(annots) == set(self.annots):
            return col("ld")
        return expr(
            " + ".join(f"scores[{self.annots.index(name)}]" for name in annots) or "0D"
        )

    def total_m(self) -> Column:
        """Return the total M of the panel's annotations, or null if none has counts."""
        return lit(sum(self.m.values()) if self.m else None).cast("double")


def build_panel(
    ld_scores: DataFrame,
    weight_ld: DataFrame,
    annots: Sequence[str],
    snp_counts: DataFrame | None = None,
    order: Sequence[str] = GENOME_ORDER,
) -> Panel:
    """Join the scores of ``annots`` with the weights and stage the result once for all studies."""
    require_columns(ld_scores, annots, "The table of LD scores")
    snps = (
        ld_scores.select(*GENOME_ORDER, to_double_array(annots).alias("scores"))
        .join(weight_ld.select("snp", "w_ld"), "snp")
        .withColumn("ld", array_sum("scores"))
    )
    annot_sizes = {} if snp_counts is None else get_annotation_sizes(snp_counts, annots)
    return Panel(assign_site_ids(snps, order), tuple(annots), annot_sizes)


def get_annotation_sizes(
    snp_counts: DataFrame, annots: Sequence[str]
) -> dict[str, float]:
    """Return M, summed over chromosomes, for each of ``annots`` that has counts."""
    selected_counts = snp_counts.where(col("annot").isin(list(annots)))
    return dict(selected_counts.groupBy("annot").sum("m").collect())


def compute_score_ranges(ld_scores: DataFrame, annots: Sequence[str]) -> DataFrame:
    """Return ``min_score``, ``max_score`` and a ``dropped`` flag for each annotation.

    An annotation with a constant score carries no information and would make a fit singular.
    """
    require_columns(ld_scores, annots, "The table of LD scores")
    # Null placeholders don't affect min/max, but give every annotation a row even for empty input.
    placeholders = ld_scores.sparkSession.range(0, len(annots), numPartitions=1)
    return (
        ld_scores.select(posexplode(to_double_array(annots)).alias("position", "score"))
        .union(placeholders.selectExpr("int(id)", "NULL"))
        .groupBy("position")
        .agg(F.min("score").alias("min_score"), F.max("score").alias("max_score"))
        .select(_name_at_position(annots).alias("annot"), "min_score", "max_score")
        .withColumn("dropped", expr("min_score <=> max_score"))
    )


def get_varying_annotations(
    ld_scores: DataFrame, annots: Sequence[str] | None = None
) -> list[str]:
    """Return the ``annots`` (default: all) with non-constant scores, and log those dropped."""
    annots = (
        get_annotation_names(ld_scores)
        if annots is None
        else list(dict.fromkeys(annots))
    )
    constant_annots = {
        row.annot
        for row in compute_score_ranges(ld_scores, annots).where("dropped").collect()
    }
    if constant_annots:
        names = ", ".join(sorted(constant_annots))
        log.warning("Dropped annotations whose LD score never varies: %s", names)
    return [name for name in annots if name not in constant_annots]


def drop_constant_annotations(ld_scores: DataFrame, snp_counts: DataFrame) -> DataFrame:
    """Report each annotation's score range, ``dropped`` flag, M and share of the retained M."""
    annots = get_annotation_names(ld_scores)
    annot_sizes = snp_counts.groupBy("annot").agg(F.sum("m").alias("m"))
    annot_stats = (
        compute_score_ranges(ld_scores, annots)
        .join(annot_sizes, "annot", "left")
        .fillna({"m": 0.0})
    )
    retained_m = when(~col("dropped"), col("m"))
    report = checkpoint_and_measure(annot_stats, total=F.sum(retained_m))
    total_retained_m = lit(report.figures["total"]).cast("double")
    return report.table.withColumn("m_share", try_divide(retained_m, total_retained_m))


def profile_scores(scores: DataFrame) -> DataFrame:
    """Compute the count, min, max and sum of each value column of a panel table by chromosome."""
    value_cols = get_annotation_names(scores)
    return (
        scores.select(
            "chr", posexplode(to_double_array(value_cols)).alias("position", "value")
        )
        .groupBy("chr", "position")
        .agg(
            count("value").alias("n_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("sum_value"),
        )
        .withColumn("position", _name_at_position(value_cols))
        .withColumnRenamed("position", "column_name")
    )


def _name_at_position(names: Sequence[str]) -> Column:
    return get(typed_literal(list(names), "array<string>"), "position")
