"""Genetic correlation by cross-trait LD score regression (Bulik-Sullivan et al. 2015).

The product of two studies' Z scores is expected to be ``intercept + sqrt(n_a * n_b) * ld / M *
gencov``. Sample overlap between studies affects only the intercept, so it does not bias the result.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from heritor.functions.normal import normal_sf
from heritor.operators.fit_rows import STUDY_KEY, FitRows
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import checkpoint_and_measure
from heritor.operators.merging import merge_with_panel
from heritor.operators.munging import align_alleles, is_complete, get_valid_snps
from heritor.operators.outliers import MIN_CHISQ_CAP
from heritor.operators.panel import Panel
from heritor.operators.regression.jackknife import (
    DEFAULT_BLOCKS,
    assign_blocks,
    full_estimate,
    leave_one_out,
    estimates_with_se,
)
from heritor.operators.regression.lines import LineSums
from heritor.operators.regression.weights import with_initial_weight
from heritor.operators.study_pairs import (
    PAIR_KEY,
    generate_study_pairs,
    compute_pairwise_sums,
    join_study_columns,
)

# The sums for the three regressions. Each term is a factor from study A times one from study B.
PAIR_SUM_TERMS = {
    "w": ("u", "u"),
    **{f"a_{term}": (f"u{term}", "u") for term in ("x", "y", "xx", "xy")},
    **{f"b_{term}": ("u", f"u{term}") for term in ("x", "y", "xx", "xy")},
    "cross_x": ("u_root_ld", "u_root"),
    "cross_y": ("uz", "uz"),
    "cross_xx": ("ux", "ux"),
    "cross_xy": ("uz_root_ld", "uz_root"),
}

# Noise can inflate a true correlation of 1 to this value; beyond it, a heritability is too near 0.
MAX_CORRELATION = 1.25
# Maps each failure status of a study pair to the SQL condition that detects it.
STATUS_CONDITIONS = {
    "unsigned": "one_sided_a OR one_sided_b",
    "no_alleles": "NOT (has_alleles_a AND has_alleles_b)",
    "no_shared_snps": "n_snp = 0",
    "bad_values": "n_sound < n_snp",
    "undetermined": "h2_a + h2_b + gencov IS NULL",
    "no_heritability": "rg IS NULL",
    "out_of_range": f"abs(rg) > {MAX_CORRELATION}D",
    "unstable": "rg_se IS NULL",
}


def genetic_correlation(
    sumstats: DataFrame,
    snp_list: DataFrame,
    panel: Panel,
    n_blocks: int = DEFAULT_BLOCKS,
    chisq_max: float | None = None,
) -> DataFrame:
    """Compute ``status``, ``rg``, its standard error, ``z`` and two-sided ``p`` per study pair.

    Z scores are aligned to the allow-list's alleles. The covariance ``gencov`` and the
    heritabilities ``h2_a`` and ``h2_b`` are all fitted on the shared SNPs, each with a free
    intercept, weighted by the geometric mean of the two studies' weights. Every sum is then a
    matrix product over studies, so SNPs are never exploded into study pairs. Jackknife blocks are
    contiguous ranges of panel SNPs, the same for all pairs. Outliers are kept unless ``chisq_max``
    is set; ``n_capped_a`` and ``n_capped_b`` count the rows it filters out.

    Only status ``ok`` guarantees an in-range estimate with a standard error. Otherwise the status
    is the first match in ``STATUS_CONDITIONS``.
    """
    rows = _build_aligned_rows(sumstats, snp_list, panel)
    is_capped = lit(False) if chisq_max is None else col("chisq") >= chisq_max
    capped_counts = (
        rows.table.where(is_capped).groupBy("fit").agg(count("*").alias("n_capped"))
    )
    studies = checkpoint_and_measure(
        rows.fits.table.join(capped_counts, "fit", "left").fillna({"n_capped": 0})
    )
    # An outlier row must not affect the weights of pairs that do not share that SNP.
    weighted = with_initial_weight(
        rows.table.where(~is_capped), f"chisq < {MIN_CHISQ_CAP} AND n > 0"
    )
    blocks = assign_blocks(panel.sites.table, [], n_blocks).select(
        "site", "block", "tile"
    )
    cells = skew_safe_join(weighted, blocks, ["site"], balanced=True).selectExpr(
        "fit", "block", "tile", "site", "z", "n", "try_divide(ld, m) AS ld", "weight"
    )
    sum_cols = ["n_sound", *PAIR_SUM_TERMS]
    block_sums = (
        compute_pairwise_sums(
            cells,
            rows.fits.n_rows,
            ["block", "tile"],
            "site",
            _compute_factors,
            PAIR_SUM_TERMS,
        )
        .groupBy(*PAIR_KEY, "block")
        .agg(
            F.sum("n_shared").alias("n_snp"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    estimates = (
        _solve_pair_regressions(leave_one_out(block_sums, PAIR_KEY, sum_cols))
        .groupBy(*PAIR_KEY)
        .agg(
            *(
                full_estimate(name).alias(name)
                for name in ("n_snp", "n_sound", "h2_a", "h2_b")
            ),
            *estimates_with_se("rg", "gencov", "intercept"),
        )
    )
    pairs = (
        generate_study_pairs(studies)
        .join(estimates, list(PAIR_KEY), "left")
        .fillna({"n_snp": 0})
    )
    return _format_results(join_study_columns(pairs, studies))


def _build_aligned_rows(
    sumstats: DataFrame, snp_list: DataFrame, panel: Panel
) -> FitRows:
    """Merge allele-aligned rows with the panel. Each study is one fit, ordered by study ID."""
    z = when(is_complete(), col("z"))
    studies = sumstats.groupBy(*STUDY_KEY).agg(
        ((count(z) > 1) & ((F.min(z) >= 0) | (F.max(z) <= 0))).alias("one_sided"),
        expr("count(a1, a2) > 0 AS has_alleles"),
    )
    aligned = align_alleles(get_valid_snps(sumstats, alleles=True), snp_list)
    with_aligned_z = aligned.withColumn("z", col("aligned_z"))
    return merge_with_panel(with_aligned_z, panel, studies=studies.orderBy(*STUDY_KEY))


def _compute_factors(cells: pd.DataFrame) -> dict[str, pd.Series]:
    """Compute each study's factors for ``PAIR_SUM_TERMS``; u is the square root of its weight."""
    u = cells["weight"] ** 0.5
    sqrt_n = cells["n"] ** 0.5
    z = cells["z"]
    ld = cells["ld"]
    x, y = cells["n"] * ld, z * z
    return {
        "u": u,
        "ux": u * x,
        "uy": u * y,
        "uxx": u * x * x,
        "uxy": u * x * y,
        "uz": u * z,
        "u_root": u * sqrt_n,
        "u_root_ld": u * sqrt_n * ld,
        "uz_root": u * z * sqrt_n,
        "uz_root_ld": u * z * sqrt_n * ld,
    }


def _solve_pair_regressions(sums: DataFrame) -> DataFrame:
    sums_a, sums_b, sums_cross = (
        LineSums.named(name)._replace(w="w") for name in ("a", "b", "cross")
    )
    return sums.select(
        *PAIR_KEY,
        "block",
        "n_snp",
        "n_sound",
        sums_a.slope().alias("h2_a"),
        sums_b.slope().alias("h2_b"),
        sums_cross.slope().alias("gencov"),
        sums_cross.intercept().alias("intercept"),
    ).withColumn(
        "rg", expr("if(h2_a > 0 AND h2_b > 0, gencov / sqrt(h2_a) / sqrt(h2_b), NULL)")
    )


def _format_results(pairs: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition in STATUS_CONDITIONS.items()
    )
    is_valid = "n_sound = n_snp"
    is_signed = f"{is_valid} AND NOT ({STATUS_CONDITIONS['unsigned']})"
    sign_dependent_cols = (
        "rg",
        "rg_se",
        "gencov",
        "gencov_se",
        "intercept",
        "intercept_se",
    )
    return (
        pairs.selectExpr(
            "study_a",
            "study_b",
            f"CASE {when_clauses} ELSE 'ok' END AS status",
            "n_snp",
            "n_capped_a",
            "n_capped_b",
            *(f"if({is_valid}, {name}, NULL) AS {name}" for name in ("h2_a", "h2_b")),
            *(
                f"if({is_signed}, {name}, NULL) AS {name}"
                for name in sign_dependent_cols
            ),
        )
        .withColumn("z", try_divide("rg", "rg_se"))
        .withColumn("p", 2 * normal_sf(F.abs("z")))
    )
