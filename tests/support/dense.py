"""Naive reference estimators that use dense matrices and a full refit for every jackknife block."""

import math
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np
import pandas as pd

from heritor.plans.common_sql import VALID_SNPS
from tests.support.catalogue import Catalogue

CORE_ANNOTS = ("base", "coding", "conserved", "enhancer", "promoter", "flat")


@dataclass
class DenseFit:
    """Block jackknife estimates: row 0 is the fit to all SNPs and row b + 1 leaves out block b."""

    intercept: np.ndarray
    parts: np.ndarray
    block_sizes: np.ndarray

    def totals(self) -> dict[str, float]:
        return {
            **estimate_with_se("h2", self.parts.sum(axis=1)),
            **estimate_with_se("intercept", self.intercept),
        }


def estimate_with_se(name: str, estimates: np.ndarray) -> dict[str, float]:
    replicates = estimates[1:]
    standard_error = (
        math.sqrt((len(replicates) - 1) * replicates.var())
        if len(replicates)
        else math.nan
    )
    return {name: estimates[0], f"{name}_se": standard_error}


def z_of(p: float) -> float:
    return abs(NormalDist().inv_cdf(p / 2)) if 0 < p <= 1 else math.nan


def tail_of(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def merge(catalogue: Catalogue, snps: pd.DataFrame) -> dict[str, pd.DataFrame]:
    """Join SNPs to the LD reference panel and return each study's rows in genomic order."""
    panel = catalogue.frame(
        "SELECT ld_scores.*, w_ld FROM ld_scores JOIN weight_ld USING (snp)"
    )
    rows = (
        snps.dropna(subset="n").merge(panel, on="snp").sort_values(["chr", "bp", "snp"])
    )
    return dict(list(rows.assign(chisq=rows.z**2).groupby("study_id")))


@cache
def studies(catalogue: Catalogue) -> dict[str, pd.DataFrame]:
    return merge(catalogue, catalogue.frame(VALID_SNPS))


def default_chisq_cap(rows: pd.DataFrame) -> float:
    return max(0.001 * rows.n.max(), 80.0)


def get_chisq_filtered_studies(catalogue: Catalogue) -> dict[str, pd.DataFrame]:
    filtered = {
        study_id: rows[rows.chisq < default_chisq_cap(rows)]
        for study_id, rows in studies(catalogue).items()
    }
    return {study_id: rows for study_id, rows in filtered.items() if len(rows)}


@cache
def sizes(catalogue: Catalogue, annots: tuple[str, ...] | None = None) -> pd.Series:
    """Return the SNP count M of each annotation in ``annots`` (default: all) whose LD score varies."""
    ld_scores = catalogue.frame("SELECT * EXCLUDE (snp, chr, bp) FROM ld_scores")
    varying_annots = [
        name for name in annots or ld_scores.columns if ld_scores[name].nunique() > 1
    ]
    snp_counts = catalogue.frame("FROM snp_counts").groupby("annot").m.sum()
    return snp_counts.reindex(varying_annots, fill_value=0)


def assign_blocks(n_rows: int, n_blocks: int) -> np.ndarray:
    n_blocks = min(n_rows, n_blocks)
    boundaries = [block * n_rows // max(n_blocks, 1) for block in range(n_blocks + 1)]
    return np.repeat(np.arange(n_blocks), np.diff(boundaries))


def solve(
    x: np.ndarray, y: np.ndarray, w: np.ndarray, held: float | None = None
) -> np.ndarray:
    """Return the weighted least squares intercept and slopes, or NaN where they are not unique."""
    design = np.c_[np.ones(len(y)), x] if held is None else x
    weighted_design = design * np.sqrt(w)[:, None]
    weighted_target = (y - (held or 0)) * np.sqrt(w)
    solution = np.full(design.shape[1], np.nan)
    if len(y) and np.isfinite(weighted_design).all():
        candidate, _, rank, _ = np.linalg.lstsq(weighted_design, weighted_target)
        solution = candidate if rank == design.shape[1] else solution
    return solution if held is None else np.r_[held, solution]


class RegressionProblem:
    """LD score regression for one study, scaled so that the slopes are heritabilities."""

    def __init__(self, rows: pd.DataFrame, m: pd.Series):
        ld_scores = rows[m.index].to_numpy()
        self.n, self.y, self.w_ld = (
            rows[name].to_numpy() for name in ("n", "chisq", "w_ld")
        )
        self.x = self.n[:, None] * ld_scores / m.to_numpy()
        self.ld, self.m = ld_scores.sum(axis=1), m.sum()
        self.everything = np.ones(len(rows), dtype=bool)

    def start(self, mask: np.ndarray, intercept: float) -> float:
        if not mask.any():
            return math.nan
        return (
            self.m * (self.y[mask].mean() - intercept) / (self.n * self.ld)[mask].mean()
        )

    def weights(self, intercept: float, h2: float) -> np.ndarray:
        expected_chisq = (
            intercept + np.clip(h2, 0, 1) * self.n * np.maximum(self.ld, 1) / self.m
        )
        return 1 / (expected_chisq**2 * np.maximum(self.w_ld, 1))

    def solve(
        self, mask: np.ndarray, w: np.ndarray, held: float | None = None
    ) -> np.ndarray:
        return solve(self.x[mask], self.y[mask], w[mask], held)

    def last_weights(
        self, mask: np.ndarray, held: float | None, solves: int
    ) -> np.ndarray:
        intercept = 1.0 if held is None else held
        w = self.weights(intercept, self.start(mask, intercept))
        for _ in range(solves - 1):
            w = self.weights(*self.solve(mask, w, held))
        return w

    def one_step(
        self, held: float | None = None, solves: int = 3, n_blocks: int = 200
    ) -> DenseFit:
        w = self.last_weights(self.everything, held, solves)
        return self._jackknife(lambda mask: self.solve(mask, w, held), n_blocks)

    def two_step(self, cutoff: float = 30, n_blocks: int = 200) -> DenseFit:
        below_cutoff = self.y < cutoff
        step1_weights = self.last_weights(below_cutoff, None, 3)
        step2_weights = self.last_weights(
            self.everything, self.solve(below_cutoff, step1_weights)[0], 3
        )
        return self._jackknife(
            lambda mask: self.solve(
                mask, step2_weights, self.solve(below_cutoff & mask, step1_weights)[0]
            ),
            n_blocks,
        )

    def _jackknife(self, fit_fn, n_blocks: int) -> DenseFit:
        block_ids = assign_blocks(len(self.y), n_blocks)
        fits = np.array(
            [
                fit_fn(self.everything),
                *(fit_fn(block_ids != b) for b in np.unique(block_ids)),
            ]
        )
        return DenseFit(fits[:, 0], fits[:, 1:], np.bincount(block_ids))


def build_base_problem(catalogue: Catalogue, rows: pd.DataFrame) -> RegressionProblem:
    return RegressionProblem(rows, sizes(catalogue, ("base",)))


@cache
def two_step_fits(catalogue: Catalogue) -> dict[str, DenseFit]:
    return {
        study_id: build_base_problem(catalogue, rows).two_step()
        for study_id, rows in studies(catalogue).items()
    }


@cache
def partitioned_fits(
    catalogue: Catalogue, annots: tuple[str, ...] | None
) -> dict[str, DenseFit]:
    m = sizes(catalogue, annots)
    return {
        study_id: RegressionProblem(rows, m).one_step(solves=1)
        for study_id, rows in get_chisq_filtered_studies(catalogue).items()
    }
