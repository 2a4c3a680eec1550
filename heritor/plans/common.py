"""Shared query helpers for the catalogue's standard models, LD panel and output folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from heritor.jobs.heritability import BASE_ANNOTATION, PanelTables
from heritor.operators.conversion import build_restricted_lookup
from heritor.operators.panel import Panel, get_varying_annotations
from heritor.operators.selection import filter_by_studies
from heritor.reporting import log
from heritor.scratch import new_scratch_path
from heritor.sources.manifest import get_manifest_studies
from heritor.sources.tables import read_tables

# Annotations of the small functional ("core") model.
CORE_ANNOTATIONS = (
    BASE_ANNOTATION,
    "coding",
    "conserved",
    "enhancer",
    "promoter",
    "flat",
)


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Log and return the output folder, defaulting to a new scratch path."""
    folder = output or new_scratch_path(spark, "output")
    log.info("Writing to %s", folder)
    return folder


def load_listed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue's variant-to-rsID lookup for allow-listed SNPs."""
    return build_restricted_lookup(
        *read_tables(spark, data_dir, "variant_index", "snp_list")
    )


def load_manifest_gwas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw GWAS rows of the studies listed in the catalogue's manifest."""
    gwas, manifest = read_tables(spark, data_dir, "gwas", "study_manifest")
    return filter_by_studies(gwas, get_manifest_studies(manifest))


def load_panel_tables(spark: SparkSession, data_dir: str) -> PanelTables:
    """Load the catalogue's LD panel tables."""
    return PanelTables(
        *read_tables(spark, data_dir, "ld_scores", "weight_ld", "snp_counts")
    )


def load_base_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Load the base-annotation panel used to estimate total heritability."""
    return load_panel_tables(spark, data_dir).build([BASE_ANNOTATION])


def load_varying_panel(
    spark: SparkSession, data_dir: str, annots: Sequence[str] | None = None
) -> Panel:
    """Load the panel for ``annots`` (default: all), excluding those with a constant LD score."""
    tables = load_panel_tables(spark, data_dir)
    return tables.build(get_varying_annotations(tables.ld_scores, annots))


def get_standard_models(panel: Panel) -> dict[str, list[str]]:
    """Map the ``base``, ``core`` and ``full`` models to their annotations present in ``panel``."""
    model_annots = {
        "base": [BASE_ANNOTATION],
        "core": CORE_ANNOTATIONS,
        "full": panel.annots,
    }
    return {
        name: [a for a in annots if a in panel.annots]
        for name, annots in model_annots.items()
    }
