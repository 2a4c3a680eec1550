"""A small catalogue of edge-case rows. All data, including malformed text, is synthetic."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

ANNOTS = ["base", "coding", "conserved", "enhancer", "promoter", "flat"]
ANNOTS += ["tissue_01", "tissue_02", "tissue_03"]
CHROMOSOMES = (1, 2, 3, 4, 5, 10, 11, 22)
ALLELE_PAIRS = [("A", "G"), ("C", "T"), ("G", "T"), ("C", "A"), ("A", "T"), ("AT", "A")]
RAW_STUDY_SIZES = {
    "large": 1500,
    "007": 400,
    "a b%41+c": 300,
    "_hidden": 30,
    "ünï*[x]:/y": 20,
    "": 5,
}
N_SNPS = 700
FIRST_RELEASE = datetime(2024, 3, 30, 23, 30)


def write_edge_case_tables(folder: Path) -> None:
    """Write every catalogue table to `folder` as a Parquet file."""
    rng = np.random.default_rng(7)
    snps = [
        {
            "snp": f"rs{number}",
            "chr": CHROMOSOMES[rng.integers(len(CHROMOSOMES))],
            # A third of the SNPs share one position.
            "bp": 5_000_000 if number % 3 == 0 else int(rng.integers(0, 400)) * 250_000,
        }
        for number in range(N_SNPS)
    ]
    alleles = {
        snp["snp"]: ALLELE_PAIRS[rng.integers(len(ALLELE_PAIRS))] for snp in snps
    }
    panel = _build_panel_tables(rng, snps)
    tables = {
        **panel,
        **_build_variant_index_and_snp_list(snps, alleles),
        "gwas": _build_gwas_rows(rng, snps, alleles),
        "study_manifest": _build_manifest_rows(),
        "sumstats": _build_sumstats_rows(rng, panel["ld_scores"], alleles),
        "sumstats_lines": _build_upload_rows(),
        "prevalence": _build_prevalence_rows(),
        "h2_runs": _build_request_rows(),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist([rows[i] for i in rng.permutation(len(rows))])
        downcast_fields = [
            (f.name, pa.int32() if f.name in ("chr", "n_blocks") else f.type)
            for f in table.schema
        ]
        pq.write_table(
            table.cast(pa.schema(downcast_fields)), folder / f"{name}.parquet"
        )


def _to_records(columns: str, rows) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _maybe_corrupt_row(rng, row: dict, corruptions: list[dict], rate: float) -> dict:
    return (
        {**row, **corruptions[rng.integers(len(corruptions))]}
        if rng.random() < rate
        else row
    )


def _build_panel_tables(rng, snps) -> dict[str, list[dict]]:
    def sample_ld_scores() -> dict[str, float]:
        base = rng.gamma(2.0, 30.0) - 3.0
        annot_scores = {name: base * rng.uniform(-0.02, 0.3) for name in ANNOTS}
        return {**annot_scores, "base": base, "flat": 0.0, "tissue_03": 2.5}

    def sample_memberships() -> dict[str, float]:
        return {
            **{name: float(rng.random() < 0.2) for name in ANNOTS},
            "base": 1.0,
            "flat": 0.0,
        }

    annotations = [{**snp, **sample_memberships()} for snp in snps]
    annot_sizes = {
        **dict.fromkeys(ANNOTS, 25_000.0),
        "base": 125_000.0,
        "flat": 0.0,
        "unknown": 9.0,
    }
    counts = [(name, c, m) for name, m in annot_sizes.items() for c in CHROMOSOMES]
    return {
        "ld_scores": [{**snp, **sample_ld_scores()} for snp in snps[:-20]],
        "weight_ld": [{**snp, "w_ld": rng.gamma(2.0, 3.0)} for snp in snps[15:]],
        "snp_annotations": annotations
        + annotations[:30]
        + [{**snps[0], **sample_memberships()}],
        "snp_counts": _to_records(
            "annot chr m", [c for c in counts if c[:2] != ("coding", 22)]
        ),
    }


def _build_variant_index_and_snp_list(snps, alleles) -> dict[str, list[dict]]:
    index = [
        (
            str(snp["chr"]),
            1000 + i,
            *alleles[snp["snp"]],
            snp["snp"],
            str(snp["chr"]),
            9000 + i,
        )
        for i, snp in enumerate(snps)
    ]
    index += index[:5]
    index += [(*row[:5], None, None) for row in index[5:10]]
    index += [(*row[:4], "rs50", *row[5:]) for row in index[10:30]]
    # One long chain of aliases: each of these variants shares an rsID with the next.
    index += [
        ("X", i, "a", "c", f"rs{9000 + i + j}", "X", i)
        for i in range(60)
        for j in (0, 1)
    ]
    index += [
        ("X", 100, "A", "G", None, "X", 1),
        ("X", 101, "A", None, "rs1", None, None),
    ]
    index += [(None, 1000, "A", "G", "rs2", "1", 1)]

    snp_list = [(snp["snp"], *alleles[snp["snp"]]) for snp in snps[:620]]
    snp_list += snp_list[:40] + [
        ("rs41", "t", "c"),
        ("rs42", None, "A"),
        ("rs650", "A", None),
    ]
    snp_list += [
        (None, "A", "G"),
        ("RS651", "A", "G"),
        (" rs652", "A", "G"),
        ("rs9001", "A", "C"),
    ]
    columns = "chr_id position ref_allele alt_allele rs_id chr_id_b37 position_b37"
    return {
        "variant_index": _to_records(columns, index),
        "snp_list": _to_records("snp a1 a2", snp_list),
    }


def _build_gwas_rows(rng, snps, alleles) -> list[dict]:
    rows = []
    for study, n_rows in RAW_STUDY_SIZES.items():
        for _ in range(n_rows):
            i = (
                50
                if study == "large" and rng.random() < 0.4
                else int(rng.integers(N_SNPS))
            )
            ref, alt = alleles[snps[i]["snp"]]
            z = rng.normal(0, 1.2)
            row = {
                "study_id": study,
                "chrom": str(snps[i]["chr"]),
                "pos": 1000 + i,
                "ref": ref,
                "alt": alt,
                "beta": z / 100,
                "se": 0.01,
                "pval": math.erfc(abs(z) / math.sqrt(2)),
                "n_total": int(rng.integers(9000, 10000)),
                "n_cases": None if study == "007" else 400,
                "eaf": 0.25,
                "info": None if study in ("007", "") else 0.9,
                "released_at": FIRST_RELEASE + timedelta(hours=int(rng.integers(4))),
            }
            complement = str.maketrans("ACGT", "TGCA")
            corruptions = [
                {"ref": alt.lower(), "alt": ref},
                {"ref": ref.translate(complement), "alt": alt.translate(complement)},
                {"ref": f"{ref} "},
                {"chrom": f"chr{row['chrom']}"},
                {"chrom": "chr23", "pos": 1, "ref": "C", "alt": "A"},
                {"chrom": "X", "pos": 1, "ref": "C", "alt": "A"},
                {"chrom": "X", "pos": 100, "ref": "G", "alt": "A"},
                {"chrom": "X", "pos": 101},
                {"pos": 9000 + i},
                {"pos": -5},
                {"se": 0.0, "eaf": -9.0},
                {"beta": math.nan, "eaf": math.nan},
                {"beta": 1.1},
                *(
                    {name: None}
                    for name in ("chrom", "pos", "ref", "alt", "n_total", "beta")
                ),
                *({"pval": p} for p in (None, math.nan, 0.0, -9.0, 1.0, 1.5, 1e-300)),
            ]
            rows.append(_maybe_corrupt_row(rng, row, corruptions, 0.3))
    revised_at = datetime(2024, 6, 1)
    rows += rows[::9] + [
        {**row, "released_at": revised_at, "beta": None} for row in rows[::11]
    ]
    rows += [{**row, "beta": math.nan} for row in rows if row["beta"] is None]
    return rows + [{**rows[0], "study_id": "unmatched", "pos": 77}]


def _build_manifest_rows() -> list[dict]:
    paths = [
        "/d/",
        "/d/large.parquet/",
        None,
        "/e.v2/007.parquet",
        "/d/large.parquet/x.parquet",
    ]
    paths += [
        "a b%41+c.parquet/",
        "/d/_hidden.parquet/",
        "/d/LARGE.parquet/",
        "/d/.parquet",
        "",
    ]
    paths += ["/d/notes.parquet.txt", "/d/unmatched.parquet/", "/d/absent.parquet/"]
    return _to_records(
        "line_no study_path", [(5000 * i - 7000, path) for i, path in enumerate(paths)]
    )


def _build_sumstats_rows(rng, ld_scores, alleles) -> list[dict]:
    def simulate_study(
        name: str, snps, n: float, h2: float, corruption_rate: float = 0.0
    ) -> list[dict]:
        rows = []
        for snp in snps:
            a1, a2 = alleles[snp["snp"]]
            sample_size = n * rng.choice([0.8, 1.0])
            z = rng.normal(
                0, math.sqrt(1.05 + sample_size * h2 * max(snp["base"], 0) / 1e6)
            )
            row = {
                "study_id": name,
                "snp": snp["snp"],
                "z": round(z, 2),
                "n": sample_size,
            }
            row |= {"a1": a1, "a2": a2}
            corruptions = [
                *({"z": z} for z in (None, math.nan, math.inf, 6.0, -9.5)),
                *({"n": n} for n in (None, math.nan, -math.inf, 0.0)),
                *(
                    {"snp": s}
                    for s in (None, ".", snp["snp"].upper(), snp["snp"] + " ")
                ),
                {"a1": a2.lower(), "a2": a1},
                {"a1": "T", "a2": "C"},
                {"a1": "C", "a2": "T"},
                {"a1": None},
            ]
            rows.append(_maybe_corrupt_row(rng, row, corruptions, corruption_rate))
        return rows

    chr2_snps = [snp for snp in ld_scores if snp["chr"] == 2]
    rows = simulate_study(
        "strong", ld_scores + ld_scores[:80] + [ld_scores[99]] * 900, 90_000, 0.3, 0.1
    )
    rows += simulate_study("007", ld_scores, 20_000, 0.4, 0.05)
    rows += simulate_study("_no/signal", ld_scores[::2], 5_000, 0.0)
    rows += simulate_study("one chromosome", chr2_snps, 50_000, 0.3)
    for n_snps in (1, 2, 3, 6):
        rows += simulate_study(
            f"only {n_snps}", ld_scores[100 : 100 + n_snps], 30_000, 0.2
        )
    rows += [
        {**row, "z": abs(row["z"])}
        for row in simulate_study("unsigned", ld_scores[:300], 40_000, 0.3)
    ]
    rows += [
        {**row, "z": 12.0}
        for row in simulate_study("all outliers", ld_scores[100:110], 10_000, 0.0)
    ]
    rows += [
        {**row, "n": None} for row in simulate_study("no sizes", ld_scores[:10], 1, 0.0)
    ]
    rows += simulate_study("off the panel", ld_scores[:10], 10_000, 0.2)
    return [
        {"line_id": 3 * int(i), **row}
        for i, row in zip(rng.permutation(len(rows)), rows)
    ]


def _build_upload_rows() -> list[dict]:
    files = {
        "reordered.sumstats": [
            "",
            None,
            "N\tNOTE\tZ\tSNP\tZ",
            '1e3\t"é\t-.5\t rs1\tword',
            "5.",
        ],
        "gaps.sumstats.gz": [
            "SNP\tZ\tN\tA1\tA2",
            "rs1\tNA\t.\tnan\t",
            "",
            "\t",
            "rs2\t+1\t2\ta\tc\tx",
        ],
        "comma.sumstats": [
            "SNP\tZ\tN",
            "rs1\t1\t2",
            "rs2\t0,5\t2",
            "rs3\t1\t2 ",
            "SNP\tZ\tN",
        ],
        "spelled.sumstats": [
            "SNP\tZ\tN",
            "rs1\tInfinity\t1",
            "rs2\t1d\t1",
            "rs3\t1\t2\n",
            "x\t١\t1",
        ],
        "lower.sumstats.bz2": ["snp\tZ\tn", "rs1\thigh\t2"],
        "fit.sumstats": [
            "SNP\tZ\tN",
            *(f"rs{i % 90}\t{i % 7 / 3}\t5e4" for i in range(100)),
        ],
        "header.sumstats": ["A2\tA1\tSNP\tZ\tN"],
        "blank.sumstats": [None, ""],
    }
    rows = [
        (name, 10 * i + 3, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return _to_records("file_name line_no line_text", rows)


def _build_prevalence_rows() -> list[dict]:
    prevalences = [
        ("strong", 0.5, 0.01),
        ("007", 0.3, 0.7),
        ("unsigned", 0.0, 0.1),
        ("only 1", 0.5, 0.5),
    ]
    prevalences += [
        ("_no/signal", math.nan, 4.0),
        ("one chromosome", 0.2, 4.5),
        ("only 6", None, None),
    ]
    return _to_records("study_id samp_prev pop_prev", prevalences)


def _build_request_rows() -> list[dict]:
    output_flags = [
        "print_cov",
        "print_delete_vals",
        "overlap_annot",
        "print_coefficients",
    ]
    null_options = dict.fromkeys(
        ["intercept_h2", "no_intercept", "n_blocks", "chisq_max", "two_step"]
        + output_flags
    )
    run_options = [
        {},
        {"annots": ANNOTS, **dict.fromkeys(output_flags, True)},
        {
            "annots": ["coding", "base"],
            "overlap_annot": True,
            "intercept_h2": 1.1,
            "n_blocks": 7,
        },
        {
            "annots": ["enhancer", "flat", "enhancer"],
            "two_step": 8.0,
            "print_cov": True,
        },
        {
            "no_intercept": True,
            "intercept_h2": 1.2,
            "chisq_max": 36.0,
            "print_delete_vals": True,
        },
        {"study_id": "007", "no_intercept": False, "intercept_h2": 0.9, "n_blocks": 2},
        {
            "intercept_h2": math.nan,
            "chisq_max": math.nan,
            "two_step": math.nan,
            "n_blocks": 5000,
        },
        {"chisq_max": 0.0},
        {"two_step": 0.0},
        {"study_id": "only 1", "no_intercept": True},
        {"study_id": "only 2", "annots": ANNOTS, "no_intercept": True},
        {"study_id": "all outliers", "annots": ANNOTS},
        {"study_id": "off the panel"},
        {"study_id": "unknown", "n_blocks": 1},
        {"two_step": 30.0, "no_intercept": True},
        {"two_step": 30.0, "annots": ANNOTS},
        {"annots": ["flat", "tissue_03"], "n_blocks": 0},
        *(
            {"annots": annots}
            for annots in (None, [], ["base", None], ["Base"], ["bp"])
        ),
    ]
    return [
        {
            "run_id": i,
            "study_id": "strong",
            "annots": ["base"],
            **null_options,
            **overrides,
        }
        for i, overrides in enumerate(run_options)
    ]
