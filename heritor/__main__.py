"""Command-line interface. For usage, run ``python -m heritor <command> --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from heritor import commands
from heritor.plans.registry import get_named_queries
from heritor.scratch import scratch_scope
from heritor.session import get_session, single_machine_settings

COMMANDS = (
    commands.build_lookup,
    commands.convert_study,
    commands.convert_studies,
    commands.reconvert,
    commands.harmonise,
    commands.munge,
    commands.validate,
    commands.estimate_h2,
    commands.estimate_requests,
    commands.raw_to_h2,
    commands.follow_raw,
    commands.follow_munged,
    commands.query,
)

BOOLEAN_FLAG = {"action": "store_true"}
ARGUMENTS = {
    "output": {"help": "folder for the results"},
    "study": {"help": "Parquet dataset of one raw study"},
    "manifest": {"help": "CSV without a header that lists study datasets"},
    "index": {"help": "Parquet variant index, or a lookup stored by build-lookup"},
    "snp_list": {"help": "allow-list: TSV with a SNP column"},
    "start": {"type": int, "help": "first manifest entry to convert, counting from 0"},
    "stop": {"type": int, "help": "first manifest entry not to convert"},
    "resume": {
        **BOOLEAN_FLAG,
        "help": "record finished studies, and skip those recorded before",
    },
    "exports": {"help": "exported file, pattern or folder"},
    "signed": {**BOOLEAN_FLAG, "help": "give Z the sign of the effect of A1"},
    "sumstats": {"help": "munged file, pattern or folder"},
    "requests": {"help": "Parquet table of heritability requests"},
    "ld_scores": {"help": "LD score files, as a pattern"},
    "weights": {"help": "LD score files for the regression weights, as a pattern"},
    "snp_counts": {
        "help": "files with the number of SNPs per annotation, as a pattern"
    },
    "annotations": {"help": "annotation membership files, for enrichment (.results)"},
    "annots": {"nargs": "+", "help": "annotations to fit; by default all"},
    "annot": {
        "help": "the annotation that holds every SNP; by default the only one, or base"
    },
    "prevalence": {"help": "Parquet table of study_id, samp_prev, pop_prev"},
    "print_cov": {
        **BOOLEAN_FLAG,
        "help": "write the covariance of the coefficients (.cov)",
    },
    "print_delete_vals": {
        **BOOLEAN_FLAG,
        "help": "write jackknife values (.delete, .part_delete)",
    },
    "print_coefficients": {
        **BOOLEAN_FLAG,
        "help": "include the coefficients in .results",
    },
    "landing": {"help": "folder in which Parquet files arrive"},
    "files_per_batch": {"type": int, "help": "most files to take in at once"},
    "name": {
        "choices": list(get_named_queries()),
        "metavar": "NAME",
        "help": "one of those below",
    },
    "catalogue": {"help": "folder with one Parquet table per kind of input"},
}
FIT_ARGUMENTS = {
    "intercept_h2": {"type": float, "help": "hold the intercept at this value"},
    "no_intercept": {**BOOLEAN_FLAG, "help": "hold the intercept at 1"},
    "n_blocks": {"type": int, "help": "number of jackknife blocks"},
    "chisq_max": {"type": float, "help": "drop SNPs from this chi-square up"},
    "two_step": {
        "type": float,
        "help": "estimate the intercept from SNPs below this chi-square",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point and one option per parameter."""
    parser = argparse.ArgumentParser(prog="heritor")
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    parser.add_argument(
        "--memory", default="4g", help="memory to use with --cores (default 4g)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=_get_doc_summary(command),
            description=inspect.getdoc(command),
            epilog=_format_query_list() if command is commands.query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name == "fit_options":
                for option, settings in FIT_ARGUMENTS.items():
                    subparser.add_argument(f"--{_to_kebab_case(option)}", **settings)
            elif name != "spark":
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{_to_kebab_case(name)}", required=required, **ARGUMENTS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with an error message if its input or options are invalid."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("heritor").setLevel(logging.INFO)
    command, cores, memory = (
        arguments.pop(name) for name in ("command", "cores", "memory")
    )
    spark = get_session(single_machine_settings(cores, memory) if cores else None)
    try:
        with scratch_scope():
            command(spark, **arguments)
    except ValueError as error:
        raise SystemExit(f"heritor: {error}") from error


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {_get_doc_summary(query)}"
        for name, query in get_named_queries().items()
    )


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


if __name__ == "__main__":
    main()
