"""Incrementally scan every version of every file for credentials, using only built-in functions.

A version's text is a *blob*, addressed by its SHA-256. A ledger records which rules each blob has
been scanned with and their findings. A run scans only the (blob, rule version) pairs missing from
the ledger, and then joins the findings back to every path that contains the blob. The ledger
stores positions, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from heritor.llm.frames import (
    let,
    lookup_join,
    stage_and_measure,
    text_digest,
    text_or_empty,
)
from heritor.llm.regex_spans import compute_match_ends
from heritor.llm.screening import prefilter_by_digest
from heritor.scratch import stage
from heritor.sources.storage import Folder

LEDGER_FINDINGS_TYPE = "array<struct<rule: string, start: int, end: int>>"
LEDGER_SCHEMA = f"digest binary, rules array<string>, findings {LEDGER_FINDINGS_TYPE}"
FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int>>"
MATCHES_TYPE = "array<struct<match: string, secret: string, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that extracts ``group`` from each leftmost, non-overlapping match of a Java ``pattern``.

    The group must end the match; use a lookahead for trailing context. Secrets shorter than
    ``min_length`` characters are dropped. A finding spans only the secret, unless ``whole_match``
    is set to include the matched prefix, such as the name the secret is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier hashed from the rule's fields, so that editing a rule triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, access key ids and long hex strings, followed by documented
# formats: PEM keys, JSON web tokens, prefixed service tokens and passwords inside URLs.
DEFAULT_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]+-----",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service", r"(?=[gxs])(?:gh[opsu]_|xox[abp]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=4),
)


def scan_history(
    versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Scan ``versions`` and return each row with ``text`` replaced by ``blob_id`` and ``findings``.

    ``findings`` lists ``kind, start, end``, sorted by start and then by rule order. Offsets are in
    code points, with the end exclusive. Ledger findings from other rules are ignored.

    A null text is treated as the empty blob and has no findings. Texts are never truncated. Other
    columns, such as path and commit, pass through with their nulls and duplicates, but existing
    ``blob_id`` and ``findings`` columns are overwritten. Empty input returns no rows.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule")
    spark = versions.sparkSession
    hashed_df = versions.withColumn("blob_id", sha2(text_or_empty(), 256)).drop(
        "text", "findings"
    )
    metadata_df = stage(
        hashed_df.select(struct("*").alias("row"), unhex("blob_id").alias("digest"))
    )
    _scan_new_blobs(versions, metadata_df.select("digest"), ledger_path, rules)
    findings_df = _get_current_findings(read_ledger(spark, ledger_path), rules)
    return lookup_join(metadata_df, findings_df, ["digest"], "left").select(
        "row.*", coalesce("findings", array().cast(FINDINGS_TYPE)).alias("findings")
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger, with one row per blob scan: ``digest``, ``rules`` (versions) and ``findings``.

    Each row is self-contained, so the next run picks up any blobs an interrupted run missed, and
    duplicate rows from concurrent runs are harmless. A missing ledger is created empty.
    """
    Folder(spark, path).create()
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _scan_new_blobs(
    versions: DataFrame,
    digests: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule],
) -> None:
    """Scan each blob that has pending rules and append the results to the ledger."""
    ledger = read_ledger(versions.sparkSession, ledger_path).select("digest", "rules")
    pending_rules = array_except(
        lit([rule.version for rule in rules]), flatten(collect_set("rules"))
    )
    pending_scans = stage_and_measure(
        digests.unionByName(ledger, allowMissingColumns=True)
        .groupBy("digest")
        .agg(bool_or(isnull("rules")).alias("in_history"), pending_rules.alias("rules"))
        .where("in_history AND size(rules) > 0")
        .drop("in_history")
    )
    if not pending_scans.n_rows:
        return
    blobs_df = prefilter_by_digest(
        versions.select(text_digest(), text_or_empty()), pending_scans
    )
    findings = concat(*(_find_spans_if_pending(rule) for rule in dict.fromkeys(rules)))
    pending_blobs_df = blobs_df.dropDuplicates(["digest"]).join(
        pending_scans.table, "digest"
    )
    entries_df = pending_blobs_df.select("digest", "rules", findings.alias("findings"))
    entries_df.write.mode("append").parquet(ledger_path)


def _find_spans_if_pending(rule: SecretRule) -> Column:
    """Return the rule's findings in ``text`` if it is pending in ``rules``, else an empty array."""
    pattern = lit(rule.pattern)
    empty_findings = array().cast(LEDGER_FINDINGS_TYPE)

    def to_span(hit: Column) -> Column:
        start = hit["end"] - length(hit["match" if rule.whole_match else "secret"])
        return struct(lit(rule.version), start, hit["end"])

    def compute_spans(matches: Column) -> Column:
        secrets = (
            regexp_extract_all("text", pattern, rule.group) if rule.group else matches
        )
        ends = compute_match_ends(split("text", pattern), matches)
        hits = arrays_zip(matches, secrets, ends).cast(MATCHES_TYPE)
        valid_hits = F.filter(
            hits, lambda hit: length(hit["secret"]) >= rule.min_length
        )
        spans = transform(valid_hits, to_span).cast(LEDGER_FINDINGS_TYPE)
        return when(size(matches) > 0, spans).otherwise(empty_findings)

    findings = let(regexp_extract_all("text", pattern, 0), compute_spans)
    return when(array_contains("rules", rule.version), findings).otherwise(
        empty_findings
    )


def _get_current_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the sorted ``findings`` of the given rules for each ``digest`` that has any."""
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule")
    ).cast("int")
    kinds = lit([rule.kind for rule in rules])

    def resolve_kind(finding: Column) -> Column:
        return struct(
            element_at(kinds, finding["place"]), finding["start"], finding["end"]
        )

    sorted_findings = sort_array(collect_set(struct("start", "place", "end")))
    return (
        ledger.select("digest", inline("findings"))
        .withColumn("place", rule_position)
        .where("place > 0")
        .groupBy("digest")
        .agg(
            transform(sorted_findings, resolve_kind)
            .cast(FINDINGS_TYPE)
            .alias("findings")
        )
    )
