"""Column expressions for parsing study IDs from paths and escaping them for use in paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    split,
    substring,
    substring_index,
    try_element_at,
    try_url_decode,
    url_encode,
    when,
)

DATASET_SUFFIX = ".parquet"
SUMSTATS_SUFFIX = ".sumstats"
SUMSTATS_SUFFIX_PATTERN = r"\.sumstats(?:\.gz|\.bz2)?"
EMPTY_NAME = "%"
# Spark's placeholder for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# File names are limited to 255 bytes; leave room for a suffix.
MAX_NAME_LENGTH = 220


def dataset_root(path: Column | str) -> Column:
    """Truncate a path after its first segment ending in ``.parquet``; null if there is none."""
    dir_path = concat(path, lit("/"))
    delimiter = DATASET_SUFFIX + "/"
    root = concat(substring_index(dir_path, delimiter, 1), lit(DATASET_SUFFIX))
    return when(dir_path.contains(delimiter), root)


def dataset_study(path: Column | str) -> Column:
    """Extract the study ID from a path, e.g. ``s1`` from ``/d/s1.parquet`` or any path under it."""
    dir_path = concat(path, lit("/"))
    delimiter = DATASET_SUFFIX + "/"
    study_id = substring_index(substring_index(dir_path, delimiter, 1), "/", -1)
    return when(dir_path.contains(delimiter), study_id)


def sumstats_study(path: Column | str) -> Column:
    """Extract the study ID from the path of a text file.

    Returns ``s1`` for ``s1.sumstats.gz`` and for part files in an ``s1.sumstats`` directory. Any
    other file is treated as a separate study, with its file name as the ID.
    """
    dir_name, file_name = (
        try_element_at(split(path, "/"), lit(index)) for index in (-2, -1)
    )
    suffix_regex = SUMSTATS_SUFFIX_PATTERN + r"\z"
    study_segment = when(
        dir_name.rlike(suffix_regex) & ~file_name.rlike(suffix_regex), dir_name
    ).otherwise(file_name)
    return unescape_name(regexp_replace(study_segment, suffix_regex, ""))


def escape_name(name: Column) -> Column:
    """Percent-encode a name for use as a single path segment.

    Overlong names are truncated at a character boundary and suffixed with a hash of the full name.
    """
    escaped = replace(url_encode(name), lit("+"), lit("%20"))
    prefix_regex = rf"^.{{0,{MAX_NAME_LENGTH - 17}}}(?<!%)(?<!%.)(?!%[89AB])"
    digest = substring(sha2(name, 256), 1, 16)
    truncated = concat_ws("-", regexp_extract(escaped, prefix_regex, 0), digest)
    is_too_long = length(escaped) > MAX_NAME_LENGTH
    # Each byte encodes to at most three characters, so most names can skip the exact length check.
    may_be_too_long = 3 * octet_length(name) > MAX_NAME_LENGTH
    return (
        when(name == "", EMPTY_NAME)
        .when(may_be_too_long & is_too_long, truncated)
        .otherwise(escaped)
    )


def unescape_name(segment: Column) -> Column:
    """Decode a segment encoded by ``escape_name``. Text without valid escapes is unchanged."""
    return when(segment == EMPTY_NAME, "").otherwise(percent_decode(segment))


def source_file_path() -> Column:
    """Return the decoded path of each row's source file."""
    return percent_decode(col("_metadata.file_path"))


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs. Malformed input is returned unchanged."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)
