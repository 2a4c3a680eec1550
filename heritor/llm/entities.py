"""Find personal identifiers and names in texts, in built-in functions only.

A person is introduced by a title or a known given name followed by a capitalised word. Once
introduced, each part of the name counts wherever that document repeats it, also in capitals.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from heritor.llm.frames import let
from heritor.llm.names import GENDERS, TITLES, Script

OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
EMAIL_PATTERN = r"[\p{L}\p{N}._+-]++@(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,24}+"
# Written forms of numbers that identify someone. Where two fit, the first one holds.
NUMBER_PATTERNS = {
    "card": r"(?:\d{4}[ -]?){3}\d{4}|3\d{3}[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ip": rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
}
IDENTIFIER_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}._+-]){EMAIL_PATTERN}"
    rf"|(?=[\d+(])(?<![\p{{L}}\p{{N}}])(?<!\d\.)(?:{'|'.join(NUMBER_PATTERNS.values())})"
    r"(?![\p{L}\p{N}]|\.\d)"
)
COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)"
NAME_WORD_PATTERN = r"\p{Lu}\p{Ll}++(?:[-']?\p{Lu}\p{Ll}++)?(?!\p{L})"


def extract_name_parts(text: Column, scripts: Sequence[Script]) -> Column:
    """The ``word``, ``kind`` and ``gender`` of each part of the names that a text introduces.

    ``kind`` is ``given`` or ``family``. A given name's gender comes from the lists or else from
    the title, and is empty if neither tells; a family name shows its own by its ending.
    """
    given = {
        g: " ".join(script.given_names[g] for script in scripts).split()
        for g in GENDERS
    }
    known = sum(given.values(), [])
    titles = sum(TITLES.values(), [])
    person = (
        rf"(?![\x00-\x40\x5B-\x7F])(?<!\p{{L}})"
        rf"(?:(?:{'|'.join(titles)})\.?(?: {NAME_WORD_PATTERN})?|{'|'.join(known)}) {NAME_WORD_PATTERN}"
    )

    def parts_of(words: Column) -> Column:
        def part(word: Column, place: Column) -> Column:
            listed = [when(word.isin(given[g]), g) for g in GENDERS]
            titled = [when(words[0].isin(TITLES[g]), g) for g in GENDERS]
            is_given = word.isin(known) | (place < size(words) - 1)
            gender = coalesce(when(is_given, coalesce(*listed, *titled)), lit(""))
            kind = when(is_given, "given").otherwise("family")
            return struct(
                word.alias("word"), kind.alias("kind"), gender.alias("gender")
            )

        return F.filter(
            transform(words, part), lambda found: ~found["word"].isin(titles)
        )

    people = array_distinct(regexp_extract_all(text, lit(person), 0))
    parts = flatten(transform(people, lambda name: let(split(name, r"\.? "), parts_of)))
    # Descending, so that a double name is tried before its first half.
    return sort_array(array_distinct(parts), asc=False)


def build_mention_pattern(parts: Column) -> Column:
    """The pattern for all mentions in a text that has these ``name_parts``."""
    any_part = array_join(_get_case_variants(parts), "|")
    names = format_string(r"(?=\p{Lu})(?<!\p{L})(?:%s)(?!\p{L})", any_part)
    return concat_ws("|", lit(IDENTIFIER_PATTERN), when(size(parts) > 0, names))


def extract_mentions(text: Column, parts: Column) -> Column:
    """Each mention in order: as ``written``, and its entity's ``kind``, ``gender`` and ``value``.

    The value is the same however the entity is written: the digits of a number, without a phone's
    country code, or the lower case of a name or an address.
    """

    def describe(written: Column) -> Column:
        shapes = {"email": EMAIL_PATTERN, **NUMBER_PATTERNS}
        shape = [
            when(written.rlike(f"^(?:{form})$"), kind) for kind, form in shapes.items()
        ]
        place = array_position(_get_case_variants(parts), written).cast("int")
        part = get(concat(parts, parts), place - 1)
        digits = regexp_replace(written, rf"{COUNTRY_CODE_PATTERN}|\D", "")

        def entity(kind: Column) -> Column:
            spelt = lower(coalesce(part["word"], written))
            return struct(
                written.alias("written"),
                kind.alias("kind"),
                coalesce(part["gender"], lit("")).alias("gender"),
                when(kind.isin("card", "ssn", "phone"), digits)
                .otherwise(spelt)
                .alias("value"),
            )

        return let(coalesce(*shape, part["kind"]), entity)

    # Every identifier has a digit or an at sign, and looking for those is much cheaper.
    worth_scanning = when((size(parts) > 0) | text.rlike(r"[\d@]"), text).otherwise("")
    return transform(
        regexp_extract_all(worth_scanning, build_mention_pattern(parts), 0), describe
    )


def _get_case_variants(parts: Column) -> Column:
    return concat(parts["word"], transform(parts["word"], lambda word: upper(word)))
