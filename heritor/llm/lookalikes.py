"""Generate surrogate values from a secret key, preserving type, script, gender and format."""

import hashlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    split,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from heritor.llm.entities import COUNTRY_CODE_PATTERN
from heritor.llm.frames import let
from heritor.llm.names import FEMALE, MALE, Script

HMAC_BLOCK_SIZE = 64
# After this many collisions, a format is considered nearly exhausted and surrogates may exceed it.
STRICT_ATTEMPTS = 8


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    short_key = hashlib.sha256(key).digest() if len(key) > HMAC_BLOCK_SIZE else key
    padded_key = short_key.ljust(HMAC_BLOCK_SIZE, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def generate_surrogate(key: bytes, attempt: int, scripts: Sequence[Script]) -> Column:
    """Generate a surrogate from the ``kind, gender, value`` columns, reseeding for each attempt."""
    kind, value = col("kind"), col("value")

    def generate_from_seed(seed: Column) -> Column:
        generator = _SurrogateGenerator(seed, attempt, scripts)
        return (
            when(kind == "email", generator.email(value))
            .when(kind == "ip", generator.address(value))
            .when(kind == "card", generator.card(value))
            .when(kind == "given", generator.given_name(value, col("gender")))
            .when(kind == "family", generator.family_name(value))
            .otherwise(generator.number(value))
        )

    message = concat_ws("|", lit(str(attempt)), kind, "gender", value)
    return let(hmac_sha256(key, message), generate_from_seed)


def format_like_original(original: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the layout and case of the ``original`` mention."""
    is_uppercase = (original == upper(original)) & (original != lower(original))
    return (
        when(kind.isin("card", "ssn", "phone"), _replace_digits(original, surrogate))
        .when(is_uppercase, upper(surrogate))
        .when(kind.isin("given", "family"), initcap(surrogate))
        .otherwise(surrogate)
    )


class _SurrogateGenerator:
    """Generates surrogates for each entity kind from a single secret seed."""

    def __init__(self, seed: Column, attempt: int, scripts: Sequence[Script]):
        self.seed = seed
        self.attempt = attempt
        self.scripts = scripts
        self.extra = attempt // STRICT_ATTEMPTS

    def draw(self, salt: Column | int, upper_bound: Column | int) -> Column:
        """Return a pseudo-random integer in ``[0, upper_bound)``, independent for each salt."""
        return pmod(xxhash64(self.seed, lit(salt)), lit(upper_bound)).cast("int")

    def pick(self, salt: Column | int, choices: Sequence[str]) -> Column:
        return split(lit(" ".join(choices)), " ")[self.draw(salt, len(choices))]

    def digits(self, count: Column) -> Column:
        random_digits = transform(
            sequence(lit(1), count), lambda position: self.draw(position, 10)
        )
        return array_join(random_digits.cast("array<string>"), "")

    def number(self, value: Column) -> Column:
        """Generate a number of the same length whose first digit is valid for an area code."""
        return concat(
            self.pick(0, "2345678"), self.digits(length(value) - 1 + self.extra)
        )

    def card(self, value: Column) -> Column:
        """Generate a card number with the same network and Luhn validity as the original."""
        payload = concat(substring(value, 1, 1), self.digits(length(value) - 2))
        check_digit = pmod(
            _luhn_sum(value) - _luhn_sum(concat(payload, lit("0"))), lit(10)
        )
        return concat(payload, check_digit.cast("string"))

    def address(self, value: Column) -> Column:
        """Generate an IPv4 address with the same number of digits in each octet."""

        def replace_octet(octet: Column, index: Column) -> Column:
            range_start, range_size = (
                lit(by_length)[length(octet) - 1]
                for by_length in ([1, 10, 100], [9, 90, 155])
            )
            return (
                self.draw(index, 256)
                if self.extra
                else range_start + self.draw(index, range_size)
            )

        return array_join(
            transform(split(value, r"\."), replace_octet).cast("array<string>"), "."
        )

    def email(self, value: Column) -> Column:
        """Replace an email's letters and digits, keeping its punctuation and top-level domain."""

        def replace_char(char: Column, index: Column) -> Column:
            def pick_letter(script: Script) -> Column:
                vowel = when(index % 2 == 1, self.pick(index, script.vowels))
                return vowel.otherwise(self.pick(index, script.consonants))

            return (
                when(char.rlike(r"\p{N}"), self.draw(index, 10).cast("string"))
                .when(char.rlike(r"\p{L}"), self.in_script_of(char, pick_letter))
                .otherwise(char)
            )

        prefix = concat(lit("x" * self.extra), regexp_replace(value, r"[^.]+$", ""))
        masked_prefix = array_join(transform(split(prefix, ""), replace_char), "")
        return concat(masked_prefix, substring_index(value, ".", -1))

    def given_name(self, value: Column, gender: Column) -> Column:
        """Pick a known given name on the first attempt, and synthesise one after a collision."""
        is_female = when(gender == "", self.draw(-2, 2) == 0).otherwise(
            gender == FEMALE
        )

        def generate_name(script: Script) -> Column:
            if self.attempt == 0:
                return self.by_gender(is_female, script.given_names)
            return concat(
                self.stem(script), self.by_gender(is_female, script.given_endings)
            )

        return self.in_script_of(value, generate_name)

    def family_name(self, value: Column) -> Column:
        def generate_name(script: Script) -> Column:
            suffix = self.by_gender(
                value.rlike(script.female_family), script.family_endings
            )
            return concat(self.stem(script), suffix)

        return self.in_script_of(value, generate_name)

    def stem(self, script: Script) -> Column:
        """Generate a name stem, adding syllables on later attempts so that names never run out."""
        alphabets = [script.consonants, script.vowels] * (2 + self.attempt // 2)
        return concat(
            *(self.pick(index, letters) for index, letters in enumerate(alphabets))
        )

    def by_gender(
        self, is_female: Column, choices_by_gender: Mapping[str, str]
    ) -> Column:
        female, male = (
            self.pick(-1, choices_by_gender[gender].split())
            for gender in (FEMALE, MALE)
        )
        return when(is_female, female).otherwise(male)

    def in_script_of(
        self, sample: Column, generate: Callable[[Script], Column]
    ) -> Column:
        default_script, *other_scripts = self.scripts
        script_cases = [
            when(sample.rlike(rf"^\p{{Is{s.name}}}"), generate(s))
            for s in other_scripts
        ]
        return coalesce(*script_cases, generate(default_script))


def _luhn_sum(digits: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), compute_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def _replace_digits(original: Column, digits: Column) -> Column:
    """Replace a number's digits in order, keeping its country code and appending extra digits."""
    template = regexp_replace(original, COUNTRY_CODE_PATTERN, "")

    def count_digits_before(index: Column) -> Column:
        return regexp_count(left(template, index), lit(r"\d"))

    def replace_char(char: Column, index: Column) -> Column:
        replacement = substr(digits, count_digits_before(index) + 1, lit(1))
        return when(char.rlike(r"\d"), replacement).otherwise(char)

    return concat(
        regexp_extract(original, COUNTRY_CODE_PATTERN, 0),
        array_join(transform(split(template, ""), replace_char), ""),
        substr(digits, count_digits_before(length(template)) + 1),
    )
