"""Test that PII surrogates preserve type, script, gender, format, distinctness and coreference.

Every name, address and number in this file is synthetic.
"""

import hmac
import re

import pytest
import regex
from pyspark.sql.functions import lit

from heritor.llm.lookalikes import hmac_sha256
from heritor.llm.names import CYRILLIC, FEMALE, GREEK, LATIN, MALE
from heritor.llm.queries import pseudonymised_documents
from heritor.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    with_conflicting_columns,
)

KEY = b"made up for the test"
PII_PATTERN = (
    r"[\w.]+@[\w.]+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b(?:\d{1,3}\.){3}\d{1,3}\b"
)
TEXTS = [
    "Mary Quill met Mr. Otho Vane. Quill left; Mr. Vane and MARY stayed. Maryland is far.",
    "Иван Петров и Анна Петрова. Η Ελένη Νικολάου και ο κύριος Νικολάκης.",
    "+1 (202) 555-0143, 202.555.0143, +44 20 7946 0958, 078-05-1120, 192.0.2.44.",
    "4111 1111 1111 1111 or 4111111111111111, not 4111111111111112.",
    "jo.doe7@mail.example.org JO.DOE7@MAIL.EXAMPLE.ORG иван@пример.рф",
    "Mary Quill, 202-555-0143",
    "Version 1.2.3.4.5 costs 3.1415926535897932 in 2024, says Quill.",
]


def get_replacements(row):
    return [row.text[span.start : span.end] for span in row.surrogates]


def shape(text):
    return regex.sub(
        r"\d", "9", regex.sub(r"\p{Ll}", "a", regex.sub(r"\p{Lu}", "A", text))
    )


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def is_given_name(name, script, gender):
    suffixes = tuple(script.given_endings[gender].split())
    return name in script.given_names[gender].split() or name.endswith(suffixes)


@pytest.fixture(scope="module")
def replaced(spark):
    result_df = replace_personal_data(documents(spark, list(enumerate(TEXTS))), KEY)
    assert_no_python_udfs(result_df)
    return result_df.orderBy("doc_id").collect()


def test_names_preserve_gender_case_and_coreference(replaced):
    mary, quill, otho, vane, *_ = get_replacements(replaced[0])
    assert replaced[0].text == (
        f"{mary} {quill} met Mr. {otho} {vane}. {quill} left; Mr. {vane} and {mary.upper()} "
        "stayed. Maryland is far."
    )
    assert len({mary, quill, otho, vane} - {"Mary", "Quill", "Otho", "Vane"}) == 4
    assert is_given_name(mary, LATIN, FEMALE) and is_given_name(otho, LATIN, MALE)
    assert get_replacements(replaced[5])[:2] == [mary, quill]


def test_names_preserve_script(replaced):
    ivan, petrov, anna, petrova, eleni, nikolaou, nikolakis = get_replacements(
        replaced[1]
    )
    assert regex.fullmatch(r"\p{Cyrillic}+", ivan + petrov + anna + petrova)
    assert regex.fullmatch(r"\p{Greek}+", eleni + nikolaou + nikolakis)
    assert is_given_name(ivan, CYRILLIC, MALE) and is_given_name(anna, CYRILLIC, FEMALE)
    assert petrova.endswith("а") and not petrov.endswith("а")
    assert is_given_name(eleni, GREEK, FEMALE)
    assert nikolakis.endswith("ς") and not nikolaou.endswith("ς")


def test_identifiers_preserve_format_and_map_consistently(replaced):
    for index in (2, 3, 4):
        assert shape(replaced[index].text) == shape(TEXTS[index])
        assert not [
            surrogate
            for surrogate in get_replacements(replaced[index])
            if surrogate in TEXTS[index]
        ]
    assert [span.kind for span in replaced[2].surrogates] == ["phone"] * 3 + [
        "ssn",
        "ip",
    ]
    full_phone, dotted_phone, uk_phone, _, ip_address = get_replacements(replaced[2])
    assert re.sub(r"\D", "", full_phone) == "1" + dotted_phone.replace(".", "")
    assert get_replacements(replaced[5])[2] == dotted_phone.replace(".", "-")
    assert uk_phone.startswith("+44 ") and max(map(int, ip_address.split("."))) < 256
    spaced_card, compact_card, invalid_card = get_replacements(replaced[3])
    assert spaced_card.replace(" ", "") == compact_card and compact_card.startswith("4")
    assert passes_luhn(compact_card) and not passes_luhn(invalid_card)
    lower_email, upper_email, cyrillic_email = get_replacements(replaced[4])
    assert lower_email.upper() == upper_email and lower_email.endswith(".org")
    assert regex.fullmatch(r"\p{Cyrillic}+@\p{Cyrillic}+\.рф", cyrillic_email)


def test_non_pii_text_is_unchanged(replaced):
    assert replaced[6].text == TEXTS[6] and not replaced[6].surrogates


def test_surrogates_depend_on_key_but_not_partitioning(spark, replaced):
    docs = documents(spark, list(enumerate(TEXTS))).repartition(5)
    assert replace_personal_data(docs, KEY).orderBy("doc_id").collect() == replaced
    other_key_rows = replace_personal_data(docs, b"another").orderBy("doc_id").collect()
    assert all(a.text != b.text for a, b in zip(other_key_rows[:6], replaced))
    for key in (KEY, KEY * 9):
        (digest,) = spark.range(1).select(hmac_sha256(key, lit("é"))).first()
        assert digest == hmac.new(key, "é".encode(), "sha256").hexdigest()


def test_surrogates_do_not_collide_in_small_value_space(spark):
    entities = [("phone", "", str(number)) for number in range(20, 70)]
    assigned_df = assign_surrogates(
        spark.createDataFrame(entities, ["kind", "gender", "value"]), KEY
    )
    values, surrogates = zip(*assigned_df.select("value", "surrogate").collect())
    assert len(set(values)) == len(set(surrogates) - set(values)) == len(entities)


def test_replaces_all_pii_in_sample_corpus(spark, sample, sample_texts):
    rows = pseudonymised_documents(spark, sample.path).collect()
    assert len(rows) == len(sample_texts) and sum(row.n_replaced for row in rows) > 0
    for row in rows:
        original_text = sample_texts[row.doc_id]
        pii_values = re.findall(PII_PATTERN, original_text)
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert re.sub(PII_PATTERN, "", row.text) == re.sub(
            PII_PATTERN, "", original_text
        )


def test_edge_case_rows(spark, no_broadcast):
    rows = [*EDGE_CASE_ROWS, *[(None, LONG_TEXT + " 192.0.2.1" * 3000, "hot")] * 2]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = replace_personal_data(docs.withColumn("surrogates", lit(0)), KEY)
    assert_extra_columns_preserved(result_df.drop("surrogates"), docs)
    unchanged_rows = [
        tuple(row[:3]) for row in result_df.where("size(surrogates) = 0").collect()
    ]
    assert sorted(unchanged_rows, key=str) == sorted(EDGE_CASE_ROWS, key=str)
    first, second = result_df.where("source = 'hot'").collect()
    assert (
        first == second
        and first.text == LONG_TEXT + f" {get_replacements(first)[-1]}" * 3000
    )


def test_accepts_empty_input_and_rejects_empty_key(spark):
    assert replace_personal_data(documents(spark, []), KEY).count() == 0
    with pytest.raises(ValueError, match="key"):
        replace_personal_data(documents(spark, []), b"")
