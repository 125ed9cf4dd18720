"""Test Feistel permutations and PII pseudonymisation. All keys, addresses, numbers and dates are synthetic."""

import ipaddress
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, lpad

from roadpulse.llm.feistel import FeistelCipher
from roadpulse.llm.pseudonyms import pseudonymise
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, add_conflicting_columns
from tests.support import rows

KEY = "made-up test key"
PII_VALUES = {
    "card": [
        "4111 1111 1111 1111",
        "4111111111111111",
        "378282246310005",
        "9807915762804491",
    ],
    "phone": ["+1 (017) 555-7713", "017-555-7713", "+49 30 1234567", "+442071838750"],
    "email": [
        "jo.34@mail7.example.com",
        "JO.34@MAIL7.EXAMPLE.COM",
        "réle+x@mail7.example.com",
    ],
    "credential": [
        'token = "04dbeb1234567890123456ab"',
        "API_KEY=04dbeb1234567890123456ab",
        "'client_secret': 'Made-Up_v4lue/for+TESTS'",
        "Bearer madeUpHeader12345.madeUpClaims.madeUpSignature",
    ],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "social_security_number": ["078-05-1120", "899-99-9999"],
    "ip_address": ["192.0.2.1", "255.255.255.255"],
    "date": [
        "1984-02-29",
        "02/29/1984",
        "29.02.1984",
        "29/02/1984",
        "29 February 1984",
        "February 29, 1984",
    ],
}
NON_PII_TEXTS = [
    "Licensed under CC BY-NC 4.0. Version 3. In 2020, 1,234,567 people paid $19.99 at 10:30 @home.",
    "1.2.3.4.5 256.1.1.1 2023-02-29 1492-10-12 000-12-3456 666-12-3456 1700000000000 3.1415926535897932",
    'DE00 3704 0044 0532 0130 00 commit = "04dbeb1234567890123456ab" 12345678901234567890123',
    "token = 42, secret: internationalisation, password = read_password_from(2), the bearer of 3 letters",
]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-zß-ÿ]", "a", re.sub(r"\d", "9", text)))


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def luhn(number: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits(number)[::-1])
        )
        % 10
    )


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, list[str]]:
    values = [value for examples in PII_VALUES.values() for value in examples]
    documents_df = make_documents_df(
        spark,
        [(i, f"😀 See {value}. Or\n{value}!! ") for i, value in enumerate(values)],
    )
    pseudonym_by_value = {}
    for doc_id, text, n_pseudonyms in rows(
        pseudonymise(documents_df, KEY), "doc_id", "text", "n_pseudonyms"
    ):
        assert n_pseudonyms == 2, values[doc_id]
        pseudonym_by_value[values[doc_id]] = re.fullmatch(
            r"😀 See (.*)\. Or\n\1!! ", text
        )[1]
    return {
        pii_type: [pseudonym_by_value[value] for value in examples]
        for pii_type, examples in PII_VALUES.items()
    }


def test_feistel_ciphers_are_key_dependent_permutations(spark):
    text_col = concat(
        lpad((col("id") % 100).cast("string"), 2, "0"),
        lit("-日"),
        F.char(expr("97 + id div 100")),
    )
    ciphers = [FeistelCipher(key, "test") for key in (KEY, "another")]
    permuted_cols = [
        (cipher.number(col("id"), 65, 40), cipher.characters(text_col))
        for cipher in ciphers
    ]
    ids, texts, *results = zip(
        *spark.range(2600)
        .select("id", text_col, *permuted_cols[0], *permuted_cols[1])
        .collect()
    )
    for inputs, first_outputs, second_outputs in zip(
        (ids, texts), results[:2], results[2:]
    ):
        assert sorted(inputs) == sorted(first_outputs) == sorted(second_outputs)
        assert (
            sum(a in (b, c) for a, b, c in zip(first_outputs, inputs, second_outputs))
            < 15
        )


def test_pseudonyms_change_values_and_preserve_format(pseudonyms):
    for pii_type, values in PII_VALUES.items():
        for original, pseudonym in zip(values, pseudonyms[pii_type]):
            is_variable_length = pii_type == "ip_address" or "February" in original
            assert original != pseudonym and (
                is_variable_length or shape(original) == shape(pseudonym)
            )


def test_pseudonyms_preserve_checksums_and_validity(pseudonyms):
    assert (
        list(map(luhn, pseudonyms["card"]))
        == list(map(luhn, PII_VALUES["card"]))
        != [0] * 4
    )
    for iban in (iban.replace(" ", "") for iban in pseudonyms["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    for ssn in pseudonyms["social_security_number"]:
        assert re.match(r"(?!000|666|9)...-(?!00)..-(?!0000)", ssn)
    assert all(ipaddress.ip_address(address) for address in pseudonyms["ip_address"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert digits(pseudonyms["card"][0]) == pseudonyms["card"][1]
    assert digits(pseudonyms["phone"][0]) == "1" + digits(pseudonyms["phone"][1])
    assert pseudonyms["email"][0].upper() == pseudonyms["email"][1]
    assert (
        pseudonyms["email"][0].partition("@")[2]
        == pseudonyms["email"][2].partition("@")[2]
    )
    date_formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%d/%m/%Y",
        "%d %B %Y",
        "%B %d, %Y",
    ]
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1


def test_credential_labels_are_preserved_and_do_not_affect_pseudonyms(pseudonyms):
    quoted, unquoted, mixed, bearer = pseudonyms["credential"]
    assert re.fullmatch('token = "([0-9a-f]{24})"', quoted)[1] == unquoted.removeprefix(
        "API_KEY="
    )
    assert mixed.startswith("'client_secret': '") and "TESTS" not in mixed
    assert bearer.startswith("Bearer ") and "madeUp" not in bearer


def test_email_after_credential_label_is_treated_as_email(spark):
    email = "madeupmailbox1234567.x@example.com"
    documents_df = make_documents_df(spark, [(1, f"secret: {email} {email}")])
    [(text,)] = rows(pseudonymise(documents_df, KEY), "text")
    label, first, second = text.split()
    assert label == "secret:" and first == second != email


def test_preserves_non_pii_and_avoids_python_udfs_and_shuffles(
    spark, pseudonyms, capsys
):
    filler = "1 a@ " * 50_000 + "9" * 100_000 + " " + "a." * 100_000 + " "
    unchanged_rows = [*enumerate(EDGE_CASE_TEXTS + NON_PII_TEXTS)]
    documents_df = make_documents_df(
        spark, unchanged_rows + [(None, filler + PII_VALUES["phone"][0])] * 2
    )
    result_df = pseudonymise(
        add_conflicting_columns(documents_df, "found", "pseudonyms", "n_pseudonyms"),
        KEY,
    )
    changed_rows = [(None, filler + pseudonyms["phone"][0], 1, "extra")] * 2
    expected = changed_rows + [(*row, 0, "extra") for row in unchanged_rows]
    assert rows(result_df, "doc_id", "text", "n_pseudonyms", "found") == expected
    result_df.explain()
    assert not re.search(
        f"EvalPython|InArrow|Pandas|Exchange|{KEY}", capsys.readouterr().out
    )


def test_pseudonymises_only_selected_pii_types(spark, pseudonyms):
    documents_df = make_documents_df(
        spark, [(1, f"{PII_VALUES['email'][0]} {PII_VALUES['date'][0]}")]
    )
    assert rows(pseudonymise(documents_df, KEY, ["date"]), "text") == [
        (f"{PII_VALUES['email'][0]} {pseudonyms['date'][0]}",)
    ]
    with pytest.raises(ValueError):
        pseudonymise(documents_df, "")
