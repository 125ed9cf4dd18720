"""Format-preserving pseudonymisation of PII and credentials, using built-in Spark functions and no shuffle.

A regex finds candidates, each PII type validates its matches, and a keyed permutation maps valid values to valid values.
For a given key the mapping is deterministic and one-to-one across documents, so records stay linkable. No lookup table
is stored. Anyone with the key, or a query plan built with it, can reverse the mapping.
"""

import datetime
import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    shiftright,
    split,
    struct,
    substring,
    transform,
    translate,
    try_to_date,
    upper,
    when,
    zip_with,
)

from roadpulse.llm.feistel import FeistelCipher, let
from roadpulse.operators.layout import with_columns_evaluated_once

_FIRST_DATE = datetime.date(1900, 1, 1)
# The permuted date range ends in May 2100.
_DATE_HALVES = (271, 270)
# Maps each input date format to its output format.
_DATE_LAYOUTS = {
    "yyyy-M-d": "yyyy-MM-dd",
    "yyyy/M/d": "yyyy/MM/dd",
    "yyyy.M.d": "yyyy.MM.dd",
    "M/d/yyyy": "MM/dd/yyyy",
    "d/M/yyyy": "dd/MM/yyyy",
    "d-M-yyyy": "dd-MM-yyyy",
    "d.M.yyyy": "dd.MM.yyyy",
    "d MMMM yyyy": "d MMMM yyyy",
    "MMMM d, yyyy": "MMMM d, yyyy",
}
# Letter ranges are split after F so that hexadecimal credentials stay hexadecimal and others never become hexadecimal.
_CREDENTIAL_ALPHABETS = (("0", "9"), ("a", "f"), ("g", "z"), ("A", "F"), ("G", "Z"))
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Skip numbers that are part of a word or a longer number, such as a version or a decimal fraction.
_NUMBER_START_PATTERN = r"(?=[0-9A-Z+(])(?<![A-Za-z0-9_])(?<!\d[.-])"
_NUMBER_END_PATTERN = r"(?![A-Za-z0-9_]|[.-]\d)"


class PiiType(NamedTuple):
    """A regex without capturing groups, and a function that returns a match's pseudonym, or null if it is invalid."""

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    is_number: bool = True


def pseudonymise(
    documents: DataFrame, key: str, pii_types: Iterable[str] | None = None
) -> DataFrame:
    """Pseudonymise the selected :data:`PII_TYPES` (all by default) in the full ``text`` and add ``n_pseudonyms``.

    The surrounding text, null texts and all other columns are unchanged. Each row is processed independently.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    selected_types = {name: PII_TYPES[name] for name in pii_types or PII_TYPES}
    numeric_pattern = (
        "|".join(
            pii_type.pattern
            for pii_type in selected_types.values()
            if pii_type.is_number
        )
        or "(?!)"
    )
    other_patterns = [
        pii_type.pattern
        for pii_type in selected_types.values()
        if not pii_type.is_number
    ]
    pattern = "|".join(
        [*other_patterns, f"{_NUMBER_START_PATTERN}(?:{numeric_pattern})"]
    )

    def pseudonymise_match(found: Column) -> Column:
        candidates = [
            when(
                found.rlike(f"^(?:{pii_type.pattern})$"),
                pii_type.pseudonym(found, FeistelCipher(key, name)),
            )
            for name, pii_type in selected_types.items()
        ]
        return coalesce(*candidates)

    text = col("row.text").cast("string")
    df = documents.drop("n_pseudonyms").select(struct("*").alias("row"))
    # Every PII type contains a digit or an at sign, and checking for those is much cheaper than the full regex.
    df = with_columns_evaluated_once(
        df, found=when(text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0))
    )
    df = with_columns_evaluated_once(
        df, pseudonyms=transform("found", pseudonymise_match)
    )
    n_pseudonyms = coalesce(array_size(array_compact("pseudonyms")), lit(0))
    replacements = zip_with(
        "pseudonyms", "found", lambda pseudonym, original: coalesce(pseudonym, original)
    )
    parts = zip_with(
        split(text, pattern),
        replacements,
        lambda segment, replacement: concat_ws("", segment, replacement),
    )
    pseudonymised_text = when(n_pseudonyms > 0, array_join(parts, "")).otherwise(text)
    df = df.select(
        col("row").withField("text", pseudonymised_text).alias("row"),
        n_pseudonyms.alias("n_pseudonyms"),
    )
    return df.select("row.*", "n_pseudonyms")


def _pseudonymise_email(found: Column, cipher: FeistelCipher) -> Column:
    """Permute the local part and domain separately, ignoring case, so addresses that share a domain still share one."""
    parts = [
        regexp_extract(lower(found), r"^(.*)(@.*)(\.[^.]*)$", group)
        for group in (1, 2, 3)
    ]
    pseudonym = concat(
        array_join(
            transform(array(*parts[:2]), lambda part: cipher.characters(part)), ""
        ),
        parts[2],
    )
    return let(
        pseudonym,
        lambda address: when(found == upper(found), upper(address)).otherwise(address),
    )


def _pseudonymise_credential(found: Column, cipher: FeistelCipher) -> Column:
    """Permute a credential (16 or more characters, including a digit), preserving its label, such as ``token =``."""
    label, value = (
        regexp_extract(found, f"^({_CREDENTIAL_LABEL_PATTERN})(.*)$", group)
        for group in (1, 2)
    )
    return concat(label, cipher.characters(value, _CREDENTIAL_ALPHABETS))


def _pseudonymise_card(found: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving its first digit and Luhn remainder.

    A 16-digit number is accepted even with an invalid check digit, since it may contain a typo.
    """

    def permute_digits(digits: Column) -> Column:
        body = concat(
            left(digits, lit(1)),
            cipher.characters(substring(digits, 2, length(digits) - 2)),
        )

        def append_check_digit(payload: Column) -> Column:
            return concat(
                payload,
                pmod(
                    _luhn_remainder(digits)
                    - _luhn_remainder(concat(payload, lit("0"))),
                    lit(10),
                ).cast("string"),
            )

        is_valid = digits.rlike("^[2-6]") & (_luhn_remainder(digits) == 0)
        return when(is_valid | (length(digits) == 16), let(body, append_check_digit))

    return _replace_digits(found, let(_extract_digits(found), permute_digits))


def _pseudonymise_iban(found: Column, cipher: FeistelCipher) -> Column:
    """Permute the account digits and recompute the check digits, preserving the country code and other letters."""

    def prepend_check_digits(account: Column) -> Column:
        remainder = _iban_remainder(_replace_digits(found, concat(lit("00"), account)))
        return concat(lpad((98 - remainder).cast("string"), 2, "0"), account)

    digits = let(
        cipher.characters(substring(_extract_digits(found), 3, 34)),
        prepend_check_digits,
    )
    return when(_iban_remainder(found) == 1, _replace_digits(found, digits))


def _pseudonymise_phone(found: Column, cipher: FeistelCipher) -> Column:
    """Permute only the national number, so it maps to the same digits with or without a country code."""
    n_digits = length(_extract_digits(found))
    delimited_code_length = length(regexp_extract(found, r"^\+(\d{1,3})\D", 1))
    country_code_length = (
        when(delimited_code_length > 0, delimited_code_length)
        .when(found.rlike(r"^\+[17]"), 1)
        .otherwise(2)
    )
    prefix_length = when(found.startswith("+"), country_code_length).otherwise(
        n_digits - 10
    )
    digits = concat(
        left(_extract_digits(found), prefix_length),
        cipher.characters(substring(_extract_digits(found), prefix_length + 1, 15)),
    )
    return when(n_digits.between(8, 15), _replace_digits(found, digits))


def _pseudonymise_ssn(found: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""
    area, group, serial = (
        split(found, "-")[index].cast("bigint") for index in range(3)
    )
    rank = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1

    def format_ssn(new_rank: Column) -> Column:
        new_area = floor(new_rank / (99 * 9999)) + 1
        new_area += (new_area >= 666).cast("int")
        return format_string(
            "%03d-%02d-%04d",
            new_area,
            floor(new_rank / 9999) % 99 + 1,
            new_rank % 9999 + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(cipher.number(rank, 898 * 99, 9999), format_ssn))


def _pseudonymise_ip_address(found: Column, cipher: FeistelCipher) -> Column:
    octets = split(found, r"\.").cast("array<bigint>")
    address = aggregate(
        octets, lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )

    def format_address(new_address: Column) -> Column:
        return concat_ws(
            ".", *[shiftright(new_address, bits) % 256 for bits in (24, 16, 8, 0)]
        )

    return let(cipher.number(address, 1 << 16, 1 << 16), format_address)


def _pseudonymise_date(found: Column, cipher: FeistelCipher) -> Column:
    """Map a valid date to another valid date, using the first format that parses the input."""

    def permute_date(parsed_dates: Column) -> Column:
        def format_date(new_date: Column) -> Column:
            formats = enumerate(_DATE_LAYOUTS.values())
            return coalesce(
                *[
                    when(parsed_dates[i].isNotNull(), date_format(new_date, fmt))
                    for i, fmt in formats
                ]
            )

        days = datediff(get(array_compact(parsed_dates), 0), lit(_FIRST_DATE))
        permuted = date_add(
            lit(_FIRST_DATE), cipher.number(days, *_DATE_HALVES).cast("int")
        )
        return when(
            days.between(0, math.prod(_DATE_HALVES) - 1), let(permuted, format_date)
        )

    return let(array(*[try_to_date(found, fmt) for fmt in _DATE_LAYOUTS]), permute_date)


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")


def _replace_digits(template: Column, digits: Column) -> Column:
    """Replace the digits in ``template`` with ``digits``, in order. Return null if ``digits`` is null."""

    def fill_template(new_digits: Column) -> Column:
        parts = zip_with(
            split(template, r"\d"),
            split(new_digits, ""),
            lambda separator, digit: concat_ws("", separator, digit),
        )
        return array_join(parts, "")

    return let(digits, fill_template)


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: (acc + x) % 10,
    )


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder)


_EMAIL_PATTERN = r"(?<![\p{L}\d_])[\p{L}\d_][\p{L}\d_.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}"
_CREDENTIAL_NAME_PATTERN = (
    "token|password|secret|(?:api|access|secret|private)[ _-]?key"
)
_CREDENTIAL_LABEL_PATTERN = rf"""(?=[ABPSTabpst])(?i:(?:{_CREDENTIAL_NAME_PATTERN})["']?[ \t]*+[=:][ \t]*+["']?|bearer )"""
_CREDENTIAL_VALUE_PATTERN = (
    r"(?=[A-Za-z_+/-]*+\d)[\w+/-]{16,}+(?:\.[\w+/-]{8,}+){0,4}+(?![\w.%+-]{0,48}+@)"
)
_CARD_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
_IBAN_PATTERN = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
_NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
)
_INTERNATIONAL_PHONE_PATTERN = r"\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_NUMERIC_DATE_PATTERN = "|".join(
    rf"\d{{4}}{sep}\d\d?{sep}\d\d?|\d\d?{sep}\d\d?{sep}\d{{4}}"
    for sep in ("-", "/", r"\.")
)
_DATE_PATTERN = rf"{_NUMERIC_DATE_PATTERN}|(?:\d\d? {_MONTH_PATTERN}|{_MONTH_PATTERN} \d\d?,) \d{{4}}"

PII_TYPES = {
    "email": PiiType(_EMAIL_PATTERN, _pseudonymise_email, is_number=False),
    "credential": PiiType(
        _CREDENTIAL_LABEL_PATTERN + _CREDENTIAL_VALUE_PATTERN,
        _pseudonymise_credential,
        is_number=False,
    ),
    "iban": PiiType(f"{_IBAN_PATTERN}{_NUMBER_END_PATTERN}", _pseudonymise_iban),
    "card": PiiType(f"(?:{_CARD_PATTERN}){_NUMBER_END_PATTERN}", _pseudonymise_card),
    "social_security_number": PiiType(
        rf"\d{{3}}-\d\d-\d{{4}}{_NUMBER_END_PATTERN}", _pseudonymise_ssn
    ),
    "ip_address": PiiType(
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}{_NUMBER_END_PATTERN}",
        _pseudonymise_ip_address,
    ),
    "date": PiiType(
        rf"(?:{_DATE_PATTERN})(?:(?=T\d)|{_NUMBER_END_PATTERN})", _pseudonymise_date
    ),
    "phone": PiiType(
        f"(?:{_NORTH_AMERICAN_PHONE_PATTERN}|{_INTERNATIONAL_PHONE_PATTERN}){_NUMBER_END_PATTERN}",
        _pseudonymise_phone,
    ),
}
