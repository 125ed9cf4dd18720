"""Keyed format-preserving permutations as Spark expressions: ten-round Feistel networks over SHA-256.

They follow the FFX construction (Bellare, Rogaway and Spies, 2010) but are not a certified mode.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    floor,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
    zip_with,
)

# Each character maps to a character in the same alphabet. An alphabet is an inclusive range of code points.
ALPHABETS = (("0", "9"), ("a", "z"), ("A", "Z"), ("à", "ö"), ("ø", "þ"))

_ROUNDS = 10


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


class FeistelCipher:
    """Format-preserving cipher with a secret ``key`` and a ``tweak`` that identifies the kind of value."""

    def __init__(self, key: str, tweak: str):
        self._secret = lit(hashlib.sha256(f"{tweak}:{key}".encode()).hexdigest())

    def number(self, value: Column, n_high: int, n_low: int) -> Column:
        """Permute the integers below ``n_high * n_low``. The factors, each below 2**32, are the halves' moduli."""

        def apply_round(halves: Column, round_index: Column) -> Column:
            high, low = halves[0], halves[1]
            new_high = array(
                (high + _digest_to_bigint(self._digest(round_index, low))) % n_high, low
            )
            new_low = array(
                high, (low + _digest_to_bigint(self._digest(round_index, high))) % n_low
            )
            return when(round_index % 2 == 0, new_high).otherwise(new_low)

        initial_halves = let(
            value.cast("bigint"), lambda x: array(floor(x / n_low), x % n_low)
        )
        return aggregate(
            _round_indices(),
            initial_halves,
            apply_round,
            lambda halves: halves[0] * n_low + halves[1],
        )

    def characters(
        self, text: Column, alphabets: Sequence[tuple[str, str]] = ALPHABETS
    ) -> Column:
        """Encrypt ``text``, keeping each character within its alphabet. Characters in no alphabet are unchanged.

        The Feistel halves are the characters at even and odd positions.
        """

        def apply_round(codes: Column, round_index: Column) -> Column:
            other_half = F.filter(codes, lambda _, pos: pos % 2 != round_index % 2)

            def shift_half(digest: Column) -> Column:
                def shift_char(code: Column, pos: Column) -> Column:
                    offset = _digest_to_bigint(
                        sha2(concat(digest, pos.cast("string")), 256)
                    )
                    return when(
                        pos % 2 == round_index % 2,
                        _rotate_char(code, offset, alphabets),
                    ).otherwise(code)

                return transform(codes, shift_char)

            return let(self._digest(round_index, size(codes), other_half), shift_half)

        input_chars = regexp_extract_all(text, lit("(?s)."), 0)
        codes = aggregate(
            _round_indices(),
            transform(input_chars, lambda char: F.ascii(char).cast("bigint")),
            apply_round,
        )
        output_chars = zip_with(
            codes,
            input_chars,
            lambda code, char: when(code < 256, F.char(code)).otherwise(char),
        )
        return array_join(output_chars, "")

    def _digest(self, *parts: Column) -> Column:
        return sha2(
            concat_ws(":", self._secret, *[part.cast("string") for part in parts]), 256
        )


def _round_indices() -> Column:
    return sequence(lit(0), lit(_ROUNDS - 1))


def _digest_to_bigint(digest: Column) -> Column:
    return conv(substring(digest, 1, 15), 16, 10).cast("bigint")


def _rotate_char(
    code: Column, offset: Column, alphabets: Sequence[tuple[str, str]]
) -> Column:
    def rotate_within_alphabet(shift: Column) -> Column:
        ranges = [(ord(first), ord(last)) for first, last in alphabets]
        rotated = [
            when(code.between(low, high), (code - low + shift) % (high - low + 1) + low)
            for low, high in ranges
        ]
        return coalesce(*rotated, code)

    return let(offset, rotate_within_alphabet)
