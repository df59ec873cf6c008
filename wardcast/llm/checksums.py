"""Checksum and format validators that filter out false-positive identifier matches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.llm.expressions import let

Validator = Callable[[Column], Column]


def make_digit_validator(
    min_len: int, max_len: int, check: Validator | None = None
) -> Validator:
    """Build a validator that strips non-digits, then tests the length and optional ``check``."""

    def validate(digits: Column) -> Column:
        is_valid_len = F.length(digits).between(min_len, max_len)
        return (
            is_valid_len
            if check is None
            else F.when(is_valid_len, check(digits)).otherwise(False)
        )

    return lambda text: let(F.regexp_replace(text, "[^0-9]", ""), validate)


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn (mod 10) checksum used by payment card numbers."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 0) | (digit == 9), digit).otherwise(digit * 2 % 9)

    return _passes_mod10(F.reverse(digits), luhn_term)


def is_provider_number(digits: Column) -> Column:
    """Validate a US National Provider Identifier using Luhn with the card issuer prefix 80840."""
    return passes_luhn(F.concat(F.lit("80840"), digits))


def is_routing_number(digits: Column) -> Column:
    """Validate a US bank routing number checksum, which uses repeating weights 3, 7 and 1."""
    return _passes_mod10(
        digits, lambda digit, index: digit * F.lit([3, 7, 1])[index % 3]
    )


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN: move the first four characters to the end and check that mod 97 is 1."""
    rotated = F.replace(
        F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4)), F.lit(" ")
    )
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


def has_byte_parts(address: Column) -> Column:
    """Check that every dot-separated octet is at most 255."""
    return F.forall(
        F.split(address, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _passes_mod10(
    digits: Column, term_func: Callable[[Column, Column], Column]
) -> Column:
    terms = F.transform(F.split(digits, "").cast("array<int>"), term_func)
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value) % 10 == 0
