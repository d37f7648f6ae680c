"""Checksums and range checks that validate PII candidates found by pattern matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    forall,
    left,
    lit,
    reverse,
    size,
    split,
    substr,
    transform,
    when,
)

from fundtally.llm.expressions import count_matches, extract_matches, total


def passes_luhn(value: Column) -> Column:
    """Check whether the digits pass the Luhn (mod 10) checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return when(index % 2 == 1, doubled).otherwise(digit)

    return total(transform(reverse(_extract_digits(value)), weight_digit)) % 10 == 0


def is_card_number(value: Column) -> Column:
    return count_matches(value, "[0-9]").between(13, 19) & passes_luhn(value)


def is_phone_number(value: Column) -> Column:
    return count_matches(value, "[0-9]").between(9, 15)


def is_iban(value: Column) -> Column:
    """Validate an IBAN's length and ISO 13616 checksum.

    With the first four characters moved to the end and letters converted to numbers (A = 10), the
    value mod 97 must equal 1.
    """
    rotated = extract_matches(
        concat(substr(value, lit(5)), left(value, lit(4))), "[A-Z0-9]"
    )
    numbers = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    remainder = aggregate(
        numbers,
        lit(0),
        lambda acc, number: (acc * when(number < 10, 10).otherwise(100) + number) % 97,
    )
    return size(rotated).between(15, 34) & (remainder == 1)


def is_routing_number(value: Column) -> Column:
    """Validate a US ABA routing number: its 3-7-1 checksum must be a positive multiple of 10."""
    weights = array(lit(3), lit(7), lit(1))
    checksum = total(
        transform(
            _extract_digits(value), lambda digit, index: digit * weights[index % 3]
        )
    )
    return (checksum > 0) & (checksum % 10 == 0)


def is_social_security_number(value: Column) -> Column:
    """Check that an SSN has no all-zero part and no unissued area number (666 or 900 to 999)."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def is_ipv4(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def is_ipv6(value: Column) -> Column:
    """Check that an address has eight groups or is compressed with exactly one ``::``."""
    num_double_colons = count_matches(value, ":(?=:)")
    return (num_double_colons == 1) | (
        (num_double_colons == 0) & (count_matches(value, ":") == 7)
    )


def _extract_digits(value: Column) -> Column:
    return transform(extract_matches(value, "[0-9]"), lambda digit: digit.cast("int"))
