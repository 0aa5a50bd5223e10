"""Number parsing, integer division and organisation number validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A *+[0-9]{1,18}+ *+\z"

# Modulus-11 weights for the nine digits of an organisation number, from left to right.
CHECK_DIGIT_WEIGHTS = (3, 2, 7, 6, 5, 4, 3, 2, 1)


def to_number(text: Column, strict: bool = False) -> Column:
    """Parse 1 to 18 ASCII digits, optionally space-padded, as a bigint: `0250` becomes 250.

    Any other text returns null, or fails the job if `strict` is set. Unlike a plain cast, this
    rejects signs, decimals and tabs.
    """
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("bigint"))
    if strict:
        return number.when(
            text.isNotNull(), F.raise_error(F.concat(F.lit("not a number: "), text))
        )
    return number


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Avoids doubles to stay exact."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide integers without precision loss, rounding towards positive infinity."""
    return floor_div(dividend + (divisor - 1), divisor)


def has_nine_digits(identifier: Column) -> Column:
    """Return whether the identifier has the nine digits required of an organisation number."""
    return identifier.between(100_000_000, 999_999_999)


def passes_check_digit(identifier: Column) -> Column:
    """Return whether the weighted digit sum of a nine-digit identifier is a multiple of 11."""
    weighted_digits = (
        F.call_function("div", identifier, F.lit(10**power)) % 10 * weight
        for power, weight in enumerate(reversed(CHECK_DIGIT_WEIGHTS))
    )
    return sum(weighted_digits) % 11 == 0
