"""Exact money arithmetic as column expressions.

All of these stay inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

CENTS = DecimalType(18, 2)
WIDE = DecimalType(38, 18)

# Decimal digits kept when a double is first written out, as a database
# writes a float8 before converting it to numeric.
SIGNIFICANT_DIGITS = 15




def _cents_near_tie(x: Column) -> Column:
    """Cents for |x| < 1e10 close to a half cent.

    ``%.14e`` writes the double with 15 significant digits; the text is read
    back as a decimal and rounded half away from zero to cents. One compact
    expression keeps the generated code small enough for the JIT.
    """
    text = F.format_string(f"%.{SIGNIFICANT_DIGITS - 1}e", x)
    return F.round(text.cast(WIDE), 2).cast(CENTS)


_FRACTION_BITS = 19  # a double of at least 2**33 has at most 19 fractional bits


def _cents_large(x: Column) -> Column:
    """Exact cents for 1e10 <= |x| < 1e16 in 64-bit integer arithmetic.

    |x| = i + j / 2**19 exactly. The fraction is rounded to the p decimals
    that 15 significant digits leave (ties to even, as a correctly rounded
    print does), then the value to cents, half away from zero.
    """
    a = F.abs(x)
    i = F.floor(a)
    j = ((a - i.cast("double")) * float(2 ** _FRACTION_BITS)).cast("long")
    d0 = F.floor(F.log10(a)).cast("int")
    exponent = F.when(F.pow(F.lit(10.0), d0) > a, d0 - 1).otherwise(d0)
    places = F.lit(SIGNIFICANT_DIGITS - 1) - exponent            # from 4 down to -1
    n = j * F.pow(F.lit(10.0), F.greatest(places, F.lit(0))).cast("long")
    q = F.shiftright(n, _FRACTION_BITS)
    r2 = (n - F.shiftleft(q, _FRACTION_BITS)) * 2
    half = 2 ** _FRACTION_BITS
    # Ties go to the even last kept digit: the last fraction digit, or the
    # units of the whole part when no decimals are kept.
    last_kept = F.when(places == 0, i).otherwise(q)
    digits = q + F.when((r2 > half) | ((r2 == half) & (last_kept % 2 == 1)), 1).otherwise(0)
    step = F.pow(F.lit(10.0), F.greatest(places - 2, F.lit(0))).cast("long")
    rem10 = i % 10
    q10 = ((i - rem10).cast("double") / 10.0).cast("long")
    up10 = (rem10 * 2 > 10) | ((rem10 * 2 == 10) & ((j > 0) | (q10 % 2 == 1)))
    cents = (F.when(places >= 2, i * 100 + F.floor((digits + step / 2) / step))
              .when(places == 1, i * 100 + digits * 10)
              .when(places == 0, (i + digits) * 100)
              .otherwise((q10 + F.when(up10, 1).otherwise(0)) * 1000))
    signed = F.when(x < 0, -cents).otherwise(cents)
    return (signed.cast(DecimalType(20, 0)) / 100).cast(CENTS)


# From here on, 15 significant digits round up to 1e16.
LARGEST = 9999999999999995.0


def to_cents(x: Column) -> Column:
    """Round a double to cents the way a database stores it as ``numeric(…, 2)``.

    The double is first rounded to 15 significant digits, then to 2 places,
    each time half away from zero, on the double's exact binary value. So
    1.005 gives 1.01 and 1234.5649999999998 gives 1234.57. NaN, infinities
    and null give null.

    Fast path: below 1e10, the 15-digit step moves x by under 0.0005 cents
    and x * 100 is exact to about 0.0001, so unless x * 100 lies within
    0.002 of a half-cent tie both steps round to the nearest whole cent of
    x * 100, which double arithmetic gives exactly. Only near-ties and huge
    values take the exact integer path. A finite value that does not fit in 18
    digits (from 9999999999999995 on) stops the job with an error.
    """
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    m = F.abs(x) * 100.0
    frac = m - F.floor(m)
    near_tie = F.abs(frac - 0.5) < 0.002
    whole = F.floor(m + 0.5)
    fast = (F.when(x < 0, -whole).otherwise(whole) / 100.0).cast(CENTS)
    too_large = F.raise_error(F.concat(F.lit("amount does not fit in cents: "), x.cast("string")))
    return (F.when(~finite, F.lit(None).cast(CENTS))
             .when(F.abs(x) >= F.lit(LARGEST), too_large.cast(CENTS))
             .when(F.abs(x) >= F.lit(1e10), _cents_large(x))
             .when(~near_tie, fast)
             .otherwise(_cents_near_tie(x)))


def _as_integer(c: Column) -> Column:
    return c.cast(DecimalType(38, 0))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to a whole number.

    Both sides must hold whole numbers. Integer division and remainder keep
    it exact for any group size, where a decimal division would first round
    to a fixed number of places. A zero or null denominator gives null.
    """
    den = F.nullif(_as_integer(denominator), F.lit(0).cast(DecimalType(38, 0)))
    num = _as_integer(numerator)
    mag = F.abs(num)
    quotient = (mag - (mag % den)) / den
    bump = F.when((mag % den) * 2 >= den, 1).otherwise(0)
    whole = (quotient + bump).cast(DecimalType(38, 0))
    return F.when(num < 0, -whole).otherwise(whole)


def exact_mean(total: Column, count: Column, out_type: DecimalType = CENTS) -> Column:
    """Mean of a 2-place decimal sum over a count, exact then rounded to cents."""
    cents = _as_integer(total * 100)
    return (rounded_ratio(cents, count) / 100).cast(out_type)


def percent_of(part: Column, whole: Column, out_type: DecimalType = DecimalType(38, 2)) -> Column:
    """100 x part / whole, exact then rounded half away from zero to 2 places."""
    hundredths = rounded_ratio(_as_integer(part) * 10000, whole)
    return (hundredths / 100).cast(out_type)


def zero_cents(precision: int = 28) -> Column:
    return F.lit(0).cast(DecimalType(precision, 2))
