"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number written as text, optionally signed, with an
# optional fraction and exponent (JSON numbers always match).
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# An api key inside a URL or message: 'api_key=' and the run of characters
# up to '&', '"' or white space.
API_KEY_PATTERN = r'(?U)api_key=[^&"\s]*'
API_KEY_REPLACEMENT = "api_key=REDACTED"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_double(text: Column | str) -> Column:
    """Parse text as a double; anything but a finite decimal number is NULL.

    Handles 'n/a', '', 'NaN', 'Infinity', hexadecimal and Java's 'd'/'f'
    suffixes, which a bare cast would accept or raise on.
    """
    t = col_or_name(text)
    v = t.try_cast("double")
    ok = t.rlike(_DECIMAL_TEXT) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(ok, v)


def json_true(flag: Column | str) -> Column:
    """A flag parsed as JSON boolean: only JSON ``true`` is true."""
    return F.coalesce(col_or_name(flag), F.lit(False))


def mean_of_present(lo: Column | str, hi: Column | str) -> Column:
    """Mean of the two bounds when both exist, else whichever exists."""
    a, b = col_or_name(lo), col_or_name(hi)
    return F.coalesce((a + b) / 2.0, a, b)


def iso_date(text: Column | str) -> Column:
    """A ``yyyy-MM-dd`` calendar date, NULL when invalid (e.g. 2024-02-30)."""
    return F.try_to_date(col_or_name(text), "yyyy-MM-dd")


def redact_keys(text: Column | str) -> Column:
    """Replace every api key value with REDACTED; NULL stays NULL."""
    t = col_or_name(text)
    # Most texts hold no key, which is found out much faster without the pattern.
    return F.when(F.contains(t, F.lit("api_key=")), F.regexp_replace(t, API_KEY_PATTERN, API_KEY_REPLACEMENT)).otherwise(t)


def count_keys(text: Column | str) -> Column:
    """Number of api key occurrences that redaction replaces."""
    return F.coalesce(F.regexp_count(col_or_name(text), F.lit(API_KEY_PATTERN)), F.lit(0))


def round_away(x: Column | str, digits: int) -> Column:
    """Round half away from zero at ``digits`` decimals.

    Scaling first and rounding to an integer rounds the binary value, so
    1.005 (stored just below) gives 1.0, as SQL engines that round doubles
    directly do.
    """
    scale = 10.0**digits
    return F.round(col_or_name(x) * scale, 0) / scale


def round_even(x: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, as NumPy does."""
    scale = 10.0**digits
    return F.rint(col_or_name(x) * scale) / scale


def stable_avg(x: Column | str) -> Column:
    """Mean whose value does not depend on summation order.

    The sum is exact in decimal(38, 12), so partitioning cannot change the
    last bits of the mean and hence its rounding.  A group holding a value
    too large for that gets the plain mean.
    """
    c = col_or_name(x)
    exact = c.try_cast("decimal(38,12)")
    total = F.when(F.count(exact) == F.count(c), F.try_sum(exact)).cast("double")
    return F.coalesce(total / F.nullif(F.count(c), F.lit(0)), F.avg(c))


def share_pct(flag: Column | str, digits: int = 2) -> Column:
    """Percentage of rows whose flag is true, rounded half away from zero."""
    c = col_or_name(flag)
    return round_away(F.count_if(c) * 100.0 / F.count(F.lit(1)), digits)


def log10_or_minus_inf(x: Column | str) -> Column:
    """log10 with 0 mapped to minus infinity and negatives to NULL."""
    c = col_or_name(x)
    return F.when(c == 0, F.lit(float("-inf"))).when(c > 0, F.log10(c))
