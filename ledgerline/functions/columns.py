"""Native column expressions.

Everything here builds a ``Column`` from built-in Spark functions, so the expressions stay
inside whole-stage code generation; there is no Python UDF anywhere in the package.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is held as an exact decimal with four places: list prices and unit costs in the
# exports carry at most four decimals, and exact sums do not depend on how Spark splits
# the work into partitions.
MONEY = DecimalType(18, 4)

# Band labels, in their report order.
AGE_BAND_LABELS = ["Under 25", "25-34", "35-44", "45-54", "55-64", "65+"]
INCOME_BAND_LABELS = ["Low (<40K)", "Mid (40K-80K)", "High (80K-120K)", "Premium (>120K)"]

# The two date layouts found in the exports, each guarded by its exact shape so that a
# lenient parser never accepts a one-digit month or a five-digit year.
ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
US_DATE_SHAPE = r"^\d{2}/\d{2}/\d{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Text to date accepting ``yyyy-MM-dd`` or ``MM/dd/yyyy``; NULL unless a real day.

    Once the shape is checked, both layouts go through Spark's native string-to-date cast
    (the US layout reordered to ISO first), which rejects impossible days such as
    2021-02-30 and costs far less per row than a pattern-based parser.
    """
    c = _col(c)
    us_as_iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 4, 2))
    return F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date")).when(c.rlike(US_DATE_SHAPE), us_as_iso.try_cast("date"))


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def title_case(c: Column | str) -> Column:
    """Each run of letters starts upper case and continues lower case.

    ``initcap`` alone only starts words after a space (``O'neil``); splitting the text into
    alternating letter and non-letter runs and capitalising each run gives ``O'Neil`` and
    ``Anne-Marie`` while keeping accents.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def digits_key(c: Column | str) -> Column:
    """The integer value of a key whose trimmed text is all ASCII digits, else NULL.

    Digit strings too long for a 64-bit integer also give NULL.
    """
    text = strip_text(c)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def age_band(age: Column | str) -> Column:
    age = _col(age)
    return (
        F.when(age < 25, "Under 25")
        .when(age < 35, "25-34")
        .when(age < 45, "35-44")
        .when(age < 55, "45-54")
        .when(age < 65, "55-64")
        .when(age.isNotNull(), "65+")
    )


def income_band(income: Column | str) -> Column:
    """Income bands; only the first edge is strict."""
    income = _col(income)
    return (
        F.when(income < 40000, "Low (<40K)")
        .when(income <= 80000, "Mid (40K-80K)")
        .when(income <= 120000, "High (80K-120K)")
        .when(income.isNotNull(), "Premium (>120K)")
    )


def money(c: Column | str) -> Column:
    """Cast a price or cost to the exact money type."""
    return _col(c).cast(MONEY)


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def round_to(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero on the decimal form of the value."""
    return F.round(_col(c).cast("double"), places)


def pct(numerator: Column | str, denominator: Column | str, places: int | None = 2) -> Column:
    """``numerator / denominator * 100`` in double precision, NULL when the denominator is 0."""
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")) * 100
    return ratio if places is None else F.round(ratio, places)
