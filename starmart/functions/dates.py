"""Calendar, day flags, date keys and age bands, all as built-in expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper-case day names, Sunday first (the order of dayofweek 1..7).
DAY_NAMES = {
    "pl": ["NIEDZIELA", "PONIEDZIAŁEK", "WTOREK", "ŚRODA", "CZWARTEK", "PIĄTEK", "SOBOTA"],
    "en": ["SUNDAY", "MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY"],
}
# Upper-case month names, January first.
MONTH_NAMES = {
    "pl": [
        "STYCZEŃ", "LUTY", "MARZEC", "KWIECIEŃ", "MAJ", "CZERWIEC",
        "LIPIEC", "SIERPIEŃ", "WRZESIEŃ", "PAŹDZIERNIK", "LISTOPAD", "GRUDZIEŃ",
    ],
    "en": [
        "JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE",
        "JULY", "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER",
    ],
}

CALENDAR_START = dt.date(2018, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
# A full moon is flagged every 29 days counted from this day.
MOON_ANCHOR = dt.date(2018, 1, 2)
MOON_PERIOD = 29

# Age bands: (exclusive upper bound in years, label); older ages get the last label.
AGE_BANDS = [(26, "18-25"), (36, "26-35"), (51, "36-50"), (66, "51-65")]
AGE_OLDEST = "66+"
AGE_UNKNOWN = "Nieznany"


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_key(date_col: Column) -> Column:
    """A date as the integer yyyymmdd."""
    return (F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)).cast("int")


def key_to_date(key_col: Column) -> Column:
    """The date of an integer yyyymmdd key."""
    return F.to_date(key_col.cast("string"), "yyyyMMdd")


def with_day_flags(
    df: DataFrame, date_column: str = "full_date", anchor=MOON_ANCHOR, period: int = MOON_PERIOD, extend_back: bool = False
) -> DataFrame:
    """Add is_weekend, is_full_moon and is_cursed_day (Friday the 13th).

    The moon flag keeps the sign of the remainder, so days before the anchor
    are all flagged; pass an anchor on or before the first day to avoid that,
    or ``extend_back=True`` to run the cycle backwards from the anchor (as if
    it were moved back by whole periods), for dates whose range is not known.
    """
    d = F.col(date_column)
    dow = F.dayofweek(d)
    offset = F.datediff(d, F.lit(_as_date(anchor)))
    phase = F.pmod(offset, F.lit(period)) if extend_back else offset % F.lit(period)
    return df.withColumns(
        {
            "is_weekend": dow.isin(1, 7).cast("int"),
            "is_full_moon": (phase < 1).cast("int"),
            "is_cursed_day": ((dow == 6) & (F.dayofmonth(d) == 13)).cast("int"),
        }
    )


def calendar(
    spark: SparkSession,
    start=CALENDAR_START,
    end=CALENDAR_END,
    locale: str = "pl",
    anchor=MOON_ANCHOR,
    period: int = MOON_PERIOD,
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    start_d, end_d = _as_date(start), _as_date(end)
    days = (end_d - start_d).days + 1
    base = spark.range(0, days, 1, 1).select(F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("full_date"))
    return with_day_flags(day_attributes(base, locale), "full_date", anchor, period)


def days_spanning_years(df: DataFrame, date_column: str) -> DataFrame:
    """One row (``full_date``) per day from January 1 of the earliest year in
    ``date_column`` to December 31 of the latest; none when the column is all NULL.

    The span is found by one aggregate and the days are generated from it, so
    the output grows with the years covered, not with the rows of ``df``.
    """
    span = df.agg(F.min(date_column).alias("_lo"), F.max(date_column).alias("_hi"))
    first = F.make_date(F.year("_lo"), F.lit(1), F.lit(1))
    last = F.make_date(F.year("_hi"), F.lit(12), F.lit(31))
    return span.select(F.explode(F.sequence(first, last)).alias("full_date"))


def day_attributes(days: DataFrame, locale: str = "pl") -> DataFrame:
    """Calendar attributes of each ``full_date``: key, day of month, day name and
    number (Sunday is 1), ISO week, month number and name, quarter and year."""
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day_of_month"),
        F.element_at(F.array(*[F.lit(x) for x in DAY_NAMES[locale]]), F.dayofweek(d)).alias("day_name"),
        F.dayofweek(d).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_num"),
        F.element_at(F.array(*[F.lit(x) for x in MONTH_NAMES[locale]]), F.month(d)).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    )


def age_years(birth_date: Column, as_of: Column) -> Column:
    """Months between the birth date and ``as_of``, divided by 12."""
    return F.months_between(as_of, birth_date, False) / F.lit(12.0)


def age_band(birth_date: Column, as_of: Column) -> Column:
    """The age band label of a birth date on ``as_of``; NULL dates are unknown."""
    years = age_years(birth_date, as_of)
    expr = F.when(birth_date.isNull(), F.lit(AGE_UNKNOWN))
    for bound, label in AGE_BANDS:
        expr = expr.when(years < bound, F.lit(label))
    return expr.otherwise(F.lit(AGE_OLDEST))
