"""Parsing of manually entered dates in non-ISO formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    datediff,
    find_in_set,
    format_string,
    get,
    lit,
    lower,
    nullifzero,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    when,
)

from fitsync.functions import ColumnOrName

# Italian and English month name prefixes, January to December.
MONTH_NAMES = (
    (
        "gen",
        "feb",
        "mar",
        "apr",
        "mag",
        "giu",
        "lug",
        "ago",
        "set",
        "ott",
        "nov",
        "dic",
    ),
    (
        "jan",
        "feb",
        "mar",
        "apr",
        "may",
        "jun",
        "jul",
        "aug",
        "sep",
        "oct",
        "nov",
        "dec",
    ),
)

# Date formats to try, most common first, as the indices of (year, month, day).
DATE_PART_ORDERS = {
    "day_first": (2, 1, 0),
    "year_first": (0, 1, 2),
    "month_first": (2, 0, 1),
}

_SEPARATOR_PATTERN = r"[\s\p{Z}./-]+"
_DATE_PARTS_PATTERN = rf"(?<!\d)\d{{1,4}}{_SEPARATOR_PATTERN}(?:\d{{1,2}}|[a-z]{{3,9}}){_SEPARATOR_PATTERN}\d{{1,4}}(?!\d)"


def extract_date_parts(text: ColumnOrName) -> Column:
    """Extract the three numeric parts of each date in the text, or null if there are no dates.

    Month names are converted to numbers.
    """
    text = lower(text)
    text = regexp_replace(text, r"\b((?:19|20)\d\d)(0[1-9]|1[0-2])(\d\d)\b", "$1-$2-$3")
    text = regexp_replace(text, r"\b(\d\d)(\d\d)((?:19|20)\d\d)\b", "$1-$2-$3")
    month_names = ",".join(name for language in MONTH_NAMES for name in language)

    def parse_part(part: Column) -> Column:
        position = nullifzero(find_in_set(substring(part, 1, 3), lit(month_names)))
        return coalesce(part.try_cast("int"), (position - 1) % 12 + 1)

    matches = regexp_extract_all(text, lit(_DATE_PARTS_PATTERN), 0)
    parts = transform(
        matches, lambda date: transform(split(date, _SEPARATOR_PATTERN), parse_part)
    )
    return when(text.rlike(_DATE_PARTS_PATTERN), parts)


def resolve_ambiguous_date(
    date_parts: ColumnOrName, reference_date: ColumnOrName, within_days: int
) -> Column:
    """Resolve ``extract_date_parts`` output to the first valid date near ``reference_date``.

    Returns a struct of ``form`` and ``date``, or null if no candidate qualifies. Proximity decides
    whether 03/04/25 is in March or April only when the most common format gives an implausible
    date. It also prevents typos from being parsed as dates.
    """

    def parse_candidate(
        parts: Column, format_name: str, year_idx: int, month_idx: int, day_idx: int
    ) -> Column:
        full_year = when(parts[year_idx] < 100, parts[year_idx] + 2000).otherwise(
            parts[year_idx]
        )
        date = format_string(
            "%04d-%d-%d", full_year, parts[month_idx], parts[day_idx]
        ).try_cast("date")
        is_plausible = F.abs(datediff(date, reference_date)) <= within_days
        return when(
            is_plausible, struct(lit(format_name).alias("form"), date.alias("date"))
        )

    def get_first_candidate(parts: Column) -> Column:
        return coalesce(
            *[
                parse_candidate(parts, name, *indices)
                for name, indices in DATE_PART_ORDERS.items()
            ]
        )

    return get(array_compact(transform(date_parts, get_first_candidate)), 0)
