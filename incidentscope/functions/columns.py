"""Column expressions that turn raw incident text into typed values.

Every function here returns a Spark ``Column`` built only from built-in
functions, so it stays inside whole-stage code generation and never calls
back into Python. None of them raises on malformed input: a value that cannot
be read becomes null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Web-Mercator tiles are 256 pixels wide; latitude is clamped to the square map.
TILE_PX = 256
MERCATOR_MAX_LAT = 85.0511

_DIGITS = "0123456789"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_digits(c: Column | str) -> Column:
    """True when the text is non-empty and made of ASCII digits only.

    Written with ``translate`` rather than a regular expression so that a
    trailing line break cannot slip past an end-of-line anchor.
    """
    c = _col(c)
    return (F.length(c) > 0) & (F.length(F.translate(c, _DIGITS, "")) == 0)


def report_year(c: Column | str = "master_year") -> Column:
    """Reporting year as int: outer spaces removed, null unless all digits."""
    t = F.trim(_col(c))
    return F.when(all_digits(t), t.try_cast("int"))


def _month_digits(c: Column | str) -> Column:
    return F.substring(_col(c), 5, 2)


def month_number(c: Column | str = "incident_date") -> Column:
    """Month 1-12 from characters 5-6 of a ``yyyyMMdd`` date, else null.

    Only the two-character texts ``01`` to ``12`` are months. Year and day are
    not checked, so an impossible day such as ``20150231`` still gives February.
    """
    pairs = [x for i in range(1, 13) for x in (F.lit(f"{i:02d}"), F.lit(i))]
    return F.element_at(F.create_map(*pairs), _month_digits(c))


def month_abbrev(c: Column | str = "incident_date") -> Column:
    """``Jan`` … ``Dec`` from characters 5-6 of the date, null otherwise."""
    pairs = [x for i, n in enumerate(MONTH_NAMES, 1) for x in (F.lit(f"{i:02d}"), F.lit(n))]
    return F.element_at(F.create_map(*pairs), _month_digits(c))


def month_number_of_abbrev(c: Column | str = "month") -> Column:
    """Inverse of :func:`month_abbrev`: 1-12 for a known name, else null."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    pos = F.array_position(names, _col(c)).cast("int")
    return F.when(pos > 0, pos)


def population_value(c: Column | str = "population") -> Column:
    """Population as double: outer spaces removed, a plain decimal number, else null.

    Zero stays 0.0; callers that divide by it drop zero themselves.
    """
    t = F.trim(_col(c))
    parts = F.split(t, r"\.", -1)
    whole = F.get(parts, 0)
    frac = F.get(parts, 1)
    plain = all_digits(whole) & (F.size(parts) <= 2) & (frac.isNull() | all_digits(frac))
    return F.when(plain, t.try_cast("double"))


def usable_population(c: Column | str = "population") -> Column:
    """Population that can divide a count: a positive number, else null."""
    p = population_value(c)
    return F.when(p > 0, p)


def clean_label(c: Column | str) -> Column:
    """Label with outer spaces removed; tabs and inner spaces are kept."""
    return F.trim(_col(c))


def valid_incident_date(c: Column | str = "incident_date") -> Column:
    """The incident date as a DATE when it is 8 digits forming a real day, else null."""
    c = _col(c)
    ok = (F.length(c) == 8) & all_digits(c)
    return F.when(ok, F.try_to_date(c, "yyyyMMdd"))


def utc_day_number(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 of a timestamp's UTC calendar date."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")


def address_city(c: Column | str = "address") -> Column:
    """City of a ``CITY, ST`` address: the first comma piece exactly as written."""
    return F.get(F.split(_col(c), ",", -1), 0)


def address_state(c: Column | str = "address") -> Column:
    """State of a ``CITY, ST`` address: the second comma piece, outer spaces removed.

    An address without a comma has no state; third and later pieces are ignored.
    """
    return F.trim(F.get(F.split(_col(c), ",", -1), 1))


def build_address(city: Column | str = "city", state: Column | str = "state") -> Column:
    """``CITY, ST`` from a city and a state."""
    return F.concat(_col(city), F.lit(", "), _col(state))


def month_start(yr: Column | str = "yr", month_no: Column | str = "month_no") -> Column:
    """First day of the month given by a year and a month number; null if either is."""
    y, m = _col(yr), _col(month_no)
    ok = (y >= 1) & (y <= 9999) & (m >= 1) & (m <= 12)
    return F.when(ok, F.make_date(y, m, F.lit(1)))


def point_caption(offence: Column | str, city: Column | str, state: Column | str,
                  rate: Column | str, decimals: int = 4) -> Column:
    """Map caption: ``offence in CITY, ST: 0.1234 per 1,000 residents``.

    The rate is rounded half-up to a fixed number of decimals before it is
    printed, so the text never depends on the binary expansion of the double.
    """
    shown = F.format_string(f"%.{decimals}f", F.round(_col(rate), decimals))
    return F.concat(_col(offence), F.lit(" in "), _col(city), F.lit(", "), _col(state),
                    F.lit(": "), shown, F.lit(" per 1,000 residents"))


def mercator_cells_per_side(zoom: int | Column, cell_px: int) -> Column:
    """Number of grid cells across the world at a zoom level for a cell size in pixels.

    ``zoom`` is a number or an integer column (one zoom level per row).
    """
    if isinstance(zoom, Column):
        return F.lit(float(TILE_PX)) * F.pow(F.lit(2.0), zoom) / F.lit(float(cell_px))
    return F.lit(TILE_PX * math.pow(2, zoom) / cell_px)


def mercator_x(lon: Column | str) -> Column:
    """Position of a longitude on the Web-Mercator map, from 0 at its left edge to 1."""
    return (_col(lon) + F.lit(180.0)) / F.lit(360.0)


def mercator_y(lat: Column | str) -> Column:
    """Position of a latitude (clamped to the map) on the Web-Mercator map, from 0 at its top to 1."""
    clamped = F.greatest(F.lit(-MERCATOR_MAX_LAT), F.least(F.lit(MERCATOR_MAX_LAT), _col(lat)))
    phi = F.radians(clamped)
    merc = F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi))
    return (F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0)


def mercator_cell_x(lon: Column | str, zoom: int | Column, cell_px: int) -> Column:
    """Column index of the Web-Mercator screen cell holding a longitude."""
    return F.floor(mercator_x(lon) * mercator_cells_per_side(zoom, cell_px)).cast("bigint")


def mercator_cell_y(lat: Column | str, zoom: int | Column, cell_px: int) -> Column:
    """Row index of the Web-Mercator screen cell holding a latitude (clamped to the map)."""
    return F.floor(mercator_y(lat) * mercator_cells_per_side(zoom, cell_px)).cast("bigint")


def arrived_late(day: Column, submitted_at: Column | str, lag_days: int) -> Column:
    """Whether a time lies after a UTC date's midnight plus ``lag_days`` days, to the microsecond."""
    limit = (F.unix_date(day).cast("bigint") + F.lit(int(lag_days))) * F.lit(86_400_000_000)
    return F.unix_micros(submitted_at) > limit
