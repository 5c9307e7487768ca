"""Column expressions built from Spark's own functions."""

from incidentscope.functions.columns import (  # re-exported for callers
    MONTH_NAMES,
    address_city,
    address_state,
    all_digits,
    build_address,
    clean_label,
    mercator_cell_x,
    mercator_cell_y,
    month_abbrev,
    month_number,
    month_number_of_abbrev,
    month_start,
    point_caption,
    population_value,
    report_year,
    usable_population,
    utc_day_number,
    valid_incident_date,
)

__all__ = [
    "MONTH_NAMES", "address_city", "address_state", "all_digits", "build_address",
    "clean_label", "mercator_cell_x", "mercator_cell_y", "month_abbrev", "month_number",
    "month_number_of_abbrev", "month_start", "point_caption", "population_value",
    "report_year", "usable_population", "utc_day_number", "valid_incident_date",
]
