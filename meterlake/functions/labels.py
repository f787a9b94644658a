"""Categorical labels used to group trips in reports."""

from collections.abc import Mapping

from meterlake.functions.sql_text import case_when, literal

# Payment codes reported by the meters. Any other code has no label.
PAYMENT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

# Trip distance buckets, with inclusive upper bounds in miles for short and medium trips.
TRIP_TYPES = ("Short", "Medium", "Long")
TRIP_TYPE_MILES = (2.0, 10.0)

# Inclusive pickup hour ranges for each time of day and rush period.
DAYTIME_HOURS = {"Morning": (6, 11), "Afternoon": (12, 16), "Evening": (17, 21)}
NIGHT = "Night"
RUSH_HOURS = {"Morning Rush": (7, 9), "Evening Rush": (16, 18)}

TIMES_OF_DAY = (*DAYTIME_HOURS, NIGHT)


def payment_description(code: str) -> str:
    """Map a payment code to its label, or null if the code is not listed."""
    return case_when(
        {
            label: f"{code} = {code_value}"
            for code_value, label in PAYMENT_LABELS.items()
        }
    )


def trip_type(miles: str, upper_bounds: tuple[float, float] = TRIP_TYPE_MILES) -> str:
    """Bucket a distance as Short, Medium or Long. Upper bounds are inclusive."""
    conditions = {
        label: f"{miles} <= {literal(bound)}"
        for label, bound in zip(TRIP_TYPES, upper_bounds)
    }
    return case_when(conditions, TRIP_TYPES[-1])


def time_of_day(hour: str) -> str:
    """Bucket an hour as Morning, Afternoon, Evening or Night."""
    return case_when(_hour_conditions(hour, DAYTIME_HOURS), NIGHT)


def rush_period(hour: str) -> str:
    """Map an hour to Morning Rush or Evening Rush, or null if off-peak."""
    return case_when(_hour_conditions(hour, RUSH_HOURS))


def day_type(day_of_week: str) -> str:
    """Map a day of week, from 1 (Sunday) to 7 (Saturday), to Weekend or Weekday."""
    return case_when({"Weekend": f"{day_of_week} IN (1, 7)"}, "Weekday")


def _hour_conditions(
    hour: str, hour_ranges: Mapping[str, tuple[int, int]]
) -> dict[str, str]:
    return {
        label: f"{hour} BETWEEN {start} AND {end}"
        for label, (start, end) in hour_ranges.items()
    }
