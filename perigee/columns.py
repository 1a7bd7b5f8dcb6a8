"""Names of the tables' key, sort and partition columns."""

ID = "neo_reference_id"
INSTANT = "approach_datetime"
DATE = "approach_date"
BATCH = "extraction_date"
VELOCITY = "relative_velocity"
DISTANCE = "miss_distance"

HAZARDOUS = "is_potentially_hazardous_asteroid"
MAGNITUDE = "absolute_magnitude_h"
DIAMETER_MIN = "estimated_diameter_min"
DIAMETER_MAX = "estimated_diameter_max"
DIAMETER = "estimated_diameter_avg"

# Struct column used to sort records by arrival order.
ARRIVAL = "arrival"

APPROACH_KEY_COLUMNS = (ID, INSTANT)
CALENDAR_COLUMNS = ("year", "month", "week")
