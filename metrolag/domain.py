"""Transit domain names and constants shared across modules."""

# A segment is the directed stretch of track from prev_station to station.
SEGMENT_KEYS = ("station", "prev_station")

# Operating hours. An hourly matrix has one column per service hour.
SERVICE_HOURS = range(5, 24)
HOUR_COLUMNS = tuple(f"h{hour}" for hour in SERVICE_HOURS)

# Korean terms used in the feeds: "terminus", "line", up and inner loop, down and outer loop.
TERMINUS = "종점"
LINE_SUFFIX = "호선"
UP_DIRECTIONS = ("상행", "내선")
DOWN_DIRECTIONS = ("하행", "외선")

TIME_CATEGORIES = ("rush_hour", "normal", "late_night", "weekend")

# Random seed for every split, sample and model, so runs are reproducible.
SEED = 42
