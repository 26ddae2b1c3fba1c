"""Domain constants for the complaint service: labels, bounds and targets."""

# Valid categories in input files, mapped to their default department.
DEFAULT_DEPARTMENTS = {
    "POTHOLE": "ROADS",
    "STREETLIGHT": "ELECTRICITY",
    "GARBAGE": "SANITATION",
    "WATER_LEAK": "WATER",
    "DRAINAGE": "DRAINAGE",
    "ILLEGAL_PARKING": "ROADS",
}
CATEGORIES = tuple(DEFAULT_DEPARTMENTS)

# Workflow statuses.
STATUSES = ("OPEN", "IN_PROGRESS", "RESOLVED", "CLOSED")
UNRESOLVED_STATUSES = ("OPEN", "IN_PROGRESS")
FINISHED_STATUSES = ("RESOLVED", "CLOSED")

# Severities in ascending order, mapped to the scores used in averages.
SEVERITY_SCORES = {"LOW": 0.25, "MEDIUM": 0.5, "HIGH": 0.75, "CRITICAL": 1.0}
SEVERITIES = tuple(SEVERITY_SCORES)
URGENT_SEVERITIES = ("HIGH", "CRITICAL")

# The city's bounding box in degrees (inclusive).
CITY_LATITUDES = (12.85, 13.10)
CITY_LONGITUDES = (77.45, 77.75)

# Lookback window for detecting repeat complaints (inclusive).
REPEAT_WINDOW_DAYS = 30

# Time within which a complaint should be resolved.
TARGET_RESOLUTION_DAYS = 7

# Maximum length of a citizen-submitted description, in code points.
MAX_DESCRIPTION_LENGTH = 2000
