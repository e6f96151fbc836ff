"""Weather classes used by the demand reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather classes and their conditions, in order of precedence.
WEATHER_CLASSES = {
    "rain": "prcp > 3",
    "heatwave": "temp > 25",
    "cold": "temp < 0",
    "humid": "rhum > 65",
    "dry": "rhum < 25",
    "stormy": "wspd > 8",
}
DEFAULT_CLASS = "moderate"
CLASS_INPUTS = ("prcp", "temp", "rhum", "wspd")


def weather_class() -> Column:
    """Return the first matching weather class, or the default. Null values never match a condition."""
    matches = [
        F.when(F.expr(condition), name) for name, condition in WEATHER_CLASSES.items()
    ]
    return F.coalesce(*matches, F.lit(DEFAULT_CLASS))
