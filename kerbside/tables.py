"""Names of the warehouse's core tables."""

TRIPS = "taxi_trips"
ZONES = "taxi_zone_lookup"
WEATHER = "weather"
AIR_QUALITY = "air_quality"
WIDE_TRIPS = "integrated_taxi_trips"

BASE_TABLES = (TRIPS, ZONES, WEATHER, AIR_QUALITY)
UPDATED_TABLES = (TRIPS, WEATHER, AIR_QUALITY)
