"""A small archive of edge-case rows for every rule. All data, including the corrupted text, is synthetic."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG_COUNTY = "Far " * 100


def make_trip(
    pickup="2024-03-04 08:15",
    seconds=600.0,
    start=1,
    end=2,
    fare=10.0,
    miles=2.0,
    **fields,
):
    pickup = pickup and datetime.fromisoformat(pickup)
    return {
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": (
            None if None in (pickup, seconds) else pickup + timedelta(seconds=seconds)
        ),
        "pulocationid": start,
        "dolocationid": end,
        "fare_amount": fare,
        "trip_distance": miles,
        **fields,
    }


def zone(location_id, county, name):
    return {"locationid": location_id, "borough": county, "zone_name": name}


def make_weather_observation(hour, day="4", month="3", year="2024", **fields):
    defaults = {"temp_c": "10.5", "rhum": "50", "prcp": "0", "wspd": "3", "cldc": "4"}
    return {
        "obs_year": year,
        "obs_month": month,
        "obs_day": day,
        "obs_hour": hour,
        **defaults,
        **fields,
    }


def make_air_quality_reading(
    county="North", time="08:00", value="7.5", day="2024-03-04", **fields
):
    return {
        "county_name": county,
        "date_local": day,
        "time_local": time,
        "sample_measurement": value,
        **fields,
    }


def commit(table, version, schema, operation="WRITE", metrics=None):
    return {
        "table_name": table,
        "table_version": version,
        "committed_at": datetime(2024, 1, 1) + timedelta(minutes=version),
        "operation_name": operation,
        "operation_metrics": metrics,
        "schema_json": schema,
    }


def load(table, version, seconds, failures=0):
    start = datetime(2024, 3, 10, 1, 59, 59, 900_000)
    return {
        **dict.fromkeys(
            (
                "processed_records",
                "inserted_records",
                "rejected_records",
                "schema_version",
            ),
            0,
        ),
        "execution_start_time": start,
        "execution_end_time": start + timedelta(seconds=seconds),
        "validation_failures": failures,
        "table_name": table,
        "table_version": version,
    }


TABLES = {
    "raw_trips": [
        *[make_trip()] * 20,
        make_trip(fare=9.0, miles=None),
        make_trip(fare=9.0, miles=7.0),
        make_trip(fare=None, miles=0.1),
        make_trip(fare=-9.0),
        make_trip(start=2, end=1, fare=None, miles=None),
        make_trip(start=2, end=2, fare=math.nan, miles=math.inf),
        make_trip(start=3, fare=1e39, miles=-math.inf),
        make_trip(start=4, end=5, fare=-0.0, miles=1e-50),
        *(
            make_trip("2024-03-04 09:59:59.999999", start=start, end=1, seconds=0.9)
            for start in (1, 5, 6, 7, 8, 9, 10)
        ),
        *(make_trip(f"2024-03-04 {hour}:00", seconds=0) for hour in range(10, 19)),
        # A timestamp in the daylight saving time gap, followed by date range boundaries.
        make_trip("2024-03-10 02:30", seconds=3_600),
        make_trip("2024-03-10 23:59:59", seconds=864_000),
        make_trip("2024-03-11 00:00"),
        make_trip("2024-03-03 23:59:59"),
        make_trip("1969-12-31 23:59:59.5"),
        make_trip("2011-03-01 00:00", start=999, end=0),
        make_trip(None),
        make_trip(None, fare=3.0),
        make_trip(None, start=11, tpep_dropoff_datetime=datetime(2024, 3, 4)),
        make_trip(seconds=None),
        make_trip(seconds=-1),
        make_trip(start=2**40),
        make_trip(
            start=None,
            end=None,
            seconds=-5,
            fare=-1.0,
            miles=-1.0,
            store_and_fwd_flag="",
        ),
        {},
    ],
    "raw_zones": [
        *[zone(1, "North", "Tessomere Park")] * 2,
        zone(1, "north", "A"),
        zone(2, "South", None),
        zone(2, "South", 'Dock, "old"'),
        zone(3, " North ", "Tessomere Park"),
        zone(4, "In/Out", ""),
        zone(5, "Café", "back\\slash"),
        zone(6, "Café", "two\nlines"),
        zone(7, LONG_COUNTY, "#1"),
        zone(8, "007", " "),
        zone(9, "__HIVE_DEFAULT_PARTITION__", "null"),
        zone(10, "", "Nowhere"),
        zone(11, "100% a=b", "\U0001f695"),
        zone(12, "Unvisited", "Quiet"),
        zone(2**40, "North", "Too large"),
        zone(None, None, None),
    ],
    "raw_weather": [
        *[make_weather_observation("8")] * 2,
        make_weather_observation("08", day="04", month="03", temp_c=None, prcp="9"),
        make_weather_observation("8", temp_c="-40", rhum="101"),
        make_weather_observation("8", prcp="1e-1", rhum=" +49 "),
        make_weather_observation("9", prcp="3.0001", wdir="360", cldc="100"),
        make_weather_observation("10", prcp="3", temp_c="25.5", wpgt=" 7 "),
        make_weather_observation("11", temp_c="-.5", prcp="1e30"),
        make_weather_observation("12", rhum="66", prcp="trace", temp_c="12,5"),
        make_weather_observation("13", rhum="0", prcp="", coco="99999999999"),
        make_weather_observation("14", wspd="9.", rhum="85.0", temp_c="NaN"),
        make_weather_observation(
            "15", temp_c="1e39", rhum="\t5", prcp="1f", wspd="Infinity", cldc="٣"
        ),
        make_weather_observation("16", snwd="-1"),
        make_weather_observation("17", wdir="361"),
        make_weather_observation("2", day="10", prcp="0.5"),
        make_weather_observation("23", day="31", month="12", year="1969", prcp="2"),
        make_weather_observation("24"),
        make_weather_observation(" 8"),
        make_weather_observation("8", day="30", month="2"),
        make_weather_observation("8", year="24"),
        make_weather_observation(""),
        {},
    ],
    "raw_air_quality": [
        *[make_air_quality_reading()] * 3,
        make_air_quality_reading(value="7.25", qualifier='flow "low", ' * 200),
        make_air_quality_reading(value="-1"),
        make_air_quality_reading(value=None),
        make_air_quality_reading("South", value="1"),
        make_air_quality_reading("South", "08:45", " 2e1 ", mdl="0.5"),
        make_air_quality_reading("North", "09:30", "<0.5"),
        make_air_quality_reading("North", "09:59", "4"),
        make_air_quality_reading("Café", "09:40", "5"),
        make_air_quality_reading("north", "10:00", "6"),
        make_air_quality_reading("North", "10:01", "8"),
        # These county names sort differently by code point than by UTF-16 code unit.
        make_air_quality_reading("\U0001f695", "11:00", "1"),
        make_air_quality_reading("Ａ", "11:00", "2"),
        make_air_quality_reading(time="02:00", day="2024-03-10"),
        make_air_quality_reading(time="24:00"),
        make_air_quality_reading(time="7:00"),
        make_air_quality_reading(time=None),
        make_air_quality_reading(day="2024-13-01"),
        make_air_quality_reading(day="2023-02-29"),
        make_air_quality_reading(day="03/04/2024"),
        make_air_quality_reading("", value="NaN"),
        {},
    ],
    "trip_updates": [
        make_trip(fare=9.0, miles=7.0, tip_amount=3.0, drop_no=2),
        make_trip(fare=8.0, drop_no=2),
        *[make_trip("2024-05-01 07:00", drop_no=2)] * 2,
        make_trip("2024-05-01 07:00", drop_no=10),
        make_trip(None, fare=3.0, drop_no=3),
        make_trip(start=4, end=5, fare=0.0, miles=0.0, drop_no=3),
        make_trip(None, start=2, drop_no=10),
        make_trip("2024-03-04 08:20", drop_no=10),
        make_trip("2024-05-02 07:00", fare=-4.0, drop_no=10),
        *[{"drop_no": 10}] * 2,
    ],
    "weather_updates": [
        make_weather_observation("2", day="10", prcp="0.5", humidity="55", drop_no=1),
        *[make_weather_observation("7", day="1", month="5", humidity="60", drop_no=1)]
        * 2,
        make_weather_observation("7", day="1", month="5", humidity="60", drop_no=2),
        make_weather_observation("7", day="1", month="5", humidity="40", drop_no=2),
        make_weather_observation("2", day="10", prcp="0.5", humidity="56", drop_no=2),
        make_weather_observation("2", day="10", prcp="0.5", humidity="damp", drop_no=2),
        make_weather_observation("8", temp_c="1", humidity="20", drop_no=2),
        make_weather_observation(
            "9",
            day="1",
            month="5",
            temp_c=None,
            rhum=None,
            prcp=None,
            cldc=None,
            drop_no=2,
        ),
        make_weather_observation("25", rhum="-1", drop_no=2),
    ],
    "air_quality_updates": [
        make_air_quality_reading(value="7.25", aqi="30", drop_no=1),
        make_air_quality_reading(value="3", aqi="n/a", drop_no=1),
        *[make_air_quality_reading(time="07:00", day="2024-05-01", aqi="41", drop_no=1)]
        * 2,
        make_air_quality_reading(time="07:00", day="2024-05-01", aqi="40.5", drop_no=4),
        make_air_quality_reading(None, value="-3", drop_no=4),
    ],
    "table_commits": [
        commit("fares", 3, "{a}"),
        commit("fares", 4, "{a}", "DELETE", {"deleted_rows": 5}),
        commit("fares", 9, "{a, é}", "DELETE", {"deleted_rows": 7}),
        commit(
            "fares", 70_000, "{a, é}", "delete", {"deleted_rows": 1, "inserted_rows": 2}
        ),
        commit("fares", 70_001, "{a}", "DELETE"),
        commit("Fares", 0, "{A}", "MERGE", {"inserted_rows": 11}),
        commit("ahead", 1, ""),
    ],
    "load_runs": [
        *[load("fares", 4, 0.9, failures=3)] * 2,
        load("fares", 2, -1.5),
        load("ahead", 8, 7_200.5),
        load("gone", 0, 1, failures=1),
    ],
}


def write_archive(output_dir: Path, template_dir: str, tables) -> str:
    """Write each table to Parquet, using its schema from the archive at ``template_dir``."""
    for name, rows in tables.items():
        schema = pq.ParquetDataset(f"{template_dir}/{name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
