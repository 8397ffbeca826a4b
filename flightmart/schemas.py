"""Schemas of the landed and staged tables.

``FLIGHT_LAYOUT`` is the 109-column layout of the public US on-time
performance files, in file order, with the types the staged table uses.
Raw CSV files carry a 110th, unnamed trailing column that is dropped.
"""

from __future__ import annotations

from pyspark.sql import types as T

# (column name, type) for the staged flight layout, in file order.
FLIGHT_LAYOUT: list[tuple[str, str]] = [
    ("Year", "long"), ("Quarter", "long"), ("Month", "long"), ("DayofMonth", "long"),
    ("DayOfWeek", "long"), ("FlightDate", "date"), ("Reporting_Airline", "string"),
    ("DOT_ID_Reporting_Airline", "long"), ("IATA_CODE_Reporting_Airline", "string"),
    ("Tail_Number", "string"), ("Flight_Number_Reporting_Airline", "long"),
    ("OriginAirportID", "long"), ("OriginAirportSeqID", "long"), ("OriginCityMarketID", "long"),
    ("Origin", "string"), ("OriginCityName", "string"), ("OriginState", "string"),
    ("OriginStateFips", "long"), ("OriginStateName", "string"), ("OriginWac", "long"),
    ("DestAirportID", "long"), ("DestAirportSeqID", "long"), ("DestCityMarketID", "long"),
    ("Dest", "string"), ("DestCityName", "string"), ("DestState", "string"),
    ("DestStateFips", "long"), ("DestStateName", "string"), ("DestWac", "long"),
    ("CRSDepTime", "long"), ("DepTime", "long"), ("DepDelay", "long"), ("DepDelayMinutes", "long"),
    ("DepDel15", "long"), ("DepartureDelayGroups", "double"), ("DepTimeBlk", "string"),
    ("TaxiOut", "long"), ("WheelsOff", "long"), ("WheelsOn", "long"), ("TaxiIn", "long"),
    ("CRSArrTime", "long"), ("ArrTime", "long"), ("ArrDelay", "long"), ("ArrDelayMinutes", "long"),
    ("ArrDel15", "long"), ("ArrivalDelayGroups", "double"), ("ArrTimeBlk", "string"),
    ("Cancelled", "long"), ("CancellationCode", "string"), ("Diverted", "long"),
    ("CRSElapsedTime", "double"), ("ActualElapsedTime", "double"), ("AirTime", "double"),
    ("Flights", "double"), ("Distance", "double"), ("DistanceGroup", "long"),
    ("CarrierDelay", "double"), ("WeatherDelay", "double"), ("NASDelay", "double"),
    ("SecurityDelay", "double"), ("LateAircraftDelay", "double"), ("FirstDepTime", "double"),
    ("TotalAddGTime", "double"), ("LongestAddGTime", "double"), ("DivAirportLandings", "double"),
    ("DivReachedDest", "double"), ("DivActualElapsedTime", "double"), ("DivArrDelay", "double"),
    ("DivDistance", "double"), ("Div1Airport", "string"), ("Div1AirportID", "double"),
    ("Div1AirportSeqID", "double"), ("Div1WheelsOn", "double"), ("Div1TotalGTime", "double"),
    ("Div1LongestGTime", "double"), ("Div1WheelsOff", "double"), ("Div1TailNum", "string"),
    ("Div2Airport", "string"), ("Div2AirportID", "double"), ("Div2AirportSeqID", "double"),
    ("Div2WheelsOn", "double"), ("Div2TotalGTime", "double"), ("Div2LongestGTime", "double"),
    ("Div2WheelsOff", "double"), ("Div2TailNum", "string"), ("Div3Airport", "string"),
    ("Div3AirportID", "double"), ("Div3AirportSeqID", "double"), ("Div3WheelsOn", "double"),
    ("Div3TotalGTime", "double"), ("Div3LongestGTime", "double"), ("Div3WheelsOff", "double"),
    ("Div3TailNum", "string"), ("Div4Airport", "string"), ("Div4AirportID", "double"),
    ("Div4AirportSeqID", "double"), ("Div4WheelsOn", "double"), ("Div4TotalGTime", "double"),
    ("Div4LongestGTime", "double"), ("Div4WheelsOff", "double"), ("Div4TailNum", "string"),
    ("Div5Airport", "string"), ("Div5AirportID", "double"), ("Div5AirportSeqID", "double"),
    ("Div5WheelsOn", "double"), ("Div5TotalGTime", "double"), ("Div5LongestGTime", "double"),
    ("Div5WheelsOff", "double"), ("Div5TailNum", "string"),
]

FLIGHT_COLUMNS = [n for n, _ in FLIGHT_LAYOUT]
FLIGHT_TYPES = dict(FLIGHT_LAYOUT)

FLIGHT_KEY = ["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest"]

# The columns later jobs read, in layout order.
STAGED_COLUMNS = [
    "FlightDate", "Reporting_Airline", "Tail_Number", "Flight_Number_Reporting_Airline", "Origin",
    "Dest", "CRSDepTime", "DepTime", "DepDelay", "CRSArrTime", "ArrTime", "ArrDelay", "TaxiOut",
    "TaxiIn", "Cancelled", "CancellationCode", "Diverted", "ActualElapsedTime", "AirTime",
    "Distance", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

_SPARK_TYPES = {"long": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
                "date": T.DateType()}


def flight_struct() -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in FLIGHT_LAYOUT])


WEATHER_STAGED = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("rain", T.DoubleType()),
    T.StructField("snowfall", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("weather_code", T.LongType()),
    T.StructField("airport_iata", T.StringType()),
])

RUN_LOG = T.StructType([
    T.StructField("log_date", T.StringType()),
    T.StructField("run_mode", T.StringType()),
    T.StructField("log_timestamp", T.TimestampType()),
])
