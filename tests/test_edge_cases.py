"""Hand-built inputs for each threshold, NULL rule and tie-break the jobs rely on."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from flightmart.operators import analytics as an, calendar, profiling as pf, quality as qa, search as se
from flightmart.operators import warehouse as wh
from flightmart.schemas import FLIGHT_COLUMNS, flight_struct
from flightmart.sources import api_json, csv_text, routes
from tests.compare import normalise

D = dt.date(2026, 1, 4)


def flights(spark, rows):
    """Staged-layout rows from dicts; unspecified columns are NULL."""
    full = [tuple(r.get(c) for c in FLIGHT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, flight_struct())


def base(**kw):
    r = {"FlightDate": D, "Reporting_Airline": "DL", "Flight_Number_Reporting_Airline": 102, "Origin": "ATL",
         "Dest": "LAX", "Cancelled": 0, "Diverted": 0, "CRSDepTime": 800}
    r.update(kw)
    return r


def test_dedup_prefers_departure_time_in_any_order(spark):
    for order in ([None, 905], [905, None]):
        df = flights(spark, [base(DepTime=t, ArrDelay=i) for i, t in enumerate(order)])
        out = wh.dedup_flights(df).collect()
        assert len(out) == 1 and out[0]["DepTime"] == 905


def test_dedup_is_idempotent_and_keeps_null_keys_together(spark):
    df = flights(spark, [base(Flight_Number_Reporting_Airline=None, DepTime=1), base(Flight_Number_Reporting_Airline=None, DepTime=None),
                         base(DepTime=2), base(DepTime=3)])
    once = wh.dedup_flights(df)
    assert once.count() == 2
    assert normalise(wh.dedup_flights(once).collect()) == normalise(once.collect())


def test_weather_condition_rules(spark):
    rows = [(10.1, 5.0), (10.0, 5.0), (5.0, -3.0), (1.0, -3.0), (1.0, 0.0), (None, -3.0)]
    w = spark.createDataFrame(
        [(D + dt.timedelta(days=i), 20.0, t, p, 0.0, 0.0, 5.0, 0, "ATL") for i, (p, t) in enumerate(rows)],
        "date date, temp_max double, temp_min double, precipitation double, rain double, snowfall double, "
        "wind_speed double, weather_code long, airport_iata string",
    )
    got = [r["weather_condition"] for r in wh.dim_weather(w).orderBy("date_key").collect()]
    assert got == ["Heavy Rain", "Rain", "Rain", "Snow", "Clear", "Clear"]


def test_aircraft_tails_are_trimmed_and_blank_ignored(spark):
    df = flights(spark, [base(Tail_Number=t) for t in [" N1 ", "N1", "C2", "\tC2", "", None]])
    got = {r["aircraft_key"]: r["manufacturer"] for r in wh.dim_aircraft(df).collect()}
    assert got == {"N1": "Boeing", "C2": "Airbus"}


def test_airport_dimension_rules(spark):
    a = spark.createDataFrame(
        [(1, "KAAA", "large_airport", "A one", 1.0, 2.0, 10.0, "US", "US-GA", "A city", "AAA"),
         (2, "KBBB", "small_airport", "B one", 1.0, 2.0, None, "US", "US-GA", "B city", "BBB"),
         (3, "KXX", "small_airport", "bad", 1.0, 2.0, 1.0, "US", "US-GA", "x", "ABCD"),
         (4, "KYY", "small_airport", "none", 1.0, 2.0, 1.0, "US", "US-GA", "x", None)],
        "id long, ident string, type string, name string, latitude_deg double, longitude_deg double, "
        "elevation_ft double, iso_country string, iso_region string, municipality string, iata_code string",
    )
    b = spark.createDataFrame(
        [(10, "Alt B", "Bcity", "United States", "BBB", 3.0, 4.0, 5, 5.5),
         (11, "Alt C", "Ccity", "Canada", "CCC", 3.0, 4.0, 7, -3.5),
         (12, "Alt D", "Dcity", "Canada", "DDD", 3.0, 4.0, 7, None)],
        "airport_id long, name string, city string, country string, iata string, lat double, lon double, "
        "altitude long, timezone double",
    )
    rw = spark.createDataFrame([("KAAA", 5000), ("KAAA", 7000), ("", 9000)], "airport_ident string, length_ft long")
    got = {r["airport_key"]: r for r in wh.dim_airport(a, b, rw).collect()}
    assert set(got) == {"AAA", "BBB", "CCC", "DDD"}
    assert got["AAA"]["runway_count"] == 2 and got["AAA"]["max_runway_length_ft"] == 7000
    assert got["BBB"]["timezone_offset"] == 6 and got["BBB"]["elevation_ft"] == 5.0 and got["BBB"]["airport_name"] == "B one"
    assert got["CCC"]["timezone_offset"] == -4 and got["CCC"]["state"] is None and got["CCC"]["runway_count"] == 0
    assert got["DDD"]["timezone_offset"] == 0


def test_calendar_parts(spark):
    years = spark.createDataFrame([(2026,)], "year long")
    r = calendar.dim_date(years).where(F.col("date_key") == D).first()
    assert (r["day_of_week"], r["day_name"], r["is_weekend"], r["season"]) == ("7", "Sunday", True, "Winter")
    assert calendar.dim_date(years).count() == 365


def test_holidays_with_observed_days(spark):
    years = spark.createDataFrame([(2026,), (2027,)], "year long")
    got = {r["date"]: r["holiday_name"] for r in calendar.holiday_calendar(years).collect()}
    assert got[dt.date(2026, 7, 3)] == "Independence Day (observed)"
    assert got[dt.date(2026, 11, 26)] == "Thanksgiving"
    assert got[dt.date(2026, 5, 25)] == "Memorial Day"
    assert got[dt.date(2026, 1, 19)] == "Martin Luther King Jr. Day"
    assert got[dt.date(2027, 12, 24)] == "Christmas Day (observed)"
    assert got[dt.date(2027, 12, 31)] == "New Year's Day (observed)"
    assert all(d.year in (2026, 2027) for d in got)


def test_fact_keys_and_null_key_collapse(spark):
    airports = spark.createDataFrame([("ATL", "Atlanta"), ("LAX", "LA")], "airport_key string, airport_name string")
    staged = flights(spark, [
        base(Tail_Number=" N1 ", CancellationCode=""),
        base(Dest="ZZZ"),
        base(Flight_Number_Reporting_Airline=None, DepDelay=5),
        base(Flight_Number_Reporting_Airline=None, Origin="LAX", Dest="ATL"),
    ])
    fact = wh.fact_flights(staged, airports).collect()
    assert len(fact) == 2
    keyed = [r for r in fact if r["flight_key"] is not None][0]
    assert keyed["flight_key"] == "DL_102_ATL_LAX_20260104"
    assert keyed["cancellation_code"] == "N" and keyed["aircraft_key"] == "N1"
    assert keyed["origin_weather_key"] == "ATL_2026-01-04"


def test_mart_counts_threshold_and_mean(spark):
    fact = spark.createDataFrame(
        [("k1", D, "DL", "ATL", "ATL_2026-01-04", 15, False, False),
         ("k2", D, "DL", "ATL", "ATL_2026-01-04", 16, False, False),
         ("k3", D, "DL", "ATL", "ATL_2026-01-04", None, True, False)],
        "flight_key string, flight_date date, carrier_key string, origin_airport_key string, "
        "origin_weather_key string, dep_delay_min long, cancelled boolean, diverted boolean",
    )
    carriers = spark.createDataFrame([("DL", "Delta")], "carrier_key string, carrier_name string")
    airports = spark.createDataFrame([("ATL", "Atlanta")], "airport_key string, airport_name string")
    weather = spark.createDataFrame([], "weather_key string, snowfall_cm double, precipitation_mm double")
    r = wh.mart_delay_analysis(fact, carriers, airports, weather).first()
    assert (r["total_flights"], r["total_delayed_departures"], r["avg_dep_delay_minutes"], r["total_cancelled"]) == (3, 1, 15.5, 1)
    assert r["origin_snowfall"] == 0.0


def test_search_circular_sort(spark):
    staged = flights(spark, [base(Flight_Number_Reporting_Airline=i, CRSDepTime=t) for i, t in enumerate([2300, 2345, 5, None])])
    empty_c = spark.createDataFrame([], "carrier_key string, carrier_name string")
    empty_a = spark.createDataFrame([], "airport_key string, airport_name string")
    out = se.flight_search(staged, empty_c, empty_a, se.SearchFilter(date=D), now_hhmm=2330).collect()
    assert [r["CRSDepTime"] for r in out] == [2345, None, 5, 2300]
    assert [r["position"] for r in out] == [1, 2, 3, 4]


def test_search_text_is_literal(spark):
    staged = flights(spark, [base(Tail_Number="N1%"), base(Flight_Number_Reporting_Airline=7, Tail_Number="N12")])
    n = se.search_count(staged, se.SearchFilter(date=D, q=" n1% ")).first()["total"]
    assert n == 1


def test_risk_scores(spark):
    delays = [None, -20, 10, 11, 30, 31, 50]
    staged = flights(spark, [base(Flight_Number_Reporting_Airline=i, DepDelay=d) for i, d in enumerate(delays)]
                     + [base(Flight_Number_Reporting_Airline=99, Cancelled=1)])
    got = {r["Flight_Number_Reporting_Airline"]: r["risk_score"] for r in se.flight_risk(staged).collect()}
    assert [got[i] for i in range(7)] + [got[99]] == [5, 20, 10, 41, 60, 85, 95, 99]


def test_display_clock_and_defaults(spark):
    staged = flights(spark, [base(Flight_Number_Reporting_Airline=1, DepTime=5),
                             base(Flight_Number_Reporting_Airline=2, DepTime=2400),
                             base(Flight_Number_Reporting_Airline=3, CRSDepTime=None)])
    carriers = spark.createDataFrame([("DL", "Delta")], "carrier_key string, carrier_name string")
    got = {r["Flight_Number_Reporting_Airline"]: r for r in se.flight_display(staged, carriers).collect()}
    assert got[1]["dep_time"] == "00:05" and got[2]["dep_time"] == "24:00" and got[3]["dep_time"] == "08:00"
    assert got[3]["tail_num"] == "N/A" and got[3]["distance_miles"] == 500 and got[3]["airline_name"] == "Delta Air Lines"


def _mart(spark, rows):
    return spark.createDataFrame(
        rows, "date_key date, carrier_name string, origin_airport_name string, origin_snowfall double, "
              "total_flights long, total_delayed_departures long, avg_dep_delay_minutes double, "
              "total_cancelled long, total_diverted long")


def test_mean_of_means(spark):
    m = _mart(spark, [(D, "A", "X", 0.0, 1, 0, 10.0, 0, 0), (D, "A", "Y", 0.0, 3, 0, 0.0, 0, 0)])
    assert an.delay_kpis(m).first()["avg_delay"] == 5.0


def test_hotspot_percentages_use_double_arithmetic(spark):
    m = _mart(spark, [(D, "A", n, 0.0, 200, c, 1.0, 0, 0) for n, c in [("AAA", 100), ("BBB", 80), ("CCC", 60), ("DDD", 29)]])
    got = [(r["pct"], r["badge"]) for r in an.airport_hotspots(m).collect()]
    assert got == [(100, "Busiest"), (80, "High delay"), (60, "Normal"), (28, "Normal")]


def test_snowfall_bands(spark):
    m = _mart(spark, [(D, "A", "X", s, 1, 0, 1.0, 0, 0) for s in [0.0, 2.0, 2.1]])
    assert {r["band"] for r in an.snowfall_impact(m).collect()} == {"No snow", "Light snow", "Heavy snow"}


def test_precipitation_bands(spark):
    wide = spark.createDataFrame(
        [(p, 10, 1) for p in [0.0, 5.0, 5.1, None]],
        "origin_precipitation double, total_flights long, total_delayed_departures long")
    got = {r["band"]: r["flights"] for r in an.precipitation_impact(wide).collect()}
    assert got == {"No rain": 10, "Light rain": 10, "Heavy rain": 10}


def test_key_audits(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("a",), ("a",), ("b",), (None,)], "k string")
    assert qa.bad_key_groups(keys, "k").first()["errors"] == 2
    assert pf.surplus_rows(keys, ["k"], "t").first()["surplus"] == 3


def test_domain_audit(spark):
    fact = spark.createDataFrame([("k", d) for d in [-1.0, 0.0, 1.0, None]], "flight_key string, distance_miles double")
    got = {r["check_name"]: r["errors"] for r in qa.check_domains(fact).collect()}
    assert got == {"null_flight_key": 0, "non_positive_distance": 2}


def test_route_lines(spark):
    lines = spark.createDataFrame(
        [(1, "AA,1,ATL,2,LAX,3,,0,738"), (2, "AA,\\N,ATL,x,LAX,3,,0,738"), (3, "AA,1,ATL"), (4, "AA,1,ATL,2,LAX,3,,0,738,extra")],
        "line_no long, line string")
    got = {r["line_no"]: r for r in routes.headerless_load(lines).collect()}
    assert set(got) == {1, 2, 3}
    assert got[2]["airline_id"] is None and got[2]["src_airport_id"] is None
    assert got[3]["dst_airport"] is None and got[1]["codeshare"] is None


def test_weather_payload_shapes(spark):
    def res(t, v):
        return {"daily": {"time": t, "temperature_2m_max": v, "temperature_2m_min": v, "precipitation_sum": v,
                          "rain_sum": v, "snowfall_sum": v, "wind_speed_10m_max": v, "weather_code": [1] * len(v)}}
    rows = [
        (1, ["AAA"], json.dumps(res(["2026-07-01"], [1.0]))),
        (2, ["AAA", "BBB"], json.dumps([res(["2026-07-01"], [1.0]), res(["2026-07-01"], [None])])),
        (3, ["AAA"], json.dumps({"error": True, "reason": "made-up failure for the test"})),
        (4, ["AAA"], json.dumps({"daily": {"time": ["2026-07-01", "2026-07-02"], "temperature_2m_max": [1.0]}})),
    ]
    p = spark.createDataFrame(rows, "request_id long, airports array<string>, payload string")
    got = sorted((r["request_id"], r["airport_iata"], r["temp_max"]) for r in api_json.weather_json_flatten(p).collect())
    assert got == [(1, "AAA", 1.0), (2, "AAA", 1.0), (2, "BBB", None)]


def test_flight_page_rules(spark):
    data = [
        {"flight_status": "landed", "departure": {"iata": "ATL", "delay": None}, "arrival": {"iata": "LAX", "delay": -4},
         "airline": {"iata": None}, "flight": {"number": "12"}},
        {"flight_status": "cancelled", "departure": {"iata": "ATL"}, "arrival": {"iata": "LAX"}},
        {"flight_status": "landed", "departure": {"iata": "ATL"}, "arrival": {"airport": "no code"}},
    ]
    pages = spark.createDataFrame(
        [(1, D, json.dumps({"data": data})), (2, D, json.dumps({"error": {"code": 1, "info": "made up"}}))],
        "page_id long, request_date date, payload string")
    out = api_json.flight_json_flatten(pages).orderBy("Cancelled").collect()
    assert len(out) == 2
    first, second = out
    assert first["Reporting_Airline"] is None and first["DepDelay"] == 0.0 and first["ArrDelayMinutes"] == 0.0
    assert first["Tail_Number"] == "N101UA" and first["Flight_Number_Reporting_Airline"] == "12"
    assert second["Cancelled"] == 1 and second["CancellationCode"] == "A" and second["Reporting_Airline"] == "UA"


def test_csv_records_span_lines_and_blocks(spark):
    text = [
        "a,b,c",
        '1,"x',
        'y",3',
        '2,"q""z",4',
        "3",
        "4,5,6,7",
        '5,"m',
        "",
        'n",9',
    ]
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no long, line string")
    for block in (1, 2, 3, 100):
        records = sorted(tuple(r) for r in csv_text.assemble_records(lines, block).collect())
        assert [(n, first) for _, n, first, _ in records] == [(0, 1), (1, 2), (2, 4), (3, 5), (4, 6), (5, 7)]
        assert records[5][3] == '5,"m\n\nn",9'
        parsed = csv_text.parse_lines(lines, ["c", "x"])
        assert {tuple(r["pos"]) for r in parsed.collect()} == {(3, 0)}
        got = sorted((r["record_no"], tuple(r["fields"])) for r in parsed.collect())
        assert got == [
            (1, ("1", "x\ny", "3")),
            (2, ("2", 'q"z', "4")),
            (3, ("3", None, None)),
            (4, ("4", "5", "6")),
            (5, ("5", "m\n\nn", "9")),
        ], block


def test_integer_text_conversion(spark):
    known = {
        "857": (857, 857.0), "857.0": (857, 857.0), "857.5": (None, 857.5), "-3": (-3, -3.0), "n/a": (None, None),
        "": (None, None), "857d": (None, None), "12f": (None, None), "0x1p3": (None, None), "NaN": (None, None),
        "Infinity": (None, None), "9007199254740993": (9007199254740993, 9007199254740992.0),
        "9223372036854775807": (2**63 - 1, 2.0**63), "9223372036854775808": (None, 2.0**63), "1.5e2": (150, 150.0),
    }
    df = spark.createDataFrame([(t,) for t in known], "t string")
    got = {r[0]: (r[1], r[2]) for r in df.selectExpr("t", csv_text.to_long("t"), csv_text.to_double("t")).collect()}
    assert got == known


def test_columns_past_any_fixed_width_are_read(spark):
    names = [f"x{i}" for i in range(200)]
    rows = [("f", 1, ",".join(names)), ("f", 2, ",".join(map(str, range(200)))), ("g", 1, "x199"), ("g", 2, "7")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = csv_text.parse_lines(lines, ["x199"]).selectExpr("file_name", csv_text.field_by_pos(0)).collect()
    assert sorted(map(tuple, got)) == [("f", "199"), ("g", "7")]


def test_an_unclosed_quote_names_its_file_and_line(spark):
    # Damaged on purpose: the quote in line 3 of bad.csv is never closed.
    rows = [("bad.csv", 1, "a,b"), ("bad.csv", 2, '1,"x"'), ("bad.csv", 3, '2,"y'), ("bad.csv", 4, "3,z"),
            ("good.csv", 1, "a,b"), ("good.csv", 2, "1,2")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    with pytest.raises(Exception, match="unclosed quote in bad.csv, line 3"):
        csv_text.assemble_records(lines).collect()
    left = csv_text.assemble_records(lines, skip_unclosed=True).collect()
    assert {r["file_name"] for r in left} == {"good.csv"} and len(left) == 2
