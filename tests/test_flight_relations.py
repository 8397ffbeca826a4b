"""Connections, delay propagation and file audits on small inputs with hand-worked results."""

import datetime as dt
import random
from flightmart.schemas import FLIGHT_COLUMNS
from flightmart.sources import file_audit

D = dt.date(2026, 1, 4)


def flight(**kw):
    row = dict.fromkeys(FLIGHT_COLUMNS)
    row |= {"FlightDate": D, "Reporting_Airline": "AA", "Cancelled": 0, "Diverted": 0, "CRSElapsedTime": 60.0} | kw
    return tuple(row[c] for c in FLIGHT_COLUMNS)


def clock(minutes):
    return minutes // 60 * 100 + minutes % 60


def test_file_audit_counts_planted_faults(spark):
    head = "FlightDate,Reporting_Airline,Flight_Number_Reporting_Airline,Origin,Dest,OriginCityName"
    # Damaged on purpose: short and long records, text in number fields, a resent record and an unclosed quote.
    files = {
        "a.csv": [head, '2026-06-01,AA,1,X,Y,"C, ST"', "2026-06-01,AA,2,X,Y", "n/a,AA,3x,X,Y,C,more", "", '2026-06-01,AA,4,X,Y,"C', 'D"'],
        "b.csv": [head, '2026-06-01,AA,1.0,X,Y,"C, ST"', "2026-06-02,AA,,X,Y,C", "2026-06-02,AA,,X,Y,C"],
        "c.csv": [head, '2026-06-01,AA,1,X,Y,"C'],
        "d.csv": [head],
    }
    lines = spark.createDataFrame([(f, i, t) for f, texts in files.items() for i, t in enumerate(texts, 1)],
                                  "file_name string, line_no long, line string")
    checked = file_audit.check_records(lines)
    assert {(r.file_name, r.record_no, r.record) for r in checked.where("bad").collect()} == {
        ("a.csv", 2, "2026-06-01,AA,2,X,Y"), ("a.csv", 3, "n/a,AA,3x,X,Y,C,more")}
    assert sorted(map(tuple, file_audit.audit_files(lines, checked).collect())) == [
        ("a.csv", 4, 1, 1, 2, 2, 0, False), ("b.csv", 3, 0, 0, 0, 0, 1, False),
        ("c.csv", None, None, None, None, None, None, True), ("d.csv", 0, 0, 0, 0, 0, 0, False)]
