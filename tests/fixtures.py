"""Small transaction tables made up for the tests (all dated 2025-05-06)."""

from __future__ import annotations

import datetime as dt

from paysentinel.schema import TXN_SCHEMA

DAY = dt.date(2025, 5, 6)


def at(clock: str, day: dt.date = DAY) -> dt.datetime:
    h, m, s = (int(x) for x in clock.split(":"))
    return dt.datetime(day.year, day.month, day.day, h, m, s)


def frame(spark, rows):
    """rows: (txn_id, user_id, 'HH:MM:SS' or datetime or None, merchant, amount)."""
    data = [
        (i, u, at(t) if isinstance(t, str) else t, m, None if a is None else float(a)) for i, u, t, m, a in rows
    ]
    return spark.createDataFrame(data, TXN_SCHEMA)


# One day with amounts right at the rules' limits, a tie in time, and missing fields.
SAMPLE = [
    (1, "ada", "07:00:00", "Corner Bakery", 4.0),
    (2, "ada", "12:30:00", "Electronics Hub", 500.0),
    (3, "ada", "12:30:00", "Rail Tickets", 60.0),
    (4, "ben", "09:10:00", "Crypto Corner", 10.0),
    (5, "ben", "21:45:00", "Piano Workshop", 1000.0),
    (6, "cleo", "03:15:00", "Night Casino", 1000.01),
    (7, "cleo", "03:16:00", None, 20.0),
    (8, "dora", "18:00:00", "Apple Orchard", 200.0),
    (9, None, "06:00:00", "Ferry", 7.5),
]

# Something for each detector: a burst, a third merchant just within half an hour, the first night minute.
ALL_DETECTORS = [
    (1, "max", "13:00:00", "Kiosk", 2.0),
    (2, "max", "13:01:00", "Kiosk", 2.5),
    (3, "max", "13:02:00", "Kiosk", 3.5),
    (4, "max", "13:09:00", "Museum", 92.0),
    (5, "nia", "15:00:00", "Pier", 30.0),
    (6, "nia", "15:20:00", "Dock", 40.0),
    (7, "nia", "15:30:00", "Quay", 50.0),
    (8, "oda", "02:00:00", "Garage", 1000.0),
]

# Four payments within exactly ten minutes, and four that miss it by a second.
VELOCITY = [
    (1, "kim", "11:00:00", "A", 1.5),
    (2, "kim", "11:04:00", "B", 1.5),
    (3, "kim", "11:09:00", "C", 1.5),
    (4, "kim", "11:10:00", "D", 1.5),
    (5, "kim", "20:00:00", "E", 1.5),
    (6, "lee", "11:00:00", "A", 1.5),
    (7, "lee", "11:03:00", "A", 1.5),
    (8, "lee", "11:06:00", "A", 1.5),
    (9, "lee", "11:10:01", "A", 1.5),
]

TREES = [
    (1, "ida", "05:00:00", "Harbour Casino", 80.0),
    (2, "ida", "06:00:00", "Tool Shed", 640.0),
    (3, "joe", "07:00:00", "Casino Cafe", 1500.0),
    (4, "joe", "08:00:00", "Book Barn", None),
]

# No default rule matches: amounts at a limit and missing values.
CLEAN = [
    (1, "eve", "09:00:00", "Tea House", 3.2),
    (2, "eve", None, "Tea House", 500.0),
    (3, None, "10:00:00", None, None),
]

# A review batch whose rows are not in order of time.
MODEL_BATCH = [
    (1, "pia", "10:15:00", "Lamp Store", 70.0),
    (2, "pia", "08:05:00", "Ferry", 7.0),
    (3, "pia", "23:59:59", "Jeweller", 2400.0),
    (4, "quin", "00:00:00", "Ferry", 8.0),
]
