"""Small hand-made inputs shared by the tests.

All rows are made up for the tests: plates, catalog lines and note texts
are invented and exercise the parsing and grouping rules edge by edge.
"""

import datetime as dt

# Catalog lines: a repeated key whose last line wins (B2), lines of 2 and 4
# fields (rejected), trailing commas (accepted), a key that collides with a
# differently split plate (F_6 / F + 6_1) and the literal type 'null'.
CATALOG_LINES = [
    "A1,1,bus",
    "A1,2,bus",
    "B2,1,taxi",
    "B2,1,truck",
    "C3,1,",
    "D4,1,coach,extra",
    "E5,1,coach,,",
    "F_6,1,tanker",
    "京G7,2,货车",
    "H8,1,null",
]

# Feed lines: slot edges, last-line-wins, lenient times (milliseconds,
# roll-over past 24:00, unpadded numbers), bad times and short lines.
FEED_LINES = [
    "A1,1,,,,,,2016-05-26 00:00:00,,,,,,,,,3,0",
    "A1,2,,,,,,2016-05-26 00:03:59,,,,,,,,,1,1",
    "A1,1,,,,,,2016-05-26 00:04:00,,,,,,,,,0,0",
    "B2,1,,,,,,2016-05-26 00:49:00,,,,,,,,,1024,2",
    "B2,1,,,,,,2016-05-26 08:19:00,,,,,,,,,5,0,extra",
    "C3,1,,,,,,2016-05-26 00:59:00,,,,,,,,,2,0",
    "D4,1,,,,,,2016-05-26 01:03:00,,,,,,,,,2,0",
    "H8,1,,,,,,2016-05-26 01:00:00.750,,,,,,,,,+4,0",
    "E5,1,,,,,,2016-05-26 23:59:00,,,,,,,,,1073741824,3",
    "E5,1,,,,,,2016-05-26 24:10:00,,,,,,,,,1,0",
    "F,6_1,,,,,,2016-05-26 12:00:00,,,,,,,,,0,0",
    "京G7,2,,,,,,2016-5-26 7:5:0,,,,,,,,,1,0",
    "A1,1,,,,,,not-a-time,,,,,,,,,1,0",
    "B2,1,,,,,,2016-05-26T10:00:00,,,,,,,,,0,0",
    "A1,1,,,,,,2016-05-26 10:00:00,,,,,,,,,oops,",
    "short,line",
]

EXPECTED_ACTIVITY_REPORT = [
    ",2,2",
    "2016-05-26_0_bus,1,2",
    "2016-05-26_100_truck,1,1",
    "2016-05-26_10_truck,1,1",
    "2016-05-26_12_null,3,3",
    "2016-05-26_144_tanker,1,1",
    "2016-05-26_1_bus,1,1",
    "2016-05-26_288_coach,1,1",
    "2016-05-26_2_coach,1,1",
    "2016-5-26_85_货车,1,1",
]

EXPECTED_STATUS = [(0, 6), (1, 3), (2, 2), (10, 1), (30, 1)]
EXPECTED_ALARM = [(0, 2), (1, 2)]

# Note bodies with tabs, double spaces, a form feed, a vertical tab and a
# no-break space (the last two are ordinary characters inside words).
NOTE_BODIES = ["  the bus\tthe  Bus ", "", "bus,\fbus", "a\u000bb c\u00a0d", None]
EXPECTED_WORDS = [("Bus", 1), ("a\u000bb", 1), ("bus", 2), ("bus,", 1), ("c\u00a0d", 1), ("the", 2)]

LANDED = dt.datetime(2016, 5, 27, 0, 30)


def feed_df(spark, lines=FEED_LINES, path="/landing/20160526/gw-a/410000.data", landed=LANDED):
    rows = [(path, i + 1, landed, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed_path string, line_no long, landed_at timestamp_ntz, line string")


def catalog_df(spark, lines=CATALOG_LINES):
    rows = [(10 * (i + 1), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_no long, line string")


def notes_df(spark, bodies=NOTE_BODIES):
    rows = [(i + 1, dt.datetime(2016, 5, 26, 8, i), None, "app", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "note_id long, sent_at timestamp_ntz, plate string, channel string, body string")
