import pytest

from gridstats.functions.coords import parse_coordinate
from gridstats.sources.geocodes import geocode_ingest, parse_geocodes, read_geocodes_csv

CASES = [
    ("49.1", 49.1),
    (" 49.1 ", 49.1),
    ("4.9e+01", 49.0),
    ("+1", 1.0),
    (".5", 0.5),
    ("5.", 5.0),
    ("-0.25", -0.25),
    ("0", 0.0),
    ("", None),
    ("   ", None),
    ("abc", None),
    ("NaN", None),
    ("Infinity", None),
    ("-Infinity", None),
    ("1e400", None),
    ("49,1", None),
    ("нет данных", None),
    ("1d", None),
    ("0x10", None),
    ("1 2", None),
    (None, None),
]


def test_parse_coordinate_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r.v for r in df.select(parse_coordinate("t").alias("v")).collect()]
    assert got == [v for _, v in CASES]


def test_bad_rows_are_dropped_not_raised(spark):
    rows = [(1, "a", None, "49.1", "55.8"), (2, "b", None, "abc", "55.8"), (3, "c", None, "NaN", ""), (3, "c", None, "49.1", "55.8")]
    g = spark.createDataFrame(rows, "id long, address string, translated_address string, longitude string, latitude string")
    assert sorted(parse_geocodes(g).collect()) == [(1, 49.1, 55.8), (3, 49.1, 55.8)]
    ingested = {(r.id, r.valid) for r in geocode_ingest(g).collect()}
    assert ingested == {(1, True), (2, False), (3, False), (3, True)}


def _write(path, header, rows):
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for r in rows:
            f.write(r + "\n")


def test_csv_reader_fixed_schema(spark, scratch):
    # Addresses are made up for the test.
    path = f"{scratch}/geo.csv"
    _write(path, "id,address,translated_address,longitude,latitude", ["1,Казань,Kazan,49.1,55.8", "2,,,,"])
    rows = read_geocodes_csv(spark, path).collect()
    assert rows[0].id == 1 and rows[0].longitude == "49.1" and rows[1].address is None


def test_csv_reader_rejects_swapped_coordinate_headers(spark, scratch):
    path = f"{scratch}/swapped.csv"
    _write(path, "id,address,translated_address,latitude,longitude", ["1,Казань,Kazan,55.8,49.1"])
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_geocodes_csv(spark, path).collect()


def test_parse_matches_column_sql_for_odd_table(spark, data_dir):
    import os

    from compare import assert_same, run_sql

    from gridstats.plans.expected_sql import PARSE_COORDINATES_SQL

    folder = os.path.join(data_dir, "odd")
    if not os.path.exists(folder):
        pytest.skip("no odd tables")
    got = parse_geocodes(spark.read.parquet(f"{folder}/geocodes.parquet")).toPandas()
    assert_same(got, run_sql(folder, PARSE_COORDINATES_SQL))


def test_ingest_writes_points_and_quarantine(spark, scratch):
    from gridstats.plans.ingest import ingest_geocodes

    # Geocoder rows are made up for the test.
    rows = [(1, "a", None, "49.1", "55.8"), (2, "b", None, "0,5", "55.8"), (3, "c", None, None, None), (1, "a", None, "49.1", "55.8")]
    g = spark.createDataFrame(rows, "id long, address string, translated_address string, longitude string, latitude string")
    points, quarantine = f"{scratch}/points", f"{scratch}/quarantine"
    out = ingest_geocodes(spark, g, points, quarantine)
    assert sorted((r.id, r.valid) for r in out.collect()) == [(1, True), (1, True), (2, False), (3, False)]
    assert sorted(r.id for r in spark.read.parquet(points).collect()) == [1, 1]
    assert sorted(r.id for r in spark.read.parquet(quarantine).collect()) == [2, 3]
