"""Builders of small landed-table rows for tests. All values are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
                    T.StructField("relative_humidity_2m", T.ArrayType(T.DoubleType())),
                    T.StructField("wind_speed_10m", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def epoch_ms(text: str) -> int:
    t = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return int(round(t.timestamp() * 1000))


def feature(event_id="q1", time="2024-01-01T10:59:00.123", mag=1.24, place="Test Ridge",
            coords=(-122.805, 38.824, 2.1), **extra) -> str:
    props = {"mag": mag, "place": place, "time": epoch_ms(time) if isinstance(time, str) else time}
    doc = {"type": "Feature", "properties": props, "geometry": {"type": "Point", "coordinates": list(coords) if coords is not None else None}}
    if event_id is not ...:
        doc["id"] = event_id
    doc.update(extra)
    return json.dumps(doc)


def lines_df(spark, texts, day="2024/01/01", arrival="2024-01-01 12:00:00"):
    t0 = dt.datetime.fromisoformat(arrival)
    rows = [
        (i, f"earthquakes/{day}/12/delivery-{i // 100}", i, t0 + dt.timedelta(seconds=i), text)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def response(response_id, lat, lon, day, times, temps=None, hums=None, winds=None, source="archive",
             fetched="2024-01-02 00:00:00"):
    n = len(times)
    return (
        response_id,
        source,
        lat,
        lon,
        dt.date.fromisoformat(day),
        dt.datetime.fromisoformat(fetched),
        (times, temps if temps is not None else [7.5] * n, hums if hums is not None else [81.0] * n,
         winds if winds is not None else [4.2] * n),
    )


def responses_df(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def records_df(spark, rows):
    """rows: (object_key, body dict or text)."""
    t = dt.datetime(2024, 1, 2)
    return spark.createDataFrame(
        [(k, t, b if isinstance(b, str) else json.dumps(b)) for k, b in rows], RECORD_SCHEMA
    )
