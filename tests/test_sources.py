"""Declared-schema readers: CSV round trip, streams from a single file, strict times."""

from pyspark.sql import functions as F

from clickworth.functions.times import valid_time, valid_time_ntz
from clickworth.sources.events import EventTables, read_event_csv


def test_csv_round_trip(spark, data_dir, tmp_path):
    events = EventTables(data_dir).train(spark)
    path = str(tmp_path / "csv")
    # columns written in another order: the reader selects by name
    events.select("user_session", "session_value", *[c for c in events.columns if c not in ("user_session", "session_value")]) \
        .write.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_event_csv(spark, path, labelled=True)
    assert back.columns == events.columns
    # CSV carries no difference between empty text and null: both read back as null
    events = events.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                             for c, t in events.dtypes])
    a = sorted((tuple(r) for r in events.collect()), key=repr)
    b = sorted((tuple(r) for r in back.collect()), key=repr)
    assert a == b


def test_strict_event_times(spark):
    # made-up time texts covering each way a value can fail to be a time
    texts = ["2025-06-01 00:02:33", "2025-06-31 00:00:00", "2025-13-01 00:00:00", "0000-00-00 00:00:00",
             "2025-06-01 23:59:60", "2025-06-01 24:00:00", " 2025-06-01 00:02:33", "2025/06/05 10:00:00",
             "1717200000", "2025-06-01T00:02:33Z", "", "N/A", None, "2024-02-29 10:00:00", "2025-02-29 10:00:00",
             "2025-06-01 00:02:33\\t"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", valid_time_ntz("t").cast("string").alias("v")).collect()}
    assert got["2025-06-01 00:02:33"] == "2025-06-01 00:02:33"
    assert got["2024-02-29 10:00:00"] == "2024-02-29 10:00:00"
    assert sum(v is not None for v in got.values()) == 2
    inst = df.where(F.col("t") == "2025-06-01 00:02:33").select(F.unix_timestamp(valid_time("t"))).first()[0]
    assert inst == 1748736153


def test_csv_quotes_by_hand(spark, tmp_path):
    # made-up rows with doubled quotes, commas and a line end inside fields
    path = tmp_path / "log.csv"
    path.write_text('event_time,event_type,product_id,category_id,user_id,user_session\n'
                    '2025-06-22 00:00:01,"a ""b"", c",SKU-1,"x\ny",U1,s1\n')
    assert [tuple(r) for r in read_event_csv(spark, str(path), labelled=False).collect()] == [
        ("2025-06-22 00:00:01", 'a "b", c', "SKU-1", "x\ny", "U1", "s1")]


def test_time_with_a_line_end_is_no_time(spark):
    df = spark.createDataFrame([("2025-06-01 00:02:33\n",)], "t string")
    assert df.select(valid_time_ntz("t")).first()[0] is None
