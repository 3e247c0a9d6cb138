from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from routeprivacy.sources.visits import ingest_visits, read_visit_csv, typed_visits, visit_quarantine
from tests.fixtures import raw_visits


def _row(day, time, dest="1111", taxi="A"):
    return (taxi, day, time, "rain", dest, "1", "0", "0", None)


def test_day_and_time_typing(spark):
    rows = [
        _row("1", "0"),
        _row(" 3", "12 "),
        _row("+5", "-1"),
        _row(None, "7"),
        _row("", "8"),
        _row("   ", None),
        _row("99", "48"),
        _row("x", "1"),
        _row("3.0", "1"),
        _row("1", "12:30"),
        _row("NaN", "NaN"),
        _row("O7", "1"),
        _row("1e0", "1"),
        _row("2", "1O"),
        _row("99999999999", "1"),
    ]
    raw = raw_visits(spark, rows)
    typed = typed_visits(raw).select("Day", "Time").collect()
    assert [(r.Day, r.Time) for r in typed] == [
        (1, 0),
        (3, 12),
        (5, -1),
        (None, 7),
        (None, 8),
        (None, None),
        (99, 48),
    ]
    quarantined = visit_quarantine(raw).collect()
    assert [(r.Day, r.Time, r.reason) for r in quarantined] == [
        ("x", "1", "bad_day"),
        ("3.0", "1", "bad_day"),
        ("1", "12:30", "bad_time"),
        ("NaN", "NaN", "bad_day"),
        ("O7", "1", "bad_day"),
        ("1e0", "1", "bad_day"),
        ("2", "1O", "bad_time"),
        ("99999999999", "1", "bad_day"),
    ]
    assert raw.count() == len(typed) + len(quarantined)


def test_other_columns_unchanged(spark):
    raw = raw_visits(spark, [(" a ", "1", "2", "long note", " 1111", "x", "y", "z", "")])
    row = typed_visits(raw).first()
    assert (row.T_Link_ID, row.Dest, row.Weather, row.CntOn, row._c8) == (" a ", " 1111", "long note", "x", "")


def test_law_on_odd_tables(spark, odd):
    raw = spark.read.parquet(f"{odd}/taxi_visits.parquet")
    assert typed_visits(raw).count() + visit_quarantine(raw).count() == raw.count()


def test_csv_scan_keeps_text(spark, scratch):
    path = f"{scratch}/visits.csv"
    with open(path, "w") as fh:
        fh.write("T_Link_ID,Day,Time,Weather,Dest,CntOn,CntOff,CntEmp,\n")
        fh.write("A,1,2,,0111,1,0,0,\n")
        fh.write("A,x,1,,1111,1,0,0,\n")
    raw = read_visit_csv(spark, path)
    assert raw.where(F.col("Dest") == "0111").count() == 1
    assert typed_visits(raw).count() == 1
    assert visit_quarantine(raw).first().reason == "bad_day"


def test_ingest_keeps_a_file_open_per_outcome(spark, scratch, monkeypatch):
    """Without that, Spark sorts all rows of a task by outcome before it writes them."""
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    usual = spark.conf.get(setting)

    def watched(writer, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    counts = ingest_visits(raw_visits(spark, [_row("1", "0"), _row("x", "1"), _row("2", "3")]), f"{scratch}/visits")
    assert counts == {"read": 3, "kept": 2, "quarantined": 1}
    assert seen == [2] and spark.conf.get(setting) == usual
