"""File helpers used for header sniffing and run markers."""

import tempfile

import pytest

from dongflow.sources import storage


def test_first_line_keeps_bytes_and_stops_at_newline(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cases = {
        "crlf.csv": b"h1,h2\r\n1,2\n",
        "no_newline.csv": b"only",
        "empty.csv": b"",
        "long.csv": b"x" * 70000 + b"\nrest",
        "cp949.csv": "이름,값\n1,2\n".encode("cp949"),
    }
    for name, data in cases.items():
        path = f"{folder}/{name}"
        with open(path, "wb") as f:
            f.write(data)
        assert storage.read_first_line(spark, path) == data.split(b"\n")[0].rstrip(b"\r"), name
    with pytest.raises(ValueError, match="longer than 100 bytes"):
        storage.read_first_line(spark, f"{folder}/long.csv", max_bytes=100)


def test_text_file_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    storage.write_text_file(spark, f"{folder}/marker", "quarters=20241,20242 é\n")
    assert storage.read_text_file(spark, f"{folder}/marker") == "quarters=20241,20242 é\n"


def test_registered_csv_table_reads_by_position_and_skips_headers(spark):
    from dongflow.sources.csv_feeds import register_csv_table, register_raw_feeds

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Two made-up deliveries; the second names its columns differently, which
    # a positional table ignores.
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as f:
        f.write('id,name\n1,"x, y"\n2,\n')
    with open(f"{folder}/b.csv", "w", encoding="utf-8") as f:
        f.write("code,label\n3, padded \n")
    register_csv_table(spark, "raw_pairs", folder, "id string, name string")
    rows = sorted(tuple(r) for r in spark.sql("SELECT id, name FROM raw_pairs").collect())
    assert rows == [("1", "x, y"), ("2", None), ("3", " padded ")]
    # Registering again replaces the definition and leaves the files alone.
    register_csv_table(spark, "raw_pairs", folder, "id string, name string")
    assert spark.table("raw_pairs").count() == 3

    stations = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{stations}/s.csv", "w", encoding="utf-8") as f:
        f.write("id,station,line,lat,lon\n0150,Seoul Station,Line 1,37.55,126.97\n")
    tables = register_raw_feeds(spark, {"station_list": stations})
    assert tables["station_list"].columns == ["station_id", "station_name", "line_name", "latitude", "longitude"]
    assert spark.table("station_list").first().station_id == "0150"


def test_large_csv_files_are_shared_out_unless_values_break_lines(spark):
    from dongflow.sources.csv_feeds import register_csv_table

    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        # Made-up deliveries of one file each; a value of the second holds a line break.
        for value, tasks in (('"say ""x"", y"', 5), ('"say ""x""\ny"', 1)):
            folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
            with open(f"{folder}/a.csv", "w", encoding="utf-8") as f:
                f.write("id,name\n" + "".join(f"{i},{value}\n" for i in range(6000)))
            table = register_csv_table(spark, "raw_long", folder, "id string, name string", line_breaks=True)
            assert table.count() == 6000 and table.select("name").distinct().count() == 1
            assert (table.rdd.getNumPartitions() >= tasks) if tasks > 1 else table.rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)


def test_registering_an_undeclared_feed_fails(spark):
    import pytest

    from dongflow.sources.csv_feeds import register_raw_feeds

    with pytest.raises(ValueError, match="no declared schema for feeds: weather"):
        register_raw_feeds(spark, {"weather": "/nonexistent"})
