"""File scans and sinks: round trips, overwrite rules and typed-read edge cases."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakelens.plans import players as pl
from lakelens.sources import files
from lakelens.sources.tables import read_table
from tests.compare import _key, _norm


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def test_convert_round_trips_and_overwrite_rules(spark, data_root, tmp_path):
    projected = pl.players_convert(read_table(spark, f"{data_root}/odd", "players"))
    paths = files.convert(projected, str(tmp_path / "out"))
    for fmt, path in paths.items():
        assert rows(files.read_table_copy(spark, path, fmt, pl.CONVERT_SCHEMA)) == rows(projected), fmt
    with pytest.raises(AnalysisException):
        files.write_table(projected, paths["csv"], "csv")
    files.write_table(projected.limit(3), paths["json"], "json", overwrite=True)
    assert files.read_table_copy(spark, paths["json"], "json", pl.CONVERT_SCHEMA).count() == 3


def test_declared_int_gives_null_and_row_survives(spark, tmp_path):
    path = tmp_path / "money.csv"
    path.write_text("short_name,value_eur\nA. Player,850000.0\nB. Player,12\n", encoding="utf-8")
    as_int = files.scan_csv_schema(spark, str(path), "short_name STRING, value_eur INT").collect()
    assert [(r.short_name, r.value_eur) for r in as_int] == [("A. Player", None), ("B. Player", 12)]
    as_double = files.scan_csv_schema(spark, str(path), "short_name STRING, value_eur DOUBLE").collect()
    assert as_double[0].value_eur == 850000.0
    assert files.scan_csv_header(spark, str(path)).schema.simpleString() == \
        "struct<short_name:string,value_eur:string>"
    assert dict(files.scan_csv_infer(spark, str(path)).dtypes)["value_eur"] == "double"


def test_quoted_multiline_cell_is_one_row(spark, tmp_path):
    path = tmp_path / "movies.csv"
    path.write_text('id,overview\n1,"Comma, newline\nand ""quotes"" with accents: éàü"\n2,plain\n',
                    encoding="utf-8")
    got = files.scan_csv_quoted(spark, str(path), "id INT, overview STRING").orderBy("id").collect()
    assert [r.id for r in got] == [1, 2]
    assert got[0].overview == 'Comma, newline\nand "quotes" with accents: éàü'


def test_json_lines_multiline_and_parquet_types(spark, tmp_path):
    lines = tmp_path / "lines.json"
    lines.write_text('{"name": "a", "wage": "100.0"}\n{"name": "b", "wage": 200.5}\n', encoding="utf-8")
    got = files.scan_json_lines(spark, str(lines), "name STRING, wage DOUBLE").orderBy("name").collect()
    assert [r.wage for r in got] == [None, 200.5]
    doc = tmp_path / "doc.json"
    doc.write_text('[\n {"id": 1, "name": "Action"},\n {"id": 2, "name": "Drama"}\n]\n', encoding="utf-8")
    assert files.scan_json_multiline(spark, str(doc)).count() == 2
    pq = str(tmp_path / "p")
    spark.createDataFrame([("a", "100.0")], "name STRING, wage STRING").write.parquet(pq)
    with pytest.raises(Exception):
        files.scan_parquet(spark, pq, "name STRING, wage DOUBLE").collect()
    assert files.scan_parquet(spark, pq).collect()[0].wage == "100.0"


def test_edition_files_read_as_one_table(spark, data_root, tmp_path):
    players = read_table(spark, f"{data_root}/odd", "players").select(
        "sofifa_id", "short_name", "overall", "edition")
    for e in range(15, 23):
        (players.where(F.col("edition") == e).drop("edition").coalesce(1)
         .write.option("header", True).csv(str(tmp_path / f"tmp_{e}")))
        part = next((tmp_path / f"tmp_{e}").glob("part-*.csv"))
        part.rename(tmp_path / f"players_{e}.csv")
    scanned = files.scan_editions(spark, str(tmp_path / "players_*.csv"),
                                  "sofifa_id BIGINT, short_name STRING, overall INT")
    assert rows(scanned.select("sofifa_id", "short_name", "overall", "edition")) == rows(players)


def test_edition_columns_follow_each_files_header(spark, tmp_path):
    (tmp_path / "players_15.csv").write_text('name,club,overall\n"B ""q"", c",X,80\n', encoding="utf-8")
    (tmp_path / "players_16.csv").write_text('overall,other,name\n81,?,"two\nlines"\n', encoding="utf-8")
    scanned = files.scan_editions(spark, str(tmp_path / "players_*.csv"), "name STRING, club STRING, overall INT")
    assert sorted(map(tuple, scanned.collect())) == [('B "q", c', "X", 80, 15), ("two\nlines", None, 81, 16)]


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_copies_keep_awkward_text(spark, tmp_path, fmt):
    rows = [(1, " outer  "), (2, 'a "quoted", one'), (3, "two\nlines"), (4, ""), (5, None), (6, "back\\slash"), (7, " "), (8, "\\N"), (9, "\\\\N")]
    df = spark.createDataFrame(rows, "id int, name string")
    files.write_table(df, str(tmp_path / fmt), fmt)
    assert sorted(map(tuple, files.read_table_copy(spark, str(tmp_path / fmt), fmt, df.schema).collect())) == rows
