"""Write, read back and compare."""

import os

from pyspark.sql import functions as F

from reviewguard import schemas
from reviewguard.sources import landing, sinks
from reviewguard.sources.tables import read_source, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_landing_round_trip(spark, sf0001, tmp_path):
    films = read_table(spark, sf0001, "films")
    csv_dir = str(tmp_path / "csv")
    films.coalesce(1).write.csv(os.path.join(csv_dir, "films.csv"), header=True, escape='"')
    from_csv = read_source(spark, csv_dir, "films", "csv")
    assert _rows(from_csv) == _rows(films)
    landed = landing.csv_to_parquet(spark, os.path.join(csv_dir, "films.csv"), str(tmp_path / "landed"), schemas.FILMS)
    assert _rows(spark.read.parquet(landed)) == _rows(films)


def test_land_raw_tables_twice_replaces(spark, sf0001, tmp_path):
    first = landing.land_raw_tables(spark, sf0001, str(tmp_path))
    second = landing.land_raw_tables(spark, sf0001, str(tmp_path))
    assert first == second
    assert dict((t, n) for t, n, _ in first)["raw_reviews"] == read_table(spark, sf0001, "critic_reviews").count()
    views = landing.load_raw_tables(spark, str(tmp_path))
    assert set(views) == {"raw_reviews", "raw_movies", "raw_corpus"}


def test_upsert_metrics_keeps_other_models(spark, tmp_path):
    path = str(tmp_path / "metrics")
    sinks.upsert_metrics(spark, path, "a", {"x": 1.0})
    sinks.upsert_metrics(spark, path, "b", {"y": 2.0})
    out = sinks.upsert_metrics(spark, path, "a", {"x": 3.0, "z": 4.0})
    got = sorted((r.model, r.metric, r.value) for r in out.collect())
    assert got == [("a", "x", 3.0), ("a", "z", 4.0), ("b", "y", 2.0)]


def test_publish_switches_current_version(spark, tmp_path):
    base = str(tmp_path / "t")
    sinks.publish_table(spark.range(3), base)
    sinks.publish_table(spark.range(5), base)
    assert sinks.read_published(spark, base).count() == 5


def test_exported_csv_keeps_quotes_commas_and_line_breaks(spark, tmp_path):
    import csv
    import glob

    from reviewguard.sources.sinks import export_csv

    texts = ['say "hi", x', "two\nlines", "back\\slash", 'ends with "', "plain"]
    path = export_csv(spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1), str(tmp_path / "out"))
    with open(glob.glob(f"{path}/*.csv")[0], newline="", encoding="utf-8") as file:
        assert [row["text"] for row in csv.DictReader(file)] == texts
    back = spark.read.csv(path, header=True, multiLine=True, escape='"').orderBy("id")
    assert [r.text for r in back.collect()] == texts
