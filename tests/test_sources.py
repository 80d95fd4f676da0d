"""CSV exports, the key-value text sink and the end-to-end jobs writing their output."""

import glob
import json
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tessera.plans import jobs
from tessera.sources import csv_files
from tessera.sources.tables import read_table
from tests.oracle import rows_of

# Made-up catalogue rows exercising quoting, white space, line breaks and nulls.
AWKWARD = [
    (1, None, "A|B"),
    (2, "", "C"),
    (3, ' lead\ttab "quoted", comma ', None),
    (4, "line\nbreak", ""),
    (5, "carriage\rreturn", "E"),
    (6, "  ", "(no genres listed)"),
    (7, "Café ½ — naïve…", "Drama|Drama"),
    (8, "\"", "|"),
    (9, "\0", "null"),
]


def test_catalogue_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "movie_id bigint, title string, genres string")
    folder = os.path.join(scratch, "movies")
    csv_files.write_catalogue_csv(df.repartition(3), folder)
    assert rows_of(csv_files.read_catalogue_csv(spark, folder)) == rows_of(df)


def test_catalogue_csv_round_trip_of_the_table(spark, odd, scratch):
    df = read_table(spark, odd, "movies")
    folder = os.path.join(scratch, "movies")
    csv_files.write_catalogue_csv(df, folder)
    assert rows_of(csv_files.read_catalogue_csv(spark, folder)) == rows_of(df)


def test_malformed_catalogue_csv_fails(spark, scratch):
    folder = os.path.join(scratch, "bad")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("movie_id,title,genres\n1,ok,A\nnot-a-number,x,B\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_files.read_catalogue_csv(spark, folder).collect()


def test_specimen_csv_per_lot(spark, odd, scratch):
    df = read_table(spark, odd, "specimens")
    folder = os.path.join(scratch, "specimens")
    csv_files.write_specimens_csv_by_lot(df, folder)
    lots = {r.lot for r in df.select("lot").distinct().collect()}
    files = glob.glob(os.path.join(folder, "lot=*", "*.csv"))
    assert len(files) == len(lots)
    with open(files[0]) as f:
        assert f.readline().strip() == ",".join(csv_files.SPECIMEN_CSV_COLUMNS)
    back = csv_files.read_specimen_csv(spark, folder)
    assert back.columns == df.columns
    assert rows_of(back) == rows_of(df)


def test_malformed_specimen_csv_fails(spark, scratch):
    folder = os.path.join(scratch, "specimens", "lot=x")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("Id,SepalLengthCm,SepalWidthCm,PetalLengthCm,PetalWidthCm,Species\n1,5.1,3,1,0.2,a\n"
                "2,five,3,1,0.2,b\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_files.read_specimen_csv(spark, os.path.dirname(folder)).collect()


def _lines(folder):
    out = []
    for path in glob.glob(os.path.join(folder, "part-*")):
        with open(path, encoding="utf-8") as f:
            out += f.read().splitlines()
    return out


def test_jobs_write_key_value_lines(spark, sf001, scratch):
    def t(name):
        return os.path.join(sf001, name + ".parquet")

    ranked = jobs.top_keywords_job(spark, t("movies"), t("stop_words"), os.path.join(scratch, "kw"))
    lines = _lines(os.path.join(scratch, "kw"))
    assert len(lines) == ranked.select("genre").distinct().count()
    for line in lines:
        key, value = line.split("\t", 1)
        words = json.loads(value)
        assert isinstance(json.loads(key), str) and 1 <= len(words) <= 10

    predictions = jobs.knn_job(spark, t("specimens"), os.path.join(scratch, "knn"))
    lines = _lines(os.path.join(scratch, "knn"))
    assert sorted((json.loads(a), json.loads(b)) for a, b in (x.split("\t") for x in lines)) == \
        sorted((r.specimen_id, r.species) for r in predictions.collect())

    norms = jobs.frobenius_job(spark, t("matrix_lines"), os.path.join(scratch, "norm"))
    assert len(_lines(os.path.join(scratch, "norm"))) == norms.count()

    reversed_links = jobs.reverse_graph_job(spark, t("link_lines"), os.path.join(scratch, "rev"))
    from tessera.plans import graph
    assert rows_of(reversed_links) == rows_of(graph.reverse_graph(spark, sf001))


def test_keyword_job_reads_csv_exports(spark, sf001, scratch):
    folder = os.path.join(scratch, "movies")
    csv_files.write_catalogue_csv(read_table(spark, sf001, "movies"), folder)
    ranked = jobs.top_keywords_job(spark, folder, os.path.join(sf001, "stop_words.parquet"),
                                   os.path.join(scratch, "out"), movies_csv=True)
    from tessera.plans import keywords
    assert rows_of(ranked) == rows_of(keywords.top_keywords(spark, sf001))


def test_failed_job_writes_nothing(spark, scratch):
    from tessera.sources.tables import LINK_LINES_SCHEMA
    src = os.path.join(scratch, "links.parquet")
    spark.createDataFrame([("f", 1, "1 2"), ("f", 2, "1 x")], LINK_LINES_SCHEMA).write.parquet(src)
    out = os.path.join(scratch, "rev")
    with pytest.raises((PySparkException, Py4JJavaError)):
        jobs.reverse_graph_job(spark, src, out)
    assert not glob.glob(os.path.join(out, "part-*"))


def test_jobs_start_from_text_files(spark, scratch):
    for name, content in [("m/matrix_id=3/a.txt", "1 2\n\n"), ("m/matrix_id=3/b.txt", "2"), ("m/matrix_id=4/a.txt", "5\n"),
                          ("g/a.txt", "# made up\n1 2\n"), ("g/b.txt", "3\t3\r\n")]:
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(content)
    norms = jobs.frobenius_job(spark, f"{scratch}/m", f"{scratch}/norms", text=True)
    assert rows_of(norms) == [(3, 3.0), (4, 5.0)]
    flipped = jobs.reverse_graph_job(spark, f"{scratch}/g", f"{scratch}/flipped", text=True)
    assert rows_of(flipped) == [(2, 1), (3, 3)]
    back = jobs.reverse_graph_job(spark, f"{scratch}/flipped", f"{scratch}/back", text=True)
    assert rows_of(back) == [(1, 2), (3, 3)]


def test_missing_species_spellings(spark, scratch):
    os.makedirs(f"{scratch}/lot=a")
    with open(f"{scratch}/lot=a/part.csv", "w") as f:
        f.write("Id,SepalLengthCm,SepalWidthCm,PetalLengthCm,PetalWidthCm,Species\n"
                '1,1,1,1,1,NA\n2,1,1,1,1,"null"\n3,1,1,1,1,\n4,1,1,1,1,Na\n')
    species = lambda missing: [r.species for r in csv_files.read_specimen_csv(spark, scratch, missing)
                               .orderBy("specimen_id").collect()]
    assert species(csv_files.MISSING_VALUES) == [None, None, None, "Na"]
    assert species(()) == ["NA", "null", None, "Na"]


def write_files(folder, files):
    for name, content in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(content)


def test_columns_are_found_by_each_header(spark, scratch):
    write_files(scratch, {"a.csv": 'title,"movie_id",genres\n"x\ny",1,A\n', "b.csv": "\ufeffgenres,Title,extra,title,movie_id\r\nB,no,,z,2\r\n",
                          "c.csv": "", "d.csv": "genres,title,movie_id\n"})
    back = csv_files.read_catalogue_csv(spark, scratch)
    assert rows_of(back) == [(1, "x\ny", "A"), (2, "z", "B")]
    write_files(scratch, {"e.csv": "title,movie_id\nx,1\n"})
    with pytest.raises(ValueError, match="genres"):
        csv_files.read_catalogue_csv(spark, scratch)


@pytest.mark.parametrize("record", ["A,1", "A,1,x,y", "A,one,x"])
def test_malformed_record_fails_among_mixed_headers(spark, scratch, record):
    write_files(scratch, {"a.csv": "title,movie_id,genres\nx,1,A\n", "b.csv": f"genres,movie_id,title\n{record}\n"})
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_files.read_catalogue_csv(spark, scratch).count()


def test_specimen_columns_by_name_below_lot_folders(spark, scratch):
    names = csv_files.SPECIMEN_CSV_COLUMNS
    write_files(scratch, {"lot=a b%25c/p.csv": ",".join(names) + "\n1,1,2,3,4,x\n",
                          "lot=007/p.csv": ",".join(names[::-1]) + "\ny,4,3,2,1,2\n"})
    assert rows_of(csv_files.read_specimen_csv(spark, scratch)) == [
        (1, "a b%c", 1.0, 2.0, 3.0, 4.0, "x"), (2, "007", 1.0, 2.0, 3.0, 4.0, "y")]


def test_inferred_types(spark, scratch):
    write_files(scratch, {"k=1/a.csv": 'i,d,s,n\n1,+.5e3,1,\n-9223372036854775808,NA,1d,""\n', "k=1/b.csv": "n,i\nNaN,7\n",
                          "k=2/a.csv": "i,s\n9223372036854775808, 1\n"})
    found = csv_files.infer_csv_types(spark, scratch, ["k"], csv_files.MISSING_VALUES)
    assert rows_of(found) == [("1", "d", "DOUBLE", 2, 1), ("1", "i", "BIGINT", 3, 0), ("1", "n", None, 3, 3),
                              ("1", "s", "STRING", 2, 0), ("2", "i", "DOUBLE", 1, 0), ("2", "s", "STRING", 1, 0)]
