"""Readers: gzip text logs, headerless feature CSVs and typed tables."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from minelab.operators import classify, weblog
from minelab.sources import tables
from minelab.sources.files import read_log_files


def test_gzip_log_lines(spark, tmp_path):
    # Made-up log lines for the test.
    lines = ['h1 - - [01/Aug/2025:00:00:01 -0400] "GET /a/x.mpg HTTP/1.0" 200 10',
             'h2 - - [02/Aug/2025:00:00:01 -0400] "GET /b/x.mpg HTTP/1.0" 404 -', "junk"]
    path = os.path.join(tmp_path, "access.log.gz")
    with gzip.open(path, "wt") as f:
        f.write("\n".join(lines) + "\n")
    df = read_log_files(spark, path)
    assert sorted(r["value"] for r in df.collect()) == sorted(lines)
    parsed = weblog.parse_access_log(df, keep=("file_name",))
    counts = {r["name"]: r["requests"] for r in weblog.asset_counts(parsed).collect()}
    assert counts == {"x.mpg": 2}


def test_feature_csv_label_last(spark, tmp_path):
    path = os.path.join(tmp_path, "train.csv")
    with open(path, "w") as f:
        f.write("1,-1,1,-1\n-1,1,1,1\n1,1,-1,-1\n")
    df = tables.read_feature_csv(spark, path)
    assert df.columns == ["_c0", "_c1", "_c2", "_c3"]
    label, feats = classify.designate_label(df)
    assert label == "_c3" and feats == ["_c0", "_c1", "_c2"]
    recoded = df.select(classify.recode_label(label).alias("label"), *feats)
    assert sorted(r["label"] for r in recoded.collect()) == [0, 0, 1]
    vec = classify.assemble_features(recoded, feats)
    assert [list(r["vec"]) for r in vec.orderBy("_c0", "_c1").collect()][0] == [-1.0, 1.0, 1.0]
    model = classify.classifier_pipeline(feats, classify.logistic_regression()).fit(recoded)
    assert model.transform(recoded).count() == 3


def test_explicit_schema_reads(spark):
    import os as _os

    d = _os.path.join(_os.environ["TEST_DATA_DIR"], "sf0.001")
    for name, schema in tables.SCHEMAS.items():
        df = tables.read_table(spark, d, name)
        assert df.schema == schema
        assert df.limit(1).count() == 1
    assert tables.read_table(spark, d, "ratings").select(F.max("rating")).collect()[0][0] is not None


def test_cast_columns_bad_text_is_null(spark):
    from minelab.operators.relational import cast_columns

    # Made-up rating rows read as text, one of them unparseable.
    df = spark.createDataFrame([("1", "10", "4.5"), ("2", "x", "four")], "user_id string, movie_id string, rating string")
    out = cast_columns(df, {"user_id": "bigint", "movie_id": "bigint", "rating": "double"}).orderBy("user_id").collect()
    assert [tuple(r) for r in out] == [(1, 10, 4.5), (2, None, None)]
