"""Readers for the raw tables, always with an explicit schema.

Explicit schemas avoid an inference pass over the data and keep a job's column
types stable when a file is missing a column or a value.  Parquet scans built
here keep Catalyst's column pruning and filter pushdown: callers select and
filter after reading and the scan reads only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LOG = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

TAGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("tagged_at", T.LongType()),
    ]
)

#: Number of challenge bits in a challenge-response record.
N_CHALLENGE_BITS = 128
FEATURE_COLUMNS = [f"f{i}" for i in range(N_CHALLENGE_BITS)]

CHALLENGES = T.StructType(
    [T.StructField("sample_id", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in FEATURE_COLUMNS]
    + [T.StructField("response", T.IntegerType())]
)

INTL_TAGS = T.StructType([T.StructField(f.name, T.LongType() if f.name == "movie_id" else f.dataType) for f in TAGS.fields])

SCHEMAS = {
    "access_log": ACCESS_LOG,
    "movies": MOVIES,
    "ratings": RATINGS,
    "tags": TAGS,
    "newcomer_ratings": RATINGS,
    "intl_tags": INTL_TAGS,
    "puf_train": CHALLENGES,
    "puf_test": CHALLENGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` as a stream: each new parquet file is new input.

    A table may be one file or a folder of files; new files dropped next to it
    (or into it) are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_feature_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headerless CSV of numeric columns; positional names ``_c0 …`` unless a schema is given."""
    reader = spark.read.option("header", False)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
