"""CSV hand-off files for other tools.

Writing uses options that make the round trip exact: NULL is an empty field
and an empty string a quoted empty field (kept apart on read), quotes are
doubled, white space at either end is kept, and timestamps keep microseconds.  Values may hold line
breaks, so readers use multi-line parsing.

A hand-off folder is replaced without ever showing a half-written copy: each
write goes to a new sub-folder, and only after it completed is that folder
recorded in the hand-off's ``_versions`` log, which readers follow.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    # Multi-line files can't be split on read, so each holds no more than one task should read.
    "maxRecordsPerFile": "500000",
}
# On read, Spark turns both an empty field and a quoted empty field into NULL
# unless told apart: quoted empties are read as this marker (a lone NUL
# character, which scraped text never is) and turned back into "".
EMPTY_MARK = "\u0000"
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": EMPTY_MARK}
_LOG_SCHEMA = T.StructType(
    [T.StructField("written_at", T.TimestampNTZType()), T.StructField("folder", T.StringType())]
)


def write_csv(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write ``df`` as CSV with a header into a new folder under ``path`` and make it current.

    Returns the folder written.  ``partitions`` sets the number of tasks that
    write.  Each writes one part file, or several where its rows are many.
    """
    folder = f"{path.rstrip('/')}/{datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    out = df if partitions is None else df.repartition(partitions)
    out.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(folder)
    spark = df.sparkSession
    spark.createDataFrame([(datetime.now(), folder)], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{path.rstrip('/')}/_versions"
    )
    return folder


def current_folder(spark: SparkSession, path: str) -> str:
    """The newest complete CSV folder written under ``path``, or ``path`` itself
    when it holds plain CSV files written by another tool."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{path.rstrip('/')}/_versions")
    except AnalysisException:
        return path
    row = log.orderBy(F.col("written_at").desc(), F.col("folder").desc()).limit(1).collect()
    return row[0]["folder"] if row else path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, drop_index: bool = False) -> DataFrame:
    """Read hand-off CSV with an explicit schema (no inference: ``0012`` and ``NA`` stay text).

    With ``drop_index``, the files start with an unnamed row-index column,
    which is read as text and dropped.
    """
    fields = list(schema.fields)
    if drop_index:
        fields = [T.StructField("__index", T.StringType()), *fields]
    df = spark.read.options(**READ_OPTIONS).schema(T.StructType(fields)).csv(current_folder(spark, path))
    df = df.select(
        *[
            F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in fields
        ]
    )
    return df.drop("__index") if drop_index else df
