"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardline.session import shared_dir

ROW = "_row"  # tells rows apart where ids are missing or repeated
BITMAP_BYTES = 64 << 20


def new_folder(df: DataFrame, name: str) -> str:
    """A fresh path below the folder that the whole cluster shares."""
    return f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it read back.

    Later steps start from the files, so neither a lost executor nor a second
    use repeats the work before them.
    """
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str = ROW) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str, row: str = ROW) -> DataFrame:
    """``df``, stored, with a column ``row`` that differs for every row and is never null."""
    return stored(df.withColumn(row, F.monotonically_increasing_id()), name)


def pick_rows(rows: DataFrame, chosen: DataFrame, row: str = ROW, keep: bool = True) -> DataFrame:
    """The :func:`numbered` ``rows`` that ``chosen`` lists, or with ``keep`` false all others.

    Wide rows stay where they are: every task gets a bitmap of all row numbers.
    Only where these bitmaps pass BITMAP_BYTES, at some 500 million rows, are rows shuffled.
    """
    bucket, bit = F.bitmap_bucket_number(row), F.bitmap_bit_position(row)
    marks = stored(chosen.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("marks")), "row-marks")
    if marks.count() * 4096 > BITMAP_BYTES:
        return rows.hint("merge").join(chosen.select(row), row, "left_semi" if keep else "left_anti").select(*rows.columns)
    at = free_name(rows, "_bucket")
    mark = free_name(rows, "_marks")
    byte = F.conv(F.hex(F.substring(mark, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.call_function("shiftright", byte, (bit % 8).cast("int")).bitwiseAND(1) == 1, F.lit(False))
    marked = rows.withColumn(at, bucket).join(F.broadcast(marks.toDF(at, mark)), at, "left")
    return marked.where(found if keep else ~found).select(*rows.columns)


def map_batches(df: DataFrame, schema: T.StructType,
                work: Callable[[], Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]]) -> DataFrame:
    """Run ``work()`` once per task and its result on each Arrow batch of that task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = work()
        for batch in batches:
            yield from step(batch)

    return df.mapInArrow(run, schema)


def field(df: DataFrame, column: str, name: str | None = None) -> T.StructField:
    """The column's field, nullable, under ``name``."""
    return T.StructField(name or column, df.schema[column].dataType, True)
