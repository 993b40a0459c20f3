"""Helpers shared by the text operators: reading tables and per-text functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

from strata.session import shared_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once, so that later reads don't compute it again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def text_digest() -> Column:
    """A hash of ``text`` that tells copies from other texts. NULL counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest")


def map_texts(
    df: DataFrame,
    keep: Sequence[str],
    make: Callable[[], Callable[[bytes], tuple]],
    result: str,
    text_col: str = "text",
) -> DataFrame:
    """Columns ``keep`` of ``df`` with the columns ``result`` (DDL) that a function derives from each text.

    ``make`` runs once per task and returns the function, which gets the UTF-8 bytes of one
    whole text (a NULL text counts as empty) and returns one value per result column.
    """
    made = _parse_datatype_string(result)
    kept = [df.schema[c] for c in keep]
    picked = df.select(*(df[c] for c in keep), df[text_col])
    return picked.mapInArrow(_per_text(make, made, len(kept), None), StructType([*kept, *made.fields]))


def map_documents(docs: DataFrame, make: Callable[[], Callable[[bytes], tuple]], result: str) -> DataFrame:
    """Like :func:`map_texts`, but keeps whole rows, packed as the struct ``row``.

    Packing keeps the columns of ``docs`` apart from the result columns, whatever their names.
    """
    made = _parse_datatype_string(result)
    packed = docs.select(F.struct("*").alias("row"))
    return packed.mapInArrow(_per_text(make, made, 1, "text"), StructType([*packed.schema.fields, *made.fields]))


def _per_text(make: Callable, made: StructType, kept: int, field: str | None) -> Callable:
    """The batch function: the text is the field ``field`` of the first column, or the column after the kept ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        derive = make()
        for batch in batches:
            texts = (batch.column(0).field(field) if field else batch.column(kept)).cast(pa.binary())
            rows = [derive(t.as_py() or b"") for t in texts]
            columns = list(zip(*rows)) if rows else [[] for _ in made.fields]
            new = [pa.array(c, type=to_arrow_type(f.dataType)) for c, f in zip(columns, made.fields, strict=True)]
            names = [*batch.schema.names[:kept], *made.names]
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *new], names=names)

    return run
