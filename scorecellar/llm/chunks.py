"""Apply vectorised Python functions to text columns in chunks of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorecellar.llm.arrays import batch_slices
from scorecellar.runtime import ship_package

# Intermediate arrays use tens of bytes of memory per byte of text.
CHUNK_BYTES = 1_000_000


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create a UDF that maps a text column, plus any extra columns, to a struct of ``schema``.

    ``func`` receives a chunk of each column as an Arrow array, and returns one array per field.
    """
    ship_package(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(c[chunk_slice] for c in columns))
            for chunk_slice in _chunk_slices(columns[0], chunk_bytes)
        )
        batches = (
            pa.record_batch(list(result), schema=arrow_schema) for result in results
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Unless marked nondeterministic, a filter on one field makes the optimiser run the UDF twice.
    return F.arrow_udf(apply, spark_schema).asNondeterministic()


def flat_map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str | StructType
) -> DataFrame:
    """Split ``df`` into chunks by ``text`` size, and map each chunk to zero or more rows."""
    return flat_map_texts_streaming(df, lambda chunk: [func(chunk)], schema)


def flat_map_texts_streaming(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Like :func:`flat_map_texts`, but ``func`` yields each chunk's output rows in batches."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in _chunk_slices(batch["text"], CHUNK_BYTES):
                for columns in func(batch[chunk_slice]):
                    yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply, spark_schema)


def _chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return batch_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)
