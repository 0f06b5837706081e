"""Column expressions for document text."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def fold_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def uniform_hash(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1), deterministic across runs and task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def bounded_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of a few megabytes, so peak memory depends on the longest text, not the batch size."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    boundaries = (np.flatnonzero(np.diff(offsets // SLICE_BYTES)) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def arrow_column(
    func: Callable[..., Sequence], data_type: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` to the input columns as an Arrow UDF. The first input must be a string or binary column.

    Spark's default batches of 10,000 texts use hundreds of megabytes of off-heap executor memory, so this also sets
    a session-wide byte limit on Arrow batches unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in bounded_slices(arrays[0]):
                yield pa.array(
                    func(*(array[row_slice] for array in arrays)), arrow_type
                )
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(evaluate, spark_type)(*inputs)
