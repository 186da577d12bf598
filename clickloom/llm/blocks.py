"""Arrow UDF wrapper that applies a vectorized kernel to a text column in blocks."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.corpus import limit_arrow_batch_size
from clickloom.llm.kernels.arrays import chunk_by_size
from clickloom.llm.kernels.texts import BLOCK_BYTES, Texts


def make_block_udf(
    kernel: Callable[[Texts], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a kernel that returns one value per text as a column function. Texts must be non-null."""
    limit_arrow_batch_size(SparkSession.active())

    def apply_kernel(texts: pa.Array) -> pa.Array:
        chunks = list(chunk_by_size(Texts.of(texts).lengths, BLOCK_BYTES)) or [slice(0)]
        return pa.concat_arrays([kernel(Texts.of(texts[chunk])) for chunk in chunks])

    return lambda text: F.arrow_udf(apply_kernel, return_type)(text.cast("binary"))
