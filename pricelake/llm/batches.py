"""Process Arrow batches inside tasks, in slices that bound Python worker memory."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from pricelake.llm.columns import null_to_empty, with_struct_fields

# Target slice size, in bytes of text or list elements. A larger row starts a new slice.
SLICE_SIZE = 1 << 20

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class RaggedArray(NamedTuple):
    """Variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray | list[int]) -> Self:
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Self:
        """Build rows of bytes from a string or binary array without nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at `indices`, in that order."""
        starts = self.bounds[indices]
        lengths = self.bounds[1:][indices] - starts
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        positions = np.repeat(starts - bounds[:-1], lengths)
        positions += np.arange(bounds[-1])
        return type(self)(self.values[positions], bounds)

    def merged(self, group_bounds: np.ndarray) -> Self:
        """Concatenate rows `group_bounds[i]:group_bounds[i + 1]` into row `i`."""
        return type(self)(self.values, self.bounds[group_bounds])

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


class WorkerSingleton:
    """An object built lazily from broadcast arguments and cached once per Python worker."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use. Call this inside a task."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Return consecutive row slices of about `size` bytes or list elements each."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray]],
    output_types: Mapping[str, str],
) -> DataFrame:
    """Add the columns in `output_types` by applying `compute` to slices of `input_col`.

    Only `input_col` is serialized to Python, and there is no shuffle. Unless the session already
    configures the Arrow batch size, it is set to a few slices, as larger batches only use more
    memory.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, 8 * SLICE_SIZE)
    names = list(output_types)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch):
                computed = compute(batch[row_slice])
                yield pa.StructArray.from_arrays(
                    [computed[name] for name in names], names
                )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    return with_struct_fields(df, arrow_udf(apply, schema)(input_col))


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split non-null texts on whitespace. Return the vocabulary and each text as indices into it."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    bounds = np.concatenate([[0], np.cumsum(is_word)])[token_lists.offsets.to_numpy()]
    return words.dictionary, RaggedArray(words.indices.to_numpy(), bounds)
