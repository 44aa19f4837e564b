"""Word tokenization and helpers for computing text metrics on a DataFrame with NumPy over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.arrays import from_bytes, lengths_to_offsets, row_sums, get_utf8_buffers
from txrisk.llm.frames import column, unique_column_name

# Limits on the text a task processes at once. An oversized text gets its own slice and is never split.
MAX_BATCH_BYTES = 2 << 20
MAX_BATCH_ROWS = 10_000

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code >= 0x80 or bytes([code]).isalnum() else ord(" ") for code in range(256)
).lower()

TextMetrics = Mapping[str, np.ndarray | pa.Array]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch. Text i has the words `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Unlike dictionary codes, hashes are stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `vocab_values`, one integer or boolean per vocabulary entry, over the words of each text."""
        return row_sums(np.asarray(vocab_values)[self.codes], self.offsets)


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split on spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    # Leading or trailing whitespace produces empty tokens.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def split_normalized_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split into runs of digits, letters and non-ASCII characters, lowercasing ASCII letters."""
    data, offsets = get_utf8_buffers(texts)
    return split_words(
        from_bytes(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
            pa.string(),
        )
    )


def count_ascii_chars(texts: pa.StringArray, target_chars: bytes) -> np.ndarray:
    """Count the occurrences of the ASCII characters `target_chars` in each text."""
    is_target = np.zeros(256, bool)
    is_target[list(target_chars)] = True
    data, offsets = get_utf8_buffers(texts)
    return row_sums(is_target[data], offsets)


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(text_col).cast("string"), F.lit("")))


def slices(
    texts: pa.StringArray,
    max_bytes: int = MAX_BATCH_BYTES,
    max_rows: int = MAX_BATCH_ROWS,
) -> Iterator[slice]:
    """Slice a batch at row boundaries so that memory use depends on these limits rather than Spark's batch size."""
    _, offsets = get_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def with_text_metrics(
    docs: DataFrame,
    input_col: Column,
    compute_metrics: Callable[[pa.Array], TextMetrics],
    schema: str,
    max_bytes: int = MAX_BATCH_BYTES,
    max_rows: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_metrics` to a non-null string or binary `input_col`.

    No shuffle is needed, and only `input_col` is sent to Python. All rows and columns are preserved, except
    that columns with the same name as an output column are replaced.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(output_schema))
    narrow_types = {pa.large_string(): pa.string(), pa.large_binary(): pa.binary()}

    def compute_metric_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.cast(narrow_types.get(batch.type, batch.type))
            for row_slice in slices(values, max_bytes, max_rows):
                metrics = compute_metrics(values[row_slice])
                yield pa.record_batch(dict(metrics)).select(output_schema.names).cast(
                    pa.schema(arrow_fields)
                ).to_struct_array()

    # Marked non-deterministic only so that filtering on one output column does not evaluate the UDF twice.
    metrics_udf = F.arrow_udf(
        compute_metric_batches, output_schema
    ).asNondeterministic()
    metrics_col = unique_column_name(docs, "measures")
    return (
        docs.withColumn(metrics_col, metrics_udf(input_col))
        .drop(*output_schema.names)
        .select("*", f"{metrics_col}.*")
        .drop(metrics_col)
    )
