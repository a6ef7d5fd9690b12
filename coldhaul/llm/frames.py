"""Shared DataFrame helpers for reading documents and attaching operator results to them.

Operators use narrow projections with internal column names to avoid collisions with the caller's
other columns. A result column replaces an input column of the same name.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    regexp_count,
    shiftright,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldhaul.llm.words import WORD, chunks
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.ranking import top_n_per_group
from coldhaul.sources.scratch import materialize

Outputs = Callable[[Column], Mapping[str, Column]]

# Maximum number of 64-bit words in the `prefilter_by_hash` bitmap, regardless of data size.
BIT_FILTER_WORDS = 1 << 20


def to_valid_utf8(column: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document key that handles duplicate or null ids and sorts by id, nulls last.

    Rows with the same id and text are treated as the same document.
    """
    return F.struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(col(text_column)).alias("digest"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once. The optimiser would otherwise inline and recompute it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_text_udf(batch_fn: Callable[..., Sequence], ddl: str) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column (and any others) to a struct with schema `ddl`.

    `batch_fn` receives chunks of bounded size and returns one array per field.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk_slice in chunks(columns[0]):
                results = batch_fn(*(column[chunk_slice] for column in columns))
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return arrow_udf(process_batches, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as columns. Downstream filters on them won't recompute the struct."""
    temp_column = temp_column_name()
    struct_df = df.withColumn(temp_column, explode(array(struct)))
    field_names = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def join_details(
    df: DataFrame,
    join_key: Column,
    details_df: DataFrame,
    output_fn: Outputs,
    how: str = "left",
) -> DataFrame:
    """Join `join_key` to the "key" column of `details_df` and add the columns built by `output_fn`.

    `output_fn` receives the matching `details_df` row as a struct, or null if there is no match.
    """
    temp_column = temp_column_name()
    lookup_df = details_df.select(F.struct("*").alias(temp_column))
    joined_df = df.join(lookup_df, join_key == col(temp_column)["key"], how)
    return joined_df.withColumns(dict(output_fn(col(temp_column)))).drop(temp_column)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side, to avoid sorting the side with document text.

    The narrow side grows with the corpus, so it is never broadcast.
    """
    return df.hint("shuffle_hash")


def prefilter_by_hash(df: DataFrame, keys_df: DataFrame, hash_column: str) -> DataFrame:
    """Keep rows whose 64-bit `hash_column` may occur in `keys_df`, without shuffling `df`.

    The fixed-size bitmap filter has no false negatives but allows false positives, so it must be
    followed by an exact join.
    """
    word_index = pmod(shiftright(hash_column, 6), lit(BIT_FILTER_WORDS))
    bit_mask = expr(f"shiftleft(1L, int({hash_column} & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap_df), is_set, "left_semi")


def bottom_k_per_label(df: DataFrame, k: int) -> DataFrame:
    """Return the `k` rows per `label` with the lowest `draw`, a distinct 64-bit hash for each row.

    Hashes are uniformly distributed, so a cutoff can be estimated from each label's row count.
    Only about `2 * k` rows per label are then ranked in a task, however large the label.
    """
    df = materialize(df)
    counted_df = lookup_join(
        df, df.groupBy("label").agg(count("*").alias("_rows")), ["label"]
    )
    candidates_df = counted_df.where(
        (col("draw") / 2.0**64 + 0.5) * col("_rows") <= 2 * k + 100
    )
    return materialize(
        top_n_per_group(candidates_df, ["label"], ["draw"], k, "_n").select(*df.columns)
    )


def sample_texts(labelled_df: DataFrame, max_per_label: int) -> DataFrame:
    """Sample up to `max_per_label` distinct (`label`, `text`) rows per label by text hash.

    Sampling uses only the hashes, so it is deterministic regardless of row order or ids.
    """
    hashed_df = labelled_df.withColumn("draw", xxhash64("text"))
    keys_df = bottom_k_per_label(
        hashed_df.select("label", "draw").distinct(), max_per_label
    )
    sample_df = (
        prefilter_by_hash(hashed_df, keys_df, "draw")
        .distinct()
        .join(keys_df, ["label", "draw"], "left_semi")
    )
    return sample_df.select("label", "text")


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"
