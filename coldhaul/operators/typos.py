"""Fuzzy matching of strings at edit distance 1, without pairwise comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    least,
    left,
    lit,
    right,
    sequence,
    xxhash64,
)

from coldhaul.operators.joins import lookup_join

# Segments per string. Candidate matches are found by masking one whole segment at a time.
NUM_SEGMENTS = 4


def find_one_edit_links(df: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) connecting the IDs of strings at edit distance 1 within a `block`.

    `df` must have one `id` per distinct `block` and non-empty `text`. An edit is a
    single-character insertion, deletion or substitution.

    Two strings are one edit apart if and only if they share a pattern with a single wildcard
    matching zero or one character. Each string links to the smallest ID with the same pattern;
    the alphabet size bounds the matches per pattern. A string has one pattern per position, so
    patterns are generated only for segments whose prefix and suffix match another string.
    """
    length, width = F.length("text"), col("width")
    segment_length = ceil(width / NUM_SEGMENTS).cast("int")
    start, position = col("start"), col("place")
    end = least(start + segment_length, width)
    segments = (
        df.withColumn("width", explode(array(length, length + 1)))
        .withColumn("start", explode(sequence(lit(0), width - 1, segment_length)))
        .withColumn("outline", xxhash64("block", width, _wildcard_pattern(start, end)))
    )
    shared_hashes = segments.groupBy("outline").count().filter("count > 1")
    pattern_window = Window.partitionBy("block", "pattern")
    return (
        lookup_join(segments, shared_hashes, ["outline"], "left_semi")
        .withColumn("place", explode(sequence(start, end - 1)))
        .select(
            "id", "block", _wildcard_pattern(position, position + 1).alias("pattern")
        )
        .select(col("id").alias("a"), F.min("id").over(pattern_window).alias("b"))
        .filter("a != b")
    )


def _wildcard_pattern(start: Column, end: Column) -> Column:
    """Build a pattern of `width` positions from `text`, masking [start, end) with one wildcard."""
    return concat(left("text", start), lit("*"), right("text", col("width") - end))
