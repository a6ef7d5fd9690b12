"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coldhaul.operators.cleaning import distinct_values, drop_nulls, union_all


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that stays eligible for skew join optimisation.

    No join hint is used: Spark broadcasts the lookup if its measured size is small. Otherwise,
    adaptive query execution (AQE) splits skewed partitions, but only if both sides come directly
    from a shuffle. A lookup that was just grouped by the join keys would keep its partitioning
    and prevent the split. Null-safe equality forces a separate shuffle on each side.
    """
    if not nulls_match:
        lookup = drop_nulls(lookup, keys)
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def left_join_many(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a left join that tolerates key skew on either side.

    Spark never splits skewed partitions on the right side of an outer join, but it splits both
    sides of an inner join.
    """
    unmatched = lookup_join(left, distinct_values(right, keys), keys, "left_anti")
    return union_all([lookup_join(left, right, keys), unmatched])
