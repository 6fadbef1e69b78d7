"""Parquet layouts that speed up point lookups through data skipping, in place of indexes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.functions.text import quoted
from tablewright.operators.ordered import find_range_index

# A page is the smallest unit a lookup must decode. Parquet's default is 20,000 rows.
ROWS_PER_PAGE = 1_000

# Bloom filters prune at row group granularity.
ROWS_PER_GROUP = 100_000

# Rank bits per column in a Z-order key, and the sample size used to estimate the ranks.
_RANK_BITS = 12
_SAMPLED_ROWS = 16 << _RANK_BITS
_RANKED_CHARACTERS = 32


def write_clustered(df: DataFrame, path: str, cluster_by: Sequence[str]) -> DataFrame:
    """Write a sorted copy of ``df`` to a new folder and return a DataFrame that reads it.

    Files, row groups and pages cover narrow ranges of the first column, so filters on it can skip
    data using min/max statistics. End ``cluster_by`` with a unique column to spread heavily
    skewed values across several files.
    """
    sorted_df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    sorted_df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_z_ordered(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Write ``df`` Z-ordered by up to five columns and return a DataFrame that reads it.

    A plain sort only helps lookups on its first column. Z-ordering sorts by a key that interleaves
    the bits of each column's rank, so files, row groups and pages cover narrow ranges of every
    column. With two columns and N row groups, a value falls within the min/max range of about
    sqrt(N) groups. Per-column Bloom filters then prune nearly all of those that do not contain it.
    """
    if not 0 < len(columns) * _RANK_BITS < 64:
        raise ValueError("A Z-order takes one to five columns.")
    ranks = {
        f"_rank{index}": rank for index, rank in enumerate(_rank_columns(df, columns))
    }
    bit_exprs = [
        f"((bigint({name}) >> {bit} & 1) << {bit * len(ranks) + index})"
        for bit in range(_RANK_BITS)
        for index, name in enumerate(reversed(ranks))
    ]
    # The input partition ID breaks ties, so even duplicate rows can be spread across files.
    range_keys = {
        "_z": F.expr(" | ".join(bit_exprs)),
        "_origin": F.spark_partition_id(),
    }
    keyed_df = df.withColumns(ranks).withColumns(range_keys).drop(*ranks)
    options = {
        "parquet.page.row.count.limit": min(ROWS_PER_PAGE, rows_per_group),
        "parquet.block.row.count.limit": rows_per_group,
        **{
            f"parquet.bloom.filter.expected.ndv#{name}": rows_per_group
            for name in columns
        },
    }
    sorted_df = (
        keyed_df.repartitionByRange(*range_keys)
        .sortWithinPartitions("_z")
        .drop(*range_keys)
    )
    sorted_df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _rank_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return each column's approximate quantile rank, which preserves order and evens out skew."""

    def sort_key(name: str) -> Column:
        value = F.col(quoted(name))
        is_string = isinstance(df.schema[name].dataType, StringType)
        return F.struct(
            (value.substr(1, _RANKED_CHARACTERS) if is_string else value).alias("value")
        )

    num_bounds = (1 << _RANK_BITS) - 1
    sample_df = df.sample(min(1.0, _SAMPLED_ROWS / max(df.count(), 1)), seed=0)
    aliases = [f"values{index}" for index in range(len(columns))]
    sorted_df = sample_df.agg(
        *(F.sort_array(F.collect_list(sort_key(name))) for name in columns)
    )
    bounds_sql = f"transform(sequence(1, {num_bounds}), n -> get({{0}}, n * size({{0}}) >> {_RANK_BITS}))"
    bounds_df = sorted_df.toDF(*aliases).selectExpr(
        *(f"{bounds_sql.format(name)} AS {name}" for name in aliases)
    )
    json_row = bounds_df.select(*map(F.to_json, aliases)).first()
    return [
        find_range_index(
            sort_key(name), F.from_json(F.lit(bounds_json), field.dataType), num_bounds
        )
        for name, bounds_json, field in zip(
            columns, json_row, bounds_df.schema, strict=True
        )
    ]
