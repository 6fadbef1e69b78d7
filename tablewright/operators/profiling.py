"""Data profiling for columns, single measures and pairs of measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import finite_or_null, floor_to_multiple, percent
from tablewright.functions.text import blank_to_null, quoted
from tablewright.operators.lookups import join_null_safe
from tablewright.operators.reshape import summarize
from tablewright.sources.scratch import materialize

# HyperLogLog sketches have 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14

# The rank error of an approximate quantile is at most 1/1,000 of the row count.
QUANTILE_ACCURACY = 1_000

# Any decimal with this many digits round-trips through a double without losing precision.
_DOUBLE_DIGITS = 15


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute blank count, max length and estimated cardinality of string columns in one pass."""

    def build_metrics(name: str) -> dict[str, Column]:
        text = blank_to_null(F.col(quoted(name)))
        return {
            "blank_rows": F.count_if(text.isNull()),
            "max_length": F.zeroifnull(F.max(F.length(text))),
            "distinct_estimate": F.hll_sketch_estimate(
                F.hll_sketch_agg(text, SKETCH_BITS)
            ),
        }

    return summarize(df, "column_name", {name: build_metrics(name) for name in columns})


def profile_measure(df: DataFrame, measure_col: str, threshold: float) -> DataFrame:
    """Compute the row count, count and percentage above ``threshold``, and maximum of a measure.

    Rows without a finite value count only toward the total.
    """
    value = finite_or_null(F.col(quoted(measure_col)).try_cast("double"))
    total_rows = F.count("*")
    rows_over = F.count_if(value > threshold)
    return df.agg(
        total_rows.alias("total_rows"),
        rows_over.alias("rows_over"),
        percent(rows_over, total_rows).alias("pct_over"),
        F.max(value).alias("max_value"),
    )


def build_scatter_grid(
    df: DataFrame, x: str, x_step: int, y: str, y_step: int
) -> DataFrame:
    """Bin a large scatter plot into a 2D histogram, with the Pearson correlation over all points.

    Both measures must be finite. The correlation is null if either of them is constant.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    bins_df = df.groupBy(
        floor_to_multiple(F.col(x), x_step).alias(f"{x}_from"),
        floor_to_multiple(F.col(y), y_step).alias(f"{y}_from"),
    ).agg(F.count("*").alias("records"))
    return bins_df.withColumn(
        "correlation", df.agg(F.when(both_vary, pearson)).scalar()
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``row_count`` and the named approximate quantiles of a decimal column.

    Every estimate is a value that occurs in the group. The estimates come from mergeable sketches
    that use doubles, so in the rare case that one exceeds double precision, a second pass restores
    the exact decimal.
    """
    decimal_type = df.schema[value_col].dataType
    as_double = F.col(value_col).cast("double")
    percentiles = F.percentile_approx(
        as_double, list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [percentiles[i].alias(name) for i, name in enumerate(quantiles)]
    estimates_df = materialize(
        df.groupBy(group_col).agg(F.count("*").alias("row_count"), *quantile_cols)
    )
    precision_limit = 10 ** (_DOUBLE_DIGITS - decimal_type.scale)
    if estimates_df.filter(
        F.exists(F.array(*quantiles), lambda x: F.abs(x) >= precision_limit)
    ).isEmpty():
        return estimates_df.withColumns(
            {name: F.col(name).cast(decimal_type) for name in quantiles}
        )
    large_values_df = df.filter(F.abs(value_col) >= precision_limit)
    exact_df = materialize(
        large_values_df.groupBy(group_col, as_double.alias("_double")).agg(
            F.min(value_col)
        )
    )
    for name in quantiles:
        join_keys = [group_col, name]
        joined_df = join_null_safe(
            estimates_df, exact_df.toDF(*join_keys, "_exact"), join_keys, "left"
        )
        value = F.coalesce("_exact", F.col(name).try_cast(decimal_type))
        estimates_df = joined_df.withColumn(name, value).drop("_exact")
    return estimates_df
