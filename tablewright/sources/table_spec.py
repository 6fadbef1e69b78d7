"""Table definitions: schema, keys, defaults and partitioning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablewright.functions.text import quoted
from tablewright.operators.lookups import coalesce_if_small

KEY_RANGE = "key_range"
ROWS_PER_RANGE = 1 << 22

# Range IDs are taken modulo this value, which caps the partition count for any key distribution.
MAX_RANGES = 1 << 14


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition, analogous to a CREATE TABLE statement.

    ``columns`` is Spark DDL and may mark columns NOT NULL. ``foreign_keys`` pairs columns with
    the name of the table whose ``key`` they reference. A load may omit only the columns that
    have ``defaults``; explicit nulls are not replaced by defaults.

    A table is partitioned by the ``partition_by`` columns, or by ranges of the integer column
    ``range_by``. The range width is ``2 ** range_bits`` and is set on the first write. Files
    are sorted by ``range_by`` or ``sort_by`` to enable data skipping.
    """

    name: str
    columns: str
    key: Sequence[str] = ()
    foreign_keys: Sequence[tuple[Sequence[str], str]] = ()
    defaults: Mapping[str, str | int | bool | None] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    range_by: str | None = None
    range_bits: int | None = None
    sort_by: Sequence[str] = ()

    @classmethod
    def like(cls, name: str, rows: DataFrame) -> "TableSpec":
        """Create a spec from the schema of ``rows``, with nullable columns and no keys."""
        return cls(name, rows.schema.toNullable().toDDL())

    @cached_property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromDDL(self.columns)

    def with_columns_of(self, rows: DataFrame) -> "TableSpec":
        """Return a copy of this spec with the columns of ``rows``."""
        return replace(self, columns=self.like(self.name, rows).columns)

    def fitted_to(self, rows: DataFrame) -> "TableSpec":
        """Return a copy with ranges sized from ``rows`` to hold about ``ROWS_PER_RANGE`` rows each."""
        key = F.col(self.range_by)
        stats_df = coalesce_if_small(rows.select(key)).agg(
            F.min(key), F.max(key), F.count(key)
        )
        min_key, max_key, count = stats_df.first()
        range_width = (
            (max_key - min_key) // (count // ROWS_PER_RANGE + 1) if count else 0
        )
        return replace(
            self, range_bits=min(max(range_width, ROWS_PER_RANGE - 1).bit_length(), 63)
        )

    @property
    def layout(self) -> list[str]:
        """The partition column names, in folder nesting order."""
        return [KEY_RANGE] if self.range_by else list(self.partition_by)

    def partition(self) -> Column:
        """Return the top-level partition expression, which is constant for unpartitioned tables."""
        if not self.range_by:
            return F.col(self.partition_by[0]) if self.partition_by else F.lit("")
        key = F.col(self.range_by).cast("bigint")
        return F.pmod(F.shiftright(key, self.range_bits), F.lit(MAX_RANGES))

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the declared columns by name. A null in a NOT NULL column fails the job."""
        input_cols = {name.lower() for name in rows.columns}
        omitted_cols = [
            name for name in self.schema.names if name.lower() not in input_cols
        ]
        if missing_cols := [name for name in omitted_cols if name not in self.defaults]:
            raise ValueError(
                f"The rows for {self.name} lack {', '.join(missing_cols)}."
            )
        if omitted_cols:
            rows = rows.withColumns(
                {name: F.lit(self.defaults[name]) for name in omitted_cols}
            )
        return rows.selectExpr([self._typed(column) for column in self.schema])

    def _typed(self, column: StructField) -> str:
        expr = f"CAST({quoted(column.name)} AS {column.dataType.simpleString()})"
        if not column.nullable:
            expr = f"coalesce({expr}, raise_error('{self.name}.{column.name} is required'))"
        return f"{expr} AS {quoted(column.name)}"

    def literal_rows(
        self, spark: SparkSession, *rows: Mapping[str, object]
    ) -> DataFrame:
        """Build a DataFrame from a few literal rows, such as a placeholder dimension member."""
        structs = [
            F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
            for row in rows
        ]
        return self.conform(
            spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame for this table, built so Spark can optimize away joins to it."""
        null_exprs = [f"NULL AS {quoted(name)}" for name in self.schema.names]
        return (
            spark.range(0).selectExpr(null_exprs).limit(0).to(self.schema.toNullable())
        )
