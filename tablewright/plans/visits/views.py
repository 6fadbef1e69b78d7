"""Denormalized reporting views with one row per visit, over the loaded tables or the flat file.

Both views return the same rows. The file view needs no surrogate keys and writes nothing, so it
is much cheaper when the file does not otherwise need to be loaded.
"""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_not_null
from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.operators.members import get_first_occurrences
from tablewright.plans.visits.cleaning import clean, filter_valid_rows, with_defaults
from tablewright.plans.visits.model import (
    ALCOHOL_BILLING,
    BILLING,
    CUSTOMER,
    SERVER,
    UNKNOWN,
    VISIT,
    Dimension,
)


@dataclass(frozen=True)
class LoadedVisits:
    """A view of some or all ``visits`` in a loaded database."""

    tables: Mapping[str, DataFrame]
    visits: DataFrame

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "LoadedVisits":
        """Create a view of all visits in the database."""
        return cls(tables, tables[VISIT.name])

    def details(self, *dimensions: Dimension, unbilled: bool = False) -> DataFrame:
        """Join each visit to its bill and the given dimensions.

        alcohol_bill is null if there is no alcohol billing row. Visits without a billing row are
        dropped unless ``unbilled`` is True.
        """
        lookups = [Lookup(self.tables[dim.table.name], [dim.key]) for dim in dimensions]
        visit_lookups = [
            lookup for lookup in lookups if lookup.on[0] in VISIT.schema.names
        ]
        billing_lookups = [
            lookup for lookup in lookups if lookup.on[0] in BILLING.schema.names
        ]
        bills = self.tables[BILLING.name]
        join_type = "left" if unbilled else "inner"
        joined = apply_lookups(self.visits, *visit_lookups).join(
            bills, "visit_key", join_type
        )
        # billing_key equals visit_key, so both joins can share one partitioning.
        alcohol = self.tables[ALCOHOL_BILLING.name].withColumnRenamed(
            "billing_key", "visit_key"
        )
        return apply_lookups(
            joined.join(alcohol, "visit_key", "left"), *billing_lookups
        )

    def newest(self) -> "LoadedVisits":
        """Filter to the most recently added visit, pushing its keys down to large table scans."""
        keys = self.visits.select("visit_key", CUSTOMER.key, SERVER.key)
        latest = keys.orderBy(F.desc("visit_key")).first()
        if latest is None:
            return self
        filters = {
            BILLING.name: F.col("visit_key") == latest["visit_key"],
            ALCOHOL_BILLING.name: F.col("billing_key") == latest["visit_key"],
            **{
                dim.table.name: F.col(dim.key) == latest[dim.key]
                for dim in (CUSTOMER, SERVER)
            },
        }
        tables = {
            name: self.tables[name].filter(cond).limit(1)
            for name, cond in filters.items()
        }
        visit = self.visits.filter(filters[BILLING.name]).limit(1)
        return LoadedVisits(ChainMap(tables, self.tables), visit)


def published_details(
    tables: Mapping[str, DataFrame], *dimensions: Dimension
) -> DataFrame:
    """Join published tables as ``LoadedVisits.details`` does, with the bucketed joins first."""
    alcohol = tables[ALCOHOL_BILLING.name].drop("billing_key")
    joined = tables[VISIT.name].join(tables[BILLING.name], "visit_key")
    lookups = [Lookup(tables[dim.table.name], [dim.key]) for dim in dimensions]
    return apply_lookups(
        joined.join(alcohol, "visit_key", "left"), *lookups, like=joined
    )


@dataclass(frozen=True)
class FileVisits:
    """A view of some or all ``visits`` that loading the ``cleaned`` rows would produce."""

    cleaned: DataFrame
    visits: DataFrame

    @classmethod
    def of(cls, source_df: DataFrame) -> "FileVisits":
        """Create a view of all valid visits in the source rows."""
        return cls(clean(source_df), with_defaults(clean(filter_valid_rows(source_df))))

    def details(self, *dimensions: Dimension) -> DataFrame:
        """Return each visit with its bill and the given dimensions, using names as their keys."""
        dims_with_default = [dim for dim in dimensions if dim.placeholder]
        detail_cols = [name for dim in dims_with_default for name in dim.details]
        joined = apply_lookups(
            self.visits.drop(*detail_cols),
            *map(self._first_mentions, dims_with_default)
        )
        unknown_defaults = {
            name: F.when(F.col(dim.key).isNull(), value).otherwise(F.col(name))
            for dim in dims_with_default
            for name, value in dim.placeholder.items()
        }
        natural_keys = {dim.key: F.col(dim.name) for dim in dimensions}
        return joined.withColumns(unknown_defaults).withColumns(natural_keys)

    def newest(self) -> "FileVisits":
        """Filter to the visit with the highest visit_id."""
        sorted_visits = self.visits.orderBy(F.desc("visit_id"))
        latest = sorted_visits.select("visit_id", CUSTOMER.name, SERVER.name).first()
        if latest is None:
            return self
        same_customer = F.col(CUSTOMER.name) == latest[CUSTOMER.name]
        same_server = F.col(SERVER.name) == latest[SERVER.name]
        visit = self.visits.filter(F.col("visit_id") == latest["visit_id"]).limit(1)
        return FileVisits(self.cleaned.filter(same_customer | same_server), visit)

    def _first_mentions(self, dim: Dimension) -> Lookup:
        """Build a lookup of each name's first occurrence, the member that a load would match."""
        occurrences = self.cleaned.filter(all_not_null(dim.identifier))
        known = occurrences.filter(F.col(dim.name) != UNKNOWN)
        first_occurrences = get_first_occurrences(
            known, [dim.name], dim.details, "visit_id"
        )
        return Lookup(
            first_occurrences.withColumnRenamed("visit_id", dim.key), [dim.name]
        )


VisitView = LoadedVisits | FileVisits
