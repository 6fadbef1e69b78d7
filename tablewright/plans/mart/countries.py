"""Standardize country spellings before a load.

The mart matches countries exactly, so a typo splits a country's revenue or drops a sale that has
no matching location. Corrections are found and applied in separate steps so they can be reviewed.
Later batches should reuse the first batch's corrections to keep country names stable.
"""

from pyspark.sql import DataFrame

from tablewright.operators.reshape import union_by_name
from tablewright.operators.spelling import (
    apply_spelling_corrections,
    find_spelling_corrections,
)
from tablewright.plans.mart.model import Sources
from tablewright.sources.scratch import materialize

COUNTRY_COLUMNS = {
    "film_customers": "country",
    "music_customers": "country",
    "music_invoice_lines": "billing_country",
}


def find_country_corrections(sources: Sources) -> DataFrame:
    """Map each variant country ``spelling`` in either system to its canonical ``main_spelling``."""
    spellings = union_by_name(
        getattr(sources, table).selectExpr(
            "'country' AS scope", f"{column} AS spelling"
        )
        for table, column in COUNTRY_COLUMNS.items()
    )
    return materialize(find_spelling_corrections(spellings).drop("scope"))


def with_corrected_countries(sources: Sources, corrections: DataFrame) -> Sources:
    """Apply the corrections to the sources' country columns without adding or removing rows."""
    corrected_tables = {
        table: apply_spelling_corrections(getattr(sources, table), column, corrections)
        for table, column in COUNTRY_COLUMNS.items()
    }
    return sources._replace(**corrected_tables)
