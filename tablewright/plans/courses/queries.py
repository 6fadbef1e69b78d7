"""Course jobs that read the ``course_modules`` table from an input folder."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.constraints import find_orphans
from tablewright.operators.inclusion import discover_composite_foreign_keys
from tablewright.plans.courses import catalog, reports
from tablewright.sources.inputs import read_input
from tablewright.sources.scratch import scratch_path


def _read_modules(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "course_modules")


def _get_valid_prerequisites(modules: DataFrame) -> DataFrame:
    return catalog.filter_accepted(catalog.build_prerequisite_candidates(modules))


def course_catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five course tables, and count the loaded and rejected rows of each."""
    tables = catalog.load_catalog(
        _read_modules(spark, folder), scratch_path(spark, "courses")
    )
    return catalog.load_counts(tables)


def course_authorships(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five course tables, and list the authors of each module."""
    tables = catalog.load_catalog(
        _read_modules(spark, folder), scratch_path(spark, "courses")
    )
    return reports.list_authorships(tables)


def dangling_prerequisites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prerequisites that reference a nonexistent module."""
    modules = _read_modules(spark, folder)
    prerequisites = catalog.extract_prerequisites(modules)
    return find_orphans(
        prerequisites, catalog.PREREQUISITE_KEY, modules, catalog.MODULE_KEY
    )


def composite_key_discovery(
    spark: SparkSession, folder: str, orphan_share: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Find candidate two-column foreign keys in the unvalidated catalogue."""
    tables = catalog.build_unvalidated_tables(_read_modules(spark, folder))
    return discover_composite_foreign_keys(tables, width=2, orphan_share=orphan_share)


def advanced_authors(
    spark: SparkSession, folder: str, level: str = "advanced"
) -> DataFrame:
    """Return the authors at the given experience level."""
    authors = catalog.authors(_read_modules(spark, folder))
    return reports.filter_authors_by_level(
        authors, catalog.build_experience_levels(spark), level
    )


def dearest_author(spark: SparkSession, folder: str) -> DataFrame:
    """Return the author with the highest daily rate."""
    return reports.get_highest_rate_author(
        catalog.authors(_read_modules(spark, folder))
    )


def direct_prerequisites(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subject's direct prerequisites as a delimited string."""
    modules = _read_modules(spark, folder)
    return reports.summarize_prerequisites_by_subject(
        modules, _get_valid_prerequisites(modules)
    )


def prerequisite_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct and transitive prerequisites of each module."""
    return reports.find_transitive_prerequisites(
        _get_valid_prerequisites(_read_modules(spark, folder))
    )


def module_study_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each module's earliest term, flagging modules blocked by circular prerequisites."""
    modules = _read_modules(spark, folder)
    return reports.compute_study_levels(modules, _get_valid_prerequisites(modules))
