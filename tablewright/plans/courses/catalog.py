"""Normalize the nested catalogue and load it into five related tables.

Each ``build_*_candidates`` function returns the distinct candidate rows for a table, with a
rejection ``reason`` that is null for valid rows.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.conditions import first_matching_label, all_not_null
from tablewright.operators.constraints import require_keys
from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.operators.reshape import count_table_rows, union_by_name
from tablewright.session import run_concurrently
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec

LEVELS = {1: "beginner", 2: "intermediate", 3: "advanced"}

MODULE_KEY = ["subject", "module_number"]
PREREQUISITE_KEY = ["prereq_subject", "prereq_number"]

EXPERIENCE_LEVEL = TableSpec(
    "experience_level", "exp_id int NOT NULL, level string NOT NULL", key=["exp_id"]
)

MODULE = TableSpec(
    "module",
    "subject string NOT NULL, module_number int NOT NULL, title string NOT NULL",
    key=MODULE_KEY,
)

AUTHOR = TableSpec(
    "author",
    """aid string NOT NULL, author_name string NOT NULL, per_diem_rate int NOT NULL,
    exp_id int NOT NULL""",
    key=["aid"],
    foreign_keys=[(["exp_id"], "experience_level")],
)

MODULE_PREREQUISITE = TableSpec(
    "module_prerequisite",
    """subject string NOT NULL, module_number int NOT NULL, prereq_subject string NOT NULL,
    prereq_number int NOT NULL""",
    key=MODULE_KEY + PREREQUISITE_KEY,
    foreign_keys=[(MODULE_KEY, "module"), (PREREQUISITE_KEY, "module")],
)

AUTHOR_MODULE = TableSpec(
    "author_module_mapping",
    "aid string NOT NULL, subject string NOT NULL, module_number int NOT NULL",
    key=["aid", *MODULE_KEY],
    foreign_keys=[(["aid"], "author"), (MODULE_KEY, "module")],
)

TABLES = (EXPERIENCE_LEVEL, MODULE, AUTHOR, MODULE_PREREQUISITE, AUTHOR_MODULE)

REJECTED_CANDIDATE = TableSpec(
    "rejected_candidate",
    "table_name string NOT NULL, candidate string, reason string NOT NULL",
)


def build_experience_levels(spark: SparkSession) -> DataFrame:
    """Build the static lookup table of author experience levels."""
    rows = [{"exp_id": exp_id, "level": level} for exp_id, level in LEVELS.items()]
    return EXPERIENCE_LEVEL.literal_rows(spark, *rows)


def _entries(modules: DataFrame, array_col: str) -> DataFrame:
    """Explode an array column into one row per module and non-null element."""
    return modules.select(*MODULE_KEY, F.inline(F.array_compact(array_col)))


def authors(modules: DataFrame) -> DataFrame:
    """Deduplicate valid authors by ID, preferring highest rate, then smallest name and level."""
    entries = (
        _entries(modules, "authors").dropna().filter(F.col("exp_id").isin(*LEVELS))
    )
    sort_key = F.struct(-F.col("per_diem_rate").cast("bigint"), "author_name", "exp_id")
    best_entry = F.min_by(F.struct("author_name", "per_diem_rate", "exp_id"), sort_key)
    return entries.groupBy("aid").agg(best_entry.alias("best")).select("aid", "best.*")


def extract_prerequisites(modules: DataFrame) -> DataFrame:
    """Return the distinct (module, listed prerequisite) pairs."""
    return (
        _entries(modules, "prerequisites")
        .toDF(*MODULE_KEY, *PREREQUISITE_KEY)
        .distinct()
    )


def build_unvalidated_tables(modules: DataFrame) -> dict[str, DataFrame]:
    """Flatten the catalogue into three tables without applying validation rules."""
    return {
        "module": modules.select(*MODULE.schema.names),
        "listed_prerequisite": extract_prerequisites(modules),
        "listed_author": _entries(modules, "authors"),
    }


def build_author_candidates(
    modules: DataFrame, accepted_authors: DataFrame
) -> DataFrame:
    """Return all distinct author entries, marking those not selected by ``authors`` as rejected."""
    fields = AUTHOR.schema.names
    entries = _entries(modules, "authors").select(fields).distinct()
    reason = first_matching_label(
        {
            "missing_value": ~all_not_null(*fields),
            "unknown_level": ~F.col("exp_id").isin(*LEVELS),
            "repeated_author_id": F.col("_found").isNull(),
        }
    )
    return _flag_parent_exists(entries, accepted_authors, fields).select(
        *fields, reason.alias("reason")
    )


def build_prerequisite_candidates(modules: DataFrame) -> DataFrame:
    """Return the listed prerequisites, marking references to unknown modules as rejected."""
    module_keys = modules.select(MODULE_KEY).toDF(*PREREQUISITE_KEY)
    flagged = _flag_parent_exists(
        extract_prerequisites(modules), module_keys, PREREQUISITE_KEY
    )
    reason = F.when(F.col("_found").isNull(), "unknown_module")
    return flagged.select(*MODULE_PREREQUISITE.key, reason.alias("reason"))


def build_authorship_candidates(
    modules: DataFrame, accepted_authors: DataFrame
) -> DataFrame:
    """Return the (author ID, module) pairs, marking those with no accepted author as rejected."""
    pairs = _entries(modules, "authors").select(*AUTHOR_MODULE.key).distinct()
    reason = F.when(F.col("_found").isNull(), "unknown_author")
    return _flag_parent_exists(pairs, accepted_authors, ["aid"]).select(
        *AUTHOR_MODULE.key, reason.alias("reason")
    )


def _flag_parent_exists(
    child_df: DataFrame, parent_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    return apply_lookups(
        child_df,
        Lookup(parent_df.select(*join_keys, F.lit(True).alias("_found")), join_keys),
    )


def filter_accepted(candidates: DataFrame) -> DataFrame:
    """Return the candidates that passed validation."""
    return candidates.filter(F.col("reason").isNull()).drop("reason")


def _build_rejected_rows(table: TableSpec, candidates: DataFrame) -> DataFrame:
    as_json = F.to_json(F.struct(*table.schema.names), {"ignoreNullFields": "false"})
    return candidates.filter(F.col("reason").isNotNull()).select(
        F.lit(table.name).alias("table_name"), as_json.alias("candidate"), "reason"
    )


def load_catalog(modules: DataFrame, target_path: str) -> TableSet:
    """Overwrite the five tables at ``target_path``, parents first; validate keys, then publish."""
    spark = modules.sparkSession
    catalog = TableSet(spark, target_path)
    catalog.clear()
    run_concurrently(
        spark,
        partial(catalog.replace, EXPERIENCE_LEVEL, build_experience_levels(spark)),
        partial(catalog.replace, MODULE, modules),
        partial(catalog.replace, AUTHOR, authors(modules)),
    )
    candidates = {
        AUTHOR: build_author_candidates(modules, catalog[AUTHOR.name]),
        MODULE_PREREQUISITE: build_prerequisite_candidates(modules),
        AUTHOR_MODULE: build_authorship_candidates(modules, catalog[AUTHOR.name]),
    }
    rejected = union_by_name(
        _build_rejected_rows(table, df) for table, df in candidates.items()
    )
    run_concurrently(
        spark,
        partial(
            catalog.replace,
            MODULE_PREREQUISITE,
            filter_accepted(candidates[MODULE_PREREQUISITE]),
        ),
        partial(
            catalog.replace, AUTHOR_MODULE, filter_accepted(candidates[AUTHOR_MODULE])
        ),
        partial(catalog.replace, REJECTED_CANDIDATE, rejected),
    )
    require_keys(catalog, TABLES)
    catalog.publish()
    return catalog


def load_counts(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """Count the loaded and rejected rows per table from the written output."""
    loaded = count_table_rows({table.name: catalog[table.name] for table in TABLES})
    rejected = catalog[REJECTED_CANDIDATE.name].groupBy("table_name").count()
    return loaded.join(rejected, "table_name", "left").select(
        "table_name",
        F.col("row_count").alias("loaded_rows"),
        F.zeroifnull("count").alias("rejected_rows"),
    )
