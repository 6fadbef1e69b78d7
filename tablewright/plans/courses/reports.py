"""Author and prerequisite reports over the tables loaded by ``catalog``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.graphs import compute_node_depths, transitive_closure
from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.plans.courses.catalog import MODULE_KEY, PREREQUISITE_KEY

_SEPARATOR = "; "


def filter_authors_by_level(
    authors: DataFrame, levels: DataFrame, level: str
) -> DataFrame:
    """Return the authors whose experience level has the given name."""
    selected_level = levels.filter(F.col("level") == level)
    return authors.join(selected_level, "exp_id", "semi").select(authors.columns)


def get_highest_rate_author(authors: DataFrame) -> DataFrame:
    """Return the author with the highest daily rate, breaking ties by smallest ID."""
    return authors.orderBy(F.desc("per_diem_rate"), "aid").limit(1)


def list_authorships(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """Join the modules of a loaded catalogue to their authors and the authors' levels."""
    authors = catalog["author"].join(catalog["experience_level"], "exp_id")
    authorships = apply_lookups(
        catalog["author_module_mapping"],
        Lookup(catalog["module"], MODULE_KEY),
        Lookup(authors, ["aid"]),
    )
    return authorships.select(
        *MODULE_KEY, "title", "aid", "author_name", "per_diem_rate", "level"
    )


def summarize_prerequisites_by_subject(
    modules: DataFrame, prerequisites: DataFrame
) -> DataFrame:
    """Aggregate each subject's direct prerequisites into a count and a sorted, delimited string.

    A prerequisite shared by several modules appears once per module in the string, but is
    pre-aggregated so that ``collect_list`` holds it only once.
    """
    prerequisite_counts = prerequisites.groupBy("subject", *PREREQUISITE_KEY).count()
    entries = F.sort_array(F.collect_list(F.struct(*PREREQUISITE_KEY, "count")))

    def format_entry(entry: Column) -> Column:
        name = F.concat_ws(" ", entry["prereq_subject"], entry["prereq_number"])
        repeats = F.repeat(
            F.concat(F.lit(_SEPARATOR), name), (entry["count"] - 1).cast("int")
        )
        return F.concat(name, repeats)

    summaries = prerequisite_counts.groupBy("subject").agg(
        F.sum("count").alias("prerequisite_count"),
        F.array_join(F.transform(entries, format_entry), _SEPARATOR).alias(
            "prerequisite_list"
        ),
    )
    all_subjects = (
        modules.select("subject").distinct().join(summaries, "subject", "left")
    )
    return all_subjects.fillna({"prerequisite_count": 0, "prerequisite_list": ""})


def _build_edges(prerequisites: DataFrame) -> DataFrame:
    return prerequisites.selectExpr(
        "struct(subject, module_number) AS source",
        "struct(prereq_subject AS subject, prereq_number AS module_number) AS target",
    )


def find_transitive_prerequisites(prerequisites: DataFrame) -> DataFrame:
    """Return each module's direct and transitive prerequisites with the minimum hop count."""
    paths = transitive_closure(_build_edges(prerequisites))
    return paths.select("source.*", "target.*", "hops").toDF(
        *MODULE_KEY, *PREREQUISITE_KEY, "hops"
    )


def compute_study_levels(modules: DataFrame, prerequisites: DataFrame) -> DataFrame:
    """Compute each module's earliest term, flagging modules blocked by circular prerequisites."""
    nodes = modules.select(F.struct(*MODULE_KEY).alias("node"))
    depth = F.col("depth")
    return compute_node_depths(nodes, _build_edges(prerequisites)).select(
        "node.*", (depth + 1).alias("study_level"), depth.isNull().alias("blocked")
    )
