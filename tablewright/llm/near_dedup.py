"""Group near-duplicate documents: circulant MinHash, LSH banding, and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share an LSH bucket form a candidate group, keyed by the bucket's minimum
   document ID.
3. Groups are verified on full shingle sets, in tiles of bounded size. A tile emits at most one
   edge per document rather than every matching pair. Nearly every group fits in one tile and needs
   no further work. Larger groups are salted across tiles, with the minimum-ID document replicated
   to each, so that a very large cluster of near duplicates is connected in linear time.
4. Large groups that still span several components, typically because their documents only share
   boilerplate, are resolved exactly by prefix filtering. Two similar sets must share one of their
   rarest shingles (prefix filter) and have enough shingles after it to reach the overlap their
   sizes require (positional filter). Only documents that pass both are compared, again in tiles.
"""

from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tablewright.llm import arrays
from tablewright.llm.components import LINK_SCHEMA, connected_components
from tablewright.llm.runtime import stage, stage_result
from tablewright.llm.shingles import (
    CirculantMinHash,
    build_shingle_sets,
    cluster_by_jaccard,
)
from tablewright.llm.texts import iter_blocks, select_texts
from tablewright.operators.lookups import (
    Lookup,
    semi_join_lookup,
    broadcast_if_few_keys,
    apply_lookups,
)
from tablewright.sources.tasks import Batches, map_arrow_batches, task_count

TILE_DOCUMENTS = 512

# When sizing tiles, a long document counts as one document per this many shingles.
_SHINGLES_PER_DOCUMENT = 2048

_DOCUMENTS_PER_FILE = 1 << 18


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    minhash: CirculantMinHash = CirculantMinHash(),
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum connected ID) per row.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``
    percent. Words are split on ASCII whitespace, and only A-Z are lowercased.

    A text that is null or has no words matches nothing. A text with fewer than ``shingle_words``
    words forms a single shingle. Texts are never truncated. Rows with a null ID are dropped. Rows
    that share an ID are all returned and form one node of the graph. Other columns are ignored,
    and empty input produces an empty result.
    """
    texts = select_texts(docs)

    def build_components() -> DataFrame:
        compute_signatures = partial(_sign, width=shingle_words, minhash=minhash)
        schema = "doc_id long, n_shingles long, set_id binary, bands array<long>"
        signatures = stage(map_arrow_batches(texts, compute_signatures, schema))
        duplicate_edges = _link_identical_sets(signatures)
        members = _group_by_lsh_band(
            signatures.join(duplicate_edges, F.col("doc_id") == F.col("node"), "anti")
        )
        candidate_ids = broadcast_if_few_keys(members.select("doc_id").distinct())
        candidate_texts = texts.join(candidate_ids, "doc_id", "semi")
        encode = partial(_encode_shingle_sets, width=shingle_words)
        sets = stage(
            map_arrow_batches(
                candidate_texts, encode, "doc_id long, shingles array<long>"
            )
        )
        similarity_edges = _link_similar_sets(members, sets, percent, tile_documents)
        components = connected_components(similarity_edges.unionByName(duplicate_edges))
        return signatures.join(
            components, F.col("doc_id") == F.col("node"), "left"
        ).select(
            "doc_id", "n_shingles", F.coalesce("parent", "doc_id").alias("component_id")
        )

    return stage_result(docs.sparkSession, build_components)


def _stage_ids(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Stage narrow rows, deriving the file count from the already staged ``documents``."""
    num_files = task_count(df.sparkSession, documents.count(), _DOCUMENTS_PER_FILE)
    return stage(df.repartition(num_files))


def _with_group_min(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Keep rows whose ``key`` has multiple distinct values, adding their minimum as ``name``."""
    bounds = df.groupBy(key).agg(
        F.min(value).alias(name), F.max(value).alias("greatest")
    )
    multi_value_keys = bounds.filter(F.col(name) != F.col("greatest")).drop("greatest")
    return apply_lookups(df, Lookup(multi_value_keys, [key], "inner"))


def _link_identical_sets(signed: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the minimum ID with the same non-empty shingle set."""
    non_empty = signed.filter(F.col("n_shingles") > 0).select(
        "set_id", F.col("doc_id").alias("node")
    )
    edges = _with_group_min(non_empty, "set_id", "node", "parent")
    return _stage_ids(edges.filter("node <> parent").select("node", "parent"), signed)


def _group_by_lsh_band(signed: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` for the members of each LSH candidate ``group``."""
    doc_bands = signed.filter(F.col("n_shingles") > 0).select(
        "doc_id", "n_shingles", F.explode("bands").alias("band")
    )
    members = (
        _with_group_min(doc_bands, "band", "doc_id", "group").drop("band").distinct()
    )
    return _stage_ids(members, signed)


def _pieces(tile_documents: int, counted: Column | bool = True) -> Column:
    """Return an aggregate for the number of tile-sized salt buckets the ``counted`` rows need."""
    weight = F.greatest(F.lit(1), F.col("n_shingles") / _SHINGLES_PER_DOCUMENT)
    return F.ceil(F.sum(F.when(F.lit(counted), weight).otherwise(0)) / tile_documents)


def _group_salt(bucket_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "group"), F.col(bucket_count_col))


def _link_similar_sets(
    members: DataFrame, sets: DataFrame, percent: int, tile_documents: int
) -> DataFrame:
    """Return edges that connect all similar documents within each candidate group."""
    bucket_counts = members.groupBy("group").agg(
        _pieces(tile_documents).alias("pieces")
    )
    large_groups = stage(bucket_counts.filter(F.col("pieces") > 1))
    members_with_counts = apply_lookups(
        members, Lookup(large_groups, ["group"])
    ).fillna(1, ["pieces"])
    all_tiles = F.sequence(F.lit(0), F.col("pieces") - 1)
    min_doc_tiles = F.when(F.col("doc_id") == F.col("group"), all_tiles)
    tiled = members_with_counts.withColumn(
        "tile", F.explode(min_doc_tiles.otherwise(F.array(_group_salt("pieces"))))
    )
    edges = stage(_verify(tiled, sets, percent))
    if large_groups.isEmpty():
        return edges

    components = connected_components(edges)
    member_components = (
        apply_lookups(members, semi_join_lookup(large_groups, "group"))
        .join(components, F.col("doc_id") == F.col("node"), "left")
        .select("group", "doc_id", F.coalesce("parent", "doc_id").alias("component"))
    )
    unresolved_docs = _with_group_min(
        member_components, "group", "component", "least"
    ).select("doc_id", "component")
    prefix_groups = _group_by_prefix(
        _stage_ids(unresolved_docs.distinct(), members), sets, percent
    )
    return components.unionByName(
        stage(
            _verify(
                _build_cross_component_tiles(prefix_groups, tile_documents),
                sets,
                percent,
            )
        )
    )


def _group_by_prefix(
    unresolved_docs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Build candidate groups covering every pair of similar documents in different components.

    All sets use one global shingle order: shingles unique to a component first, then the rest by
    ascending frequency. Similar sets must share a shingle in their first ``100 - percent`` percent.
    The shingles after the first shared one bound the overlap, and therefore the size of the other
    set; ``reach`` is that maximum size. A shingle's group is the largest component containing it.
    A set joins that group only if some other set with the shingle is within its ``reach``, and its
    own size is within the ``reach`` of some other set.
    """
    component_sizes = unresolved_docs.groupBy("component").agg(
        F.count("*").alias("members")
    )
    doc_shingles = (
        apply_lookups(unresolved_docs, Lookup(component_sizes, ["component"], "inner"))
        .join(sets, "doc_id")
        .withColumn("n_shingles", F.size("shingles"))
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    shared_shingles = stage(
        doc_shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("frequency"),
            F.max_by("component", "members").alias("group"),
            (F.min("component") != F.max("component")).alias("shared"),
        )
        .filter("shared")
    )
    sorted_shingles = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "group"))
    )
    min_overlap = F.expr(f"(n_shingles * {percent:d}L + 99) div 100")
    prefix = F.slice("ordered", 1, (F.size("ordered") - min_overlap + 1).cast("int"))
    max_match_size = F.expr(
        f"(n_shared - place) * {100 + percent:d}L div {percent:d} - n_shingles"
    )
    prefix_shingles = _stage_ids(
        apply_lookups(doc_shingles, Lookup(shared_shingles, ["shingle"], "inner"))
        .groupBy("doc_id", "component", "n_shingles")
        .agg(sorted_shingles.alias("ordered"), F.count("*").alias("n_shared"))
        .filter(F.col("n_shared") >= min_overlap)
        .select("*", F.posexplode(prefix).alias("place", "first"))
        .select(
            "doc_id",
            "component",
            "n_shingles",
            "first.*",
            max_match_size.alias("reach"),
        ),
        unresolved_docs,
    )
    size_bounds = prefix_shingles.groupBy("shingle").agg(
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("farthest"),
        (F.min("component") != F.max("component")).alias("shared"),
    )
    return _stage_ids(
        apply_lookups(
            prefix_shingles, Lookup(size_bounds.filter("shared"), ["shingle"], "inner")
        )
        .filter(
            (F.col("reach") >= F.col("smallest"))
            & (F.col("n_shingles") <= F.col("farthest"))
        )
        .select("doc_id", "component", "n_shingles", "group")
        .distinct(),
        unresolved_docs,
    )


def _build_cross_component_tiles(members: DataFrame, tile_documents: int) -> DataFrame:
    """Build tiles pairing each member outside a group's own component with all other members."""
    is_external = F.col("component") != F.col("group")
    bucket_counts = members.groupBy("group").agg(
        _pieces(tile_documents, is_external).alias("outer"),
        _pieces(tile_documents, ~is_external).alias("inner"),
        (F.min("component") != F.max("component")).alias("apart"),
    )
    num_buckets = F.col("outer") + F.col("inner")
    bucket = F.when(is_external, _group_salt("outer")).otherwise(
        F.col("outer") + _group_salt("inner")
    )
    paired_buckets = F.sequence(
        F.lit(0), F.when(is_external, num_buckets).otherwise(F.col("outer")) - 1
    )
    return (
        apply_lookups(
            members, Lookup(bucket_counts.filter("apart"), ["group"], "inner")
        )
        .withColumn("partner", F.explode(paired_buckets))
        .withColumn(
            "tile",
            F.least(bucket, "partner") * num_buckets + F.greatest(bucket, "partner"),
        )
    )


def _verify(tiled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    tiled_sets = tiled.select("group", "tile", "doc_id").join(sets, "doc_id")
    partitioned = tiled_sets.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "doc_id"
    )
    return map_arrow_batches(
        partitioned, partial(_link_tiles, percent=percent), LINK_SCHEMA
    )


def _sign(batches: Batches, width: int, minhash: CirculantMinHash) -> Batches:
    for block in iter_blocks(batches):
        sets = build_shingle_sets(block, width)
        band_keys = minhash.band_keys(sets).ravel()
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_shingles": list(map(len, sets)),
                "set_id": list(map(xxh3_128_digest, sets)),
                "bands": arrays.to_list_array(
                    band_keys, minhash.bands * np.arange(len(sets) + 1)
                ),
            }
        )


def _encode_shingle_sets(batches: Batches, width: int) -> Batches:
    for block in iter_blocks(batches):
        sets = build_shingle_sets(block, width)
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, sets), np.int64))
        shingles = arrays.to_list_array(np.concatenate(sets).view(np.int64), offsets)
        yield pa.record_batch({"doc_id": block.doc_ids, "shingles": shingles})


def _link_tiles(batches: Batches, percent: int) -> Batches:
    rows = (
        row
        for batch in batches
        for row in zip(
            *(batch[name].to_pylist() for name in ("group", "tile", "doc_id")),
            (shingles.values.to_numpy() for shingles in batch["shingles"]),
            strict=True,
        )
    )
    edges = set()
    for _, tile_rows in groupby(rows, lambda row: row[:2]):
        _, _, doc_ids, sets = zip(*tile_rows, strict=True)
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, sets), np.int64))
        root_indices = cluster_by_jaccard(
            np.concatenate(sets), offsets, percent
        ).tolist()
        parents = (doc_ids[index] for index in root_indices)
        edges.update(
            edge for edge in zip(doc_ids, parents, strict=True) if edge[0] != edge[1]
        )
    if edges:
        yield pa.record_batch(
            list(map(list, zip(*edges, strict=True))), ["node", "parent"]
        )
