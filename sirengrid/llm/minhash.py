"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) pair of its signature. Two
documents are candidates if they collide in enough posting lists, and are linked if the exact
Jaccard similarity of their sets meets the threshold. With posting lists sorted by ascending length,
a candidate pair must collide within a prefix of each document's lists. Only prefixes are merged;
the long lists are only probed for the resulting candidates (Li, Lu and Lu, "Efficient merging and
filtering algorithms for approximate string searches", 2008).

Posting lists are never expanded into all pairs. Each member is first compared with the list's hub
(its lowest id), which connects most groups in linear time. Lists that still span several connected
components are then partitioned into tiles of bounded size, where only members of different
components are compared.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from sirengrid.llm.batches import (
    Columns,
    to_list_array,
    from_list_array,
    map_groups,
    map_texts,
    counts_to_offsets,
)
from sirengrid.llm.documents import quoted_col, select_id_and_text
from sirengrid.llm.shingles import (
    compute_min_collisions,
    build_shingle_sets,
    compute_signatures,
)
from sirengrid.llm.words import GOLDEN_RATIO_64
from sirengrid.operators.components import build_star_forest
from sirengrid.operators.joins import lookup, salted_join
from sirengrid.runtime import materialize, materialize_with_size

TILE_KEYS = ("key", "first_block", "second_block")


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search parameters for near-duplicate detection.

    `percent` is the minimum Jaccard similarity of two shingle sets, with `shingle_words` words per
    shingle. `miss_chance` is the false negative probability for a pair exactly at the threshold;
    it is much lower for more similar pairs. A tile holds two blocks, each limited to approximately
    `block_docs` documents and `block_shingles` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 96
    miss_chance: float = 1e-6
    block_docs: int = 512
    block_shingles: int = 2**21

    @cached_property
    def min_collisions(self) -> int:
        """The number of posting lists that two documents must share to be candidates."""
        return compute_min_collisions(
            self.n_hashes, self.percent / 100, self.miss_chance
        )

    def links(self, n_shared: int | Column, total_size: int | Column) -> bool | Column:
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return 100 * n_shared >= self.percent * (total_size - n_shared)

    def n_blocks(self, n_docs: Column, n_shingles: Column) -> Column:
        """Return the number of blocks needed for the given document and shingle counts."""
        return ceil(
            greatest(n_docs / self.block_docs, n_shingles / self.block_shingles)
        )


DEFAULT_MINHASH_SETTINGS = MinHash()


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: MinHash = DEFAULT_MINHASH_SETTINGS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the lowest id in the component, and `kept` is true for the document with that
    id. Text is split on ASCII whitespace, and only A-Z are lowercased. Null texts and texts without
    words are never linked. Neither are rows with a null id, which are kept with a null component.
    Rows that share an id form a single node with the edges of all their texts.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    schema = "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>"
    sketches = materialize(
        map_texts(texts, partial(_compute_sketches, settings), schema)
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )

    records = _with_shingles(
        texts, _find_shared_postings(valid_sketches, settings), settings
    )
    forest = build_star_forest(
        _link_exact_duplicates(valid_sketches).unionByName(
            _link_to_hubs(records, settings)
        )
    )
    members = records.join(_forest_to_components(forest), "doc_id", "left")
    members = members.withColumn("component_id", coalesce("component_id", "doc_id"))
    component_edges, n_edges, _ = materialize_with_size(
        _link_components(members, records, settings)
    )
    if n_edges:
        forest = build_star_forest(forest.unionByName(component_edges))

    component_id = coalesce("component_id", "doc_id")
    return sketches.join(_forest_to_components(forest), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHash = DEFAULT_MINHASH_SETTINGS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicate_groups` keeps, with all their columns.

    Rows with the same id and text are deduplicated. All rows with a null id are retained.
    """
    groups = find_near_duplicate_groups(docs, settings, id_column, text_column)
    id_counts = groups.groupBy(
        col("doc_id").alias("_id"), col("kept").alias("_kept")
    ).count()
    flagged_ids = id_counts.filter(~col("_kept") | (col("count") > 1)).drop("count")
    flagged_ids = materialize(flagged_ids)

    rows = docs.select(
        quoted_col(id_column).cast("bigint").alias("_id"), struct("*").alias("_row")
    )
    unflagged_rows = lookup(rows, flagged_ids, ["_id"], "left_anti").select("_row.*")
    duplicate_ids = flagged_ids.filter(col("_kept") & col("_id").isNotNull())
    if duplicate_ids.isEmpty():
        return unflagged_rows
    duplicate_id_rows = lookup(rows, duplicate_ids, ["_id"], "left_semi").select(
        "_row.*"
    )
    return unflagged_rows.union(
        duplicate_id_rows.dropDuplicates([id_column, text_column])
    )


def _compute_sketches(settings: MinHash, batch: pa.RecordBatch) -> Columns:
    """Compute each document's shingle count, set digest and (coordinate, value) posting keys."""
    shingle_sets = build_shingle_sets(batch["text"], settings.shingle_words)
    sizes = np.diff(shingle_sets.offsets)
    digests = [
        xxhash.xxh3_128_digest(shingle_sets.values[a:b])
        for a, b in pairwise(shingle_sets.offsets)
    ]
    coordinates = np.arange(settings.n_hashes, dtype=np.uint64) * GOLDEN_RATIO_64
    keys = (
        (compute_signatures(shingle_sets, settings.n_hashes) + coordinates)
        .ravel()
        .view(np.int64)
    )
    keys = to_list_array(keys, counts_to_offsets((sizes > 0) * settings.n_hashes))
    return batch["doc_id"], sizes, digests, keys


def _forest_to_components(forest: DataFrame) -> DataFrame:
    return forest.select(col("high").alias("doc_id"), col("low").alias("component_id"))


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link each document to the lowest id with an identical shingle set."""
    digest_stats = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("low"), count("*").alias("n_rows")
    )
    members = sketches.select("digest", col("doc_id").alias("high"))
    duplicates = salted_join(
        members, digest_stats.filter(col("n_rows") > 1), ["digest"], ["high"]
    )
    return duplicates.filter(col("low") < col("high")).select("low", "high")


def _select_prefix(lists_column: str, settings: MinHash) -> Column:
    """Select enough of a document's shortest posting lists to collide with every candidate."""
    return F.slice(lists_column, 1, F.size(lists_column) - settings.min_collisions + 1)


def _find_shared_postings(sketches: DataFrame, settings: MinHash) -> DataFrame:
    """Return each distinct shingle set's shared `keys`, rarest first, and the `hubs` of its prefix.

    Most documents share too few keys to have any candidates and are filtered out here.
    """
    distinct_sets = sketches.groupBy("digest", "keys").agg(
        F.min("doc_id").alias("doc_id")
    )
    postings = distinct_sets.select("doc_id", explode("keys").alias("key"))
    list_stats = postings.groupBy("key").agg(
        count("*").alias("n_rows"), F.min("doc_id").alias("hub")
    )
    shared_postings = salted_join(
        postings, list_stats.filter(col("n_rows") > 1), ["key"], ["doc_id"]
    )
    sorted_lists = sort_array(collect_set(struct("n_rows", "key", "hub")))
    return (
        shared_postings.groupBy("doc_id")
        .agg(sorted_lists.alias("lists"))
        .filter(F.size("lists") >= settings.min_collisions)
        .select(
            "doc_id",
            col("lists.key").alias("keys"),
            array_distinct(_select_prefix("lists.hub", settings)).alias("hubs"),
        )
    )


def _with_shingles(
    texts: DataFrame, shared_postings: DataFrame, settings: MinHash
) -> DataFrame:
    """Add shingle sets, recomputed for the few candidate documents to avoid storing them for all."""

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], settings.shingle_words)
        return (
            batch["doc_id"],
            batch["keys"],
            batch["hubs"],
            to_list_array(*shingle_sets),
        )

    candidate_docs = lookup(
        texts,
        shared_postings,
        ["doc_id"],
        "inner",
        8 * (F.size("keys") + F.size("hubs")),
    )
    schema = (
        "doc_id bigint, keys array<bigint>, hubs array<bigint>, shingles array<bigint>"
    )
    return materialize(map_texts(candidate_docs, compute_shingles, schema))


def _link_to_hubs(records: DataFrame, settings: MinHash) -> DataFrame:
    """Compare each document once with every hub in its prefix and return edges for the matches."""
    with_size = records.withColumn("size", F.size("shingles"))
    pairs = with_size.select(
        explode("hubs").alias("low"), with_size.doc_id.alias("high"), "keys", "size"
    )
    pairs = pairs.filter(col("low") < col("high"))
    n_blocks = settings.n_blocks(count("*"), F.sum("size"))
    hubs = pairs.groupBy("low").agg(
        count("*").alias("n_rows"), n_blocks.alias("n_blocks")
    )
    hubs = hubs.join(records.select("doc_id", "keys").toDF("low", "hub_keys"), "low")
    collisions = F.size(array_intersect("keys", "hub_keys"))
    pairs = salted_join(pairs, hubs, ["low"], ["high"]).filter(
        collisions >= settings.min_collisions
    )

    block = pmod(F.hash("high"), col("n_blocks"))
    endpoints = array(
        struct(col("high").alias("doc_id"), array("low").alias("partners")),
        struct(
            col("low").alias("doc_id"), array().cast("array<bigint>").alias("partners")
        ),
    )
    tile_key = (
        col("low").alias("key"),
        block.alias("first_block"),
        block.alias("second_block"),
    )
    tiles = pairs.select(*tile_key, inline(endpoints)).distinct()
    return _verify_candidates(
        tiles.withColumn("component_id", col("doc_id")), records, settings
    )


def _link_components(
    members: DataFrame, records: DataFrame, settings: MinHash
) -> DataFrame:
    """Find the remaining edges between components, using posting lists that span more than one.

    Each list's largest component gets its own blocks, so its members are never paired together.
    """
    with_size = members.select(
        "doc_id", "component_id", "keys", F.size("shingles").alias("size")
    )
    with_size = materialize(with_size)
    postings = with_size.withColumn(
        "key", explode(_select_prefix("keys", settings))
    ).drop("keys")
    n_docs = col("n_rows")
    size = col("size")
    main = col("main")
    list_stats = (
        postings.groupBy("key", "component_id")
        .agg(count("*").alias("n_rows"), F.sum(size).alias("size"))
        .groupBy("key")
        .agg(
            F.sum(n_docs).alias("n_rows"),
            F.sum(size).alias("size"),
            F.max(struct(n_docs, size, "component_id")).alias("main"),
        )
        .filter(n_docs > main["n_rows"])
        .select(
            "key",
            n_docs,
            main["component_id"].alias("main_id"),
            settings.n_blocks(main["n_rows"], main["size"]).alias("n_main"),
            settings.n_blocks(n_docs - main["n_rows"], size - main["size"]).alias(
                "n_rest"
            ),
        )
    )
    in_main = col("component_id") == col("main_id")
    doc_hash = F.hash("doc_id")
    n_main = col("n_main")
    n_rest = col("n_rest")
    block = col("block")
    assigned_block = when(in_main, n_rest + pmod(doc_hash, n_main)).otherwise(
        pmod(doc_hash, n_rest)
    )
    n_paired_blocks = when(in_main, n_rest).otherwise(n_rest + n_main)
    tiles = (
        salted_join(postings, list_stats, ["key"], ["doc_id"])
        .join(with_size.select("doc_id", "keys").distinct(), "doc_id")
        .withColumn("block", assigned_block)
        .withColumn("facing", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumn("first_block", least(block, "facing"))
        .withColumn("second_block", greatest(block, "facing"))
        .select(*TILE_KEYS, "block", "doc_id", "component_id", "keys")
    )
    schema = (
        "key bigint, first_block bigint, second_block bigint, "
        "doc_id bigint, component_id bigint, partners array<bigint>"
    )
    candidates = map_groups(
        tiles,
        TILE_KEYS,
        partial(_find_tile_candidates, settings.min_collisions),
        schema,
    )
    return _verify_candidates(candidates, records, settings)


def _find_tile_candidates(min_collisions: int, tile: pa.Table) -> Iterator[tuple]:
    """Count collisions between a tile's two blocks and yield the documents in candidate pairs.

    Pairs that share a shorter posting list are skipped because they are handled with that list.
    """
    key, first_block, second_block = tile_key = [
        tile[column][0].as_py() for column in TILE_KEYS
    ]
    ids, components, blocks = (
        np.asarray(tile[n]) for n in ("doc_id", "component_id", "block")
    )
    keys, offsets = from_list_array(tile["keys"])
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    membership = np.zeros((len(unique_keys), len(ids)), bool)
    membership[key_indices, np.repeat(np.arange(len(ids)), np.diff(offsets))] = True
    key_positions = np.flatnonzero(keys == key)

    candidates = defaultdict(list)
    for doc in np.flatnonzero(blocks == first_block):
        is_eligible = (
            ids < ids[doc] if first_block == second_block else blocks == second_block
        )
        is_eligible &= components != components[doc]
        is_eligible &= ~membership[key_indices[offsets[doc] : key_positions[doc]]].any(
            axis=0
        )
        eligible_docs = np.flatnonzero(is_eligible)
        if len(eligible_docs):
            collisions = membership[key_indices[key_positions[doc] : offsets[doc + 1]]][
                :, eligible_docs
            ].sum(axis=0)
            for candidate in eligible_docs[collisions >= min_collisions]:
                candidates[doc].append(ids[candidate])
                candidates.setdefault(candidate, [])
    return (
        (*tile_key, ids[doc], components[doc], candidate_ids)
        for doc, candidate_ids in candidates.items()
    )


def _verify_candidates(
    candidates: DataFrame, records: DataFrame, settings: MinHash
) -> DataFrame:
    """Verify candidate pairs and return edges between their components.

    Each shingle set is shuffled once per tile rather than once per pair.
    """
    with_shingles = candidates.join(records.select("doc_id", "shingles"), "doc_id")
    return map_groups(
        with_shingles,
        TILE_KEYS,
        partial(_verify_tile, settings),
        "low bigint, high bigint",
    )


def _verify_tile(settings: MinHash, tile: pa.Table) -> Iterator[tuple[int, int]]:
    """Check exact Jaccard similarity, using union-find to skip pairs already connected in the tile."""
    ids = tile["doc_id"].to_pylist()
    component_by_doc = dict(zip(ids, tile["component_id"].to_pylist(), strict=True))
    values, offsets = from_list_array(tile["shingles"])
    shingle_sets = defaultdict(list)
    for doc_id, (start, end) in zip(ids, pairwise(offsets), strict=True):
        shingle_sets[doc_id].append(values[start:end])
    parent = {}

    def find_root(doc_id: int) -> int:
        while component_by_doc[doc_id] in parent:
            component_by_doc[doc_id] = parent[component_by_doc[doc_id]]
        return component_by_doc[doc_id]

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        is_shared = right.take(np.searchsorted(right, left), mode="clip") == left
        return settings.links(np.count_nonzero(is_shared), len(left) + len(right))

    for doc_id, candidate_ids in zip(ids, tile["partners"].to_pylist(), strict=True):
        for candidate_id in candidate_ids:
            low, high = sorted((find_root(doc_id), find_root(candidate_id)))
            if low != high and any(
                is_similar(*pair)
                for pair in product(shingle_sets[doc_id], shingle_sets[candidate_id])
            ):
                parent[high] = low
                yield low, high
