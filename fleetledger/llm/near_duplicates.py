"""Near-duplicate detection with single-hash bottom-k MinHash, an inverted index, estimation and exact verification.

1. Deduplicate documents with identical shingle sets.
2. Index each document by its rarest sketch values (prefix filtering). Similar sketches overlap enough to share at least
   one inverted list, while boilerplate is frequent and so is rarely indexed.
3. Compare every list member with the list's hub document. This connects a cluster of near duplicates in linear time.
4. Prune long lists of members with too much unique text to match any other, such as pages that share a template.
5. Split lists that still span multiple connected components into tiles, and compare all unconnected pairs.

List sizes are not capped, and candidate pairs are never shuffled. Only step 5 can be quadratic, in the number of
documents that consist of the same passages but are not near duplicates.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.frames import stores_result, select_texts, exclude_ids
from fleetledger.llm.graph import smallest_reachable
from fleetledger.llm.sketches import (
    SimilarityConfig,
    link_cell,
    screen_cell,
    shingle_owners,
    shingle_texts,
    sketch_texts,
)
from fleetledger.operators.skew import get_shuffle_partitions
from fleetledger.sources.scratch import materialize

_SKETCH_COLUMNS = "n_shingles bigint, sketch array<bigint>"
_MEMBER_COLUMNS = ("tile", "doc_id", "component_id", "n_shingles", "sketch")
_CELL_KEYS = ("value", "low", "high")

# A document uses one extra tile slot per this many shingles, which bounds a tile's size in bytes.
_SHINGLES_PER_SLOT = 1_000

# A hub is a single document, so replicating it across many small cells is cheap.
_SLOTS_PER_HUB = 64

_ROUNDING_MARGIN = 1e-9


@stores_result
def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_size: int = 1_024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each document.

    Text is split on ASCII whitespace and A-Z is lowercased. Null or blank text has no shingles and matches nothing.
    The similarity threshold is inclusive. Rows with a null id are excluded. Each id must identify a single text, and
    duplicate rows produce duplicate results. ``tile_size`` limits the work per task and does not affect results.
    """
    texts = select_texts(documents).filter("doc_id IS NOT NULL")
    sketches = materialize(
        texts.mapInArrow(
            partial(sketch_texts, similarity),
            f"doc_id bigint, {_SKETCH_COLUMNS}, digest binary",
        )
    )
    distinct_docs = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    )
    candidates = materialize(
        _build_candidates(
            texts, _prefix_filter_keys(distinct_docs, similarity), similarity
        )
    )

    lists = materialize(_inverted_list_stats(candidates))
    hub_components = smallest_reachable(
        _verify_links(_build_hub_cells(candidates, lists), similarity)
    )
    remaining = _prune_candidates(
        candidates, lists.filter(F.col("places") > tile_size), similarity
    ).drop("shingles")
    screened = _screen_tile_pairs(
        _unsettled_tiles(
            materialize(_with_component_id(remaining, hub_components)), lists, tile_size
        ),
        similarity,
    )
    tile_links = _verify_links(
        screened.join(candidates.select("doc_id", "shingles"), "doc_id"), similarity
    )
    components = smallest_reachable(
        hub_components.toDF("a", "b").filter("a != b").union(tile_links)
    )

    digest_components = _with_component_id(distinct_docs, components).select(
        "digest", "component_id"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per near-duplicate group, choosing the smallest id. Rows with a null id are preserved."""
    groups = near_duplicate_groups(documents, similarity)
    retained_docs = exclude_ids(documents, groups.filter("NOT kept"))
    if groups.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return retained_docs
    return _deduplicate_by_id(retained_docs.filter("doc_id IS NOT NULL")).union(
        documents.filter("doc_id IS NULL")
    )


def _build_candidates(
    texts: DataFrame, keys: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute full shingle sets for documents that have ``keys``. If there are few, only their text is shuffled."""
    schema = f"doc_id bigint, keys array<bigint>, {_SKETCH_COLUMNS}, shingles binary"
    keyed_texts = texts.join(
        materialize(keys.select("doc_id")), "doc_id", "left_semi"
    ).join(keys, "doc_id")
    return _deduplicate_by_id(keyed_texts).mapInArrow(
        partial(shingle_texts, similarity), schema
    )


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return (
        documents.select(F.struct("*").alias("row"), row_number.alias("number"))
        .filter("number = 1")
        .select("row.*")
    )


def _prefix_filter_keys(
    distinct_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's inverted index keys, rarest first, omitting documents that need none.

    Two sketches that share ``n`` values still share one after each drops its ``n - 1`` most frequent values.
    """
    sketch_values = distinct_docs.select(
        "doc_id", F.size("sketch").alias("size"), F.explode("sketch").alias("value")
    )
    shared_counts = materialize(
        sketch_values.groupBy("value").count().filter("count > 1")
    )
    small_set_overlap = F.ceil(F.col("size") * similarity.threshold - _ROUNDING_MARGIN)
    min_overlap = F.least(F.lit(similarity.least_agreement()), small_set_overlap)
    return materialize(
        sketch_values.join(shared_counts, "value")
        .groupBy("doc_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value")))["value"].alias(
                "shared"
            )
        )
        .filter(F.size("shared") >= min_overlap)
        .select(
            "doc_id",
            F.slice(
                "shared", 1, (F.size("shared") - min_overlap + 1).cast("int")
            ).alias("keys"),
        )
    )


def _total_slots() -> Column:
    return F.sum(1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_SLOT))


def _tile_id(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_tiles)


def _explode_keys(candidates: DataFrame) -> DataFrame:
    return candidates.select("*", F.posexplode("keys").alias("position", "value"))


def _inverted_list_stats(candidates: DataFrame) -> DataFrame:
    """Return the document count (``members``), slot count (``places``) and ``hub`` of each ``value``'s inverted list.

    The hub is the member with the most keys, with ties broken by fewest shingles. It has the least unique text and is
    therefore the most similar to the other members.
    """
    hub = F.max(F.struct(F.size("keys"), -F.col("n_shingles"), "doc_id"))["doc_id"]
    return (
        _explode_keys(candidates)
        .groupBy("value")
        .agg(
            F.count("*").alias("members"),
            _total_slots().alias("places"),
            hub.alias("hub"),
        )
    )


def _build_hub_cells(candidates: DataFrame, lists: DataFrame) -> DataFrame:
    """Build cells that pair a hub (tile -1) with a tile of documents that share an inverted list with it."""
    hub_pairs = (
        _explode_keys(candidates)
        .join(lists, "value")
        .filter("doc_id != hub")
        .groupBy("doc_id", "hub")
        .agg(_tile_id(F.ceil(F.max("places") / _SLOTS_PER_HUB)).alias("high"))
    )
    explode_pair = "inline(array(struct(doc_id, high AS tile), struct(hub AS doc_id, -1L AS tile)))"
    members = hub_pairs.selectExpr(
        "hub AS value", "-1L AS low", "high", explode_pair
    ).distinct()
    return members.join(candidates.drop("keys"), "doc_id").withColumns(
        {"component_id": F.col("doc_id"), "earlier": F.array().cast("array<bigint>")}
    )


def _prune_candidates(
    candidates: DataFrame, long_lists: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove each document from the long lists where its Jaccard similarity upper bound is below the threshold.

    A shingle found in no other long-list member counts towards every union but no intersection. The same holds for the
    other document's unique shingles, whose count is at least the minimum over the list.
    """
    if long_lists.isEmpty():
        return candidates
    postings = _explode_keys(candidates).select("doc_id", "n_shingles", "value")
    postings = materialize(postings.join(long_lists, "value", "left_semi"))
    unique_shingle_counts = (
        candidates.join(postings, "doc_id", "left_semi")
        .select("doc_id", "shingles")
        .mapInArrow(shingle_owners, "shingle bigint, holders bigint, doc_id bigint")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    members = materialize(
        postings.join(unique_shingle_counts, "doc_id", "left").fillna(0, ["own"])
    )
    keys_to_drop = (
        members.join(
            materialize(members.groupBy("value").agg(F.min("own").alias("fewest"))),
            "value",
        )
        .filter(
            F.expr("(n_shingles - own) / (n_shingles + fewest)")
            < similarity.threshold - _ROUNDING_MARGIN
        )
        .groupBy("doc_id")
        .agg(F.collect_list("value").alias("left"))
    )
    remaining_keys = F.coalesce(F.array_except("keys", "left"), "keys")
    return (
        candidates.join(keys_to_drop, "doc_id", "left")
        .withColumn("keys", remaining_keys)
        .drop("left")
    )


def _unsettled_tiles(
    candidates: DataFrame, lists: DataFrame, tile_size: int
) -> DataFrame:
    """Split lists that still have unconnected pairs into tiles, and return the ``members`` of each ``tile``.

    Two-member lists are skipped because the hub comparison already covered them. Each tile is paired with the tiles
    numbered below ``partners``. The largest component of a long list gets dedicated tiles, numbered last, which are
    never paired with each other.
    """
    postings = _explode_keys(candidates)
    component_slots = postings.groupBy("value", "component_id").agg(
        _total_slots().alias("places")
    )
    is_long_list = F.sum("places") > tile_size
    main_slots = F.when(is_long_list, F.max("places")).otherwise(0)
    unresolved_lists = materialize(
        component_slots.groupBy("value")
        .agg(
            F.count("*").alias("components"),
            F.when(is_long_list, F.max_by("component_id", "places")).alias("main"),
            F.ceil(main_slots / tile_size).alias("main_tiles"),
            F.ceil((F.sum("places") - main_slots) / tile_size).alias("mixed_tiles"),
        )
        .filter("components > 1")
        .join(lists.filter("members > 2").select("value"), "value")
    )
    in_main = F.col("component_id") == F.col("main")
    main_tiles = F.col("main_tiles")
    mixed_tiles = F.col("mixed_tiles")
    tile = F.when(in_main, mixed_tiles + _tile_id(main_tiles)).otherwise(
        _tile_id(mixed_tiles)
    )
    n_partner_tiles = F.when(in_main, mixed_tiles).otherwise(mixed_tiles + main_tiles)
    preceding_keys = F.slice("keys", 1, F.col("position")).alias("earlier")
    return (
        postings.join(unresolved_lists, "value")
        .withColumns({"tile": tile, "partners": n_partner_tiles})
        .select(
            "value",
            "tile",
            "partners",
            F.struct(*_MEMBER_COLUMNS, preceding_keys).alias("member"),
        )
        # Without this, Spark would reuse the join's partitioning and process all tiles of a list in one task.
        .repartition("value", "tile")
        .groupBy("value", "tile", "partners")
        .agg(F.collect_list("member").alias("members"))
    )


def _screen_tile_pairs(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair tiles into cells and keep the members whose sketches indicate a possible match within the cell."""
    cells = tiles.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    ).select(
        "value",
        F.least("tile", "partner").alias("low"),
        F.greatest("tile", "partner").alias("high"),
        "members",
    )
    output_schema = cells.select(*_CELL_KEYS, F.inline("members")).schema.toNullable()
    # Set the partition count explicitly: cells are small but compute-heavy, so AQE must not coalesce them by size.
    cells = cells.repartition(get_shuffle_partitions(tiles.sparkSession), *_CELL_KEYS)
    return cells.groupBy(*_CELL_KEYS).applyInArrow(
        lambda cell: screen_cell(similarity, cell), output_schema
    )


def _verify_links(cells: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    links = cells.groupBy(*_CELL_KEYS).applyInArrow(
        lambda cell: link_cell(similarity, cell), "a bigint, b bigint"
    )
    return materialize(links)


def _with_component_id(documents: DataFrame, components: DataFrame) -> DataFrame:
    joined = documents.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))
