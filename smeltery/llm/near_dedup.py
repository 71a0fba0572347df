"""Cluster near-duplicate documents with HyperMinHash LSH, verifying every edge by exact Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.hyperminhash import BUCKETS, estimate_jaccard, build_sketch
from smeltery.llm.rows import (
    join_document_results,
    document_key,
    map_batches,
    map_rows,
    utf8,
)
from smeltery.operators.components import connected_components
from smeltery.workspace import materialize

TILE_SHINGLES = 400_000

# Each band packs four registers into a bigint. The mask clears the bits that flag densified (borrowed) values.
_BAND_MASK = 0x7FFF_7FFF_7FFF_7FFF
# Per-document memory overhead in a tile, measured in shingles.
_ROW_OVERHEAD_SHINGLES = 50


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: Jaccard similarity of at least ``percent`` over ``shingle_words``-word shingles.

    A pair is verified exactly if it shares at least ``min_bands`` of the 64 bands and its estimate is no more
    than ``deviations`` standard errors below the threshold. With the defaults, the false negative rate at the
    threshold is about one in a million, or one in 50,000 for texts of a few words, and drops sharply
    above it. When lowering ``percent``, lower ``min_bands`` too.
    """

    shingle_words: int = 5
    percent: int = 75
    min_bands: int = 4
    deviations: float = 5.0

    def shingles(self, words: list[bytes]) -> set[bytes]:
        """Return the distinct shingles. Input shorter than a shingle yields one, and empty input yields none."""
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def is_plausible(self, estimates: np.ndarray, n_buckets: np.ndarray) -> np.ndarray:
        """Return a mask of the estimates that could meet the threshold, given the sampling error for ``n_buckets``."""
        threshold = self.percent / 100
        return (
            estimates
            >= threshold
            - self.deviations * np.sqrt(threshold * (1 - threshold) / n_buckets)
            - 1 / n_buckets
        )

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_shingles: int = TILE_SHINGLES,
    drop_repeated_rows: bool = False,
) -> DataFrame:
    """Append ``n_shingles``, ``component_id`` (the component's minimum ``doc_id``) and ``kept`` (true for that ID).

    Texts are split on ASCII whitespace, with A-Z lowercased, and are processed in full regardless of length.
    Null or blank texts have no shingles and match nothing. Null IDs are ignored when taking the minimum, so
    such rows are kept only if their component has no IDs. Different texts with the same ID are separate documents.
    Rows with the same ID and text get the same result, or are deduplicated if ``drop_repeated_rows`` is set.
    Empty input yields empty output, and existing columns with the three output names are overwritten.

    Exact duplicates are collapsed first. Each remaining text is compared with the hub (representative) of each
    of its LSH buckets, which resolves large near-duplicate clusters in linear time. Bucket members that are still
    unconnected are compared in tiles of about ``tile_shingles`` shingles. Buckets are never capped, sent whole
    to a single task, or exploded into all pairs.
    """
    texts = docs.select(document_key(), utf8("text").alias("text"))
    sketches = _sketch_texts(texts, similarity)
    candidates = _find_candidates(sketches, similarity.min_bands)
    hub_pairs = _pair_with_hubs(candidates)
    candidate_texts = (
        candidates.join(texts, "key")
        .select("node", "n_shingles", "bands", "text")
        .dropDuplicates(["node"])
    )
    candidate_texts = materialize(candidate_texts, "suspect-texts")

    hub_edges = _verify_hub_pairs(hub_pairs, candidate_texts, similarity)
    tile_edges = _find_edges_in_tiles(
        _assign_tiles(hub_pairs, hub_edges, tile_shingles), candidate_texts, similarity
    )
    components = connected_components(
        hub_edges.selectExpr("node AS a", "hub AS b").union(tile_edges)
    )

    digest_components = candidates.join(components, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS component"
    )
    # Texts with no words have a null digest. Fall back to the node ID to avoid skew on the null join key.
    join_key = F.coalesce("digest", F.col("node").cast("string").cast("binary"))
    members = sketches.withColumn("digest", join_key).join(
        digest_components, "digest", "left"
    )
    members = materialize(
        members.selectExpr(
            "key", "n_shingles", "coalesce(component, node) AS component"
        ),
        "members",
    )
    component_ids = materialize(
        members.groupBy("component").agg(F.min("key.doc_id").alias("component_id")),
        "least-ids",
    )
    results = members.join(component_ids, "component").selectExpr(
        "key", "n_shingles", "component_id", "key.doc_id <=> component_id AS kept"
    )
    return join_document_results(
        docs, results.distinct(), drop_repeated_rows=drop_repeated_rows
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.lower().split()


def _unpack_registers(bands: pa.Array) -> np.ndarray:
    return bands.flatten().to_numpy().view("<u2").reshape(-1, BUCKETS)


def _sketch_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's unique ``node`` ID, a 128-bit ``digest`` of its words, and its sketch packed as ``bands``."""

    def sketch_text(text: bytes) -> tuple:
        if not (words := _tokenize(text)):
            return 0, None, []
        shingles = similarity.shingles(words)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(b" ".join(words)),
            build_sketch(shingles).view("<i8"),
        )

    sketches = map_rows(
        texts, sketch_text, "n_shingles long, digest binary, bands array<long>", "text"
    ).drop("text")
    return materialize(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )


def _find_candidates(sketches: DataFrame, min_bands: int) -> DataFrame:
    """Return distinct texts with at least ``min_bands`` shared LSH ``buckets``, whose total size is ``weight``."""
    banded = sketches.select("node", F.posexplode("bands")).select(
        "node", F.xxhash64("pos", F.col("col").bitwiseAND(_BAND_MASK)).alias("bucket")
    )
    shared_buckets = materialize(
        banded.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    candidates = (
        banded.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("weight"))
        .filter(F.size("buckets") >= min_bands)
    )
    return materialize(
        candidates.join(sketches, "node").dropDuplicates(["digest"]), "suspects"
    )


def _pair_with_hubs(candidates: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``hub`` of each of its buckets: the highest-weight member, likely the original."""
    members = candidates.select(
        "node", "n_shingles", "weight", F.explode("buckets").alias("bucket")
    )
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("weight", "node")).alias("top"), F.count("*").alias("count")
    )
    hubs = materialize(
        hubs.filter("count > 1").selectExpr(
            "bucket", "top.node AS hub", "top.weight AS rank"
        ),
        "hubs",
    )
    hub_pairs = (
        members.join(hubs, "bucket")
        .filter("node != hub")
        .select("node", "n_shingles", "hub", "rank")
    )
    return materialize(hub_pairs.distinct(), "spokes")


def _verify_hub_pairs(
    hub_pairs: DataFrame, candidate_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_batch(nodes: pa.Array, hubs: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=4)(
            lambda text: similarity.shingles(_tokenize(text))
        )
        estimates = estimate_jaccard(
            *(
                _unpack_registers(nodes.field("bands")),
                nodes.field("n_shingles").to_numpy(),
            ),
            *(
                _unpack_registers(hubs.field("bands")),
                hubs.field("n_shingles").to_numpy(),
            ),
        )
        is_match = similarity.is_plausible(*estimates)
        texts = (nodes.field("text"), hubs.field("text"))
        for row in np.flatnonzero(is_match):
            is_match[row] = similarity.links(
                *(get_shingles(side[row].as_py()) for side in texts)
            )
        return pa.StructArray.from_arrays([pa.array(is_match)], ["is_link"])

    packed = candidate_texts.select("node", F.struct("n_shingles", "bands", "text"))
    pairs = hub_pairs.join(packed.toDF("node", "body"), "node").join(
        packed.toDF("hub", "hub_body"), "hub"
    )
    verified_pairs = map_batches(
        pairs, verify_batch, "is_link boolean", "body", "hub_body"
    ).filter("is_link")
    return materialize(verified_pairs.select("node", "hub", "rank"), "hub-links")


def _assign_tiles(
    hub_pairs: DataFrame, hub_edges: DataFrame, tile_shingles: int
) -> DataFrame:
    """Partition each hub's candidates into tiles. ``partners`` is the number of tiles to compare a ``tile`` with.

    A text's ``label`` is the highest-weight hub it matched, so texts with the same label are already connected.
    Texts with a hub's dominant label go in its last tiles, which are never compared with each other.
    """
    labels = hub_edges.groupBy("node").agg(
        F.max(F.struct("rank", "hub"))["hub"].alias("label")
    )
    members = hub_pairs.join(labels, "node", "left").selectExpr(
        "hub",
        "node",
        "coalesce(label, node) AS label",
        f"n_shingles + {_ROW_OVERHEAD_SHINGLES} AS size",
    )
    members = materialize(members, "neighbourhoods")
    tile_plans = (
        members.groupBy("hub", "label")
        .agg(F.sum("size").alias("size"))
        .groupBy("hub")
        .agg(
            F.max_by("label", "size").alias("commonest"),
            F.ceil(F.max("size") / tile_shingles).alias("settled_tiles"),
            F.ceil((F.sum("size") - F.max("size")) / tile_shingles).alias("open_tiles"),
        )
        .filter("open_tiles > 0")
    )
    return members.join(materialize(tile_plans, "tile-plans"), "hub").selectExpr(
        *("hub", "node", "label"),
        """if(label = commonest, open_tiles + pmod(xxhash64(node), settled_tiles), pmod(xxhash64(node), open_tiles))
           AS tile""",
        "if(label = commonest, open_tiles, open_tiles + settled_tiles) AS partners",
    )


def _find_edges_in_tiles(
    tile_assignments: DataFrame,
    candidate_texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect all near-duplicates within each pair of tiles."""

    def find_edges(tile_pair: pa.Table) -> pa.Table:
        # Edge selection depends on row order, so sort to keep task retries deterministic.
        tile_pair = tile_pair.sort_by("node")
        registers = _unpack_registers(tile_pair["bands"].combine_chunks())
        bands = registers.view("<i8") & _BAND_MASK
        nodes, sizes, tiles = (
            tile_pair[name].to_numpy() for name in ("node", "n_shingles", "tile")
        )
        labels = tile_pair["label"].to_numpy().copy()
        get_shingles = lru_cache(maxsize=None)(
            lambda row: similarity.shingles(_tokenize(tile_pair["text"][row].as_py()))
        )
        is_candidate = tiles == tile_pair["high"][0].as_py()
        pairs = []
        for row in np.flatnonzero(tiles == tile_pair["low"][0].as_py()):
            is_candidate[row] = False
            candidates = np.flatnonzero(is_candidate & (labels != labels[row]))
            candidates = candidates[
                np.count_nonzero(bands[candidates] == bands[row], axis=1)
                >= similarity.min_bands
            ]
            if not candidates.size:
                continue
            estimates, n_buckets = estimate_jaccard(
                registers[candidates], sizes[candidates], registers[row], sizes[row]
            )
            is_plausible = similarity.is_plausible(estimates, n_buckets)
            for candidate in candidates[is_plausible][
                np.argsort(-estimates[is_plausible])
            ]:
                if labels[candidate] != labels[row] and similarity.links(
                    get_shingles(row), get_shingles(candidate)
                ):
                    labels[labels == labels[candidate]] = labels[row]
                    pairs.append((row, candidate))
        edges = nodes[np.array(pairs, np.intp).reshape(-1, 2)]
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    tile_pairs = (
        tile_assignments.join(candidate_texts, "node")
        .withColumn("partner", F.expr("explode(sequence(0, partners - 1))"))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
    )
    return tile_pairs.groupBy("hub", "low", "high").applyInArrow(
        find_edges, "a long, b long"
    )
