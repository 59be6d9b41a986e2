"""Group near-duplicate documents using SetSketch and locality-sensitive hashing (LSH).

Each document is represented by its set of distinct word shingles. Words are split on ASCII
whitespace, and A to Z are lowercased. Two documents share an edge if their Jaccard similarity
meets a threshold, and each group is a connected component of the resulting graph.

1. Deduplicate identical shingle sets, using the smallest id as the representative.
2. Bucket documents that match on a band of six registers. With 40 bands, the false negative rate
   is five in a million at similarity 0.8, and less than one in a trillion at 0.9.
3. Compare each bucket's members with its smallest id. This takes linear time and connects nearly
   all duplicates, however many there are.
4. Compare members still outside their bucket's largest component with all other members, in
   tiles of bounded size, so that no edge is missed.

Each comparison estimates the similarity from the registers, then verifies it on the full sets.
Already connected documents are skipped, and only edges that merge components are emitted.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from salesmart.functions.columns import row_count
from salesmart.llm.arrays import flatten, hash_words, build_shingle_sets
from salesmart.llm.frames import (
    broadcast_if_small,
    has_duplicate_ids,
    map_texts,
    checkpoint_frame,
    deduplicate_texts_by_id,
    sanitize_text,
    with_struct_fields,
)
from salesmart.llm.setsketch import (
    N_REGISTERS,
    REGISTER_TYPE,
    JointEstimate,
    build_sketches,
)
from salesmart.operators.components import connected_components
from salesmart.operators.joins import skew_join, semi_join

_SUMMARY_SCHEMA = "n_shingles long, digest binary, registers binary"
_FALSE_NEGATIVE_RATE = 1e-5
# Minimum weight of a document in a block, in shingles, to account for the size of its registers.
_MIN_WEIGHT = 256


@dataclass(frozen=True)
class _DedupConfig:
    """Similarity settings and the shingle budget for each block of documents."""

    shingle_words: int
    threshold: Fraction
    block_shingles: int

    @cached_property
    def band_registers(self) -> int:
        """The largest band width that meets the target false negative rate at the threshold."""
        miss_rates = {
            r: (1 - float(self.threshold) ** r) ** (N_REGISTERS // r)
            for r in range(1, 25)
        }
        return max(
            (
                width
                for width, rate in miss_rates.items()
                if rate <= _FALSE_NEGATIVE_RATE
            ),
            default=1,
        )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the document's group, and ``kept`` is true for that id.
    ``block_shingles`` limits memory per task and does not affect the result.

    A text shorter than ``shingle_words`` yields a single shingle of all its words. A text that is
    null or has no words yields no shingles and matches nothing. Rows with a null id are dropped,
    and rows with the same id are deduplicated by keeping the maximum text.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    rules = _DedupConfig(shingle_words, Fraction(str(threshold)), block_shingles)
    texts = deduplicate_texts_by_id(docs)
    summary = map_texts(partial(_compute_summaries, rules), _SUMMARY_SCHEMA)
    sketches = checkpoint_frame(with_struct_fields(texts, summary).drop("text"))

    by_shingle_set = sketches.where("n_shingles > 0").groupBy(
        "digest", "n_shingles", "registers"
    )
    distinct_sketches = checkpoint_frame(
        by_shingle_set.agg(F.min("doc_id").alias("doc_id"))
    )
    representatives = distinct_sketches.select(
        "digest", col("doc_id").alias("component")
    )
    assignments = skew_join(
        sketches.drop("registers"), representatives, "digest", "left"
    )
    for component_map in _find_component_merges(
        distinct_sketches.drop("digest"), texts, rules
    ):
        assignments = _relabel_components(assignments, component_map)

    component = coalesce("component", "doc_id")
    is_kept = (component == col("doc_id")).alias("kept")
    return assignments.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row, with all its columns, for each group from :func:`group_near_duplicates`.

    Rows with a null id belong to no group and are always retained.
    """
    groups = group_near_duplicates(docs, shingle_words, threshold)
    duplicate_ids = checkpoint_frame(groups.where(~col("kept")).select("doc_id"))
    duplicate_ids = broadcast_if_small(duplicate_ids, duplicate_ids.count())
    retained_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    if not has_duplicate_ids(docs):
        return retained_docs
    has_null_id = col("doc_id").isNull()
    max_row = max_by(struct("*"), struct(sanitize_text(), to_json(struct("*"))))
    deduplicated = (
        retained_docs.where(~has_null_id)
        .groupBy("doc_id")
        .agg(max_row.alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(retained_docs.where(has_null_id))


def _find_component_merges(
    distinct_sketches: DataFrame, texts: DataFrame, rules: _DedupConfig
) -> list[DataFrame]:
    """Return the component mappings from both comparison passes, to be applied in order."""
    members = checkpoint_frame(_build_lsh_buckets(distinct_sketches, rules)).withColumn(
        "component", col("doc_id")
    )
    candidate_ids = broadcast_if_small(
        members.select("doc_id").distinct(), members.count()
    )
    sketches = distinct_sketches.join(candidate_ids, "doc_id").drop("n_shingles")
    candidates = checkpoint_frame(
        texts.join(candidate_ids, "doc_id").join(sketches, "doc_id")
    )

    is_leader = (col("doc_id") == col("leader")).alias("is_probe")
    leader_pairs = members.select(
        "leader", "doc_id", "n_shingles", "component", is_leader
    ).distinct()
    leader_buckets = leader_pairs.withColumns(
        {"bucket": col("leader"), "band": lit(None).cast("int")}
    )
    first_pass_map = _find_min_component_ids(_links(leader_buckets, candidates, rules))

    unresolved = checkpoint_frame(
        _get_unresolved_members(
            _relabel_components(members.drop("leader"), first_pass_map)
        )
    )
    remaining = _prune_large_buckets(unresolved, candidates, rules)
    return [
        first_pass_map,
        _find_min_component_ids(_links(remaining, candidates, rules)),
    ]


def _build_lsh_buckets(distinct_sketches: DataFrame, rules: _DedupConfig) -> DataFrame:
    """Return the members of each multi-document LSH bucket, with its ``band`` and smallest id."""
    band_bytes = rules.band_registers * REGISTER_TYPE.itemsize
    bands = explode(sequence(lit(0), lit(N_REGISTERS // rules.band_registers - 1)))
    bucket_key = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    banded = (
        distinct_sketches.withColumn("band", bands)
        .withColumn("bucket", bucket_key)
        .drop("registers")
    )

    buckets = banded.groupBy("band", "bucket").agg(
        F.min("doc_id").alias("leader"), bit_xor(xxhash64("doc_id")).alias("roster")
    )
    multi_doc_buckets = buckets.where(col("roster") != xxhash64("leader"))
    # Very similar documents collide in most bands, so deduplicate buckets with the same members.
    distinct_buckets = multi_doc_buckets.groupBy("leader", "roster").agg(
        min_by("bucket", "band").alias("bucket")
    )
    return skew_join(banded, distinct_buckets.drop("roster"), "bucket")


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets. Those outside the largest component are probes."""
    component_sizes = members.groupBy("bucket", "component").agg(
        row_count().alias("size")
    )
    largest = max_by("component", struct("size", "component")).alias("largest")
    unresolved_buckets = (
        component_sizes.groupBy("bucket")
        .agg(largest, row_count().alias("groups"))
        .where("groups > 1")
    )
    is_probe = (col("component") != col("largest")).alias("is_probe")
    return skew_join(members, unresolved_buckets, "bucket").select(
        *members.columns, is_probe
    )


def _prune_large_buckets(
    members: DataFrame, candidates: DataFrame, rules: _DedupConfig
) -> DataFrame:
    """Prune buckets with many probes, caused by a common passage, without losing any edges.

    Only shingles *shared* with other components can be in a pair's intersection, while the union
    also includes the other document's unshared shingles. Counting both takes linear time and rules
    out individual documents as well as whole clusters that fall just below the threshold.
    """
    large_buckets = checkpoint_frame(
        _compute_block_counts(members, rules).where("probe_blocks > 2")
    )
    if large_buckets.isEmpty():
        return members
    large_bucket_members = semi_join(members, large_buckets, "bucket")
    texts = candidates.join(
        large_bucket_members.select("doc_id", "component", "n_shingles").distinct(),
        "doc_id",
    )
    hashes = map_texts(partial(_compute_shingle_lists, rules), "array<long>").alias(
        "shingles"
    )
    shingle_lists = checkpoint_frame(
        texts.select("doc_id", "component", "n_shingles", hashes)
    )
    shingles = shingle_lists.withColumn("shingle", explode("shingles")).drop("shingles")

    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS wide")
    )
    shared_shingles = skew_join(
        shingles, shingle_flags.where("wide"), "shingle", "left_semi"
    )
    shared_counts = shared_shingles.groupBy("doc_id").agg(row_count().alias("shared"))
    eligible_members = _filter_by_overlap_bound(
        skew_join(large_bucket_members.drop("is_probe"), shared_counts, "doc_id"), rules
    )
    small_bucket_members = skew_join(members, large_buckets, "bucket", "left_anti")
    return checkpoint_frame(
        small_bucket_members.unionByName(_get_unresolved_members(eligible_members))
    )


def _filter_by_overlap_bound(members: DataFrame, rules: _DedupConfig) -> DataFrame:
    """Keep members whose Jaccard upper bound within their bucket meets the threshold."""
    numerator, denominator = rules.threshold.as_integer_ratio()
    n_shingles = col("n_shingles")
    n_shared = col("shared")

    def reaches_threshold(min_union_size: Column) -> Column:
        return n_shared * denominator >= min_union_size * numerator

    prefiltered = checkpoint_frame(members.where(reaches_threshold(n_shingles)))
    min_unshared = prefiltered.groupBy("bucket").agg(
        F.min(n_shingles - n_shared).alias("unshared")
    )
    joined = skew_join(prefiltered, min_unshared, "bucket")
    return joined.where(reaches_threshold(n_shingles + col("unshared"))).drop(
        "shared", "unshared"
    )


def _compute_block_counts(members: DataFrame, rules: _DedupConfig) -> DataFrame:
    """Compute the number of probe and non-probe blocks needed for each bucket."""
    weight = least(greatest("n_shingles", lit(_MIN_WEIGHT)), lit(rules.block_shingles))

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / rules.block_shingles)

    return members.groupBy("bucket").agg(
        count_blocks(col("is_probe")).alias("probe_blocks"),
        count_blocks(~col("is_probe")).alias("other_blocks"),
    )


def _links(members: DataFrame, candidates: DataFrame, rules: _DedupConfig) -> DataFrame:
    """Find verified edges between components by comparing each bucket's probes with its members.

    A tile pairs a probe block with itself or a later block, and is processed in one UDF call.
    """
    block_counts = _compute_block_counts(members, rules).where("probe_blocks > 0")
    is_probe = col("is_probe")
    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    id_hash = xxhash64("doc_id")
    block = when(is_probe, pmod(id_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(id_hash, other_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks) - 1
    )

    joined = skew_join(members, block_counts, "bucket").join(candidates, "doc_id")
    tiled = joined.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}

    def build_edge_table(tile: pa.Table) -> pa.Table:
        edges = np.array(_find_tile_edges(tile, rules), np.int64).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    tiles = tiled.withColumns(tile_keys).groupBy("bucket", *tile_keys)
    return tiles.applyInArrow(build_edge_table, "a long, b long")


def _find_tile_edges(tile: pa.Table, rules: _DedupConfig) -> list[tuple[int, int]]:
    """Return verified edges that form a spanning forest of the tile's matching pairs."""
    registers = flatten(tile["registers"].combine_chunks())[0].view(REGISTER_TYPE)
    registers = registers.reshape(-1, N_REGISTERS)
    sizes = tile["n_shingles"].to_numpy()
    blocks = tile["block"].to_numpy()
    components = tile["component"].to_numpy().copy()
    low, high, band = (tile[name][0].as_py() for name in ("low", "high", "band"))

    @cache
    def get_shingles(row: int) -> set[bytes]:
        words = tile["text"][row].as_py().encode().lower().split()
        shifted = (
            words[shift:] for shift in range(min(rules.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    edges, is_target = [], blocks == high
    for probe in np.flatnonzero(blocks == low).tolist():
        is_target[probe] = False
        rows = np.flatnonzero(is_target & (components != components[probe]))
        if band is not None:
            rows = rows[
                _first_common_band(registers[probe], registers[rows], rules) == band
            ]
        if not len(rows):
            continue
        estimate = JointEstimate(
            registers[probe], sizes[probe], registers[rows], sizes[rows]
        )
        for row in rows[estimate.may_reach(float(rules.threshold))].tolist():
            if components[row] == components[probe]:
                continue
            probe_shingles = get_shingles(probe)
            target_shingles = get_shingles(row)
            overlap = len(probe_shingles & target_shingles)
            if overlap >= rules.threshold * (
                len(probe_shingles) + len(target_shingles) - overlap
            ):
                edges.append((components[probe], components[row]))
                components[components == components[row]] = components[probe]
    return edges


def _first_common_band(
    probe: np.ndarray, targets: np.ndarray, rules: _DedupConfig
) -> np.ndarray:
    """Return each pair's first matching band, so that the pair is compared in only one bucket."""
    width = rules.band_registers
    matches = (probe == targets)[:, : N_REGISTERS // width * width]
    return (
        matches.reshape(len(targets), N_REGISTERS // width, width)
        .all(axis=2)
        .argmax(axis=1)
    )


def _find_min_component_ids(edges: DataFrame) -> DataFrame:
    """Map each ``component`` in the edge list to the ``smallest`` id it is connected to."""
    labels = checkpoint_frame(connected_components(edges).toDF("component", "label"))
    min_ids = labels.groupBy("label").agg(F.min("component").alias("smallest"))
    return checkpoint_frame(skew_join(labels, min_ids, "label").drop("label"))


def _relabel_components(rows: DataFrame, component_map: DataFrame) -> DataFrame:
    joined = skew_join(rows, component_map, "component", "left")
    return joined.withColumn("component", coalesce("smallest", "component")).drop(
        "smallest"
    )


def _compute_summaries(rules: _DedupConfig, texts: pa.Array) -> pa.Array:
    hashes, offsets = build_shingle_sets(
        *hash_words(*flatten(texts)), rules.shingle_words
    )
    digests = [
        hashlib.sha256(shingle_set).digest()[:16]
        for shingle_set in np.split(hashes, offsets[1:-1])
    ]
    registers = [row.tobytes() for row in build_sketches(hashes, offsets)]
    columns = map(pa.array, (np.diff(offsets), digests, registers))
    return pa.StructArray.from_arrays(
        list(columns), ["n_shingles", "digest", "registers"]
    )


def _compute_shingle_lists(rules: _DedupConfig, texts: pa.Array) -> pa.Array:
    hashes, offsets = build_shingle_sets(
        *hash_words(*flatten(texts)), rules.shingle_words
    )
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
