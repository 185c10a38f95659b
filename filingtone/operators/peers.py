"""Find each section's most similar sections from other companies using approximate nearest-neighbour search.

Comparing all pairs of sections in a year is quadratic. Instead, initial candidates come from matching MinHash
sketches of the term sets and are refined by NN-descent (Dong, Charikar and Li, 2011), which treats neighbours of
neighbours as likely neighbours. Each iteration does a fixed amount of work per section, and all similarities are exact.

Term sets are far larger than IDs, so they are never shuffled once per pair. Each year's sections are partitioned into
blocks that fit in a task, and a section is shuffled to a block once, along with all its candidate IDs in that block.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    flatten,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from filingtone.functions.arrays import collection_literal
from filingtone.operators.joins import broadcast_if_small, lookup_join
from filingtone.operators.ordered import RunningAggregate, with_running_aggregates
from filingtone.workspace import materialize, materialize_table

N_BANDS, HASHES_PER_BAND = 40, 3
TERMS_PER_BLOCK = 8_000_000

# Per-row overhead of a section's other columns, as an equivalent number of terms.
_ROW_SIZE = 30


def term_sets(tokenized: DataFrame, max_doc_fraction: float = 0.25) -> DataFrame:
    """Return each section's ``n_terms`` and its shared terms, as hashes (``terms``) and integer IDs (``numbers``).

    Terms are the distinct tokens that occur in at most ``max_doc_fraction`` of the filing year's sections.
    A term is shared if it occurs in more than one of them.
    """
    hashes = transform(array_distinct("tokens"), lambda token: xxhash64(token)).alias(
        "hashes"
    )
    hashed = materialize(
        tokenized.select(
            "section_id", "cik", F.year("filing_date").alias("year"), hashes
        )
    )
    postings = hashed.select(
        "section_id", "cik", "year", explode("hashes").alias("term")
    )
    section_counts = broadcast_if_small(
        materialize(hashed.groupBy("year").agg(F.count("*").alias("n_sections")))
    )
    doc_frequencies = postings.groupBy("year", "term").agg(
        F.count("*").alias("frequency")
    )
    vocab = doc_frequencies.join(section_counts, "year").filter(
        col("frequency") <= max_doc_fraction * col("n_sections")
    )
    is_shared = col("frequency") > 1
    indexed_vocab = with_running_aggregates(
        vocab, ["year"], ["term"], number=RunningAggregate("sum", is_shared.cast("int"))
    )
    terms, term_ids = (
        collect_list(when(is_shared, key))
        for key in (col("term"), col("number").cast("int"))
    )
    return (
        lookup_join(postings, indexed_vocab, ["year", "term"])
        .groupBy("section_id", "cik", "year")
        .agg(
            F.count("*").alias("n_terms"),
            terms.alias("terms"),
            sort_array(term_ids).alias("numbers"),
        )
    )


def _initial_candidates(sets: DataFrame) -> DataFrame:
    """Generate candidate ``peers`` per section and band from the two adjacent companies in MinHash sketch order.

    Sections in an LSH bucket (``shelf``) share a term, so a bucket holds at most a quarter of a year's rows in a band.
    """
    banded = sets.filter(F.size("terms") > 0).withColumn(
        "band", explode(lit(list(range(N_BANDS))))
    )
    hashes = sort_array(transform("terms", lambda term: xxhash64(term, "band")))
    sketches = banded.select(
        "section_id",
        "cik",
        "year",
        "band",
        F.slice(hashes, 1, HASHES_PER_BAND).alias("sketch"),
    )
    bucket_key = struct("year", "band", col("sketch")[0].alias("smallest"))
    sketches = sketches.withColumn("shelf", bucket_key).repartition("shelf")
    bucket_window = Window.partitionBy("shelf")
    # Use one representative section per company, so companies with many similar reports don't dominate the candidates.
    representative = F.min(
        struct("sketch", xxhash64("section_id", "band"), "section_id")
    )
    with_representative = sketches.withColumn(
        "pick", representative.over(Window.partitionBy("shelf", "cik"))
    )
    ranked = with_representative.withColumn(
        "place", dense_rank().over(bucket_window.orderBy("pick"))
    )
    neighbours = (
        first("pick.section_id").over(bucket_window.orderBy("place").rangeBetween(n, n))
        for n in (-1, 1)
    )
    return ranked.select("section_id", array(*neighbours).alias("peers")).withColumn(
        "peers", array_compact("peers")
    )


def _reverse_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select("peer_id", "section_id", "similarity").toDF(
        "section_id", "peer_id", "similarity"
    )


@dataclass(frozen=True)
class _Tiles:
    """Term sets with a per-year partitioning ``grid``. Each tile is one task that joins a section slice to a block."""

    sets: DataFrame
    count: int

    @classmethod
    def of(cls, sets: DataFrame) -> "_Tiles":
        """Build each year's grid with enough blocks for its data size and enough slices for its share of the cores."""
        year_sizes = dict(
            sets.groupBy("year").agg(F.sum(F.size("numbers") + _ROW_SIZE)).collect()
        )
        n_tasks = 2 * sets.sparkSession.sparkContext.defaultParallelism
        grids = {}
        n_tiles = 0
        for year, size in sorted(year_sizes.items()):
            target_tasks = math.ceil(n_tasks * size / sum(year_sizes.values()))
            n_blocks = max(math.ceil(size / TERMS_PER_BLOCK), math.isqrt(target_tasks))
            n_slices = math.ceil(target_tasks / n_blocks)
            grids[year] = {"start": n_tiles, "n_blocks": n_blocks, "n_slices": n_slices}
            n_tiles += n_blocks * n_slices
        grid_by_year = collection_literal(
            grids, "map<string, struct<start int, n_blocks int, n_slices int>>"
        )
        return cls(
            sets.withColumn("grid", grid_by_year[col("year").cast("string")]).drop(
                "terms"
            ),
            max(n_tiles, 1),
        )

    def measure(
        self, candidates: DataFrame, thresholds: DataFrame | None = None
    ) -> DataFrame:
        """Compute the similarity of candidate pairs from different companies that share a term, in both directions.

        ``candidates`` holds lists of ``peers`` by ``section_id``. Pairs below the section's ``floor`` are dropped.
        """

        def hash_partition(section_id: Column | str, count_field: str) -> Column:
            return pmod(xxhash64(section_id), col("grid")[count_field]).cast("int")

        def repartition_by_tile(df: DataFrame, *columns: str) -> DataFrame:
            tile = expr("grid.start + block * grid.n_slices + slice").alias("tile")
            return df.select(tile, *section_columns, *columns).repartitionById(
                self.count, "tile"
            )

        section_columns = "section_id", "cik", "n_terms", "numbers", "floor"
        sets = self.sets.hint("merge")
        sets = (
            sets.withColumn("floor", lit(None))
            if thresholds is None
            else sets.join(thresholds, "section_id", "left")
        )
        sets = sets.withColumn("floor", coalesce("floor", lit(math.ulp(0.0))))
        peers = array_distinct(flatten(collect_list("peers"))).alias("peers")
        probe_rows = (
            sets.join(
                candidates.repartition("section_id")
                .groupBy("section_id")
                .agg(peers)
                .hint("merge"),
                "section_id",
            )
            .withColumn(
                "block",
                explode_outer(
                    array_distinct(
                        transform("peers", lambda p: hash_partition(p, "n_blocks"))
                    )
                ),
            )
            .withColumn(
                "peers",
                F.filter(
                    "peers",
                    lambda peer: hash_partition(peer, "n_blocks") == col("block"),
                ),
            )
            .withColumn("slice", hash_partition("section_id", "n_slices"))
        )
        all_slices = explode_outer(sequence(lit(0), col("grid.n_slices") - 1))
        blocks = repartition_by_tile(
            sets.withColumn(
                "block", hash_partition("section_id", "n_blocks")
            ).withColumn("slice", all_slices)
        )
        blocks = blocks.toDF(
            "tile", "peer_id", *(f"peer_{name}" for name in section_columns[1:])
        )

        # Spark builds a hash set from the second array, so pass the shorter array second.
        intersection = when(
            col("n_terms") > col("peer_n_terms"),
            array_intersect("numbers", "peer_numbers"),
        )
        n_shared = F.size(
            intersection.otherwise(array_intersect("peer_numbers", "numbers"))
        )
        reversed_pair = (
            "struct(peer_id AS section_id, section_id AS peer_id, peer_floor AS floor)"
        )
        return (
            repartition_by_tile(probe_rows, "peers")
            .withColumn("peer_id", explode_outer("peers"))
            .join(blocks.hint("shuffle_hash"), ["tile", "peer_id"])
            .filter("cik != peer_cik")
            .withColumn(
                "similarity", n_shared / sqrt(col("n_terms") * col("peer_n_terms"))
            )
            .filter("similarity >= least(floor, peer_floor)")
            .selectExpr(
                f"inline(array(struct(section_id, peer_id, floor), {reversed_pair}))",
                "similarity",
            )
            .filter("similarity >= floor")
            .drop("floor")
        )


def _top_k_pairs(pairs: DataFrame, n_peers: int) -> DataFrame:
    """Return each section's ``n_peers`` most similar pairs, deduplicated.

    Spark applies the limit before the shuffle, which limits skew from high-degree sections.
    """
    rank = dense_rank().over(
        Window.partitionBy("section_id").orderBy(desc("similarity"), "peer_id")
    )
    return pairs.withColumn("place", rank).filter(col("place") <= n_peers).distinct()


def _total_similarity(graph: DataFrame) -> float:
    return graph.agg(F.sum("similarity")).first()[0] or 0.0


def nearest_peers(
    tokenized: DataFrame,
    n_peers: int = 5,
    min_gain: float = 0.02,
    search_width: int = 10,
) -> DataFrame:
    """Return ``(section_id, peer_id, similarity, place)`` for each section's top ``n_peers`` in the same filing year.

    Pairs are scored by the cosine similarity of their term sets. The search keeps ``search_width`` peers per section,
    since lower-ranked peers often lead to the best matches; its cost is quadratic in that width. Refinement stops once
    an iteration's relative gain in total similarity is at most ``min_gain``.
    """
    sets = materialize_table(term_sets(tokenized))
    search_width = max(search_width, n_peers)
    tiles = _Tiles.of(sets)
    graph = materialize_table(
        _top_k_pairs(tiles.measure(_initial_candidates(sets)), search_width)
    )
    previous_total = 0.0
    total = _total_similarity(graph)
    while total > previous_total * (1 + min_gain):
        edges = graph.drop("place")
        neighbours = edges.unionByName(
            _top_k_pairs(_reverse_pairs(edges), search_width).drop("place")
        )
        adjacency = edges.groupBy(col("section_id").alias("peer_id")).agg(
            collect_list("peer_id").alias("peers")
        )
        candidates = lookup_join(neighbours, adjacency.hint("merge"), ["peer_id"])
        thresholds = graph.filter(col("place") == search_width).select(
            "section_id", col("similarity").alias("floor")
        )
        graph = materialize_table(
            _top_k_pairs(
                edges.unionByName(tiles.measure(candidates, thresholds)), search_width
            )
        )
        previous_total = total
        total = _total_similarity(graph)
    return graph.filter(col("place") <= n_peers)
