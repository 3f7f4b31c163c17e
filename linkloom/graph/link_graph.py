"""The link graph, with pages identified by integer surrogate keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct

from linkloom.functions.packed_ids import pack_ids, unpack_ids
from linkloom.graph.propagation import Propagation
from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    drop_incomplete_links,
    count_copies_by_father,
    extract_links,
    compute_page_degrees,
    pack_endpoints,
)
from linkloom.operators.ordered import with_ordered_key
from linkloom.operators.skew import HotKeys, skew_join, skew_join_endpoints
from linkloom.sources import files
from linkloom.sources.scratch import materialize, save

_SIZE_FIELDS = ("vertex_count", "edge_count", "link_count", "max_degree")

# Sentinel key that represents all pages outside a subgraph.
OUTSIDE_KEY = -1


@dataclass(frozen=True)
class LinkGraph:
    """A graph of pages and links with 64-bit keys, which take a quarter of an id's shuffle size.

    Keys are assigned rather than hashed, so they never collide. They also preserve the sort order
    of the ids, so the smallest id has the smallest key.

    ``vertices`` has ``id``, ``key``, ``out_degree`` and ``in_degree``. ``edges`` has one row per
    linked pair: ``src``, ``dst`` and ``share``, the edge's fraction of the source's total weight.
    ``link_count`` is the number of links including duplicates. ``max_degree`` is an upper bound on
    any page's degree, which joins use to decide whether to check for hot keys.
    """

    vertices: DataFrame
    edges: DataFrame
    vertex_count: int
    edge_count: int
    link_count: int
    max_degree: int

    @classmethod
    def from_links(cls, links: DataFrame) -> LinkGraph:
        """Build a graph from a link table, deduplicating rows and dropping incomplete ones."""
        pairs = count_copies_by_father(pack_endpoints(drop_incomplete_links(links)))
        return cls._from_packed(pairs, repeats_count=False)

    @classmethod
    def from_documents(cls, documents: DataFrame) -> LinkGraph:
        """Build a graph from the documents' child lists, weighting edges by occurrence count."""
        pairs = count_copies_by_father(pack_endpoints(extract_links(documents)))
        return cls._from_packed(pairs, repeats_count=True)

    @classmethod
    def from_copies(cls, pairs: DataFrame, repeats_count: bool = True) -> LinkGraph:
        """Build a graph from distinct ``father`` and ``child`` pairs with a ``copies`` count."""
        return cls._from_packed(pack_endpoints(pairs), repeats_count)

    @classmethod
    def _from_packed(cls, pairs: DataFrame, repeats_count: bool) -> LinkGraph:
        weight = col("copies") if repeats_count else lit(1)
        links = save(pairs.select(*ENDPOINT_COLUMNS, "copies"), copies=F.sum("copies"))
        degrees = compute_page_degrees(links.rows, weight).withColumn(
            "id", unpack_ids(col("id"))
        )
        vertices = save(
            with_ordered_key(degrees, "id"),
            max_degree=F.max(col("out_degree") + col("in_degree")),
        )
        max_degree = vertices.figures["max_degree"] or 0
        key_lookup = vertices.rows.select(
            pack_ids(col("id")).alias("id"), "key", "out_weight"
        )
        edges = materialize(
            skew_join_endpoints(
                links.rows, ENDPOINT_COLUMNS, key_lookup, largest=max_degree
            ).select(
                col("father_key").alias("src"),
                col("child_key").alias("dst"),
                (weight / col("father_out_weight")).alias("share"),
            )
        )
        links.folder.remove()
        return cls(
            vertices=vertices.rows.select("id", "key", "out_degree", "in_degree"),
            edges=edges,
            vertex_count=vertices.count,
            edge_count=links.count,
            link_count=links.figures["copies"] or 0,
            max_degree=max_degree,
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> LinkGraph:
        """Read a graph saved to ``path`` by `write`, preserving its keys."""
        vertices, edges = (
            spark.read.parquet(f"{path}/{table}") for table in ("vertices", "edges")
        )
        return cls(vertices, edges, **files.read_json(spark, f"{path}/sizes.json"))

    def write(self, path: str) -> None:
        """Write the graph to a new directory. Its keys are valid only within this graph."""
        self.vertices.write.parquet(f"{path}/vertices")
        self.edges.write.parquet(f"{path}/edges")
        sizes = {name: getattr(self, name) for name in _SIZE_FIELDS}
        files.publish_json(self.edges.sparkSession, f"{path}/sizes.json", sizes)

    def without(self, pages: DataFrame) -> LinkGraph:
        """Return the subgraph that excludes every ``id`` in ``pages``, preserving keys.

        As in `from_links`, each linked pair counts once and isolated pages are dropped.
        """
        key_lookup = self.vertices.select("id", "key")
        excluded_keys = materialize(
            key_lookup.join(pages, "id", "left_semi").select("key")
        )
        pairs = self.edges.select("src", "dst").toDF(*ENDPOINT_COLUMNS)
        links = save(
            skew_join_endpoints(
                pairs, ENDPOINT_COLUMNS, excluded_keys, "left_anti", self.max_degree
            )
        )
        degrees = compute_page_degrees(links.rows).withColumnRenamed("id", "key")
        vertices = save(key_lookup.join(degrees, "key").select(*self.vertices.columns))
        out_degrees = vertices.rows.select(col("key").alias("father"), "out_degree")
        hot_keys = HotKeys.find(links.rows, "father", self.max_degree)
        edges = materialize(
            skew_join(links.rows, out_degrees, "father", hot=hot_keys)
            .select(*ENDPOINT_COLUMNS, 1 / col("out_degree"))
            .toDF("src", "dst", "share")
        )
        links.folder.remove()
        edge_count = links.count
        return LinkGraph(
            vertices.rows,
            edges,
            vertices.count,
            edge_count,
            edge_count,
            self.max_degree,
        )

    def neighbours(self) -> DataFrame:
        """Return edges in both directions without self-loops; ``mutual`` flags reciprocal links."""
        return (
            add_reverse_edges(self.edges.where(col("src") != col("dst")))
            .groupBy("src", "dst")
            .agg((count("*") == 2).alias("mutual"))
        )

    def along_links(self, *vertex_columns: str) -> Propagation:
        """Create a source-to-target `Propagation` whose steps can read ``vertex_columns``."""
        return Propagation(
            self.edges, self.vertices, self.edge_count, self.max_degree, vertex_columns
        )

    def links_of(self, source_vertices: DataFrame) -> LinkGraph:
        """Return the subgraph formed by the outgoing edges of each ``key`` in ``source_vertices``.

        The outgoing edges of its other pages are replaced by one edge each to `OUTSIDE_KEY`, so an
        algorithm can detect that it needed them. Vertices have no ``id``; use the full graph's.
        """
        sources = source_vertices.select(col("key").alias("src"))
        hot_keys = HotKeys.find(self.edges, "src", self.max_degree)
        out_edges = save(skew_join(self.edges, sources, "src", "left_semi", hot_keys))
        endpoint_keys = get_vertex_keys(out_edges.rows).where(col("key") != OUTSIDE_KEY)
        vertices = save(
            self.vertices.drop("id").join(endpoint_keys, "key", "left_semi")
        )
        boundary_edges = (
            vertices.rows.where(col("out_degree") > 0)
            .join(source_vertices, "key", "left_anti")
            .select("key", lit(OUTSIDE_KEY), lit(1.0))
        )
        sentinel = self.edges.sparkSession.range(
            OUTSIDE_KEY, OUTSIDE_KEY + 1, numPartitions=1
        ).toDF("key")
        all_vertices = vertices.rows.unionByName(sentinel, allowMissingColumns=True)
        edges = out_edges.rows.union(boundary_edges)
        edge_count = out_edges.count + vertices.count
        return LinkGraph(
            all_vertices, edges, vertices.count, edge_count, edge_count, self.max_degree
        )

    def along(self, bidirectional_edges: DataFrame) -> Propagation:
        """Create a `Propagation` over the output of `neighbours` or `add_reverse_edges`."""
        return Propagation(
            bidirectional_edges, self.vertices, 2 * self.edge_count, self.max_degree
        )

    def with_ids(self, state: DataFrame, how: str = "inner") -> DataFrame:
        """Join the vertices to an algorithm's result on ``key``."""
        return self.vertices.join(state, "key", how)


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, with ``forward`` true for the original direction."""
    forward_edge = struct("src", "dst", lit(True).alias("forward"))
    reverse_edge = struct(
        col("dst").alias("src"), col("src").alias("dst"), lit(False).alias("forward")
    )
    return edges.select(inline(array(forward_edge, reverse_edge)))


def get_vertex_keys(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints of ``edges`` as a ``key`` column."""
    return edges.select(explode(array("src", "dst")).alias("key")).distinct()
