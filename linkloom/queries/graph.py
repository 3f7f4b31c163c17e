"""Queries for link graph structure and link-based signals other than PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import components, density, hits, reach, seeded
from linkloom.graph.link_graph import LinkGraph
from linkloom.queries.dataset import Dataset
from linkloom.queries.sql_parts import GRAPH_CTE, DOCUMENT_HOSTS_CTE

# Propagates scores from ``bases(topic, id, base)`` for 20 iterations, independently per topic.
_SCORE_PROPAGATION_CTE = """
steps(topic, id, score, step) AS (
    SELECT topic, id, base::double, 0 FROM bases
    UNION ALL (
        SELECT topic, id, sum(part), step + 1 FROM (
            SELECT topic, child AS id, 0.85 * score * share AS part, step
            FROM steps JOIN links ON father = id
            UNION ALL SELECT topic, id, 0.15::double * base, step
            FROM steps JOIN bases USING (topic, id)
        ) WHERE step < 20 GROUP BY topic, id, step)
),
diffused AS (SELECT topic, id, score FROM steps WHERE step = 20)"""


def topic_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute topic-sensitive PageRank, seeded from each topic's start pages."""
    return seeded.topic_scores(
        _load_graph(spark, folder), Dataset(spark, folder).read("start_pages")
    )


TOPIC_SCORES_SQL = f"""WITH RECURSIVE {GRAPH_CTE},
bases AS (
    SELECT topic, id, 1 / count(*) OVER (PARTITION BY topic) AS base
    FROM start_pages JOIN pages ON id = md5(url) WHERE topic NOT NULL GROUP BY topic, id
), {_SCORE_PROPAGATION_CTE}
FROM diffused"""


def trust_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TrustRank: how much of each page's rank comes from trusted sites."""
    dataset = Dataset(spark, folder)
    documents_df = dataset.read("document_store")
    host_labels_df = dataset.read("host_labels")
    return seeded.trust_scores(_load_graph(spark, folder), documents_df, host_labels_df)


TRUST_SCORES_SQL = f"""WITH RECURSIVE {GRAPH_CTE}, {DOCUMENT_HOSTS_CTE},
bases AS (
    SELECT 'all' AS topic, id, 1 AS base FROM pages UNION ALL
    SELECT 'trusted', id, 1 FROM pages JOIN hosted USING (id) JOIN host_labels USING (host)
    WHERE NOT is_spam
), {_SCORE_PROPAGATION_CTE}
SELECT id, sum(score) FILTER (topic = 'all') AS pagerank,
    sum(if(topic = 'trusted', score, 0)) AS trust, trust / pagerank AS trusted_share
FROM diffused GROUP BY id"""


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute HITS hub and authority scores for each page."""
    return hits.hub_and_authority_scores(_load_graph(spark, folder))


HUB_AND_AUTHORITY_SCORES_SQL = f"""WITH RECURSIVE {GRAPH_CTE},
ways AS (
    SELECT father AS id, child AS target, 0 AS parity FROM links
    UNION ALL SELECT child, father, 1 FROM links
),
steps(id, score, step) AS (
    SELECT id, 1::double, 0 FROM pages
    UNION ALL
    SELECT target, sum(score) / sum(sum(score)) OVER (), step + 1
    FROM steps JOIN ways USING (id) WHERE step < 20 AND step % 2 = parity GROUP BY target, step
)
SELECT id, sum(if(step = 20, score, 0)) AS hub, sum(if(step = 19, score, 0)) AS authority
FROM steps GROUP BY id"""


def weak_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.weak_components(_load_graph(spark, folder))


WEAK_COMPONENTS_SQL = f"""WITH RECURSIVE {GRAPH_CTE},
labels(id, component) USING KEY (id) AS (
    SELECT id, id FROM pages
    UNION ALL
    SELECT other, min(sender.component)
    FROM labels sender JOIN neighbours USING (id) JOIN recurring.labels known ON other = known.id
    WHERE sender.component < known.component GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels"""


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strongly connected components and flag those that are rank sinks."""
    return components.strong_components(_load_graph(spark, folder))


STRONG_COMPONENTS_SQL = f"""WITH RECURSIVE {GRAPH_CTE},
reaches(origin, id) AS (
    SELECT id, id FROM pages
    UNION SELECT origin, child FROM reaches JOIN links ON father = id WHERE child > origin
),
returns(origin, id) AS (
    SELECT id, id FROM pages
    UNION SELECT origin, father FROM returns JOIN links ON child = id WHERE father > origin
),
members AS (
    SELECT id, min(origin) AS component FROM reaches JOIN returns USING (origin, id) GROUP BY id
),
traps AS (
    SELECT f.component FROM links JOIN members f ON father = f.id JOIN members c ON child = c.id
    GROUP BY f.component HAVING bool_and(f.component = c.component)
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size,
    component IN (FROM traps) AS rank_trap
FROM members"""


def bow_tie_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pages as core (largest strongly connected component), upstream, downstream or apart."""
    return components.bow_tie(_load_graph(spark, folder))


BOW_TIE_SQL = f"""WITH RECURSIVE {GRAPH_CTE},
core AS (
    SELECT id FROM ({STRONG_COMPONENTS_SQL})
    QUALIFY rank() OVER (ORDER BY component_size DESC, component) = 1
),
downstream(id) AS (FROM core UNION SELECT child FROM downstream JOIN links ON father = id),
upstream(id) AS (FROM core UNION SELECT father FROM upstream JOIN links ON child = id),
island(id) AS (FROM core UNION SELECT other FROM island JOIN neighbours USING (id))
SELECT id, region, count(*) OVER (PARTITION BY region) AS region_size,
    id IN (FROM island) AS connected
FROM (
    SELECT id, CASE WHEN id IN (FROM core) THEN 'core' WHEN id IN (FROM upstream) THEN 'upstream'
        WHEN id IN (FROM downstream) THEN 'downstream' ELSE 'apart' END AS region
    FROM pages
)"""


def link_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of densely linked pages using label propagation."""
    return components.communities(_load_graph(spark, folder))


COMMUNITIES_SQL = f"""WITH RECURSIVE {GRAPH_CTE},
voters AS (SELECT id, other FROM neighbours UNION ALL SELECT id, id FROM pages),
steps(id, community, step) AS (
    SELECT id, id, 0 FROM pages
    UNION ALL
    SELECT other, community, step + 1 FROM steps JOIN voters USING (id) WHERE step < 10
    GROUP BY other, community, step
    QUALIFY row_number() OVER (PARTITION BY other ORDER BY count(*) DESC, community) = 1
)
SELECT id, community, count(*) OVER (PARTITION BY community) AS community_size
FROM steps WHERE step = 10"""


def click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's minimum click depth from the crawler's start pages, or null if unreachable."""
    return reach.click_depths(
        _load_graph(spark, folder), Dataset(spark, folder).read("start_pages")
    )


CLICK_DEPTHS_SQL = f"""WITH RECURSIVE {GRAPH_CTE},
reached(id, depth, start_url) USING KEY (id) AS (
    SELECT DISTINCT id, 0::bigint, url FROM pages JOIN start_pages ON id = md5(url)
    UNION ALL
    SELECT child, min(depth) + 1, min(start_url) FROM reached JOIN links ON father = id
    WHERE child NOT IN (SELECT id FROM recurring.reached) GROUP BY child
)
SELECT id, depth, start_url FROM pages LEFT JOIN reached USING (id)"""


def dense_link_core(spark: SparkSession, folder: str) -> DataFrame:
    """Find the k-core for k = 5, in which every page has at least five neighbours in the core."""
    return density.dense_core(_load_graph(spark, folder))


DENSE_CORE_SQL = f"""WITH RECURSIVE {GRAPH_CTE},
degrees(id, core_neighbours, neighbours) USING KEY (id) AS (
    SELECT id, count(*), count(*) FROM neighbours GROUP BY id
    UNION ALL
    SELECT kept.id, kept.core_neighbours - count(*), kept.neighbours
    FROM degrees gone JOIN neighbours USING (id) JOIN recurring.degrees kept ON other = kept.id
    WHERE gone.core_neighbours < 5 AND kept.core_neighbours >= 5
    GROUP BY kept.id, kept.core_neighbours, kept.neighbours
)
FROM degrees WHERE core_neighbours >= 5"""


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient, a link farm signal."""
    return density.local_clustering(_load_graph(spark, folder))


LOCAL_CLUSTERING_SQL = f"""WITH {GRAPH_CTE},
corners AS (
    SELECT unnest([a.id, b.id, b.other]) AS id
    FROM neighbours a JOIN neighbours b ON a.other = b.id
    JOIN neighbours c ON c.id = a.id AND c.other = b.other WHERE a.id < b.id AND b.id < b.other
)
SELECT *, if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
FROM (
    SELECT id, (SELECT count(*) FROM neighbours n WHERE n.id = p.id) AS neighbours,
        (SELECT count(*) FROM neighbours n WHERE n.id = p.id AND n.mutual) AS mutual,
        (SELECT count(*) FROM corners c WHERE c.id = p.id) AS triangles
    FROM pages p
)"""


def _load_graph(spark: SparkSession, folder: str) -> LinkGraph:
    return LinkGraph.from_links(Dataset(spark, folder).read("relationships"))
