"""Graph analysis jobs on the answerer-asker network."""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.network import communities, components, expertise, peers
from tallyweek.network.graph import answer_links
from tallyweek.runtime.files import write_report
from tallyweek.runtime.scratch import output_folder
from tallyweek.site import MIN_REPUTATION
from tallyweek.sources.tables import SiteData, write_table


def expertise_rank(
    spark: SparkSession, data_dir: str, damping: float = expertise.DAMPING
) -> DataFrame:
    """Score users' expertise by whose questions they answer, as an alternative to reputation."""
    return expertise.expertise_scores(
        answer_links(SiteData(spark, data_dir).posts()), damping
    )


def answer_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the answerer-asker network."""
    return components.connected_components(
        answer_links(SiteData(spark, data_dir).posts())
    )


def answer_network_communities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Detect densely connected user communities and report their modularity."""
    out_dir = output_folder(spark, out_dir)
    memberships, modularity = communities.find_communities(
        answer_links(SiteData(spark, data_dir).posts()), seed
    )
    output_df = write_table(memberships, out_dir, "communities")
    write_report(spark, out_dir, "communities", {"modularity": modularity})
    return output_df


def similar_answerers(
    spark: SparkSession,
    data_dir: str,
    min_rep: int = MIN_REPUTATION,
    peer_count: int = peers.PEER_COUNT,
) -> DataFrame:
    """Find each established answerer's nearest neighbors by tag profile similarity."""
    data = SiteData(spark, data_dir)
    return peers.find_nearest_peers(
        peers.tag_profiles(data.established(min_rep), data.posts()), peer_count
    )
