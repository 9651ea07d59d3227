"""Identity stitching: resolve browsers and signed-in accounts to person ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from clickloom.functions.values import non_empty
from clickloom.operators.components import connected_components
from clickloom.operators.joins import with_group_totals
from clickloom.scratch import materialize
from clickloom.sources.inputs import read_events


def identity_stitching(events: DataFrame) -> DataFrame:
    """Map each browser to a person, defined as a connected component of the browser-account login graph.

    The `person_id` is the smallest browser id in the component. Shared devices are not excluded, so a kiosk
    resolves to one person with many accounts.
    """
    logins = events.where("user_pseudo_id IS NOT NULL").select(
        col("user_pseudo_id").alias("node"), non_empty(col("user_id")).alias("account")
    )
    # Represent each account by its smallest browser id. The graph then has only browser nodes, connected
    # only where they share an account.
    logins = materialize(
        with_group_totals(logins.distinct(), ["account"], neighbour=F.min("node"))
    )
    is_signed_in = col("account").isNotNull()
    components = connected_components(logins.where(is_signed_in))
    browsers = (
        logins.groupBy("node")
        .agg(
            count_if(is_signed_in & (col("node") == col("neighbour"))).alias(
                "own_accounts"
            )
        )
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    identities = with_group_totals(
        browsers,
        ["component"],
        person_id=F.min("node"),
        browsers=count("*"),
        accounts=F.sum("own_accounts"),
    )
    return identities.select(
        col("node").alias("user_pseudo_id"), "person_id", "browsers", "accounts"
    )


def query_identity_stitching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve browsers to person ids through their shared accounts."""
    return identity_stitching(read_events(spark, sf_dir))
