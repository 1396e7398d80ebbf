"""Cluster suppliers with similar outcome distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit

from tallyfolio import outcomes
from tallyfolio.functions.status import has_outcome
from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import select_claims
from tallyfolio.sources.book import Book, Replace
from tallyfolio.sources.schemas import CLAIMS, COUNT, ID, LEDGER, Table
from tallyfolio.sources.scratch import materialize

_SHARE_COLUMNS = {f"share_{code}": "double" for code in outcomes.CODES}

SUPPLIER_SEGMENTS = Table(
    "supplier_segments",
    {"supplier_id": ID, "decisions": COUNT, **_SHARE_COLUMNS, "segment": "int"},
    ("supplier_id",),
)
SEGMENT_PROFILES = Table(
    "segment_profiles",
    {"segment": "int", "suppliers": COUNT, **_SHARE_COLUMNS},
    ("segment",),
)

# Minimum sample size for a meaningful supplier profile.
MIN_DECISIONS = 10


def build_outcome_profiles(ledger: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the decision count and outcome shares of each supplier with at least ``MIN_DECISIONS`` decisions."""
    claim_suppliers = select_claims(
        filter_not_null(claims, "supplier_id"), "supplier_id"
    )
    shares = [
        (count_if(has_outcome(code)) / count("*")).alias(f"share_{code}")
        for code in outcomes.CODES
    ]
    return (
        lookup_join(
            ledger.filter(has_outcome()),
            claim_suppliers,
            ["hotel_statement_id"],
            "inner",
        )
        .groupBy("supplier_id")
        .agg(count("*").alias("decisions"), *shares)
        .filter(col("decisions") >= MIN_DECISIONS)
    )


def cluster_profiles(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Assign each profile a k-means ``segment``, or 0 if there aren't the two distinct profiles k-means requires."""
    if len(profiles.select(*_SHARE_COLUMNS).distinct().take(2)) < 2:
        return profiles.withColumn("segment", lit(0))
    features = profiles.withColumn("features", array_to_vector(array(*_SHARE_COLUMNS)))
    return (
        KMeans(k=num_segments, predictionCol="segment", seed=1, tol=1e-3)
        .fit(features)
        .transform(features)
        .drop("features")
    )


def segment_suppliers(book: Book, num_segments: int = 6) -> DataFrame:
    """Cluster suppliers, store the assignments and each segment's size and centroid, and return the assignments."""
    clustered = cluster_profiles(
        materialize(build_outcome_profiles(*book.read_all(LEDGER, CLAIMS))),
        num_segments,
    )
    means = [avg(column).alias(column) for column in _SHARE_COLUMNS]
    summary = clustered.groupBy("segment").agg(count("*").alias("suppliers"), *means)
    book.commit(
        Replace(SUPPLIER_SEGMENTS, clustered), Replace(SEGMENT_PROFILES, summary)
    )
    return book.read(SUPPLIER_SEGMENTS)
