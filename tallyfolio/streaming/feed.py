"""Streaming jobs for the hotel feed, whose messages may be duplicated, late or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    struct,
    trim,
    upper,
)
from pyspark.sql.streaming import StreamingQuery

from tallyfolio.functions.times import day_of, seconds_between
from tallyfolio.operators.groups import filter_not_null, union_by_name, sum_columns
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import select_claims
from tallyfolio.operators.sieve import BUCKET_COLUMN, cluster_by_bucket
from tallyfolio.plans.intake import UNUSABLE_MESSAGES, VERSION_ORDER, is_usable
from tallyfolio.sources.book import Append, Book, Replace
from tallyfolio.sources.schemas import (
    CLAIM_VERSION_COLUMNS,
    CLAIMS,
    CODE,
    COUNT,
    DATE,
    FEED,
    ID,
    TEXT,
    Table,
)
from tallyfolio.sources.scratch import cached
from tallyfolio.sources.updates import Upsert
from tallyfolio.streaming.runner import (
    CommitMetadata,
    aggregate_with_stored,
    follow,
    read_candidate_rows,
)

MERGED_MESSAGES = Table("merged_messages", {"message_id": ID}, key=("message_id",))
LATEST_CLAIMS = Table(
    "latest_claims",
    {
        "hotel_statement_id": ID,
        "message_id": ID,
        **CLAIM_VERSION_COLUMNS,
        "versions": COUNT,
    },
    key=("hotel_statement_id",),
)
LANDED_MESSAGES = Table(
    "landed_messages", {**FEED.columns, "day": DATE}, key=("message_id",)
)
FEED_BY_DAY = Table(
    "feed_by_day",
    {
        "day": DATE,
        "messages": COUNT,
        "unusable": COUNT,
        "late": COUNT,
        "max_delay_seconds": COUNT,
    },
    key=("day",),
)
_LOCATOR_CLAIM_COLUMNS = {"locator": TEXT, "hotel_statement_id": ID}
FEED_LOCATOR_INDEX = Table(
    "feed_locator_holders",
    {**_LOCATOR_CLAIM_COLUMNS, BUCKET_COLUMN: CODE},
    key=(BUCKET_COLUMN, *_LOCATOR_CLAIM_COLUMNS),
)
STORED_LOCATOR_INDEX = Table(
    "stored_locator_holders", FEED_LOCATOR_INDEX.columns, FEED_LOCATOR_INDEX.key
)
LOCATOR_CONFLICTS = Table(
    "locator_conflicts",
    {
        "locator": TEXT,
        "holders": COUNT,
        "stored_holders": COUNT,
        "first_claim_id": ID,
        "last_claim_id": ID,
    },
    key=("locator",),
)

LATE_AFTER_SECONDS = 24 * 60 * 60

_INDEXED_CLAIMS_KEY = "claims_behind_stored_holders"


def _deduplicate_messages(batch_df: DataFrame, seen_messages: DataFrame) -> DataFrame:
    """Deduplicate the micro-batch and drop previously seen messages. Redeliveries are exact duplicates."""
    return batch_df.distinct().join(
        seen_messages.select("message_id"), "message_id", "left_anti"
    )


def track_latest_claims(
    feed: DataFrame, book: Book, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each claim into ``latest_claims`` and quarantine unusable messages."""
    latest_version = max_by(
        struct("message_id", *CLAIM_VERSION_COLUMNS), struct(*VERSION_ORDER)
    ).alias("version")

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        seen_messages = read_candidate_rows(
            book, MERGED_MESSAGES, batch_df.select("message_id")
        )
        with cached(_deduplicate_messages(batch_df, seen_messages)) as new_messages:
            usable_messages = new_messages.filter(is_usable()).withColumn(
                "versions", lit(1)
            )
            latest_claims = aggregate_with_stored(
                book,
                LATEST_CLAIMS,
                usable_messages,
                latest_version,
                *sum_columns("versions")
            )
            book.commit(
                Upsert(
                    LATEST_CLAIMS,
                    latest_claims.select("hotel_statement_id", "version.*", "versions"),
                ),
                Upsert(UNUSABLE_MESSAGES, new_messages.filter(~is_usable())),
                Append(MERGED_MESSAGES, new_messages),
                notes=metadata,
            )

    return follow(feed, book, "latest_claims", process_batch, every)


def land_feed(feed: DataFrame, book: Book, every: str | None = None) -> StreamingQuery:
    """Append deduplicated messages to ``landed_messages``, partitioned by received date, and update ``feed_by_day``.

    Redeliveries keep their original received timestamp, so deduplication scans only the dates in the micro-batch.
    """
    delay_seconds = seconds_between(col("modified"), col("received"))
    metrics = {
        "messages": lit(1),
        "unusable": ~is_usable(),
        "late": (delay_seconds > LATE_AFTER_SECONDS).eqNullSafe(True),
        "max_delay_seconds": floor(delay_seconds),
    }
    aggregates = [
        *sum_columns("messages", "unusable", "late"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    ]

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with cached(
            _deduplicate_messages(
                batch_df,
                read_candidate_rows(
                    book, LANDED_MESSAGES, batch_df.select("day", "message_id")
                ),
            )
        ) as new_messages:
            daily_metrics = aggregate_with_stored(
                book, FEED_BY_DAY, new_messages.withColumns(metrics), *aggregates
            )
            messages_append = Append(
                LANDED_MESSAGES, new_messages.hint("rebalance", "day"), divide_by="day"
            )
            book.commit(
                messages_append, Upsert(FEED_BY_DAY, daily_metrics), notes=metadata
            )

    return follow(
        feed.withColumn("day", day_of("received")),
        book,
        "land_feed",
        process_batch,
        every,
    )


def _extract_claim_locators(claims: DataFrame) -> DataFrame:
    normalized_locator = upper(trim("record_locator")).alias("locator")
    claim_locators = filter_not_null(claims, "hotel_statement_id").select(
        normalized_locator, "hotel_statement_id"
    )
    return claim_locators.filter(col("locator") != "")


def _bucket_by_locator(claim_locators: DataFrame) -> DataFrame:
    return cluster_by_bucket(claim_locators, ["locator"], "hotel_statement_id")


def watch_locator_conflicts(
    feed: DataFrame, book: Book, every: str | None = None
) -> StreamingQuery:
    """Record incoming locators shared by multiple claims, from the feed or the claims table, in ``locator_conflicts``.

    Stored claims are indexed by locator at stream startup, unless they are unchanged since the index was last built.
    """
    if book.notes.get(_INDEXED_CLAIMS_KEY) != book.edition(CLAIMS):
        claim_locators = _extract_claim_locators(
            select_claims(book.read(CLAIMS), "record_locator")
        )
        book.commit(
            Replace(STORED_LOCATOR_INDEX, _bucket_by_locator(claim_locators)),
            notes={_INDEXED_CLAIMS_KEY: book.edition(CLAIMS)},
        )

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with cached(batch_df.distinct()) as incoming_entries:
            locators = incoming_entries.select("locator")
            feed_entries, stored_entries = (
                lookup_join(
                    read_candidate_rows(book, table, locators),
                    locators.distinct(),
                    ["locator"],
                    "left_semi",
                ).drop(BUCKET_COLUMN)
                for table in (FEED_LOCATOR_INDEX, STORED_LOCATOR_INDEX)
            )
            conflicts = (
                union_by_name(
                    df.withColumn("stored", lit(df is stored_entries))
                    for df in (incoming_entries, feed_entries, stored_entries)
                )
                .groupBy("locator", "hotel_statement_id")
                .agg(bool_or("stored").alias("stored"))
                .groupBy("locator")
                .agg(
                    count("*").alias("holders"),
                    count_if("stored").alias("stored_holders"),
                    F.min("hotel_statement_id").alias("first_claim_id"),
                    F.max("hotel_statement_id").alias("last_claim_id"),
                )
                .filter(col("holders") > 1)
            )
            new_entries = _bucket_by_locator(
                incoming_entries.join(
                    feed_entries, list(_LOCATOR_CLAIM_COLUMNS), "left_anti"
                )
            )
            book.commit(
                Upsert(LOCATOR_CONFLICTS, conflicts),
                Append(FEED_LOCATOR_INDEX, new_entries),
                notes=metadata,
            )

    return follow(
        _extract_claim_locators(feed), book, "locator_conflicts", process_batch, every
    )
