"""Ingest new claims and corrections from the hotel feed into the claims table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from tallyfolio.functions.status import has_outcome, status_name
from tallyfolio.operators.groups import (
    filter_not_null,
    first_per_group,
    last_per_group,
    find_duplicate_values,
)
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import select_claims, flag_known_supplier
from tallyfolio.operators.ordering import get_max_id
from tallyfolio.plans.reconcile import reconcile
from tallyfolio.quality.constraints import is_not_upper_case, is_too_long
from tallyfolio.sources.book import Append, Book, Replace
from tallyfolio.sources.schemas import (
    CLAIMS,
    FEED,
    ID,
    LEDGER,
    MONEY,
    SUPPLIERS,
    TEXT,
    MAX_TEXT_BYTES,
    Table,
)
from tallyfolio.sources.scratch import cached, materialize
from tallyfolio.sources.updates import WITHDRAWN, Upsert

ADMITTED = "ADMITTED"

_VALIDATED_MESSAGE_COLUMNS = {**FEED.columns, "verdict": TEXT}

# The first feed message of each admitted claim, and of each rejected claim.
ADMITTED_CLAIMS = Table(
    "admitted_claims", _VALIDATED_MESSAGE_COLUMNS, key=("hotel_statement_id",)
)
REJECTED_CLAIMS = Table(
    "refused_claims", _VALIDATED_MESSAGE_COLUMNS, key=("hotel_statement_id",)
)

# Claim versions rejected by merge_feed_checked.
REJECTED_MESSAGES = Table(
    "refused_messages", {**FEED.columns, "reason": TEXT}, key=("message_id",)
)

# Messages with no claim id or no timestamp, which cannot be ordered among a claim's versions.
UNUSABLE_MESSAGES = Table("unusable_messages", FEED.columns, key=("message_id",))

CLOSING_STATUS = Table(
    "closing_status",
    {
        "hotel_statement_id": ID,
        "is_new": "boolean",
        "decided_now": "boolean",
        "status": TEXT,
        "payment_order_id": ID,
        "adjustment_amount": MONEY,
    },
    key=("hotel_statement_id",),
)

# Sort order for the versions of a claim; the last one takes precedence.
VERSION_ORDER = ["modified", "message_id"]

_NIGHTLY_CLOSE_KEY = "nightly_close"


def is_usable() -> Column:
    """Return whether a message has both a claim id and a ``modified`` timestamp."""
    return col("hotel_statement_id").isNotNull() & col("modified").isNotNull()


def _validate_messages(
    messages: DataFrame, claims: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Add ``reason``: the first constraint that each message violates, on its own or against an existing claim."""
    locator_owners = filter_not_null(claims, "record_locator").groupBy("record_locator")
    locator_owners = locator_owners.agg(
        F.min("id").alias("first_holder"), F.max("id").alias("last_holder")
    )
    too_long = [
        is_too_long(column, MAX_TEXT_BYTES[column])
        for column in ("record_locator", "currency")
    ]
    claim_id = col("hotel_statement_id")
    reason = (
        when(too_long[0] | too_long[1], "TOO_LONG")
        .when(is_not_upper_case("record_locator"), "NOT_UPPER_CASE")
        .when(
            col("supplier_id").isNotNull() & ~col("supplier_known"), "UNKNOWN_SUPPLIER"
        )
        .when(
            (col("first_holder") != claim_id) | (col("last_holder") != claim_id),
            "LOCATOR_TAKEN",
        )
    )
    joined = lookup_join(
        flag_known_supplier(messages, suppliers), locator_owners, ["record_locator"]
    )
    return joined.select(*messages.columns, reason.alias("reason"))


def validate_constraints(
    messages: DataFrame, claims: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Add a rejection ``reason`` to each message, or null if it is valid. Expects one message per claim.

    When otherwise valid messages share a locator, only the first to arrive is accepted.
    """
    with cached(_validate_messages(messages, claims, suppliers)) as validated:
        duplicate_locators = find_duplicate_values(
            validated.filter(col("reason").isNull()), "record_locator", "message_id"
        )
        reason = coalesce(
            "reason", when(col("message_id") > col("first"), "LOCATOR_REPEATED")
        )
        return materialize(
            lookup_join(validated, duplicate_locators, ["record_locator"]).select(
                *messages.columns, reason.alias("reason")
            )
        )


def ingest_claims(book: Book, notes: dict | None = None) -> DataFrame:
    """Append the feed's new claims that satisfy the constraints, quarantine the rest, and return all verdicts.

    A rejected claim is revalidated on every run and removed from quarantine once it is admitted.
    """
    feed, claims, suppliers = book.read_all(FEED, CLAIMS, SUPPLIERS)
    first_messages = first_per_group(
        filter_not_null(feed, "hotel_statement_id"),
        ["hotel_statement_id"],
        by=["message_id"],
    )
    validated = validate_constraints(
        first_messages.join(select_claims(claims), "hotel_statement_id", "left_anti"),
        claims,
        suppliers,
    )
    results = validated.select(
        *FEED.columns, coalesce("reason", lit(ADMITTED)).alias("verdict")
    )
    is_admitted = col("verdict") == ADMITTED
    admitted = results.filter(is_admitted)
    book.commit(
        Append(CLAIMS, admitted.withColumnRenamed("hotel_statement_id", "id")),
        Append(ADMITTED_CLAIMS, admitted),
        Upsert(REJECTED_CLAIMS, results.withColumn(WITHDRAWN, is_admitted)),
        notes=notes,
    )
    return results


def plan_merge(feed: DataFrame, claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the latest version of each claim in the feed, with its planned merge ``action``."""
    latest_versions = last_per_group(
        feed.filter(is_usable()), ["hotel_statement_id"], by=VERSION_ORDER
    )
    existing_claims = select_claims(
        claims.withColumn("stored", struct("modified")), "stored"
    )
    decided = filter_not_null(ledger, "hotel_statement_id").select(
        "hotel_statement_id", lit(True).alias("decided")
    )
    action = (
        when(col("stored").isNull(), "INSERTED")
        .when(col("decided"), "LOCKED")
        .when(col("stored.modified") >= col("modified"), "STALE")
        .otherwise("UPDATED")
    )
    return (
        latest_versions.join(existing_claims, "hotel_statement_id", "left")
        .join(decided.distinct(), "hotel_statement_id", "left")
        .select(
            col("hotel_statement_id").alias("id"), *FEED.columns, action.alias("action")
        )
    )


def _is_insert_or_update() -> Column:
    return col("action").isin("INSERTED", "UPDATED")


def _quarantine_unusable_messages(feed: DataFrame) -> Upsert:
    return Upsert(UNUSABLE_MESSAGES, feed.filter(~is_usable()).distinct())


def merge_feed(book: Book) -> DataFrame:
    """Upsert the latest version of each claim into the claims table and return the table with each row's ``action``.

    Decided claims are locked, and a version never replaces one that is at least as recent. No constraints are checked.
    """
    feed, claims, ledger = book.read_all(FEED, CLAIMS, LEDGER)
    merge_plan = materialize(plan_merge(feed, claims, ledger))
    book.commit(
        Upsert(CLAIMS, merge_plan.filter(_is_insert_or_update())),
        _quarantine_unusable_messages(feed),
    )
    return (
        book.read(CLAIMS)
        .join(merge_plan.select("id", "action"), "id", "left")
        .fillna("UNCHANGED", ["action"])
    )


def merge_feed_checked(book: Book) -> DataFrame:
    """Merge like ``merge_feed``, but enforce constraints so that no correction can match two claims to one order.

    An invalid version is quarantined in ``refused_messages`` until a later merge accepts it. Its claim is left
    unchanged and is returned as REFUSED with the ``reason``, even if it is new and therefore not stored.
    """
    feed, claims, suppliers, ledger = book.read_all(FEED, CLAIMS, SUPPLIERS, LEDGER)
    merge_plan = materialize(plan_merge(feed, claims, ledger))
    validated = validate_constraints(
        merge_plan.filter(_is_insert_or_update()), claims, suppliers
    )
    is_valid = isnull("reason")
    book.commit(
        Upsert(CLAIMS, validated.filter(is_valid)),
        Upsert(REJECTED_MESSAGES, validated.withColumn(WITHDRAWN, is_valid)),
        _quarantine_unusable_messages(feed),
    )
    actions = validated.unionByName(
        merge_plan.filter(~_is_insert_or_update()), allowMissingColumns=True
    ).select(
        "id",
        when(is_valid, col("action")).otherwise("REFUSED").alias("action"),
        "reason",
    )
    return book.read(CLAIMS).join(actions, "id", "full").fillna("UNCHANGED", ["action"])


def closing_status(
    claims: DataFrame, admitted: DataFrame, ledger: DataFrame, ledger_mark: int
) -> DataFrame:
    """Return every claim with its latest outcome, whether it came from the feed, and whether it is newly decided.

    Ledger rows with an id above the high-water mark ``ledger_mark`` count as newly decided.
    """
    decision_id = when(has_outcome(), col("id"))
    decision_columns = ("status_id", "payment_order_id", "adjustment_amount")
    latest_decisions = ledger.groupBy("hotel_statement_id").agg(
        (F.max("id") > ledger_mark).alias("decided_now"),
        *(max_by(column, decision_id).alias(column) for column in decision_columns),
    )
    return (
        select_claims(claims)
        .join(
            admitted.select("hotel_statement_id", lit(True).alias("is_new")),
            "hotel_statement_id",
            "left",
        )
        .join(latest_decisions, "hotel_statement_id", "left")
        .fillna(False, ["is_new", "decided_now"])
        .withColumn("status", status_name(col("status_id")))
    )


def nightly_close(book: Book, as_of: datetime) -> DataFrame:
    """Ingest new claims, reconcile all outstanding ones, and publish and return each claim's status.

    Each stage commits separately and is idempotent, so an interrupted close can simply be rerun.
    The book records the ledger's high-water mark from when the close for ``as_of`` began.
    """
    close_state = book.notes.get(_NIGHTLY_CLOSE_KEY)
    if not close_state or close_state["as_of"] != as_of.isoformat():
        close_state = {
            "as_of": as_of.isoformat(),
            "ledger_mark": get_max_id(book.read(LEDGER)),
        }
    ingest_claims(book, notes={_NIGHTLY_CLOSE_KEY: close_state})
    reconcile(book, as_of)
    status = closing_status(
        *book.read_all(CLAIMS, ADMITTED_CLAIMS, LEDGER), close_state["ledger_mark"]
    )
    book.commit(Replace(CLOSING_STATUS, status))
    return book.read(CLOSING_STATUS)
