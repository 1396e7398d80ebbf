"""Test the ML models for label correctness, holdout accuracy and target leakage."""

from datetime import datetime, timedelta
from random import Random

import pandas as pd
from pyspark.sql.functions import col, when
import pytest

from tallyfolio import Book, closing
from tallyfolio.learning import (
    billing_delay,
    forecast,
    order_matching,
    rejection,
    segments,
    unusual,
)
from tallyfolio.learning.evaluation import MODEL_REPORT
from tallyfolio.sources.book import Replace
from tallyfolio.sources.schemas import CLAIMS, FEED, LEDGER, ORDERS, SUPPLIERS
from tests.support import EARLIER, claim, collect_column_by_key, order, supplier

BOOKING_KEY = ["supplier_id", "record_locator"]


@pytest.fixture
def large_book(spark, data_root) -> Book:
    return Book.trial_copy(spark, f"{data_root}/sf0.1")


def read_as_pandas(book: Book, *tables) -> list[pd.DataFrame]:
    return [df.toArrow().to_pandas() for df in book.read_all(*tables)]


def to_indexed_pandas(df) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, indexed and sorted by its first column."""
    return df.toPandas().set_index(df.columns[0]).sort_index()


def read_model_metrics(book: Book) -> tuple[float, float]:
    return tuple(book.read(MODEL_REPORT).select("model", "baseline").first())


def test_rejection_model_outperforms_supplier_rate_baseline(large_book):
    claims, ledger = read_as_pandas(large_book, CLAIMS, LEDGER)
    first_decisions = (
        ledger.sort_values("id")
        .drop_duplicates("hotel_statement_id")
        .query("1 <= status_id <= 5")
    )
    outcome = first_decisions.set_index("hotel_statement_id").status_id
    labelled = (
        claims.dropna(subset="created").set_index("id").join(outcome, how="inner")
    )
    labelled["rejected"] = labelled.status_id != 5
    is_train = labelled.created < closing.REJECTION_CUTOFF
    train = labelled[is_train]
    test = labelled[~is_train].sort_index()
    baseline = test.supplier_id.map(
        train.groupby("supplier_id").rejected.mean()
    ).fillna(train.rejected.mean())

    result = to_indexed_pandas(
        rejection.predict_rejection(large_book, closing.REJECTION_CUTOFF)
    )
    assert (
        result.rejected.to_dict() == test.rejected.to_dict()
        and result.risk.between(0, 1).all()
    )
    brier_scores = [
        ((predicted.to_numpy() - test.rejected) ** 2).mean()
        for predicted in (result.risk, baseline)
    ]
    assert brier_scores[0] < 0.9 * brier_scores[1] and read_model_metrics(
        large_book
    ) == pytest.approx(brier_scores)


def test_rejection_model_learns_high_risk_supplier_and_invalid_currency(book_of):
    train_date = datetime(2024, 1, 1)
    currencies = ["usd" if id % 10 < 2 else "USD" for id in range(200)]
    claims = [
        claim(id, supplier_id=id % 2, currency=currency, created=train_date)
        for id, currency in enumerate(currencies)
    ]
    codes = [
        2 if row["currency"] == "usd" else 3 if row["supplier_id"] == 0 else 5
        for row in claims
    ]
    claims += [
        claim(200),
        claim(201, supplier_id=0),
        claim(202, currency="usd"),
        claim(203, supplier_id=7),
    ]
    claims += [
        {"id": 204, "created": EARLIER},
        claim(205, created=None),
        claim(206),
        claim(207),
    ]
    codes += [5, 3, 2, 5, 4, 5, None]
    ledger = [
        {"id": id, "hotel_statement_id": id, "status_id": code}
        for id, code in enumerate(codes)
    ]
    ledger += [
        {"id": 1000 + id, "hotel_statement_id": id, "status_id": 5} for id in (201, 206)
    ]
    book = book_of(
        (CLAIMS, claims), (LEDGER, ledger), (SUPPLIERS, [supplier(0), supplier(1)])
    )
    result = to_indexed_pandas(
        rejection.predict_rejection(book, closing.REJECTION_CUTOFF)
    )
    assert result.rejected.to_dict() == {
        200: False,
        201: True,
        202: True,
        203: False,
        204: True,
    }
    assert (
        result.risk[200] < 0.1
        and min(result.risk[201], result.risk[202]) > 0.9
        and result.risk.between(0, 1).all()
    )


def test_rejection_model_has_no_target_leakage(messy_book):
    def predict_risks():
        predictions = rejection.predict_rejection(messy_book, closing.REJECTION_CUTOFF)
        return collect_column_by_key(predictions, "hotel_statement_id", "risk")

    before = predict_risks()
    is_holdout = col("hotel_statement_id").isin(list(before)) & col(
        "status_id"
    ).between(1, 5)
    flipped_status = when(is_holdout, 6 - col("status_id")).otherwise(col("status_id"))
    messy_book.commit(
        Replace(LEDGER, messy_book.read(LEDGER).withColumn("status_id", flipped_status))
    )
    assert all(
        0 < risk < 1 for risk in before.values()
    ) and predict_risks() == pytest.approx(before, abs=1e-3)


def test_billing_delay_model_outperforms_supplier_median_baseline(large_book):
    claims, orders = read_as_pandas(large_book, CLAIMS, ORDERS)
    claimed_at = claims.groupby(BOOKING_KEY).created.min().dropna().rename("claimed")
    labelled = (
        orders.dropna(subset=["checkout", "created"])
        .join(claimed_at, on=BOOKING_KEY, how="inner")
        .set_index("id")
    )
    labelled["delay"] = (
        labelled.claimed.dt.normalize() - labelled.checkout.dt.normalize()
    ).dt.days
    is_train = labelled.created < closing.BILLING_DELAY_CUTOFF
    train = labelled[is_train]
    test = labelled[~is_train]
    baseline = test.supplier_id.map(train.groupby("supplier_id").delay.median()).fillna(
        train.delay.median()
    )

    result = to_indexed_pandas(
        billing_delay.predict_delay(large_book, closing.BILLING_DELAY_CUTOFF)
    )
    assert (
        result.delay_days.to_dict() == test.delay.to_dict()
        and result.predicted_days.notna().all()
    )
    mae_scores = [
        (predicted - test.delay).abs().mean()
        for predicted in (result.predicted_days, baseline)
    ]
    assert mae_scores[0] < mae_scores[1] and read_model_metrics(
        large_book
    ) == pytest.approx(mae_scores)


def test_billing_delay_model_predicts_fortnightly_cycle_exactly(book_of):
    start = datetime(2024, 1, 5)
    checkouts = {day: start + timedelta(day) for day in range(220)}
    orders = [
        order(day, record_locator=str(day), created=date, checkout=date)
        for day, date in checkouts.items()
    ]
    claims = [
        claim(
            day, record_locator=str(day), created=start + timedelta(day // 14 * 14 + 21)
        )
        for day in range(220)
    ]
    new_supplier = {"supplier_id": 2, "created": EARLIER}
    book = book_of(
        (ORDERS, [*orders, order(999, **new_supplier)]),
        (CLAIMS, [*claims, claim(999, **new_supplier)]),
    )
    result = billing_delay.predict_delay(book, start + timedelta(140))
    assert result.count() == 81
    assert collect_column_by_key(
        result.where("delay_days != predicted_days"),
        "payment_order_id",
        "predicted_days",
    ) == {999: 14.5}


def test_forecast_outperforms_trailing_mean_baseline(large_book):
    claims, suppliers = read_as_pandas(large_book, CLAIMS, SUPPLIERS)
    cutoff = pd.Timestamp(closing.FORECAST_CUTOFF)
    country = claims.supplier_id.map(suppliers.set_index("id").country)
    counts = pd.crosstab(country, (claims.created - cutoff).dt.days // 7)
    actual = counts[list(range(8))]
    baseline = counts[list(range(-8, 0))].mean(axis=1)

    result = to_indexed_pandas(
        forecast.forecast_claims(large_book, closing.FORECAST_CUTOFF)
    ).pivot(columns="week_start")
    assert (result.actual_claims.to_numpy() == actual.to_numpy()).all() and (
        result.forecast_claims >= 0
    ).all(axis=None)
    residuals = result.forecast_claims - result.actual_claims, actual.sub(
        baseline, axis=0
    )
    mae_scores = [residual.abs().mean(axis=None) for residual in residuals]
    assert mae_scores[0] < mae_scores[1] and read_model_metrics(
        large_book
    ) == pytest.approx(mae_scores)


def test_forecast_captures_four_week_seasonality(book_of):
    cutoff = datetime(2024, 11, 4)
    times = [
        cutoff + timedelta(weeks=week) for week in range(-23, 8, 4) for _ in range(20)
    ]
    claims = [claim(id, created=time) for id, time in enumerate(times)]
    claims += [
        claim(900, created=None),
        *(claim(900 + id, supplier_id=id, created=cutoff) for id in (2, 3, 4)),
    ]
    book = book_of(
        (CLAIMS, claims),
        (
            SUPPLIERS,
            [supplier(1, country="AR"), supplier(2, country="US"), supplier(3)],
        ),
    )
    result = to_indexed_pandas(
        forecast.forecast_claims(book, cutoff.date())
    ).sort_values("week_start")
    assert (
        set(result.index) == {"AR"} and list(result.actual_claims) == [0, 20, 0, 0] * 2
    )
    assert list(result.forecast_claims) == pytest.approx(
        list(result.actual_claims), abs=0.5
    )


def test_forecast_ignores_data_from_cutoff_onward(messy_book):
    *facts, suppliers = messy_book.read_all(CLAIMS, ORDERS, SUPPLIERS)
    history = [
        df.where(col("created").cast("date") < closing.FORECAST_CUTOFF) for df in facts
    ]
    forecasts = [
        forecast.weekly_forecast(*tables, suppliers, closing.FORECAST_CUTOFF)
        for tables in (facts, history)
    ]
    forecasts = [df.drop("actual_claims") for df in forecasts]
    assert sorted(forecasts[0].collect()) == sorted(forecasts[1].collect()) != []


def test_segments_explain_most_supplier_variance(large_book):
    claims, ledger = read_as_pandas(large_book, CLAIMS, LEDGER)
    counts = pd.crosstab(
        ledger.hotel_statement_id.map(claims.set_index("id").supplier_id),
        ledger.status_id,
    )
    counts = counts[counts.sum(axis=1) >= 10]

    result = to_indexed_pandas(segments.segment_suppliers(large_book))
    shares = result.filter(like="share")
    assert (
        list(result.index) == list(counts.index) and result.segment.between(0, 5).all()
    )
    assert shares.mul(result.decisions, axis=0).to_numpy() == pytest.approx(
        counts.to_numpy()
    )
    residuals = shares - shares.groupby(result.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.5 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()
    assert (result.groupby(list(shares)).segment.nunique() == 1).all()
    sizes = collect_column_by_key(
        large_book.read(segments.SEGMENT_PROFILES), "segment", "suppliers"
    )
    assert sizes == result.segment.value_counts().to_dict()


def test_segments_separate_suppliers_by_dominant_outcome(book_of):
    rng = Random(9)
    dominant_outcomes = {id: [1, 2, 5][id % 3] for id in range(30)}
    decisions = [
        (id, rng.choice([code] * 19 + [3]))
        for id, code in dominant_outcomes.items()
        for _ in range(30)
    ]
    decisions += (
        [(30, 5)] * 9 + [(30, None), (30, 9)] + [(31, 5), (None, 5), (99, 5)] * 10
    )
    ledger = [
        {"id": row_id, "hotel_statement_id": id, "status_id": code}
        for row_id, (id, code) in enumerate(decisions)
    ]
    claims = [claim(id, supplier_id=id) for id in range(31)] + [
        claim(31, supplier_id=None)
    ]
    result = to_indexed_pandas(
        segments.segment_suppliers(book_of((CLAIMS, claims), (LEDGER, ledger)))
    )
    assert list(result.index) == list(dominant_outcomes)
    assert (pd.Series(dominant_outcomes).groupby(result.segment).nunique() == 1).all()


def test_fewer_profiles_than_segments(book_of):
    ledger = [
        {"id": id, "hotel_statement_id": id % 2, "status_id": 5} for id in range(20)
    ]
    book = book_of((CLAIMS, [claim(0), claim(1, supplier_id=2)]), (LEDGER, ledger))
    assert collect_column_by_key(
        segments.segment_suppliers(book), "supplier_id", "segment"
    ) == {1: 0, 2: 0}


def test_flags_only_injected_anomalies(book_of):
    rng = Random(8)
    prices = {id: str(rng.randrange(80, 400)) for id in range(200)}
    # Synthetic anomalies, one per claim.
    anomalies = {
        0: ("AMOUNT", {"amount": prices[0] + "00"}),
        1: ("AMOUNT", {"amount": "90000", "record_locator": None}),
        2: ("AMOUNT", {"amount": "-" + prices[2]}),
        3: ("TIMING", {"created": EARLIER - timedelta(days=120)}),
        4: ("CURRENCY", {"currency": "JPY"}),
        5: (
            None,
            {"supplier_id": None, "amount": None, "currency": None, "created": None},
        ),
    }
    normal_values = {
        id: {
            "record_locator": str(id),
            "amount": price,
            "created": EARLIER + timedelta(rng.randrange(3, 20)),
        }
        for id, price in prices.items()
    }
    claims = [
        claim(id, **{**values, **anomalies.get(id, (None, {}))[1]})
        for id, values in normal_values.items()
    ]
    orders = [
        order(id, record_locator=str(id), total_cost=price)
        for id, price in prices.items()
    ]
    book = book_of(
        (CLAIMS, claims),
        (ORDERS, orders),
        (LEDGER, [{"id": 1, "hotel_statement_id": 0, "status_id": 5}]),
    )
    scored = unusual.find_unusual_claims(book)
    assert collect_column_by_key(scored, "hotel_statement_id", "reason") == {
        id: anomalies.get(id, (None,))[0] for id in prices
    }
    assert collect_column_by_key(
        scored.where("status != 'PENDING'"), "hotel_statement_id", "status"
    ) == {0: "CONCILIATED"}
    assert scored.where("score >= 0").count() == 200


def test_new_supplier_claim_is_scored_against_peer_baseline(book_of):
    suppliers = [
        supplier(id, country=country)
        for id, country in enumerate(["ES", "ES", "ES", "PT"], 1)
    ]
    # Synthetic claims, one per supplier: three inflated to at least 100x the cost and one valid.
    first_claims = {
        101: (2, "10000"),
        102: (3, "100"),
        103: (4, "10000"),
        104: (None, "1000000"),
    }
    specs = {id: (1, "100") for id in range(60)} | first_claims
    claims = [
        claim(id, record_locator=str(id), supplier_id=supplier_id, amount=amount)
        for id, (supplier_id, amount) in specs.items()
    ]
    orders = [
        order(id, record_locator=str(id), supplier_id=supplier_id)
        for id, (supplier_id, _) in specs.items()
    ]
    scored = unusual.find_unusual_claims(
        book_of((SUPPLIERS, suppliers), (CLAIMS, claims), (ORDERS, orders))
    )
    flagged = collect_column_by_key(
        scored.where("reason IS NOT NULL"), "hotel_statement_id", "reason"
    )
    assert flagged == {101: "AMOUNT", 103: "AMOUNT", 104: "AMOUNT"}


def test_flags_100x_amounts_in_sample_data(spark, sample_dir):
    book = Book.trial_copy(spark, sample_dir)
    pairs = book.read(CLAIMS).join(book.read(ORDERS).drop("id"), BOOKING_KEY)
    inflated = pairs.where(
        "amount = total_cost * 100 AND amount > 0 AND currency = total_cost_currency"
    ).collect()
    scores = collect_column_by_key(
        unusual.find_unusual_claims(book), "hotel_statement_id", "amount_score"
    )
    flagged = {id for id, score in scores.items() if score >= unusual.REVIEW_THRESHOLD}
    assert inflated and sum(row.id in flagged for row in inflated) >= 0.9 * len(
        inflated
    )
    assert len(flagged) < 0.05 * len(scores)


def test_matching_model_outperforms_nearest_same_price_order_baseline(large_book):
    claims, orders, feed = read_as_pandas(large_book, CLAIMS, ORDERS, FEED)
    first_order = orders.groupby(BOOKING_KEY).id.min().rename("order")
    holdout = claims[claims.created >= closing.MATCHING_CUTOFF].join(
        first_order, on=BOOKING_KEY
    )
    unmatched = holdout[holdout.order.isna()]
    messages = feed.sort_values("message_id").dropna(subset="hotel_statement_id")
    latest = messages.drop_duplicates("hotel_statement_id", keep="last")
    labels = (
        latest.join(first_order, on=BOOKING_KEY)
        .set_index("hotel_statement_id")
        .order.reindex(unmatched.id)
        .dropna()
    )
    candidates = unmatched.dropna(subset=["supplier_id", "amount", "currency"]).merge(
        orders.dropna(subset="checkout"),
        left_on=["supplier_id", "amount", "currency"],
        right_on=["supplier_id", "total_cost", "total_cost_currency"],
    )
    candidates["apart"] = (candidates.checkout - candidates.created_x).abs()
    baseline = candidates.sort_values(["apart", "id_y"]).groupby("id_x").id_y.first()

    result = to_indexed_pandas(
        order_matching.suggest_orders(large_book, closing.MATCHING_CUTOFF)
    )
    assert sorted(result.index) == sorted(unmatched.id)
    assert result.corrected_order_id.dropna().to_dict() == labels.to_dict()
    assert (
        result.score.between(0, 1) == result.suggested_order_id.isin(orders.id)
    ).all()
    accuracies = [
        (predicted.reindex(labels.index) == labels).mean()
        for predicted in (result.suggested_order_id, baseline)
    ]
    assert accuracies[0] > accuracies[1] + 0.1 and read_model_metrics(
        large_book
    ) == pytest.approx(accuracies)


def test_matching_model_handles_each_data_entry_error_type(book_of):
    rng = Random(10)
    orders, claims, feed = [], [], []
    for id in range(240):
        locator = f"{rng.getrandbits(24):06X}"
        day = datetime(2024, 5, 1) + timedelta(id)
        # Synthetic data entry errors: a locator typo, a missing supplier, or a missing locator with a unique amount.
        overrides = [
            {"record_locator": "Z" + locator[1:]},
            {"supplier_id": None},
            {"record_locator": None},
        ][id % 3]
        price = str(200 + id) if id % 3 == 2 else "100"
        orders.append(order(id, record_locator=locator, total_cost=price, checkout=day))
        claims.append(
            {
                **claim(
                    id,
                    record_locator=locator,
                    amount=price,
                    created=day + timedelta(id % 11),
                ),
                **overrides,
            }
        )
        feed.append(
            {
                **claim(record_locator=locator),
                "message_id": id,
                "hotel_statement_id": id,
                "received": day,
            }
        )
    claims += [{"id": 900, "created": EARLIER}, claim(901, created=None)]
    book = book_of((ORDERS, orders), (CLAIMS, claims), (FEED, feed))
    suggestions = order_matching.suggest_orders(book, closing.MATCHING_CUTOFF)
    expected = {
        row["id"]: row["id"]
        for row in claims[:240]
        if row["created"] >= closing.MATCHING_CUTOFF
    }
    assert collect_column_by_key(
        suggestions, "hotel_statement_id", "suggested_order_id"
    ) == {**expected, 900: None}


def test_matching_model_has_no_target_leakage(messy_book):
    def collect_suggestions():
        suggestions = order_matching.suggest_orders(messy_book, closing.MATCHING_CUTOFF)
        assert (
            suggestions.where("isnull(score) != isnull(suggested_order_id)").count()
            == 0
        )
        return collect_column_by_key(
            suggestions, "hotel_statement_id", "suggested_order_id"
        )

    before = collect_suggestions()
    messy_book.commit(
        Replace(
            FEED,
            messy_book.read(FEED).where(~col("hotel_statement_id").isin(list(before))),
        )
    )
    assert any(before.values()) and collect_suggestions() == before
    stored_model_result = order_matching.suggest_with_stored_model(
        messy_book, closing.MATCHING_CUTOFF
    )
    assert (
        collect_column_by_key(
            stored_model_result, "hotel_statement_id", "suggested_order_id"
        ).items()
        <= before.items()
    )
