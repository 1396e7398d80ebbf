"""PII detection tests. All addresses, numbers and keys in this file are synthetic."""

import random
import re

from tallyfolio.llm.pii import BootstrapConfig, detect_pii
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << pos % 2, 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_FORMATS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_learned_values(spark, texts: list[str], **options) -> dict[str, str]:
    rows = detect_pii(make_corpus(spark, enumerate(texts)), **options).collect()
    return {
        texts[row.doc_id][span.start : span.end]: span.kind
        for row in rows
        for span in row.spans
        if span.learned
    }


def test_fixed_formats_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "0000",
        "😀",
        "_",
        "(",
        "x@y.z",
        "4111 1111 1111 1111",
        "1.2.3.4",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c+d@e.f, 1.2.3.4.5.6.7.8, 999.1.1.1.1, 0000000000000001.2.3.4, 99999999999.1.1.1, +4222222222222",
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(600)),
    ]
    rows = detect_pii(make_corpus(spark, enumerate(texts))).collect()
    spans_by_doc = {
        row.doc_id: [span[:3] for span in row.spans if not span.learned] for row in rows
    }
    assert spans_by_doc == {
        doc_id: expected_spans(text) for doc_id, text in enumerate(texts)
    }
    for row in rows:
        for span in (span for span in row.spans if span.learned):
            assert [
                other
                for other in row.spans
                if other.start < span.end and span.start < other.end
            ] == [span]


def test_handles_long_runs_many_matches_and_null_or_duplicate_ids(spark):
    rows = [
        (1, "a" * 300_000 + " b@c.d"),
        (2, "1" * 300_000),
        (3, "x@y" + ".z" * 100_000),
        (4, "é 10.0.0.1\n" * 5000),
    ]
    result = detect_pii(
        make_corpus(spark, [*rows, (None, "a@b.c"), (5, "a@b.c"), (5, "a@b.c")])
    ).collect()
    assert sorted((row.doc_id or 0, len(row.spans)) for row in result) == [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 5000),
        (5, 1),
        (5, 1),
    ]
    assert next(row.spans[-1][:3] for row in result if row.doc_id == 4) == (
        "ip",
        4999 * 11 + 2,
        4999 * 11 + 10,
    )


def test_bootstrapping_learns_new_contexts_from_discovered_identifiers(spark):
    local_numbers = [f"555 01{number:02d}" for number in range(20)]
    texts = [
        *(f"Just ring me on +1 202 555 {number:04d}." for number in range(120)),
        *(f"Just ring me on {number}." for number in local_numbers),
        *(f"Front desk: {number}" for number in [*local_numbers, "555/0999"]),
        *(f"Order number {number}00000 shipped" for number in range(1, 30)),
    ]
    assert collect_learned_values(
        spark, texts, settings=BootstrapConfig(passes=1)
    ) == dict.fromkeys(local_numbers, "phone")
    assert collect_learned_values(spark, texts) == dict.fromkeys(
        [*local_numbers, "555/0999"], "phone"
    )


def test_custom_seeds_add_pii_kind_and_ambiguous_or_duplicate_contexts_are_ignored(
    spark,
):
    seeds = spark.createDataFrame(
        [(f"GX-{number:05d}", "guest") for number in range(9)],
        "value string, kind string",
    )
    texts = [
        *(f"loyalty card GX-{number:05d}" for number in range(10)),
        *(
            f"see the {value}"
            for number in range(9)
            for value in (f"u{number}@example.org", f"10.0.0.{number}")
        ),
        *["see the ISO-9001", "write to PO-12345", *["write to help@example.org"] * 50],
    ]
    assert collect_learned_values(spark, texts, seeds=seeds) == {
        f"GX-{number:05d}": "guest" for number in range(10)
    }
