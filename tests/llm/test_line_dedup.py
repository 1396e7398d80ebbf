from collections import Counter, defaultdict
import random

from tallyfolio.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, make_corpus, generate_text
from tests.support import to_multiset

BOILERPLATE_LINE = "Every page of this made-up site ends in this line."


def expected_cleaned_rows(rows: list[tuple]) -> Counter:
    def normalise(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalise(line)]
        return (
            len(normalise(line)) < 40
            or len(doc_ids) < 5
            or doc_id == max(doc_ids - {None})
        )

    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        result[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return result


def test_matches_brute_force_on_edge_cases_and_high_frequency_line(spark):
    rng = random.Random(1)
    line_pool = [generate_text(rng, 9) for _ in range(150)]
    below_threshold_text = "\n".join(
        ["Four documents repeat this line many, many times."] * 200
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (
                20 + i,
                "\n".join(
                    [
                        *rng.choices(line_pool, k=3),
                        rng.choice(
                            [BOILERPLATE_LINE, f" {BOILERPLATE_LINE.upper()}\r"]
                        ),
                    ]
                ),
            )
            for i in range(250)
        ),
        *(
            (300 + i, "\n".join(["é" * 39, "é" * 40, "É" * 40 if i else "", "😀" * 39]))
            for i in range(5)
        ),
        *((310 + i, below_threshold_text) for i in (0, 1, 2, 3, 3)),
        *[
            (-5, BOILERPLATE_LINE),
            (None, f"top\n{BOILERPLATE_LINE}"),
            (15, f"{BOILERPLATE_LINE}\nsame id"),
            (15, f"other text\n{BOILERPLATE_LINE}\n"),
        ],
        *[
            (16, f"{BOILERPLATE_LINE}\nx"),
            (16, f"{BOILERPLATE_LINE}\nx"),
            (999, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
            (17, "short\n" * 50_000 + BOILERPLATE_LINE),
        ],
    ]
    docs = make_corpus(spark, rows)
    cleaned = apply_keep_bitmaps(docs, build_keep_bitmaps(docs))
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert to_multiset(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped")
    ) == expected_cleaned_rows(rows)


def test_bitmaps_are_run_length_encoded_and_apply_only_to_original_text(spark):
    docs = make_corpus(
        spark, [(1, "a\nmenu\nmenu\nb\nc"), (2, "menu"), (3, "menu\nmenu"), (4, "d")]
    )
    bitmaps = build_keep_bitmaps(docs, min_length=4, min_documents=3)
    assert {row.doc_id: row.kept_runs for row in bitmaps.collect()} == {
        1: [(0, 1), (3, 2)],
        2: [],
    }
    edited = apply_keep_bitmaps(
        make_corpus(spark, [(1, "a\nnew\nmenu")]), bitmaps
    ).first()
    assert (edited.text, edited.n_dropped) == ("a\nnew\nmenu", 0)
