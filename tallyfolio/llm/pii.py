"""PII detection using fixed formats and context patterns bootstrapped from their matches.

Format matches are the seeds. The words around each seed, and around every other identifier-like token, form context
patterns such as "reach me at _". Patterns and identifiers then score each other iteratively, as in Agichtein and
Gravano's Snowball (2000): a pattern is trusted if most of its distinct identifiers are of one known kind. Its other
identifiers are then labelled with that kind and count as evidence for further patterns.
Each kind is scored against all of a pattern's identifiers, so a generic context like "the _" is never trusted.

Offsets are in code points and end-exclusive. Only hashes of identifiers are shuffled or staged.
"""

from collections.abc import Callable
from dataclasses import dataclass
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallyfolio.llm.corpus import let, text_or_empty
from tallyfolio.operators.groups import filter_not_null, repartition_for_write
from tallyfolio.operators.joins import lookup_join
from tallyfolio.sources.scratch import materialize

_CONTEXT_LENGTH = 48

# Decimal sums are order-independent, so threshold checks are reproducible across runs.
_CONFIDENCE_TYPE = "decimal(5,4)"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (1 + i % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(value)).between(12, 19), passes_luhn)


@dataclass(frozen=True)
class _PiiFormat:
    """A regex ``pattern`` and its validator, ``valid``. Texts that fail the ``clue`` prefilter can't match and are skipped."""

    kind: str | None
    clue: str
    pattern: str
    valid: Callable[[Column], Column]


# The possessive quantifiers and start-of-match assertions don't change what matches. They keep matching linear and
# stack depth constant on long runs of letters or digits.
_PII_FORMATS = (
    _PiiFormat(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    _PiiFormat(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
    ),
    _PiiFormat(
        "card",
        r"[0-9](?:\x20?-?[0-9]){11}",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card_number,
    ),
    _PiiFormat(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)
PII_KINDS = tuple(pii_format.kind for pii_format in _PII_FORMATS)

# Alphanumeric runs joined by punctuation, or digit groups joined by spaces, containing a digit or an at sign.
_CANDIDATE_FORMAT = _PiiFormat(
    None,
    "[0-9@]",
    r"(?<![A-Za-z0-9._%@/-])(?=[A-Za-z._%/-]*+[0-9@])"
    r"[A-Za-z0-9]++(?:(?:[._%+@/-]|(?<=[0-9])\x20(?=[0-9]))[A-Za-z0-9]++)*+",
    lambda value: length(value) >= 6,
)


@dataclass(frozen=True)
class BootstrapConfig:
    """A pattern's confidence is its support (the summed confidence of the known identifiers of its best kind)
    divided by the sum of its identifier count and the smoothing term ``doubt``. Each of the ``passes`` propagates
    labels one step further from the seeds.
    """

    passes: int = 3
    min_support: float = 5
    min_confidence: float = 0.6
    doubt: int = 2


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with doubling strides. Appending one element at a time would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: coalesce(combine(x, get(acc, i - stride)), x)
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def _context_patterns(text_before: Column, text_after: Column) -> Column:
    """Return a mention's context patterns: one or two words before it, one on either side, and two after it."""

    def extract_words(text: Column) -> Column:
        return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)

    def build_patterns(left: Column, right: Column) -> Column:
        second_prev_word, prev_word = (try_element_at(left, lit(i)) for i in (-2, -1))
        next_word = get(right, 0)
        second_next_word = get(right, 1)
        space = lit(" ")
        return array(
            concat(prev_word, lit(" _")),
            concat(second_prev_word, space, prev_word, lit(" _")),
            concat(prev_word, lit(" _ "), next_word),
            concat(lit("_ "), next_word, space, second_next_word),
        )

    left_words = extract_words(F.right(text_before, lit(_CONTEXT_LENGTH)))
    right_words = extract_words(F.left(text_after, lit(_CONTEXT_LENGTH)))
    return F.filter(
        let(
            left_words,
            lambda left: let(right_words, lambda right: build_patterns(left, right)),
        ),
        isnotnull,
    )


def _find_format_matches(text: Column, pii_format: _PiiFormat, rank: int) -> Column:
    """Find the mentions of one format. Offsets and contexts are both derived from the text between matches."""

    def build_mentions(values: Column, gaps: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            value = get(values, i)
            mention = struct(
                (end - length(value)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(pii_format.kind).cast("string").alias("kind"),
                xxhash64(lower(value)).alias("identifier"),
                _context_patterns(get(gaps, i), get(gaps, i + 1)).alias("patterns"),
            )
            return when(pii_format.valid(value), mention)

        lengths = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return F.filter(
            transform(_prefix_scan(lengths, operator.add), build_mention), isnotnull
        )

    values = regexp_extract_all(text, lit(pii_format.pattern), 0)
    gaps = split(text, pii_format.pattern)
    mentions = let(
        values,
        lambda bound_values: let(
            gaps, lambda bound_gaps: build_mentions(bound_values, bound_gaps)
        ),
    )
    return when(text.rlike(pii_format.clue), mentions).otherwise(array())


def _extract_mentions(text: Column) -> Column:
    """Return the seeds and the candidates that overlap no seed, sorted by start offset and then by format order."""

    def drop_overlaps(mentions: Column) -> Column:
        def get_seed_field(field: str) -> Column:
            return transform(
                mentions, lambda mention: when(mention.kind.isNotNull(), mention[field])
            )

        def filter_mentions(prev_ends: Column, next_starts: Column) -> Column:
            def should_keep(mention: Column, i: Column) -> Column:
                overlaps = (get(prev_ends, i) > mention.start) | (
                    get(next_starts, i) < mention.end
                )
                return mention.kind.isNotNull() | ~overlaps.eqNullSafe(True)

            return F.filter(mentions, should_keep)

        prev_ends = _prefix_scan(get_seed_field("end"), greatest)
        next_starts = reverse(_prefix_scan(reverse(get_seed_field("start")), least))
        return let(
            prev_ends,
            lambda ends: let(next_starts, lambda starts: filter_mentions(ends, starts)),
        )

    matches = concat(
        *(
            _find_format_matches(text, pii_format, rank)
            for rank, pii_format in enumerate((*_PII_FORMATS, _CANDIDATE_FORMAT))
        )
    )
    return when(
        text.rlike(_CANDIDATE_FORMAT.clue), let(sort_array(matches), drop_overlaps)
    ).otherwise(array())


def _trusted_patterns(
    edges: DataFrame, known_identifiers: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    support_by_kind = (
        lookup_join(edges, known_identifiers, ["identifier"])
        .groupBy("pattern", "kind")
        .agg(count("*").alias("identifiers"), F.sum("confidence").alias("support"))
    )
    scored = support_by_kind.groupBy("pattern").agg(
        F.max(struct("support", "kind")).alias("best"),
        F.sum("identifiers").alias("identifiers"),
    )
    confidence = (col("best.support") / (col("identifiers") + settings.doubt)).cast(
        _CONFIDENCE_TYPE
    )
    trusted = scored.filter(
        (col("best.support") >= settings.min_support)
        & (confidence >= settings.min_confidence)
    )
    return trusted.select("pattern", "best.kind", confidence.alias("confidence"))


def _best_kind(scored_labels: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return scored_labels.groupBy("identifier").agg(best).select("identifier", "best.*")


def bootstrap_identifiers(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return each known ``identifier`` with its ``kind`` and ``confidence``, given distinct (pattern, identifier) edges."""
    known_identifiers = seeds = materialize(
        repartition_for_write(
            _best_kind(seeds.withColumn("confidence", lit(1).cast(_CONFIDENCE_TYPE)))
        )
    )
    prev_trusted_count = 0
    for _ in range(settings.passes):
        trusted = materialize(
            repartition_for_write(_trusted_patterns(edges, known_identifiers, settings))
        )
        if prev_trusted_count == (trusted_count := trusted.count()):
            break
        prev_trusted_count = trusted_count
        known_identifiers = _best_kind(
            lookup_join(edges, trusted, ["pattern"], "inner")
            .drop("pattern")
            .unionByName(seeds)
        )
    return known_identifiers


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and its ``spans`` (kind, start, end, confidence, learned), in text order, for each input row.

    Fixed-format spans are always kept, and those of different kinds may overlap. Learned spans never overlap other
    spans, and mark their identifier wherever it occurs. ``seeds`` (value, kind) adds known identifiers of any kind.
    A null or empty text has no spans. Ids are only passed through, duplicate rows add no evidence, and ties between
    kinds go to the name that sorts last. Other columns are ignored. Empty input returns no rows.
    """
    extracted = docs.select(
        "doc_id", _extract_mentions(text_or_empty()).alias("mentions")
    )
    indexed_docs = materialize(
        extracted.withColumn("row", monotonically_increasing_id())
    )
    mentions = indexed_docs.select("row", inline("mentions"))
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "identifier").distinct()
    )
    all_seeds = filter_not_null(mentions, "kind").select("identifier", "kind")
    if seeds is not None:
        all_seeds = all_seeds.union(
            filter_not_null(seeds, "value", "kind").select(
                xxhash64(lower("value")), "kind"
            )
        )

    candidates = mentions.filter(isnull("kind")).drop("kind")
    learned_spans = (
        lookup_join(
            candidates,
            bootstrap_identifiers(edges, all_seeds, settings),
            ["identifier"],
            "inner",
        )
        .groupBy("row")
        .agg(
            collect_list(struct("start", "rank", "end", "kind", "confidence")).alias(
                "learned"
            )
        )
    )
    format_spans = transform(
        F.filter("mentions", lambda mention: mention.kind.isNotNull()),
        lambda mention: mention.dropFields("identifier", "patterns").withField(
            "confidence", lit(1).cast(_CONFIDENCE_TYPE)
        ),
    )
    spans = transform(
        sort_array(concat(format_spans, coalesce("learned", array()))),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end")),
            span.confidence.cast("double").alias("confidence"),
            (span.rank == len(PII_KINDS)).alias("learned"),
        ),
    )
    return indexed_docs.join(learned_spans, "row", "left").select(
        "doc_id", spans.alias("spans")
    )
