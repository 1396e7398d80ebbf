"""Rule-based quality filtering for documents and the hosts they come from.

A host whose pages mostly fail the rules is a poor source even for the pages that pass. Its failure rate is smoothed
towards a beta prior fitted to all hosts, so that two bad pages don't get a host rejected but two hundred do.

Words are split on ASCII whitespace, and a null text has no words. A null host is treated like any other host.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    xxhash64,
)

from tallyfolio.llm.corpus import (
    WHITESPACE,
    WORD,
    KeySet,
    let,
    row_key,
    text_or_empty,
    remove_chars,
)
from tallyfolio.operators.groups import repartition_for_write
from tallyfolio.operators.joins import lookup_join
from tallyfolio.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_NGRAM_SIZE = 3

# Any array index fits in this many bits.
_START_BITS = 31

# Lower and upper bounds on the prior's weight, in pages.
_PRIOR_PAGES_BOUNDS = (1.0, 1000.0)


@dataclass(frozen=True)
class QualityConfig:
    """Quality thresholds. ``min_words`` and ``max_repeat_percent`` define the base rules.

    A host is kept if its smoothed pass rate is at least ``min_pass_ratio`` times the mean host pass rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    min_pass_ratio: float = 0.5


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [get(words, start + offset) for offset in range(_NGRAM_SIZE)]


def _candidate_repeat_starts(words: Column) -> Column:
    """Return the start indices of n-grams whose hash occurs more than once.

    The hash and start index are packed into one integer, because integers sort fastest.
    """
    first_words = F.slice(words, 1, greatest(size(words) - (_NGRAM_SIZE - 1), lit(0)))
    keys = transform(
        first_words,
        lambda _, start: shiftleft(xxhash64(*_ngram_at(words, start)), _START_BITS)
        + start,
    )

    def find_duplicate_hash_starts(keys: Column) -> Column:
        def has_duplicate_hash(key: Column, index: Column) -> Column:
            prev_diff, next_diff = (
                shiftright(key.bitwiseXOR(get(keys, index + step)), _START_BITS)
                for step in (-1, 1)
            )
            return (prev_diff == 0) | (next_diff == 0)

        return transform(
            F.filter(keys, has_duplicate_hash),
            lambda key: key.bitwiseAND((1 << _START_BITS) - 1).cast("int"),
        )

    return let(sort_array(keys), find_duplicate_hash_starts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Candidates are sorted by text to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *_ngram_at(words, start)).alias("phrase"),
            start.alias("start"),
        )

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (get(ngrams, index - 1).phrase == ngram.phrase) | (
                get(ngrams, index + 1).phrase == ngram.phrase
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(_NGRAM_SIZE)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return let(
        let(
            sort_array(transform(_candidate_repeat_starts(words), build_ngram)),
            find_repeated_starts,
        ),
        count_covered_words,
    )


def _text_metrics(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(remove_chars(text, WHITESPACE)),
            octet_length(text) - octet_length(remove_chars(text, SYMBOLS)),
            let(
                lines,
                lambda nonblank_lines: size(nonblank_lines)
                - size(array_distinct(nonblank_lines)),
            ),
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return let(regexp_extract_all(text, lit(WORD), 0), build_metrics)


def compute_quality_metrics(
    docs: DataFrame, host: Column, config: QualityConfig
) -> DataFrame:
    """Compute each row's ``METRIC_COLUMNS`` and the flags ``base_failed`` (base rules) and ``failed`` (any rule)."""
    metrics = docs.select(
        "doc_id",
        row_key().alias("key"),
        host.alias("host"),
        xxhash64("text").alias("page"),
        inline(array(_text_metrics(text_or_empty()))),
    )
    n_words = col("n_words")
    base_failed = (n_words < config.min_words) | (
        100 * col("n_repeat_words") > config.max_repeat_percent * n_words
    )
    failed = base_failed | (col("n_symbols") > config.max_symbols_per_word * n_words)
    return metrics.withColumns({"base_failed": base_failed, "failed": failed})


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Return the prior's mean and weight in pages, fitted to ``failures`` and ``pages`` by the method of moments.

    Hosts are weighted equally, so a large host doesn't dominate the prior. Sampling variance is subtracted.
    """
    failure_rate = col("failures") / col("pages")
    mean, variance, mean_inverse_pages = (
        hosts.agg(avg(failure_rate), var_pop(failure_rate), avg(1 / col("pages")))
        .na.fill(0.0)
        .first()
    )
    min_weight, max_weight = _PRIOR_PAGES_BOUNDS
    max_excess_var = mean * (1 - mean) * (1 - mean_inverse_pages)
    excess_var = variance - mean * (1 - mean) * mean_inverse_pages
    return mean, (
        max_weight
        if min(excess_var, max_excess_var) <= 0
        else min(max(max_excess_var / excess_var - 1, min_weight), max_weight)
    )


def evaluate_hosts(metrics: DataFrame, config: QualityConfig) -> DataFrame:
    """Return ``pages``, ``failures``, the smoothed ``host_failure_rate`` and ``host_kept`` for each ``host``.

    Pages are deduplicated first, so a frequently repeated error page doesn't get its host rejected.
    """
    pages = metrics.select("host", "page", "failed").distinct()
    counts = pages.groupBy("host").agg(
        count("*").alias("pages"), count_if("failed").alias("failures")
    )
    hosts = materialize(repartition_for_write(counts))
    prior_mean, prior_weight = fit_beta_prior(hosts)
    smoothed_rate = F.round(
        (col("failures") + prior_mean * prior_weight) / (col("pages") + prior_weight), 6
    )
    is_kept = 1 - smoothed_rate >= config.min_pass_ratio * (1 - prior_mean)
    return hosts.withColumns({"host_failure_rate": smoothed_rate, "host_kept": is_kept})


def _evaluate_documents(
    docs: DataFrame, host: Column | str, config: QualityConfig
) -> DataFrame:
    metrics = materialize(
        compute_quality_metrics(
            docs, col(host) if isinstance(host, str) else host, config
        )
    )
    with_host_stats = lookup_join(
        metrics, evaluate_hosts(metrics, config), ["host"], nulls_match=True
    )
    return with_host_stats.withColumn("kept", ~col("failed") & col("host_kept"))


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    config: QualityConfig = QualityConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and the host evaluation for each input row.

    A row is kept if it passes every rule and its host is kept. ``host`` may be any expression, such as
    ``parse_url(url, 'HOST')``. Ids are passed through, other columns are ignored, and empty input gives empty output.
    """
    output_columns = (
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_kept",
    )
    return _evaluate_documents(docs, host, config).select(*output_columns)


def drop_low_quality(
    docs: DataFrame,
    host: Column | str = "source",
    config: QualityConfig = QualityConfig(),
) -> DataFrame:
    """Drop rejected rows, preserving all columns. Rows that share an id are all dropped if any is rejected."""
    return KeySet(
        _evaluate_documents(docs, host, config).filter(~col("kept")).select("key")
    ).others(docs)
