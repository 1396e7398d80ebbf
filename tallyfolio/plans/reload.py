"""Restore a legacy-schema book from its text dump.

Each dump is parsed in one pass and written once, partitioned by verdict. The LOADED partition becomes the table.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyfolio.functions.parsing import parse_value
from tallyfolio.operators.groups import (
    repartition_for_write,
    find_duplicate_values,
    union_tables,
)
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import flag_known_supplier
from tallyfolio.plans.legacy import reconcile_legacy
from tallyfolio.quality.constraints import require_no_violations
from tallyfolio.quality.dumps import has_invalid_value, parse_lines
from tallyfolio.session import run_concurrently
from tallyfolio.sources.book import Book, Change, Part, Replace
from tallyfolio.sources.files import Location
from tallyfolio.sources.schemas import (
    CLAIM_DUMP,
    DUMPS,
    ID,
    LEGACY_LEDGER,
    MONEY,
    ORDER_DUMP,
    SUPPLIER_DUMP,
    TEXT,
    TIME,
    Dump,
    Table,
)
from tallyfolio.sources.scratch import materialize

LOADED = "LOADED"

# The validation result for every line of the latest load.
LOAD_REPORT = Table(
    "load_report",
    {
        "table_name": TEXT,
        "line_no": ID,
        "verdict": TEXT,
        "id": ID,
        "supplier_id": ID,
        "record_locator": TEXT,
        "amount": MONEY,
        "created": TIME,
    },
    key=("table_name", "line_no"),
)

_AMOUNT_COLUMN_BY_DUMP = {
    SUPPLIER_DUMP.name: "conciliation_tolerance_max",
    ORDER_DUMP.name: "total_cost",
    CLAIM_DUMP.name: "amount",
}


def get_rejected_lines_table(dump: Dump) -> Table:
    """Return the dump's quarantine table, which holds the raw rejected lines and their verdicts."""
    return Table(
        f"{dump.name}_rejected",
        {**dump.lines.columns, "verdict": TEXT},
        key=("line_no",),
    )


def _find_first_valid_lines(lines: DataFrame, dump: Dump) -> DataFrame:
    """Return the ``first`` valid line number for each duplicate id. Only lines with such ids are fully parsed."""
    parsed = parse_lines(lines, dump)
    duplicate_ids = materialize(
        find_duplicate_values(parsed, "id", "line_no").select(
            col("id").alias("repeated_id")
        )
    )
    candidates = lines.withColumn("repeated_id", parse_value(col("id"), ID))
    candidates = parse_lines(
        lookup_join(candidates, duplicate_ids, ["repeated_id"], "left_semi"), dump
    )
    # Use a conditional aggregate: a validity filter would be pushed below the join and run on every line.
    first_valid_line = F.min(when(~has_invalid_value(dump), col("line_no")))
    return materialize(candidates.groupBy("id").agg(first_valid_line.alias("first")))


def validate_lines(
    lines: DataFrame,
    dump: Dump,
    first_lines: DataFrame,
    suppliers: DataFrame | None = None,
) -> DataFrame:
    """Return every line with its typed values and ``verdict``. Rejected lines also keep their ``raw`` text.

    Valid lines are deduplicated by id, loading the one in ``first_lines``. Supplier references are checked if
    ``suppliers`` is given.
    """
    checked = lookup_join(
        parse_lines(lines, dump).withColumn("bad", has_invalid_value(dump)),
        first_lines,
        ["id"],
    )
    verdict = (
        when(col("bad"), "BAD_VALUE")
        .when(col("id").isNull(), "NULL_ID")
        .when(col("line_no") > col("first"), "REPEATED_ID")
    )
    if suppliers is not None:
        checked = flag_known_supplier(checked, suppliers)
        verdict = verdict.when(
            col("supplier_id").isNotNull() & ~col("supplier_known"), "UNKNOWN_SUPPLIER"
        )
    validated = checked.withColumn("verdict", verdict.otherwise(LOADED))
    raw = when(col("verdict") != LOADED, col("raw")).alias("raw")
    return validated.select("line_no", "verdict", raw, *dump.target.columns)


@dataclass(frozen=True)
class _RegisterLoadedFiles(Change):
    """Replaces the table with the LOADED partition written by ``store``, without rewriting the data."""

    def store(self, book: Book, validated: DataFrame) -> DataFrame:
        path = self.new_part(book).path
        validated.write.parquet(path, partitionBy="verdict")
        return book.spark.read.schema(validated.schema).parquet(path)

    def write(self, book: Book) -> list[Part]:
        loaded_path = f"{self.new_part(book).path}/verdict={LOADED}"
        return (
            [Part(loaded_path, loaded_path)]
            if Location(book.spark, loaded_path).exists()
            else []
        )


def _filter_loaded_lines(validated: DataFrame) -> DataFrame:
    return validated.filter(col("verdict") == LOADED)


def _build_load_report(validated: DataFrame, dump: Dump) -> DataFrame:
    validated = validated.withColumnRenamed(_AMOUNT_COLUMN_BY_DUMP[dump.name], "amount")
    values = [
        when(
            col("verdict") == LOADED,
            col(column) if column in validated.columns else None,
        ).alias(column)
        for column in ("id", "supplier_id", "record_locator", "amount", "created")
    ]
    return validated.select("line_no", "verdict", *values)


def load_tables(source: Book, target: Book, strict: bool = False) -> DataFrame:
    """Overwrite the target's suppliers, orders and claims from the dump, clear its ledger, and return a load report.

    Rejected lines go to the ``<dump>_rejected`` tables. With ``strict``, any rejected line fails the load instead.
    The tables are published in one commit, so a failed load leaves the previous one in place.
    """
    loads = {dump.name: _RegisterLoadedFiles(dump.target) for dump in DUMPS}

    def find_first_lines(dump: Dump) -> DataFrame:
        return _find_first_valid_lines(source.read(dump.lines), dump)

    def validate_and_store(
        dump: Dump, first_lines: DataFrame, known_suppliers: DataFrame | None = None
    ) -> DataFrame:
        return loads[dump.name].store(
            target,
            validate_lines(source.read(dump.lines), dump, first_lines, known_suppliers),
        )

    suppliers, first_order_lines, first_claim_lines = run_concurrently(
        target.spark,
        lambda: validate_and_store(SUPPLIER_DUMP, find_first_lines(SUPPLIER_DUMP)),
        lambda: find_first_lines(ORDER_DUMP),
        lambda: find_first_lines(CLAIM_DUMP),
    )
    fact_tables = run_concurrently(
        target.spark,
        lambda: validate_and_store(
            ORDER_DUMP, first_order_lines, _filter_loaded_lines(suppliers)
        ),
        lambda: validate_and_store(
            CLAIM_DUMP, first_claim_lines, _filter_loaded_lines(suppliers)
        ),
    )
    validated_dumps = list(zip(DUMPS, [suppliers, *fact_tables]))
    report = union_tables(
        {dump.name: _build_load_report(lines, dump) for dump, lines in validated_dumps}
    )
    if strict:
        rejections = report.filter(col("verdict") != LOADED).select(
            "table_name", "line_no", "verdict"
        )
        require_no_violations(rejections, "Some lines of the dump are rejected")

    changes = [
        Replace(LEGACY_LEDGER, LEGACY_LEDGER.empty(target.spark)),
        Replace(LOAD_REPORT, report),
    ]
    for dump, lines in validated_dumps:
        rejected = lines.filter(col("verdict") != LOADED).select(
            "line_no", "raw.*", "verdict"
        )
        changes += [
            loads[dump.name],
            Replace(get_rejected_lines_table(dump), repartition_for_write(rejected)),
        ]
    target.commit(*changes)
    return target.read(LOAD_REPORT)


def load_and_reconcile(
    source: Book, target: Book, as_of: datetime, strict: bool = False
) -> DataFrame:
    """Restore the book, reconcile its statements from the written tables, and return its ledger."""
    load_tables(source, target, strict)
    return reconcile_legacy(target, as_of, strict=strict)
