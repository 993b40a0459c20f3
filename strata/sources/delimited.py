"""Parse delivered comma-separated extract lines into typed raw rows.

A delivery arrives as text lines (``file_name, delivered_at, line_no, line``).
The file name's prefix names the raw table; line 1 is the header, whose names
must be exactly the table's columns (in any order) and bind fields by position.
Every other line splits at every comma (quotes are ordinary characters). An
empty field is NULL; other text is kept byte for byte. A line is rejected when
its field count differs from the header's (``field_count``) or when a non-empty
field fails its column type (``bad_value:<column>``, the leftmost such column).

Type rules: ids ``cst_id``, ``prd_id`` and ``sls_cust_id`` are 64-bit and other
integers 32-bit (an optional minus, then digits); dates are ``yyyy-MM-dd`` and
product validity timestamps ``yyyy-MM-dd HH:mm:ss``, all real calendar values.

Everything runs as column expressions on the executors; the only small
driver-side value is the per-file header table, bounded by the number of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, LongType, StringType, StructType, TimestampNTZType

from strata.schemas import FILE_PREFIX_TABLES, RAW_TABLES

_INTEGER_TEXT = r"\A-?[0-9]+\z"
_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

# Max rows of the per-file header table that may be broadcast to the line scan.
MAX_BROADCAST_FILES = 100_000


class HeaderMismatch(ValueError):
    """A delivered file's header does not name its table's columns."""


def target_table(file_name: Column) -> Column:
    """The raw table a delivered file loads into, from its name's prefix; NULL if unknown."""
    expr = None
    for prefix, table in FILE_PREFIX_TABLES.items():
        cond = file_name.startswith(prefix)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def typed_value(text: Column, dtype: DataType) -> tuple[Column, Column]:
    """``(value, ok)`` for one field's text; ``ok`` is false when a non-NULL text fails the type."""
    if isinstance(dtype, StringType):
        return text, F.lit(True)
    if isinstance(dtype, (IntegerType, LongType)):
        value = F.when(text.rlike(_INTEGER_TEXT), text.try_cast(dtype))
    elif isinstance(dtype, DateType):
        value = F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    elif isinstance(dtype, TimestampNTZType):
        def part(start: int, length: int) -> Column:
            return F.substring(text, start, length).cast("int")

        value = F.when(
            text.rlike(_TIMESTAMP_TEXT),
            F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
        )
    else:
        raise TypeError(f"no text rule for {dtype.simpleString()}")
    return value, text.isNull() | value.isNotNull()


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per delivered file: ``file_name, target_table, header`` (array of names)."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_name",
        target_table(F.col("file_name")).alias("target_table"),
        F.split(F.col("line"), ",", -1).alias("header"),
    )


def delivered_headers(lines: DataFrame) -> DataFrame:
    """As :func:`file_headers`, of whole files: one that lacks its first line has a NULL header, which fails the check."""
    first = F.get(F.collect_list(F.when(F.col("line_no") == 1, F.col("line"))), 0)
    return lines.groupBy("file_name").agg(F.split(first, ",", -1).alias("header")).select(
        "file_name", target_table(F.col("file_name")).alias("target_table"), "header"
    )


def check_headers(headers: DataFrame) -> None:
    """Raise :class:`HeaderMismatch` for any file whose header is not its table's columns.

    One job; collects only the offending file names.
    """
    matches = None
    for table, schema in RAW_TABLES.items():
        expected = F.array_sort(F.array(*[F.lit(c) for c in schema.fieldNames()]))
        cond = (F.col("target_table") == table) & (F.array_sort(F.col("header")) == expected)
        matches = cond if matches is None else matches | cond
    bad = headers.filter(~F.coalesce(matches, F.lit(False))).select("file_name").collect()
    if bad:
        raise HeaderMismatch(
            f"no header, one that does not match the table, or no table for: {sorted(r.file_name for r in bad)}"
        )


def collect_headers(headers: DataFrame, max_files: int = MAX_BROADCAST_FILES) -> tuple[DataFrame, bool]:
    """Bring the per-file header table to the driver once when it has at most ``max_files`` rows.

    Returns ``(headers, small)``; a small table comes back as a local frame that
    every parse can broadcast without another scan or count.
    """
    rows = headers.limit(max_files + 1).collect()
    if len(rows) > max_files:
        return headers, False
    return headers.sparkSession.createDataFrame(rows, headers.schema), True


@dataclass(frozen=True)
class ParsedLines:
    """Data lines of one raw table, parsed: accepted typed rows and rejects with a reason."""

    table: str
    parsed: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Typed rows in table column order, with their file and line number."""
        cols = RAW_TABLES[self.table].fieldNames()
        return self.parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *cols)

    @property
    def rejected(self) -> DataFrame:
        return self.parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")

    def rows(self) -> DataFrame:
        """Accepted rows only, typed as the raw table."""
        return self.accepted.select(*RAW_TABLES[self.table].fieldNames())


def _table_rules(table: str) -> tuple[list[tuple[str, Column]], Column]:
    """Typed value expressions and the reject reason for a line of ``table``.

    Expressions read the line's ``fields`` and its file's ``header`` arrays.
    """
    schema: StructType = RAW_TABLES[table]
    count_ok = F.size("fields") == F.size("header")
    values, failures = [], []
    for f in schema.fields:
        pos = F.array_position(F.col("header"), F.lit(f.name))
        text = F.nullif(F.element_at(F.col("fields"), pos.cast("int")), F.lit(""))
        value, ok = typed_value(text, f.dataType)
        values.append((f.name, F.when(count_ok, value).cast(f.dataType)))
        failures.append(F.when(~ok, F.struct(pos.alias("pos"), F.lit(f.name).alias("col"))))
    first_bad = F.array_min(F.array_compact(F.array(*failures)))
    reason = (
        F.when(~count_ok, F.lit("field_count"))
        .when(first_bad.isNotNull(), F.concat(F.lit("bad_value:"), first_bad["col"]))
    )
    return values, reason


def _with_headers(lines: DataFrame, headers: DataFrame, headers_small: bool) -> DataFrame:
    """Data lines (header line excluded) joined to their file's header, split into fields."""
    file_headers_ = headers.select(F.col("file_name").alias("_hdr_file"), "header")
    hinted = F.broadcast(file_headers_) if headers_small else file_headers_
    data = lines.filter(F.col("line_no") > 1)
    return data.join(hinted, data["file_name"] == hinted["_hdr_file"], "inner").select(
        "file_name", "line_no", "line", "header", F.split(F.col("line"), ",", -1).alias("fields")
    )


def parse_table_lines(
    lines: DataFrame, headers: DataFrame, table: str, headers_small: bool = False
) -> ParsedLines:
    """Parse the data lines of every file that loads into ``table``.

    ``headers`` comes from :func:`file_headers` (and should have passed
    :func:`check_headers`). Each field binds to the header name at its position.
    ``headers_small`` says that the header table may be broadcast.
    """
    mine = lines.filter(target_table(F.col("file_name")) == table)
    joined = _with_headers(mine, headers.filter(F.col("target_table") == table), headers_small)
    values, reason = _table_rules(table)
    parsed = joined.select("file_name", "line_no", "line", reason.alias("reason"),
                           *[expr.alias(name) for name, expr in values])
    return ParsedLines(table, parsed)


def staged_column(table: str, column: str) -> str:
    """Name of ``table.column`` in the one-pass parse of a whole delivery."""
    return f"{table}__{column}"


def parse_all_lines(lines: DataFrame, headers: DataFrame, headers_small: bool = False) -> DataFrame:
    """Parse every data line of a delivery in one pass over the lines.

    One row per data line: ``target_table, file_name, line_no, line, reason``
    and, for each raw table, its typed columns (named by :func:`staged_column`),
    filled only on that table's lines.
    """
    joined = _with_headers(lines, headers, headers_small).withColumn(
        "target_table", target_table(F.col("file_name"))
    )
    reason = None
    typed = []
    for table in RAW_TABLES:
        values, table_reason = _table_rules(table)
        mine = F.col("target_table") == table
        reason = F.when(mine, table_reason) if reason is None else reason.when(mine, table_reason)
        typed += [F.when(mine, expr).alias(staged_column(table, name)) for name, expr in values]
    return joined.select("target_table", "file_name", "line_no", "line", reason.alias("reason"), *typed)


def parse_delivery(lines: DataFrame, tables: list[str] | None = None) -> dict[str, ParsedLines]:
    """Parse the delivered files of ``tables`` (default all), after checking their headers."""
    wanted = list(tables or RAW_TABLES)
    headers = delivered_headers(lines)
    if tables is not None:
        lines = lines.filter(target_table(F.col("file_name")).isin(wanted))
        headers = headers.filter(F.col("target_table").isin(wanted))
    headers, small = collect_headers(headers)
    check_headers(headers)
    return {table: parse_table_lines(lines, headers, table, small) for table in wanted}


def rejected_delivery_lines(lines: DataFrame) -> DataFrame:
    """Every rejected data line of a delivery: ``file_name, line_no, line, reason`` (one pass)."""
    headers, small = collect_headers(delivered_headers(lines))
    check_headers(headers)
    parsed = parse_all_lines(lines, headers, small)
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def report_of_parsed(headers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per delivered file: lines read (header excluded), rows loaded and rows rejected.

    ``parsed`` is the one-pass parse (or its staged copy); files with no data
    lines still report zeros.
    """
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_loaded"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rows_rejected"),
    )
    counts = ("lines_read", "rows_loaded", "rows_rejected")
    return headers.select("file_name", "target_table").join(per_file, "file_name", "left").select(
        "file_name", "target_table", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def delivery_report(lines: DataFrame) -> DataFrame:
    """Per-file report of a delivery, parsed in one pass."""
    headers, small = collect_headers(delivered_headers(lines))
    check_headers(headers)
    return report_of_parsed(headers, parse_all_lines(lines, headers, small))
