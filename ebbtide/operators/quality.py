"""Validation of analytics export files: what each cleaning rule removes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.config import Policy
from ebbtide.functions import columns as C
from ebbtide.operators.activity import stream_filter, valid_id_filter
from ebbtide.sources.ingest import (
    EXPORT_FIELDS,
    export_data_lines,
    is_comment_or_blank,
    parse_export_fields,
    type_export_fields,
)

# Quoted sections of a CSV line, removed before counting separators so that
# commas inside quotes do not count.  A field with doubled quotes inside is
# several such sections in a row.
_QUOTED = r'"[^"]*"'
_NUMERIC_FIELDS = EXPORT_FIELDS[3:10]


def field_count(line: F.Column) -> F.Column:
    """Number of CSV fields on a line."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED, "x"), ",", -1))


def failure_reason(line: str = "line") -> F.Column:
    """Why a parsed record line cannot be read as an activity row, or null:
    an unbalanced quote, fewer fields than the counts need, or count fields
    that are filled in but are not plain numbers.  Reads the text fields of
    ``parse_export_fields`` and the raw ``line``."""
    text = F.col(line)
    quote_count = F.length(text) - F.length(F.regexp_replace(text, '"', ""))
    bad_number = F.lit(False)
    for name in _NUMERIC_FIELDS:
        value = C.trim_ws(name)
        bad_number = bad_number | (F.col(name).isNotNull() & (value != "") & ~value.rlike(C.PLAIN_NUMBER))
    return (
        F.when(quote_count % 2 == 1, F.lit("unbalanced_quote"))
        .when(field_count(text) < 8, F.lit("too_few_fields"))
        .when(bad_number, F.lit("bad_number"))
    )


def parse_failures(data_lines: DataFrame) -> DataFrame:
    """Record lines that cannot be read as an activity row (see
    ``failure_reason``).  They still count as data rows; this is the
    quarantine list with file and line number."""
    return (
        parse_export_fields(data_lines)
        .withColumn("reason", failure_reason())
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "export_date", "line", "reason")
    )


def export_quality_report(lines: DataFrame, stream_token: str, policy: Policy = Policy()) -> DataFrame:
    """One row per export file: all lines, comment and blank lines, data rows,
    rows dropped by the id check, rows of other streams, short rows (fewer
    than 10 fields) and repeated users among the kept rows."""
    per_line = lines.groupBy("file_name").agg(
        F.min("export_date").alias("export_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").startswith("#")).alias("comment_lines"),
        F.count_if(C.trim_ws("line") == "").alias("blank_lines"),
    )
    data = export_data_lines(lines).withColumn("n_fields", field_count(F.col("line")))
    typed = type_export_fields(parse_export_fields(data))
    valid = valid_id_filter(typed, policy)
    kept = stream_filter(valid, stream_token)
    per_data = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"), F.count_if(F.col("n_fields") < 10).alias("short_rows")
    )
    per_valid = valid.groupBy("file_name").agg(F.count(F.lit(1)).alias("valid_rows"))
    per_kept = (
        kept.groupBy("file_name", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_name")
        .agg(F.sum("n").alias("kept_rows"), F.count(F.lit(1)).alias("kept_users"))
    )
    zero = F.lit(0)
    return (
        per_line.join(per_data, "file_name", "left")
        .join(per_valid, "file_name", "left")
        .join(per_kept, "file_name", "left")
        .select(
            "file_name",
            "export_date",
            F.col("lines").cast("bigint"),
            F.col("comment_lines").cast("bigint"),
            F.col("blank_lines").cast("bigint"),
            F.coalesce("data_rows", zero).cast("bigint").alias("data_rows"),
            (F.coalesce("data_rows", zero) - F.coalesce("valid_rows", zero)).cast("bigint").alias("invalid_id"),
            (F.coalesce("valid_rows", zero) - F.coalesce("kept_rows", zero)).cast("bigint").alias("other_stream"),
            F.coalesce("short_rows", zero).cast("bigint").alias("short_rows"),
            (F.coalesce("kept_rows", zero) - F.coalesce("kept_users", zero)).cast("bigint").alias("repeated_users"),
        )
    )


__all__ = ["export_quality_report", "failure_reason", "parse_failures", "field_count", "is_comment_or_blank"]
