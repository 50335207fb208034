"""Parsers for uploaded files stored as text in a table, one file per row.

Uploads have the columns `fileId`, `feed`, `file_name`, `body` and `file_date`. Parsing uses
built-in functions and needs no shuffle. Malformed input never raises an error: an invalid value
nulls only that field, and an unparseable line or document produces one row of nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.session import scoped_settings
from gridlake.sources.feeds import (
    CSV_WITH_HEADER,
    JSON_DIALECT,
    JSON_DOCUMENTS,
    RESULTS,
    Feed,
    csv_cast_sql,
    to_ddl,
    finite_or_null_sql,
)
from gridlake.storage import materialize

# A quoted CSV field ends at a closing quote followed by a comma, or else at the end of the line.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)(?:"(?=,|\z)|\z)'

_LINES_SQL = r"split(body, '\r?\n')"
_NON_BLANK_LINES_SQL = f"filter({_LINES_SQL}, line -> trim(line) != '')"


def parse_uploads(
    uploads: DataFrame, feed: Feed, extra_exprs: Sequence[str] = ()
) -> DataFrame:
    """Parse a feed's uploads using its schema, appending `extra_exprs` and `file_date`.

    `extra_exprs` are SQL expressions that can reference the file's columns, the record's `offset`
    in its file, and the `record` struct, which is null if parsing failed.
    """
    files = uploads.filter(F.col("feed") == feed.name)
    if feed.format is JSON_DOCUMENTS:
        records = _explode_json_documents(files)
    else:
        records = _explode_non_blank_lines(
            files, skip=1 if feed.format is CSV_WITH_HEADER else 0
        )
    if feed.format.source == "csv":
        parsed_df = _with_parsed_csv(records, feed.fields)
    else:
        parsed_df = _with_parsed_json(
            records, "record", "line", f"STRUCT<{feed.schema}>"
        )
    float_cols = feed.fields_of_type("FLOAT", "DOUBLE")
    field_exprs = [
        (
            f"{finite_or_null_sql(f'record.{name}')} AS {name}"
            if name in float_cols
            else f"record.{name}"
        )
        for name in feed.fields
    ]
    return parsed_df.selectExpr(
        *field_exprs, *extra_exprs, "string(file_date) AS file_date"
    )


def parse_untyped_csv(uploads: DataFrame, feed: Feed) -> DataFrame:
    """Parse a CSV feed's uploads, including headers, into string columns `_c0`, `_c1`, ..."""
    fields = {f"_c{index}": "STRING" for index in range(len(feed.fields))}
    lines = _explode_non_blank_lines(uploads.filter(F.col("feed") == feed.name))
    return _with_parsed_csv(lines, fields).selectExpr(
        "record.*", "string(file_date) AS file_date"
    )


def validate_result_lines(uploads: DataFrame) -> DataFrame:
    """Return each non-blank uploaded result line with a rejection `reason`, null if it is valid.

    Reasons in order of precedence: `malformed` (invalid JSON), `bad_key` (missing or non-integer
    key) and `bad_points` (non-null, non-numeric points). Line numbers start at 1 and count blank
    lines.
    """
    keys = RESULTS.fields_of_type("BIGINT")
    validation_schema = to_ddl({**dict.fromkeys(keys, "BIGINT"), "points": "VARIANT"})
    lines = (
        uploads.filter(F.col("feed") == RESULTS.name)
        .selectExpr("fileId", f"posexplode({_LINES_SQL}) AS (offset, line)")
        .filter("trim(line) != ''")
    )
    points_type_sql = _json_type_sql("schema_of_variant(record.points)")
    reason_sql = f"""CASE WHEN record IS NULL THEN 'malformed'
                      WHEN {" OR ".join(f"record.{key} IS NULL" for key in keys)} THEN 'bad_key'
                      WHEN {points_type_sql} NOT IN ('null', 'number') THEN 'bad_points'
                 END"""
    return _with_parsed_json(
        lines, "record", "line", f"STRUCT<{validation_schema}>"
    ).selectExpr(
        "fileId AS file_id", "offset + 1 AS line_no", f"{reason_sql} AS reason", "line"
    )


def quarantine_invalid_result_lines(
    uploads: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Split uploaded result lines into clean and quarantined DataFrames and return both.

    Both are written to a new folder in one pass, as the partitions `outcome=clean` and
    `outcome=quarantine`.
    """
    validated_df = validate_result_lines(uploads).selectExpr(
        "*", "IF(reason IS NULL, 'clean', 'quarantine') AS outcome"
    )
    validated_df.write.partitionBy("outcome").parquet(folder)
    stored_df = uploads.sparkSession.read.schema(validated_df.schema).parquet(folder)
    return (
        stored_df.filter("outcome = 'clean'").drop("outcome", "reason"),
        stored_df.filter("outcome = 'quarantine'").drop("outcome"),
    )


def profile_json_fields(uploads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Count top-level fields by value type in JSON Lines uploads, including undeclared fields."""
    # The last value of a duplicate key wins, consistent with the typed readers.
    with scoped_settings(
        uploads.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(_count_fields(uploads, feeds))


def _count_fields(uploads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    declared_fields = [f"{feed.name}.{name}" for feed in feeds for name in feed.fields]
    lines = _explode_non_blank_lines(
        uploads.filter(F.col("feed").isin([feed.name for feed in feeds]))
    )
    field_map_sql = """IF(try_variant_get(parsed, '$.complete', 'BOOLEAN'),
                    try_variant_get(parsed, '$.value', 'MAP<STRING, VARIANT>'), NULL)"""
    return (
        lines.select(
            "feed",
            "file_date",
            F.try_parse_json(_wrap_in_json_envelope("line")).alias("parsed"),
        )
        .selectExpr("feed", "file_date", f"explode({field_map_sql}) AS (field, value)")
        .groupBy("feed", "field", F.expr("schema_of_variant(value) AS kind"))
        .agg(F.expr("count(*) AS records"), F.expr("min(file_date) AS first_seen"))
        .groupBy("feed", "field", F.expr(f"{_json_type_sql('kind')} AS json_type"))
        .agg(F.expr("sum(records) AS records"), F.expr("min(first_seen) AS first_seen"))
        .withColumn("declared", F.concat_ws(".", "feed", "field").isin(declared_fields))
    )


def _explode_non_blank_lines(files: DataFrame, skip: int = 0) -> DataFrame:
    """Return one row per non-blank `line`, omitting the first `skip` of each file."""
    lines = files.selectExpr(
        "* EXCEPT (body)", f"posexplode({_NON_BLANK_LINES_SQL}) AS (offset, line)"
    )
    return lines.filter(f"offset >= {skip}")


def _explode_json_documents(files: DataFrame) -> DataFrame:
    """Explode JSON arrays into one `line` per object. Other documents become a single `line`."""
    parsed_df = _with_parsed_json(
        files.filter(r"body RLIKE r'\S'"), "items", "body", "ARRAY<STRING>"
    )
    objects_sql = "coalesce(filter(items, item -> startswith(item, '{')), array(body))"
    return parsed_df.selectExpr(
        "* EXCEPT (body, items)", f"posexplode({objects_sql}) AS (offset, line)"
    )


def _with_parsed_csv(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse each CSV `line` into a typed `record` struct, with the same rules at any length."""
    unquote_sql = rf"""IF(f RLIKE r'\A{_QUOTED_FIELD_PATTERN}',
                       replace(regexp_extract(f, r'{_QUOTED_FIELD_PATTERN}', 1), '""', '"'), f)"""
    quoted_split_sql = (
        rf"regexp_extract_all(',' || line, r',({_QUOTED_FIELD_PATTERN}|[^,]*+)', 1)"
    )
    tokens_sql = f"""IF(contains(line, '"'),
                   transform(slice({quoted_split_sql}, 1, {len(fields)}), f -> {unquote_sql}),
                   split(line, ',', {len(fields) + 1}))"""
    field_exprs = [
        f"{csv_cast_sql(f'get(texts, {index})', dtype)} AS {name}"
        for index, (name, dtype) in enumerate(fields.items())
    ]
    return lines.withColumn("texts", F.expr(tokens_sql)).withColumn(
        "record", F.expr(f"struct({', '.join(field_exprs)})")
    )


def _wrap_in_json_envelope(json_col: str) -> Column:
    """Wrap JSON text as the `value` of an object that ends with a `complete` sentinel field.

    Spark's parsers ignore any content after the first value. Two checks guard against this: the
    sentinel is reached only if a comma follows the value, and the text parses as a single-element
    array only if it has no such comma itself. Both pass only for exactly one complete JSON value.
    """
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), json_col, F.lit("]"))) == 1
    )
    return F.when(
        is_single_value,
        F.concat(F.lit('{"value":'), json_col, F.lit(',"complete":true}')),
    )


def _with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, dtype: str
) -> DataFrame:
    """Parse `json_col` as `dtype` into `output_col`; null unless it is one complete JSON value."""
    parsed = F.from_json(
        _wrap_in_json_envelope(json_col),
        f"value {dtype}, complete BOOLEAN",
        JSON_DIALECT,
    )
    return df.withColumn(output_col, parsed).withColumn(
        output_col, F.expr(f"IF({output_col}.complete, {output_col}.value, NULL)")
    )


def _json_type_sql(type_expr: str) -> str:
    """Return SQL that maps a variant's SQL type to its JSON type, or null for a missing value."""
    return f"""CASE substring_index({type_expr}, '<', 1)
                   WHEN 'VOID' THEN 'null'
                   WHEN 'STRING' THEN 'string'
                   WHEN 'BOOLEAN' THEN 'boolean'
                   WHEN 'OBJECT' THEN 'object'
                   WHEN 'ARRAY' THEN 'array'
                   ELSE IF({type_expr} IS NULL, NULL, 'number')
               END"""
