"""Read, validate and write CSV deliveries in the publisher's format.

Deliveries are read as text lines because ``spark.read.csv`` silently repairs malformed quoting
and does not preserve line numbers. Both matter here: invalid lines are returned to the
publisher, and deduplication keeps the first occurrence of a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    from_csv,
    inline,
    isnotnull,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)

from transfer_atlas.functions.numeric import finite_or_null
from transfer_atlas.operators.annual import has_annual_key
from transfer_atlas.operators.ordering import with_running_sums
from transfer_atlas.operators.skew import broadcast_if_small
from transfer_atlas.runtime import materialize
from transfer_atlas.settings import PUBLISHED_FIELDS, Programme
from transfer_atlas.sources import files
from transfer_atlas.sources.outputs import OutputFolder

OUTCOMES = ("skipped", "rejected", "other_category", "loaded")

# RFC 4180: quotes are doubled inside a quoted field, and spaces are part of the field.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Possessive quantifiers prevent backtracking, keeping matching linear on very long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Join key that identifies a file split across both passes over a delivery.
_SPLIT_KEY_COLUMNS = ["file_path", "file_block_start", "file_block_length", "task"]
# Covers 256 TB at Spark's default split size. Larger inputs fall back to a shuffle join.
_MAX_BROADCAST_SPLITS = 2_000_000


def _split_fields(line: Column) -> Column:
    """Split a line into raw fields, keeping quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    fields = regexp_extract_all(terminated_line, lit(rf"\G({_CSV_FIELD_PATTERN}),"))
    return when(terminated_line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},)++\z"), fields)


def _parse_header(first_line: Column) -> Column:
    """Return the column names in a file's first line, or null if fewer than two are known."""
    fields = _split_fields(ltrim(first_line, lit(_BYTE_ORDER_MARK)))
    names = transform(fields, lambda field: btrim(field, lit('" ')))
    return when(size(array_intersect(names, lit(list(PUBLISHED_FIELDS)))) > 1, names)


def _reorder_fields(column_order: Sequence[str]) -> Column:
    """Rebuild a line in the given order, or return null if ``fields`` do not match ``header``."""
    fields, header = col("fields"), col("header")
    ordered_fields = (
        (
            fields[array_position(header, name) - 1]
            if name in PUBLISHED_FIELDS
            else lit("")
        )
        for name in column_order
    )
    missing_fields = array_except(lit(list(PUBLISHED_FIELDS)), header)
    is_valid = (size(missing_fields) == 0) & (size(fields) == size(header))
    return when(is_valid, concat_ws(",", *ordered_fields))


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's offset from read order to line number, and its file's ``header``."""
    header_candidate_order = expr(
        "if(file_block_start = 0 AND raw_line != '', read_order, NULL)"
    )
    splits_df = lines_df.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        count("*").alias("size"),
        F.min("read_order").alias("first"),
        F.min(header_candidate_order).alias("header_order"),
        min_by("raw_line", header_candidate_order).alias("top"),
    )
    header = F.max(_parse_header(col("top"))).over(Window.partitionBy("file_path"))
    cumulative_df = with_running_sums(
        materialize(splits_df), _SPLIT_KEY_COLUMNS, {"reached": col("size")}
    )
    offset = expr("reached - size + 1 - first AS offset")
    return cumulative_df.select(
        *_SPLIT_KEY_COLUMNS, "header_order", offset, header.alias("header")
    )


def read_lines(
    spark: SparkSession, location: str, programme: Programme = Programme()
) -> DataFrame:
    """Read a CSV file or directory as ``line_no``, ``file_name``, ``raw_line`` and ``record``.

    Lines are numbered from 1 across files in path order, regardless of how Spark splits them. The
    first pass keeps only per-split line counts and per-file headers, to avoid storing or
    shuffling the lines themselves.

    Each file is parsed using its own header. ``record`` is the line with its fields reordered to
    ``programme.csv_header``, which is also the assumed order for headerless files. It is null if
    the line does not match its header, or the header is missing one of the six required fields.
    """
    lines_df = spark.read.text(location).select(
        *(f"_metadata.{field}" for field in ("file_name", *_SPLIT_KEY_COLUMNS[:-1])),
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("raw_line"),
    )
    offset = coalesce(
        "offset", raise_error("the delivery changed while it was being read")
    )
    header, line = col("header"), col("raw_line")
    needs_reorder = header != lit(list(programme.csv_header))
    is_first_line = col("read_order") == col("header_order")
    record = (
        when((header.isNotNull() & is_first_line) | (line == ""), "")
        .when(needs_reorder, _reorder_fields(programme.csv_header))
        .otherwise(line)
    )
    return (
        lines_df.join(
            broadcast_if_small(_compute_split_offsets(lines_df), _MAX_BROADCAST_SPLITS),
            _SPLIT_KEY_COLUMNS,
            "left",
        )
        .withColumn("fields", when(needs_reorder, _split_fields(line)))
        .withColumns({"line_no": col("read_order") + offset, "record": record})
        .select("line_no", "file_name", "raw_line", "record")
    )


def _expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns via a generator, so filter pushdown cannot re-evaluate it."""
    return inline(array(struct_col))


def _number(field: str, pattern: str, data_type: str) -> str:
    return (
        f"if(trim({field}) RLIKE r'{pattern}', try_cast({field} AS {data_type}), NULL)"
    )


def validate_lines(
    lines_df: DataFrame, programme: Programme = Programme()
) -> DataFrame:
    """Parse and validate each line, adding typed fields, ``outcome`` and a rejection ``reason``.

    The reason is the first failed check: 'bad_shape' (malformed quoting or wrong field count),
    'bad_key' (missing or invalid code, name or year) or 'bad_value' (not blank, NaN or a finite
    number). Headers and blank lines are skipped. Only rejected lines keep their ``raw_line``.
    If the ``record`` column from ``read_lines`` is present, it is validated instead of the raw
    line. Supports both batch and streaming DataFrames.
    """
    if "record" not in lines_df.columns:
        lines_df = lines_df.withColumn("record", coalesce("raw_line", lit("")))
    line = col("record")
    header = programme.csv_header
    header_prefix = f"{header[0]},"
    is_header = line.startswith(header_prefix) | line.startswith(
        _BYTE_ORDER_MARK + header_prefix
    )
    names = (
        name if name in PUBLISHED_FIELDS else f"unused_{i}"
        for i, name in enumerate(header)
    )
    schema = ", ".join(f"{name} string" for name in names)
    typed_struct_sql = f"""struct(
        {_number("co_mun", _INTEGER_PATTERN, "bigint")} AS territory_id,
        nullif(no_mun, '') AS territory_name,
        {_number("ano", _INTEGER_PATTERN, "int")} AS year,
        nullif(social_categoria, '') AS category,
        nullif(social_subcategoria, '') AS indicator,
        {_number("valor", _NUMBER_PATTERN, "double")} AS value
    )"""
    reason = (
        when(col("skipped"), None)
        .when(line.isNull(), "bad_shape")
        .when(
            ~line.rlike(
                rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(header) - 1}}}\z"
            ),
            "bad_shape",
        )
        .when(~has_annual_key(), "bad_key")
        .when(expr("value IS NULL AND trim(valor) NOT IN ('', 'NaN')"), "bad_value")
    )
    outcome = (
        when(col("skipped"), "skipped")
        .when(isnotnull("reason"), "rejected")
        .when(col("category") == programme.category, "loaded")
        .otherwise("other_category")
    )
    return (
        lines_df.select(
            "*",
            _expand_struct_once(
                from_csv(coalesce(line, lit("")), schema, _CSV_OPTIONS)
            ),
        )
        .select("*", _expand_struct_once(expr(typed_struct_sql)))
        .withColumns(
            {"value": finite_or_null(col("value")), "skipped": (line == "") | is_header}
        )
        .select("*", _expand_struct_once(struct(reason.alias("reason"))))
        .withColumn("raw_line", when(isnotnull("reason"), col("raw_line")))
        .select(
            *lines_df.columns,
            *PUBLISHED_FIELDS.values(),
            "reason",
            outcome.alias("outcome"),
        )
        .drop("record")
    )


def get_loaded_rows(validated_df: DataFrame) -> DataFrame:
    """Return the programme's valid rows as a long-format indicator table."""
    loaded_df = validated_df.filter(col("outcome") == "loaded")
    return loaded_df.select("line_no", *PUBLISHED_FIELDS.values())


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their reasons, for the publisher to correct."""
    rejected_df = validated_df.filter(col("outcome") == "rejected")
    return rejected_df.select("line_no", "file_name", "reason", "raw_line")


def count_outcomes_by_file(validated_df: DataFrame) -> DataFrame:
    """Count the lines in each file by validation outcome."""
    counts = [
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return validated_df.groupBy("file_name").agg(*counts)


def to_published_layout(indicators_df: DataFrame) -> DataFrame:
    """Project long-format indicator rows onto the publisher's six-column schema."""
    return indicators_df.select(
        *(
            col(internal_name).alias(name)
            for name, internal_name in PUBLISHED_FIELDS.items()
        )
    )


def write_delivery(indicators_df: DataFrame, outputs: OutputFolder) -> None:
    """Write long-format indicator rows to ``delivery`` as CSV files readable by ``read_lines``."""
    writer = files.get_overwrite_writer(to_published_layout(indicators_df)).options(
        **_CSV_OPTIONS
    )
    writer.csv(f"{outputs.root}/delivery", header=True, encoding="UTF-8")
