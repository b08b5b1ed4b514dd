"""Ingestion of raw CSV ticket exports, one table row per CSV record.

Each export is a CSV file stored line by line (``export_id, line_no, line``); line 0 is
the header, and a record's quoted field may hold commas, doubled quotes and newlines.
Columns bind by header name, so files may order them freely and carry extra ones.

Parsing stays in the JVM: a CSV field pattern splits each record with
``regexp_extract_all`` and unquotes fields with ``transform``; each file's header is
reduced to the positions of the needed columns and joined to its records by
``export_id`` (one header row per file; a very large file is a skewed key that
adaptive execution splits).  A record is accepted or quarantined with a reason:

* ``missing_column``: the file's header lacks a needed column (every record of it);
* ``field_count``: the record has another number of fields than the header;
* ``bad_value``: ``ticket_id`` is missing, or a non-null numeric field does not parse
  (ids, ``urgency_level`` and ``opening_month`` must be whole numbers; the flag accepts
  ``0, 1, 0.0, 1.0, True, False``).

Empty fields and the tokens ``NA, N/A, NaN, None, null`` are missing values.  Text is
kept exactly as written; a missing contractor stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header name in the export -> column name in the typed ticket table, in output order.
EXPORT_COLUMNS = {
    "ticket_id": "ticket_id",
    "ID_Building": "building_id",
    "Urgency": "urgency",
    "urgency_level": "urgency_level",
    "macro_category": "macro_category",
    "Management": "management",
    "SLA_hours": "sla_hours",
    "opening_month": "opening_month",
    "month_sin": "month_sin",
    "month_cos": "month_cos",
    "dow_sin": "dow_sin",
    "dow_cos": "dow_cos",
    "hour_sin": "hour_sin",
    "hour_cos": "hour_cos",
    "delay_hours": "delay_hours",
    "is_delayed": "is_delayed",
}
NEEDED_COLUMNS = tuple(EXPORT_COLUMNS)

# Field texts that stand for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "None", "null")

# Spellings of the breach flag and their values.
FLAG_VALUES = {"0": 0, "1": 1, "0.0": 0, "1.0": 1, "False": 0, "True": 1}

WHOLE_COLUMNS = {"ticket_id": "bigint", "ID_Building": "bigint", "urgency_level": "int", "opening_month": "int"}
DECIMAL_COLUMNS = (
    "SLA_hours", "month_sin", "month_cos", "dow_sin", "dow_cos", "hour_sin", "hour_cos", "delay_hours",
)

# One CSV field after its leading comma: a quoted field with doubled quotes, or a run
# without commas.  Records get a comma prefixed, so every match consumes its comma and no
# empty field is skipped; the quoted form is an unrolled, possessive loop, so a long
# quoted field is matched without backtracking or deep recursion in Java's regex engine.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_WHOLE_PATTERN = r"^[+-]?[0-9]+$"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def csv_fields(line: str | Column) -> Column:
    """The fields of one CSV record, with quoted fields unquoted.

    None if text follows a closing quote: such a record isn't CSV, and no part of it may vanish.
    """
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = f.substr(F.lit(2), F.length(f) - F.lit(2))
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    whole = F.length(F.array_join(raw, ",")) == F.length(c)
    return F.when(whole, F.transform(raw, unquote)).otherwise(F.array().cast("array<string>"))


def missing_as_null(raw: Column) -> Column:
    """The field text, or null when it is empty or a missing-value token."""
    return F.when(raw.isNull() | raw.isin(list(MISSING_TOKENS)), F.lit(None).cast("string")).otherwise(raw)


def _parses(value: Column, pattern: str) -> Column:
    return value.isNull() | value.rlike(pattern)


def values_parse(values: dict[str, Column], needs_id: bool = True) -> Column:
    """True when a record's needed fields (text, missing already null) all parse."""
    flag_ok = values["is_delayed"].isNull() | values["is_delayed"].isin(list(FLAG_VALUES))
    parse_ok = flag_ok & values["ticket_id"].isNotNull() if needs_id else flag_ok
    for name in WHOLE_COLUMNS:
        parse_ok = parse_ok & _parses(values[name], _WHOLE_PATTERN) & (
            values[name].isNull() | values[name].try_cast(WHOLE_COLUMNS[name]).isNotNull()
        )
    for name in DECIMAL_COLUMNS:
        parse_ok = parse_ok & _parses(values[name], _DECIMAL_PATTERN)
    return parse_ok


def typed_columns(values: dict[str, Column]) -> dict[str, Column]:
    """The typed ticket columns, by output name, from a record's needed fields."""
    return {
        "ticket_id": values["ticket_id"].try_cast("bigint"),
        "building_id": values["ID_Building"].try_cast("bigint"),
        "urgency": values["Urgency"],
        "urgency_level": values["urgency_level"].try_cast("int"),
        "macro_category": values["macro_category"],
        "management": values["Management"],
        "sla_hours": values["SLA_hours"].try_cast("double"),
        "opening_month": values["opening_month"].try_cast("int"),
        **{EXPORT_COLUMNS[n]: values[n].try_cast("double") for n in DECIMAL_COLUMNS if n != "SLA_hours"},
        "is_delayed": F.try_element_at(
            F.create_map(*[x for k, v in FLAG_VALUES.items() for x in (F.lit(k), F.lit(v))]), values["is_delayed"]
        ).cast("int"),
    }


def parse_export_lines(export_lines: DataFrame) -> DataFrame:
    """Every non-header record with its typed columns and ``reason`` (null when accepted)."""
    lines = export_lines
    headers = lines.where(F.col("line_no") == 0).select("export_id", csv_fields("line").alias("header"))
    positions = headers.select(
        "export_id",
        F.size("header").alias("header_columns"),
        *[F.array_position("header", name).cast("int").alias(f"_pos_{name}") for name in NEEDED_COLUMNS],
    )
    records = lines.where(F.col("line_no") > 0).select("export_id", "line_no", "line", csv_fields("line").alias("_f"))
    joined = records.join(positions, "export_id", "left")
    missing_column = F.coalesce(
        F.greatest(*[F.coalesce(F.col(f"_pos_{n}"), F.lit(0)) == 0 for n in NEEDED_COLUMNS]), F.lit(True)
    )
    # Each field's text is extracted once into its own column; the checks and casts then
    # read those columns instead of repeating the extraction in every expression.
    fields = joined.select(
        "export_id",
        "line_no",
        "line",
        missing_column.alias("_missing_column"),
        (F.size("_f") != F.col("header_columns")).alias("_bad_count"),
        *[
            missing_as_null(F.when(F.col(f"_pos_{n}") > 0, F.try_element_at("_f", F.col(f"_pos_{n}")))).alias(f"_v{i}")
            for i, n in enumerate(NEEDED_COLUMNS)
        ],
    )
    values = {n: F.col(f"_v{i}") for i, n in enumerate(NEEDED_COLUMNS)}
    reason = (
        F.when(F.col("_missing_column"), F.lit("missing_column"))
        .when(F.coalesce(F.col("_bad_count"), F.lit(True)), F.lit("field_count"))
        .when(~values_parse(values), F.lit("bad_value"))
    )
    typed = typed_columns(values)
    return fields.select(
        F.col("export_id").cast("bigint").alias("export_id"),
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        reason.alias("reason"),
        *[typed[EXPORT_COLUMNS[n]].alias(EXPORT_COLUMNS[n]) for n in NEEDED_COLUMNS],
    )


ACCEPTED_COLUMNS = ("export_id", "line_no") + tuple(EXPORT_COLUMNS.values())


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Accepted records as a typed ticket table."""
    return parsed.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """Rejected records, verbatim, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("export_id", "line_no", "reason", "line")


def export_file_validation(export_lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per export file: header width, missing and extra columns, record counts and status."""
    needed = F.array(*[F.lit(n) for n in NEEDED_COLUMNS])
    headers = export_lines.where(F.col("line_no") == 0).groupBy(F.col("export_id").cast("bigint").alias("export_id")).agg(F.max("line").alias("line"))
    counts = parsed.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.array_sort(F.filter(needed, lambda n: ~F.array_contains(header, n)))
    return (
        headers.withColumn("header", csv_fields("line"))
        .join(counts, "export_id", "full")  # a file may lack its header, or hold nothing else
        .select(
            "export_id",
            F.size(header).cast("int").alias("header_columns"),
            missing.alias("missing_columns"),
            F.array_sort(F.array_distinct(F.filter(header, lambda h: ~F.array_contains(needed, h)))).alias("extra_columns"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
            F.when(F.size(missing) > 0, "rejected").otherwise("loaded").alias("status"),
        )
    )
