"""Parse raw landing lines (file_name, line_no, line) into feed rows by each file's header.

The parser is built from Spark expressions, so a file's lines are parsed in
parallel wherever they sit: each line is tokenized on its own, and the only
per-file state, the header, is one row per file joined back on file_name.

Field grammar: fields are separated by commas; a field wholly enclosed in
double quotes loses the quotes and may hold commas; any other quote is kept
as text.  A final carriage return is dropped.  Line 1 is a header when its
first field, without a byte-order mark and ignoring case, is the key column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scdflow.spec import CUSTOMER

# a field after its separating comma: a wholly quoted field, or any run of non-commas
_FIELD = r',("[^"]*"(?=,|\z)|[^,]*)'
_BOM = "\ufeff"  # byte-order mark


def _fields(line: Column) -> Column:
    """Raw fields of a line (quotes still on), trailing empty fields included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def _unquote(field: Column) -> Column:
    wrapped = field.rlike(r'^"[^"]*"\z')
    return F.when(wrapped, F.substring(field, 2, F.length(field) - 2)).otherwise(field)


def tokenize(lines: DataFrame) -> DataFrame:
    """Lines with the final CR removed and their raw fields."""
    text = F.regexp_replace("line", r"\r\z", "")
    return lines.select("file_name", "line_no", "line", text.alias("_text")) \
        .withColumn("_raw", _fields(F.col("_text")))


def headers(tokens: DataFrame, key: str = CUSTOMER.key) -> DataFrame:
    """One row per file: its header names (lower-cased, BOM dropped) or NULL when headerless."""
    first = tokens.filter(F.col("line_no") == 1)
    names = F.transform("_raw", lambda f: F.lower(_unquote(F.regexp_replace(f, "^" + _BOM, ""))))
    return first.select("file_name", names.alias("_names")).select(
        "file_name", F.when(F.col("_names")[0] == key, F.col("_names")).alias("header"))


def split_lines(lines: DataFrame, key: str = CUSTOMER.key) -> DataFrame:
    """Data lines with their fields (unquoted), header and the malformed-line facts."""
    tokens = tokenize(lines)
    hdr = headers(tokens, key)
    data = tokens.join(hdr, "file_name", "left").filter(
        ~((F.col("line_no") == 1) & F.col("header").isNotNull()) & (F.col("_text") != ""))
    return data.withColumn("fields", F.transform("_raw", _unquote)).withColumn(
        "_unbalanced", F.exists("_raw", lambda f: f.contains('"') & ~f.rlike(r'^"[^"]*"\z')))


def project(data: DataFrame, columns: tuple[str, ...], default_order: tuple[str, ...]) -> DataFrame:
    """Map fields to ``columns`` by header name (or ``default_order`` when headerless)."""
    default = F.array(*[F.lit(c) for c in default_order])
    names = F.coalesce(F.col("header"), default)
    out = []
    for c in columns:
        pos = F.array_position(names, F.lit(c))
        value = F.when((pos > 0) & (pos <= F.size("fields")), F.element_at("fields", pos.cast("int")))
        out.append(F.nullif(value, F.lit("")).alias(c))
    return data.select("file_name", "line_no", *out)


def csv_scan(lines: DataFrame, columns: tuple[str, ...] = CUSTOMER.columns) -> DataFrame:
    """Feed rows of every non-empty data line, permissively parsed by the file's header."""
    return project(split_lines(lines, columns[0]), columns, columns)


def malformed(lines: DataFrame, columns: tuple[str, ...] = CUSTOMER.columns) -> DataFrame:
    """Data lines with a stray quote or a field count other than their header's."""
    data = split_lines(lines, columns[0])
    expected = F.when(F.col("header").isNull(), len(columns)).otherwise(F.size("header"))
    reason = (F.when(F.col("_unbalanced"), F.lit("UNBALANCED_QUOTE"))
              .when(F.size("fields") != expected, F.lit("FIELD_COUNT")))
    return data.select("file_name", "line_no", "line", F.size("fields").alias("field_count"),
                       expected.cast("int").alias("expected_count"), reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def header_names(lines: DataFrame, key: str = CUSTOMER.key) -> list[str]:
    """Distinct header names across files (one small aggregate over the header lines)."""
    hdr = headers(tokenize(lines.filter(F.col("line_no") == 1)), key)
    rows = hdr.select(F.explode("header").alias("n")).distinct().collect()
    return sorted(r["n"] for r in rows)


def drift_scan(lines: DataFrame, columns: tuple[str, ...] = CUSTOMER.columns) -> DataFrame:
    """Like :func:`csv_scan`, keeping every header column: extra names are appended."""
    extra = [n for n in header_names(lines, columns[0]) if n not in columns and n != ""]
    return project(split_lines(lines, columns[0]), tuple(columns) + tuple(extra), columns)


def schema_check(lines: DataFrame, columns: tuple[str, ...] = CUSTOMER.columns,
                 date_column: str = "load_date") -> DataFrame:
    """Per file and column: OK, MOVED, MISSING, UNEXPECTED or NO_HEADER, and unreadable dates."""
    from scdflow.functions import strict_iso_date
    tokens = tokenize(lines)
    hdr = headers(tokens, columns[0])
    files = lines.select("file_name").distinct().join(hdr, "file_name", "left")
    rows = csv_scan(lines, columns)
    bad = rows.filter(F.col(date_column).isNotNull() & strict_iso_date(date_column).isNull()) \
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("_bad"))
    expected = F.array(*[F.lit(c) for c in columns])
    entries = F.when(F.col("header").isNull(), F.transform(
        expected, lambda c, i: F.struct(c.alias("column_name"), F.lit(None).cast("int").alias("position"),
                                        F.lit("NO_HEADER").alias("status"))
    )).otherwise(F.concat(
        F.transform(expected, lambda c, i: F.struct(
            c.alias("column_name"),
            F.when(F.array_position("header", c) > 0, F.array_position("header", c).cast("int"))
            .alias("position"),
            F.when(F.array_position("header", c) == i + 1, F.lit("OK"))
            .when(F.array_position("header", c) > 0, F.lit("MOVED"))
            .otherwise(F.lit("MISSING")).alias("status"))),
        F.transform(F.filter(F.transform("header", lambda h, i: F.struct(h.alias("h"), (i + 1).alias("p"))),
                             lambda s: ~F.array_contains(expected, s["h"])),
                    lambda s: F.struct(s["h"].alias("column_name"), s["p"].cast("int").alias("position"),
                                       F.lit("UNEXPECTED").alias("status")))))
    out = files.select("file_name", F.explode(entries).alias("e")).select("file_name", "e.*")
    out = out.join(bad, "file_name", "left")
    bad_values = (F.when(F.col("status").isin("MISSING", "UNEXPECTED"), F.lit(None))
                  .when(F.col("column_name") == date_column, F.coalesce(F.col("_bad"), F.lit(0)))
                  .otherwise(F.lit(0)).cast("long"))
    return out.select("file_name", "column_name", "position", "status", bad_values.alias("bad_values"))
