"""Campaign export lines: read, class, parse and write back as delimited text.

Every line is classed on its own, so the whole job is one narrow projection:

* ``blank``   – nothing but white space once a trailing carriage return is removed;
* ``header``  – its fields (split on comma or semicolon, trimmed, unquoted) are the
  13 declared column names, ignoring case;
* ``record``  – exactly 13 quote-aware comma-separated fields that all pass their rule;
* ``rejected`` – anything else, with the reason ``field_count``, ``bad_label`` or
  ``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions.partitions import spread_small_scan

# The declared campaign schema: names, in file order, and their types.
DECLARED_SCHEMA = [
    ("age", "int"),
    ("job", "string"),
    ("marital", "int"),
    ("education", "int"),
    ("housing", "string"),
    ("loan", "int"),
    ("duration", "int"),
    ("campaign", "int"),
    ("pdays", "int"),
    ("previous", "int"),
    ("emp.var.rate", "double"),
    ("nr.employed", "double"),
    ("subscribe", "int"),
]
LABEL = "subscribe"
LINE_SCHEMA = "line_id bigint, file_path string, file_modified timestamp, line_no bigint, value string"
META = ["line_id", "file_path", "line_no"]

# one quote-aware field and the comma before it (the line gets one in front, so that no
# match is empty, not even that of an empty first field): a double-quoted run ("" is an escaped quote) that ends at a
# comma or the end of the line, or else any run of non-commas
FIELD_PATTERN = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*+)'
QUOTED_PATTERN = r'\A"(?:[^"]|"")*+"\z'
INT_PATTERN = r"\A\s*([+-]?\d+)\s*\z"
DECIMAL_PATTERN = r"\A\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*\z"


def output_name(name: str) -> str:
    """Column name used in tables: dots become underscores (``emp.var.rate`` → ``emp_var_rate``)."""
    return name.replace(".", "_")


def declared_struct(names_with_dots: bool = True) -> T.StructType:
    kinds = {"int": T.IntegerType(), "string": T.StringType(), "double": T.DoubleType()}
    return T.StructType(
        [T.StructField(n if names_with_dots else output_name(n), kinds[t], True) for n, t in DECLARED_SCHEMA]
    )


def load_lines(spark: SparkSession, path: str) -> DataFrame:
    """The stored line table (one row per text line), read with its declared schema."""
    return spread_small_scan(spark.read.schema(LINE_SCHEMA).parquet(path))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All text files under ``folder``, one row per line, with the file's path below the folder.

    Only a line feed ends a line.  Paths are spelled as in the folder, not as in a URI.
    """
    files = spark.read.schema("value string").option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = folder.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    return files.select(F.substring_index(path, below, -1).alias("file_path"), "value")


def strip_line(value: Column) -> Column:
    """Remove one trailing carriage return and one leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(value, r"\r\z", ""), r"\A\x{FEFF}", "")


def _header_check(clean: Column) -> Column:
    names = F.array(*[F.lit(n) for n, _ in DECLARED_SCHEMA])
    parts = F.transform(
        F.split(clean, "[,;]", -1),
        lambda f: F.lower(F.regexp_replace(F.replace(F.regexp_replace(f, r"\A\s+|\s+\z", ""), F.lit('"'), F.lit("")), r"\A\s+|\s+\z", "")),
    )
    # cheap guard first: a header names the label column
    return F.lower(clean).contains(LABEL) & (parts == names)


def _unquote(field: Column) -> Column:
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(QUOTED_PATTERN), inner).otherwise(field)


def _int_value(field: Column) -> Column:
    return F.regexp_extract(field, INT_PATTERN, 1).try_cast("int")


def _decimal_value(field: Column) -> Column:
    return F.regexp_extract(field, DECIMAL_PATTERN, 1).try_cast("double")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the line's class, reason, field count and typed values (NULL unless valid).

    The work is staged in separate projections (fields, then values, then checks) so
    that no regular expression is evaluated twice per line.
    """
    base = list(lines.columns)
    staged = lines.withColumn("_clean", strip_line(F.col("value")))
    staged = staged.select(
        *base, "_clean", F.regexp_extract_all(F.concat(F.lit(","), "_clean"), F.lit(FIELD_PATTERN), 1).alias("_fields")
    )
    raw_cols = [f"_f{i}" for i in range(len(DECLARED_SCHEMA))]
    staged = staged.select(
        *base, "_clean", F.size("_fields").cast("int").alias("n_fields"),
        *[_unquote(F.try_element_at(F.col("_fields"), F.lit(i + 1))).alias(raw_cols[i])
          for i in range(len(DECLARED_SCHEMA))],
    )
    values, oks = [], []
    for i, (name, kind) in enumerate(DECLARED_SCHEMA):
        raw = F.col(raw_cols[i])
        if name in ("job", "housing"):
            value = raw
        elif kind == "int":
            value = _int_value(raw)
        else:
            value = _decimal_value(raw)
        values.append(value.alias(f"_v{i}"))
    staged = staged.select(*base, "_clean", "n_fields", *raw_cols, *values)
    for i, (name, kind) in enumerate(DECLARED_SCHEMA):
        v = F.col(f"_v{i}")
        if name == "job":
            ok = F.lit(True)
        elif name == "housing":
            ok = v.isin("0", "1")
        elif name == LABEL:
            ok = v.isin(0, 1)
        else:
            ok = v.isNotNull()
        oks.append((name, F.coalesce(ok, F.lit(False))))
    label_ok = dict(oks)[LABEL]
    values_ok = F.lit(True)
    for name, ok in oks:
        if name != LABEL:
            values_ok = values_ok & ok
    right_count = F.col("n_fields") == 13
    staged = staged.select(
        *base, "_clean", "n_fields", *[f"_v{i}" for i in range(len(DECLARED_SCHEMA))],
        (right_count & label_ok & values_ok).alias("_valid"),
        F.when(~right_count, "field_count").when(~label_ok, "bad_label").otherwise("bad_value").alias("_reason"),
    )
    kind = (
        F.when(F.col("_clean").rlike(r"\A\s*\z"), "blank")
        .when(_header_check(F.col("_clean")), "header")
        .when(F.col("_valid"), "record")
        .otherwise("rejected")
    )
    # Emitting the class through a one-element generator keeps later filters on it from
    # being pushed below this point, where they would repeat every regex above.
    staged = staged.select("*", F.explode(F.array(kind)).alias("kind"))
    return staged.select(
        *base, "kind", F.when(F.col("kind") == "rejected", F.col("_reason")).alias("reason"), "n_fields",
        *[F.when(F.col("_valid"), F.col(f"_v{i}")).cast(k).alias(output_name(n))
          for i, (n, k) in enumerate(DECLARED_SCHEMA)],
    )


def record_columns(with_job: bool = True) -> list[str]:
    return [output_name(n) for n, _ in DECLARED_SCHEMA if with_job or n != "job"]


def parse_records(lines: DataFrame) -> DataFrame:
    """Typed records of the valid lines; every other line is dropped."""
    return classify_lines(lines).filter(F.col("kind") == "record").select(*META, *record_columns())


def parse_keep(lines: DataFrame) -> DataFrame:
    """Lenient parse: every non-header, non-blank line; invalid ones keep their raw text."""
    classed = classify_lines(lines).filter(F.col("kind").isin("record", "rejected"))
    corrupt = F.when(F.col("kind") == "rejected", F.regexp_replace("value", r"\r\z", ""))
    return classed.select(*META, *record_columns(), corrupt.alias("corrupt_record"))


def parse_strict(lines: DataFrame) -> DataFrame:
    """Strict parse: evaluating the result fails on any rejected line, naming it."""
    classed = classify_lines(lines).filter(F.col("kind").isin("record", "rejected"))
    message = F.concat(
        F.lit("rejected campaign line "), F.col("file_path"), F.lit(":"), F.col("line_no").cast("string"),
        F.lit(" ("), F.col("reason"), F.lit(")"),
    )
    guard = F.when(F.col("kind") == "rejected", F.raise_error(message)).otherwise(F.lit(True)).cast("boolean")
    return classed.filter(guard).select(*META, *record_columns())


def quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected line as stored, with its reason and quote-aware field count."""
    return classify_lines(lines).filter(F.col("kind") == "rejected").select(
        *META, "value", "reason", "n_fields"
    )


def split_fields(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Cut each line at every separator, quotes being ordinary text, keeping empty fields."""
    import re

    fields = F.split(F.regexp_replace("value", r"\r\z", ""), re.escape(sep), -1)
    return lines.select("line_id", fields.alias("fields"), F.size(fields).cast("int").alias("n_fields"))


def _double_text(col: Column) -> Column:
    """Shortest round-trip decimal with a point, never exponent notation."""
    text = col.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(col.cast("decimal(38,18)").cast("string"), r"0+\z", ""), r"\.\z", ".0"
    )
    return F.when(text.contains("E") & (F.abs(col) < F.lit(1e20)), plain).otherwise(text)


def _csv_field(col: Column, kind: str, sep: str) -> Column:
    if kind == "string":
        needs_quotes = col.contains(sep) | col.contains('"')
        quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(needs_quotes, quoted).otherwise(col)
    elif kind == "double":
        text = _double_text(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def format_records(records: DataFrame, columns: list[tuple[str, str]] | None = None, sep: str = ",") -> DataFrame:
    """Turn records back into delimited lines (no header); NULL becomes an empty field."""
    columns = columns or [(output_name(n), t) for n, t in DECLARED_SCHEMA if n != "job"]
    parts = [_csv_field(F.col(n), t, sep) for n, t in columns]
    return records.select("line_id", F.concat_ws(sep, *parts).alias("line"))
