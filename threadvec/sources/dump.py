"""Raw JSON dump lines: classification, typing and conversion to comment rows.

Every dump line is parsed into a variant, which never fails: a line that is
not exactly one JSON value becomes null.  Of repeated fields the last counts.  A line is good when it
is one JSON object whose ``id`` is a non-null string; otherwise it gets a
reason (``empty``, ``malformed``, ``not_object``, ``no_id``) and is set aside.

Good lines are typed against a declared schema: text fields are copied,
epoch seconds (numbers or numeric strings) become timestamps, or null outside
the years 1 to 9999, counts become int, ``edited`` keeps the JSON text of its value as written, and fields
outside the schema are kept in ``extra_fields`` as JSON text by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from threadvec.functions.json import one_json_value

DUMP_SCHEMA = StructType([
    StructField("dump_file", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("line", StringType(), False),
    StructField("received_at", TimestampType(), False),
])

TEXT_FIELDS = ["id", "author", "subreddit", "body", "parent_id", "link_id", "distinguished",
               "author_flair_text"]
TIME_FIELDS = ["created_utc", "retrieved_on"]
INT_FIELDS = ["score", "gilded", "controversiality"]
DECLARED_FIELDS = TEXT_FIELDS + TIME_FIELDS + INT_FIELDS + ["edited", "stickied"]

COMMENT_COLUMNS = [
    "id", "author", "subreddit", "body", "created_utc", "score", "parent_id", "link_id", "edited",
    "gilded", "controversiality", "distinguished", "stickied", "author_flair_text", "source_file",
    "retrieved_on",
]

# Epoch seconds of the years 1 to 9999; no timestamp lies outside.
FIRST_SECOND = -62_135_596_800
END_SECOND = 253_402_300_800

LINES_PER_TASK = 50_000

_NUMERIC_TYPE = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"


def field_type(v: Column, name: str) -> Column:
    """The variant type name of top-level field ``name`` (null when absent)."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def spread_lines(lines: DataFrame) -> DataFrame:
    """The lines dealt out evenly to tasks, whichever files and row groups they come from.

    Parsing takes far longer than reading, and the lines of one dump file or one arriving batch often lie
    together.  No task gets more than about ``LINES_PER_TASK``.
    """
    n = lines.count()
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(max(1, min(cores, n // 1000), -(-n // LINES_PER_TASK)))


def parsed(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``_v`` (the parsed variant or null) and ``reason`` (null for a good line)."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Taken out of a list, the value is parsed once, however often later filters and columns refer to it.
    with_v = (lines.withColumn("_parsed", one_json_value(F.col(line)))
              .select(*lines.columns, F.explode(F.array("_parsed")).alias("_v")))
    top = F.schema_of_variant(F.col("_v"))
    reason = (F.when(F.col(line).rlike(r"^\s*$"), F.lit("empty"))
              .when(F.col("_v").isNull(), F.lit("malformed"))
              .when(~top.startswith("OBJECT"), F.lit("not_object"))
              .when(F.coalesce(field_type(F.col("_v"), "id"), F.lit("")) != "STRING",
                    F.lit("no_id")))
    return with_v.withColumn("reason", reason)


def bad_lines(lines: DataFrame) -> DataFrame:
    """``(dump_file, line_no, reason, line)`` for every line that cannot become a comment."""
    return parsed(lines).where(F.col("reason").isNotNull()).select(
        "dump_file", "line_no", "reason", "line")


def raw_number_text(v: Column, line: Column, name: str) -> Column:
    """The number text of top-level field ``name`` exactly as written in the line.

    A key can only be preceded by ``{`` or ``,`` outside string values (inside
    strings quotes are escaped).  Nested objects may have the same key, so the
    text is the last one that equals the field's value.
    """
    pattern = r'[{,]\s*"' + name + r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)'
    value = F.try_variant_get(v, f"$.{name}", "double")
    written = F.filter(F.regexp_extract_all(line, F.lit(pattern), F.lit(1)), lambda t: t.try_cast("double") == value)
    return F.get(written, F.size(written) - 1)


def number(v: Column, name: str) -> Column:
    """Top-level field ``name`` if it is a number or a numeric string, else null."""
    t = field_type(v, name)
    return (F.when(t.rlike(_NUMERIC_TYPE), F.try_variant_get(v, f"$.{name}", "decimal(20,6)"))
            .when(t == "STRING", F.try_variant_get(v, f"$.{name}", "string").try_cast("decimal(20,6)")))


def epoch_time(v: Column, name: str) -> Column:
    """Top-level field ``name`` as a timestamp, or null if it is no number of seconds in the years 1 to 9999."""
    seconds = number(v, name)
    return F.when((seconds >= FIRST_SECOND) & (seconds < END_SECOND), F.timestamp_seconds(seconds))


def _edited(v: Column, line: Column) -> Column:
    t = field_type(v, "edited")
    return (F.when(t.isNull() | (t == "VOID"), F.lit(None).cast("string"))
            .when(t == "BOOLEAN", F.try_variant_get(v, "$.edited", "string"))
            .when(t.rlike(_NUMERIC_TYPE), raw_number_text(v, line, "edited"))
            .otherwise(F.to_json(F.try_variant_get(v, "$.edited", "variant"))))


def to_comments(good: DataFrame, keep_extra: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Comment rows from parsed good lines (``_v`` present, ``reason`` null).

    ``keep`` names columns of the lines to keep.
    """
    v = F.col("_v")
    cols = {name: F.try_variant_get(v, f"$.{name}", "string").alias(name) for name in TEXT_FIELDS}
    for name in TIME_FIELDS:
        cols[name] = epoch_time(v, name).alias(name)
    for name in INT_FIELDS:
        cols[name] = number(v, name).try_cast("int").alias(name)
    cols["edited"] = _edited(v, F.col("line")).alias("edited")
    cols["stickied"] = F.try_variant_get(v, "$.stickied", "boolean").alias("stickied")
    cols["source_file"] = F.col("dump_file").alias("source_file")
    out = [cols[c] for c in COMMENT_COLUMNS]
    if keep_extra:
        everything = F.from_json(F.col("line"), "map<string,string>")
        declared = F.array(*[F.lit(f) for f in DECLARED_FIELDS])
        extra = F.map_filter(everything, lambda k, _: ~F.array_contains(declared, k))
        out.append(extra.alias("extra_fields"))
    return good.select(*out, *keep)


def convert(lines: DataFrame, keep_extra: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Comment rows of the good lines, one per line, repeated lines included."""
    p = parsed(lines)
    return to_comments(p.where(F.col("reason").isNull()), keep_extra, keep)


def list_dump_files(lines: DataFrame) -> DataFrame:
    """``(dump_file, n_lines, n_bytes, first_received, last_received)`` per dump object."""
    return lines.groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("n_bytes"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def json_type_name(vtype: Column, raw: Column) -> Column:
    """JSON kind of a value from its variant type and its text as written."""
    return (F.when(vtype == "STRING", "string")
            .when(vtype == "BOOLEAN", "boolean")
            .when(vtype == "VOID", "null")
            .when(vtype.startswith("OBJECT"), "object")
            .when(vtype.startswith("ARRAY"), "array")
            .when(vtype.rlike(_NUMERIC_TYPE),
                  F.when(raw.rlike("[.eE]"), "number").otherwise("integer")))


def object_fields(lines: DataFrame) -> DataFrame:
    """``(dump_file, field, json_type)``: one row per top-level field of every JSON-object line.

    The variant gives each value's kind; for numbers, the field's text as
    the JSON reader copies it (integers stay integral, other numbers print
    with a point or an exponent) tells integers from other numbers.
    """
    p = parsed(lines).where(F.schema_of_variant("_v").startswith("OBJECT"))
    fields = F.try_variant_get(F.col("_v"), "$", "map<string,variant>")
    raw = F.from_json(F.col("line"), "map<string,string>")
    exploded = p.select("dump_file", raw.alias("_raw"), F.explode(fields).alias("field", "_value"))
    kind = json_type_name(F.schema_of_variant("_value"),
                          F.coalesce(F.element_at("_raw", F.col("field")), F.lit("")))
    return exploded.select("dump_file", "field", kind.alias("json_type"))


def schema_drift(lines: DataFrame) -> DataFrame:
    """``(dump_file, field, json_type, n_lines)``: field kinds per dump file."""
    return (object_fields(lines).groupBy("dump_file", "field", "json_type")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def infer_schema(lines: DataFrame) -> DataFrame:
    """``(field, sql_type, n_present)``: one widened type per top-level field over all lines.

    Integers alone give ``bigint``; numbers with at least one fraction or
    exponent give ``double``; booleans alone ``boolean``; strings, mixed
    kinds and all-null fields give ``string``.
    """
    f = object_fields(lines)
    nonnull = F.col("json_type") != "null"
    agg = f.groupBy("field").agg(
        F.count(F.when(nonnull, 1)).alias("n_present"),
        F.count(F.when(F.col("json_type") == "integer", 1)).alias("_int"),
        F.count(F.when(F.col("json_type") == "number", 1)).alias("_num"),
        F.count(F.when(F.col("json_type") == "boolean", 1)).alias("_bool"))
    n = F.col("n_present")
    sql_type = (F.when(n == 0, "string")
                .when(F.col("_int") == n, "bigint")
                .when(F.col("_int") + F.col("_num") == n, "double")
                .when(F.col("_bool") == n, "boolean")
                .otherwise("string"))
    return agg.select("field", sql_type.alias("sql_type"), "n_present")
