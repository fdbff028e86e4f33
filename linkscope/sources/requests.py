"""Case requests: one JSON object per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_string_field(doc: Column, name: str) -> Column:
    """The field's value when it is a JSON string, else NULL (numbers, objects,
    nulls and absent fields alike)."""
    path = "$['" + name.replace("'", "\\'") + "']"
    sub = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(sub) == "STRING", F.try_variant_get(doc, path, "string"))


def is_one_object(body: Column) -> Column:
    """Whether a text is one JSON object and nothing else but white space.

    The parser stops after the first value, so the text is also parsed inside
    brackets and inside an object, where anything after it is an error.
    """
    inside = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return (F.schema_of_variant(F.try_parse_json(body)).startswith("OBJECT") & field.isNotNull()
            & inside.isNotNull() & F.try_variant_get(inside, "$[1]", "variant").isNull())


def parse_requests(lines: DataFrame, body: str = "body", case_field: str = "guid",
                   id_field: str = "sfz", phone_field: str = "tel",
                   keep=("line_no", "received_at")) -> DataFrame:
    """Parse request lines into case_id, id_number and phone.

    A body must be one JSON object, white space around it allowed.  String
    fields are kept exactly as written; anything else reads as NULL.  Lines that
    are not a JSON object, or lack a string case id, are skipped.
    Output: the first ``keep`` column, case_id, id_number, phone, then the
    other ``keep`` columns (by default line_no, ..., received_at).
    """
    doc = F.try_parse_json(F.col(body))
    keep = list(keep)
    parsed = lines.select(
        *keep,
        is_one_object(F.col(body)).alias("_obj"),
        json_string_field(doc, case_field).alias("case_id"),
        json_string_field(doc, id_field).alias("id_number"),
        json_string_field(doc, phone_field).alias("phone"),
    )
    good = parsed.filter(F.col("_obj") & F.col("case_id").isNotNull())
    return good.select(*keep[:1], "case_id", "id_number", "phone", *keep[1:])


def skipped_requests(lines: DataFrame, body: str = "body", case_field: str = "guid") -> DataFrame:
    """Lines that ``parse_requests`` skips, for reporting with a run."""
    doc = F.try_parse_json(F.col(body))
    ok = is_one_object(F.col(body)) & json_string_field(doc, case_field).isNotNull()
    return lines.filter(~F.coalesce(ok, F.lit(False)))


def read_requests(spark, paths, case_field: str = "guid", id_field: str = "sfz",
                  phone_field: str = "tel") -> DataFrame:
    """Parse JSON request files (one object per line) with the given field
    names.  Output: line_no (position-derived, unique), case_id, id_number,
    phone; unusable lines are skipped."""
    lines = spark.read.text(paths).withColumnRenamed("value", "body") \
        .withColumn("line_no", F.monotonically_increasing_id())
    return parse_requests(lines, "body", case_field, id_field, phone_field, keep=("line_no",))
