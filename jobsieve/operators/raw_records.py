"""Parse raw JSON from API pages or delivered files into rows with the twelve Bronze fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.instants import format_timestamp, utc_date
from jobsieve.functions.json_text import (
    exact_objects_in_array,
    field_types,
    objects_in_array,
    read_fields,
    read_string,
)
from jobsieve.functions.sharing import prevent_pushdown, bind_once
from jobsieve.functions.text import is_blank
from jobsieve.operators.grouping import keep_lowest, prefilter_by_key_hash
from jobsieve.schemas import BRONZE_FIELDS, POSTING_FIELDS
from jobsieve.settings import API_SOURCE


def flatten_pages(pages: DataFrame, source: str = API_SOURCE) -> DataFrame:
    """Flatten the ``body`` of accepted API pages into one row per record and add ingestion metadata.

    Company and location objects are replaced by their display name, and the last area of a location becomes
    the city. ``position`` is the record's index in its page and ``record`` is its raw JSON.
    """
    results = exact_objects_in_array(F.col("body"), "results")
    records = pages.select("*", F.posexplode(results).alias("position", "record")).drop(
        "body"
    )
    record = F.col("record")
    parsed_df = records.where(record.isNotNull()).withColumns(
        {
            "_flat": read_fields(record, POSTING_FIELDS),
            "_nested": read_fields(
                record, dict.fromkeys(("company", "location"), "map<string,string>")
            ),
        }
    )
    flat, nested = F.col("_flat"), F.col("_nested")

    def get_display_name(name: str) -> Column:
        return (
            F.when(nested[name].isNull(), flat[name])
            .when(
                F.map_contains_key(nested[name], "display_name"),
                nested[name]["display_name"],
            )
            .otherwise("")
        )

    areas = read_fields(flat["location"], {"area": "array<string>"})["area"]
    location_names = F.concat(
        F.array(get_display_name("location")), F.coalesce(areas, F.array())
    )
    return parsed_df.withColumns(
        {
            **{name: flat[name] for name in POSTING_FIELDS},
            "company": get_display_name("company"),
            "location": get_display_name("location"),
            "city": F.when(nested["location"].isNull(), flat["city"]).otherwise(
                F.element_at(location_names, -1)
            ),
            "_country": F.col("country"),
            "_source": F.lit(source),
            "_ingested_at": format_timestamp(F.col("started_at")),
        }
    ).drop("_flat", "_nested")


def parse_objects(objects: DataFrame, exact_numbers: bool = False) -> DataFrame:
    """Replace the ``content`` of each ``.json`` object with its parsed ``entries`` (null if corrupt).

    Blank objects and objects with other extensions, such as incomplete uploads, are filtered out.
    """
    content = F.col("content")
    json_files = objects.where(
        F.col("object_key").endswith(".json") & ~is_blank(content)
    )
    parse = exact_objects_in_array if exact_numbers else objects_in_array
    return json_files.withColumn("entries", parse(content)).drop("content")


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed objects into one row per record, with its JSON in ``record`` and its index in ``position``."""
    entries = parsed_df.select(
        "*", F.posexplode_outer("entries").alias("position", "record")
    )
    return entries.drop("entries").where(F.col("record").isNotNull())


def scan_records(parsed_df: DataFrame) -> DataFrame:
    """Return one typed row per record in the parsed objects, and one row of nulls per ``corrupt`` object."""
    corrupt_marker = F.array(F.lit(None).cast("string"))
    records = parsed_df.select(
        "object_key",
        F.explode(F.coalesce(F.array_compact("entries"), corrupt_marker)).alias(
            "record"
        ),
    )
    record = F.col("record")
    return records.select(
        "object_key",
        record.isNull().alias("corrupt"),
        F.inline(F.array(read_fields(record, BRONZE_FIELDS))),
    )


def schema_drift(parsed_df: DataFrame) -> DataFrame:
    """Report each source's fields and JSON types, when they were seen, and whether they match the Bronze schema."""
    fields = explode_records(parsed_df).select(
        F.substring_index("object_key", "/", 1).alias("source"),
        utc_date(F.col("modified_at")).alias("seen"),
        F.inline(field_types(F.col("record"))),
    )
    field = F.col("field")
    json_type = F.col("json_type")
    numeric_fields = [
        name for name, data_type in BRONZE_FIELDS.items() if data_type != "string"
    ]
    expected_type = F.when(field.isin(numeric_fields), "number").otherwise("string")
    status = (
        F.when(~field.isin(*BRONZE_FIELDS), "unknown_field")
        .when(json_type.isin(F.lit("null"), expected_type), "ok")
        .otherwise("wrong_type")
    )
    return fields.groupBy("source", "field", "json_type").agg(
        F.count("*").alias("records"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
        status.alias("status"),
    )


def find_records(parsed_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the full payload, file and position of the first raw record for each ``record_id`` in ``ids_df``."""
    record = F.col("record")

    def parse_id(text: Column) -> Column:
        # Only strings and integers are valid ids. Other JSON types can resemble one after conversion to a string.
        return F.when(text.rlike(r"\A-?[0-9]+\z"), text).otherwise(
            read_string(record, "id")
        )

    record_id = bind_once(read_fields(record, {"id": "string"})["id"], parse_id)
    keyed_df = explode_records(parsed_df).select(
        "object_key",
        "position",
        "record",
        prevent_pushdown(record_id).alias("record_id"),
    )
    deduped_df = keep_lowest(
        prefilter_by_key_hash(keyed_df, ids_df, ["record_id"]),
        ["record_id"],
        ["object_key", "position"],
    )
    return deduped_df.join(ids_df.distinct(), "record_id").select(
        "record_id",
        "object_key",
        "position",
        F.size(F.array_distinct(F.json_object_keys(record))).alias("field_count"),
        record.alias("payload"),
    )
