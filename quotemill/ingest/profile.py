"""Profile the fields and types in landed documents to detect schema drift from the provider."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    first,
    isnotnull,
    lit,
    regexp_replace,
    schema_of_variant,
    sha2,
    stack,
    substring_index,
    try_element_at,
    when,
)

from quotemill.functions.documents import with_json_object
from quotemill.ingest.answers import HTTP_OK
from quotemill.sources.schemas import DOCUMENT_FIELDS, PATH_SEPARATOR
from quotemill.sources.scratch import materialize

LEVELS_PER_PASS = 4

# Maps Spark variant type names to JSON types. Any type not listed is numeric.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
# Matches a decimal's precision and scale. Quoted keys may contain the same pattern, so they are captured and kept.
_DECIMAL_SIZE = r"(`[^`]*`)|\([0-9]+,[0-9]+\)"


def schema_profile(responses: DataFrame) -> DataFrame:
    """Count documents by path and JSON type, and flag the paths that the load reads.

    Documents with the same schema have the same paths, so they are counted by schema and only one sample of each
    is traversed. Objects are flattened to any depth; arrays are treated as leaves.
    """
    root_cols = {"path": lit(None).cast("string"), "json_type": lit("object")}
    pending_objects = _count_by_schema(responses).withColumns(root_cols)
    leaves = []
    while not leaves or not pending_objects.isEmpty():
        for _ in range(LEVELS_PER_PASS):
            pending_objects = _explode_objects(pending_objects)
        flattened = materialize(pending_objects)
        leaves.append(flattened.filter(col("json_type") != "object").drop("value"))
        pending_objects = flattened.filter(col("json_type") == "object")
    # A key containing the separator can collide with a nested path, so deduplicate to count each document once.
    return (
        reduce(DataFrame.unionByName, leaves)
        .distinct()
        .groupBy("path", "json_type")
        .agg(F.sum("n_documents").alias("n_documents"))
        .withColumn("is_loaded", col("path").isin(*DOCUMENT_FIELDS))
    )


def _count_by_schema(responses: DataFrame) -> DataFrame:
    """Count distinct responses per document schema, keeping one sample document as `value`."""
    documents = with_json_object(
        responses.filter(col("http_status") == HTTP_OK), col("body"), "document"
    )
    schema_hash = sha2(
        regexp_replace(schema_of_variant("document"), _DECIMAL_SIZE, "$1"), 256
    )
    # Emit the response id and the document as separate rows, so each task shuffles only one document per schema.
    stacked = stack(lit(2), "response_id", lit(None), lit(None), "document")
    return (
        documents.filter(isnotnull("document"))
        .withColumn("shape", schema_hash)
        .select("shape", stacked.alias("answer", "value"))
        .groupBy("shape", "answer")
        .agg(first("value").alias("value"))
        .groupBy("shape")
        .agg(
            count("answer").alias("n_documents"),
            first("value", ignorenulls=True).alias("value"),
        )
    )


def _explode_objects(nodes: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per member, passing other values through."""
    is_object = col("json_type") == "object"
    members = when(is_object, col("value").cast("map<string, variant>"))
    return (
        nodes.withColumn("members", members.otherwise(create_map(lit(""), "value")))
        .select(
            "shape",
            "n_documents",
            "path",
            "json_type",
            explode("members").alias("key", "value"),
        )
        .select(
            "shape",
            "n_documents",
            concat_ws(PATH_SEPARATOR, "path", when(is_object, col("key"))).alias(
                "path"
            ),
            _json_type(col("value")).alias("json_type"),
            "value",
        )
    )


def _json_type(value: Column) -> Column:
    spark_type = coalesce(
        substring_index(schema_of_variant(value), "<", 1), lit("VOID")
    )
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    return coalesce(try_element_at(type_map, spark_type), lit("number"))
