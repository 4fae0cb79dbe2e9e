"""Landing table: one row per timing API response, with the body stored as a JSON string."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from lapwing.functions.json import (
    parse_array_elements,
    is_array,
    parse_untyped_records,
    cast_field,
)
from lapwing.operators.skew import is_small
from lapwing.sources.raw import read_table
from lapwing.sources.schemas import RECORD_FIELDS, SOURCE_SCHEMAS
from lapwing.sources.scratch import materialize

LANDING_TABLE = "api_responses"

OK = 200
NOT_FOUND = 404
TOO_MANY_REQUESTS = 429

REQUEST_KEY = ["endpoint", "request_id"]


def read_landing(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, LANDING_TABLE)


def get_latest_successful_responses(
    responses: DataFrame, endpoints: Sequence[str]
) -> DataFrame:
    """Return the latest successful response per request. Only IDs are aggregated, not bodies."""
    successful = responses.where(
        col("endpoint").isin(*endpoints) & (col("status") == OK)
    )
    latest_ids = successful.groupBy(*REQUEST_KEY).agg(
        F.max("response_id").alias("response_id")
    )
    if is_small(responses):
        # Repartition: JSON compresses so well that a file too small to split is slow to parse.
        num_partitions = responses.sparkSession.sparkContext.defaultParallelism
        return successful.repartition(num_partitions, "response_id").join(
            latest_ids, "response_id", "left_semi"
        )
    # Few responses are superseded. Materializing their IDs gives Spark the size statistics it
    # needs to broadcast them instead of shuffling the bodies.
    superseded_ids = successful.select("response_id").join(
        latest_ids, "response_id", "left_anti"
    )
    return successful.join(materialize(superseded_ids), "response_id", "left_anti")


def elements(responses: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each parseable body into one row per element: 1-based `position` and JSON string."""
    exploded = posexplode(parse_array_elements(col("body"))).alias("index", "element")
    return responses.select(*passthrough_columns, exploded).select(
        *passthrough_columns, (col("index") + 1).alias("position"), "element"
    )


def parse_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Parse responses into one row per record, with the endpoint's fields and lineage columns.

    A response with no records produces one row with a null `position`. If its body is malformed,
    that row holds the full response in `unreadable`.
    """
    fields = RECORD_FIELDS[endpoint]
    malformed_response = when(isnull("records"), struct(*SOURCE_SCHEMAS[LANDING_TABLE]))
    return (
        responses.withColumn("records", parse_untyped_records(col("body"), fields))
        .withColumn("unreadable", malformed_response)
        .select("*", posexplode_outer("records").alias("index", "record"))
        .select(
            "request_id",
            "response_id",
            (col("index") + 1).alias("position"),
            *(
                cast_field(f"record.{name}", dtype).alias(name)
                for name, dtype in fields.items()
            ),
            col("received_at").alias("loaded_at"),
            "unreadable",
        )
    )


def get_malformed_responses(responses: DataFrame) -> DataFrame:
    """Return responses whose body is missing, truncated, or not a JSON array."""
    return responses.where(~is_array(col("body")))
