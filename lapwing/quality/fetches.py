"""Landing layer audits: request outcomes and schema drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    from_json,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    schema_of_variant,
    when,
)

from lapwing.functions.columns import alias_columns, coalesce_zero, sum_if
from lapwing.functions.json import json_type
from lapwing.operators.frames import create_literal_df, union_all
from lapwing.operators.skew import with_group_totals
from lapwing.registry import job
from lapwing.sources.landing import (
    NOT_FOUND,
    OK,
    REQUEST_KEY,
    TOO_MANY_REQUESTS,
    get_latest_successful_responses,
    elements,
    read_landing,
)
from lapwing.sources.schemas import SESSION_RANGE_TABLES, RAW_TABLES, RECORD_FIELDS

MAX_ATTEMPTS = 5

# Maps each declared Spark type to the JSON type the API returns.
_JSON_TYPES = {
    "int": "number",
    "bigint": "number",
    "double": "number",
    "boolean": "boolean",
    "string": "string",
    "timestamp": "string",
}


@job
def fetch_outcome_audit(spark: SparkSession, source: str) -> DataFrame:
    """Classify each request's outcome under the retry policy and sum its wait time.

    A request is attempted up to five times on connection failures or rate limiting. It waits for
    the API's Retry-After delay if given, or else uses exponential backoff from one second.
    Any other response is terminal.
    """
    status = col("status")
    attempt = col("attempt")
    # Collapse out-of-range attempts into one null attempt, which is ignored but keeps the request.
    responses = read_landing(spark, source).withColumn(
        "attempt", when(attempt.between(1, MAX_ATTEMPTS), attempt)
    )
    attempts = responses.groupBy(*REQUEST_KEY, "attempt").agg(
        *(min_by(name, "response_id").alias(name) for name in ("status", "retry_after"))
    )
    terminal_attempt = F.min(when(status != TOO_MANY_REQUESTS, attempt))
    attempts = attempts.withColumn(
        "deciding", terminal_attempt.over(Window.partitionBy(*REQUEST_KEY))
    )

    is_retried = attempt < coalesce("deciding", lit(MAX_ATTEMPTS + 1))
    retry_after = when(status == TOO_MANY_REQUESTS, col("retry_after"))
    final_status = F.max(when(attempt == col("deciding"), status))
    outcome = (
        when(final_status.isNull(), "exhausted")
        .when(final_status == OK, "ok")
        .when(
            (final_status == NOT_FOUND) & col("endpoint").isin(SESSION_RANGE_TABLES),
            "empty",
        )
        .otherwise("failed")
    )
    return attempts.groupBy(*REQUEST_KEY).agg(
        *alias_columns(
            outcome=outcome,
            final_status=final_status,
            retries=count_if(is_retried).cast("int"),
            wait_seconds=sum_if(
                is_retried, coalesce(retry_after, F.pow(2, attempt - 1))
            ),
        )
    )


@job
def schema_drift_report(spark: SparkSession, source: str) -> DataFrame:
    """Detect fields that the API has added, no longer returns, or returns with a different type."""
    declared_fields = create_literal_df(
        spark,
        (
            {
                "endpoint": endpoint,
                "field_name": name,
                "expected": _JSON_TYPES[data_type],
            }
            for endpoint, fields in RECORD_FIELDS.items()
            for name, data_type in fields.items()
        ),
        "endpoint string, field_name string, expected string",
    )
    field_key = ["endpoint", "field_name"]
    # Each field has one row per observed JSON type, plus one if it is declared.
    field_types = union_all(
        [_count_json_fields(read_landing(spark, source)), declared_fields]
    ).withColumn("expected", F.max("expected").over(Window.partitionBy(*field_key)))
    is_non_null = col("found") != "null"
    fields = field_types.groupBy(*field_key, "expected").agg(
        *alias_columns(
            opened=F.sum("opened"),
            filled=sum_if(is_non_null, "seen"),
            mistyped=sum_if(is_non_null & (col("found") != col("expected")), "seen"),
        )
    )
    status = (
        when(isnull("expected"), "added")
        .when(col("filled") == 0, "missing")
        .when(col("mistyped") > 0, "retyped")
        .otherwise("ok")
    )
    return (
        with_group_totals(fields, ["endpoint"], records=coalesce_zero(F.sum("opened")))
        .where("field_name IS NOT NULL")
        .select(*field_key, "records", "filled", "mistyped", status.alias("status"))
    )


def _count_json_fields(landing: DataFrame) -> DataFrame:
    """Count each top-level field by JSON type, in total (`seen`) and in first position (`opened`).

    Each record counts once in `opened`: under its first field, or a null field name if it has none.
    """
    records = elements(get_latest_successful_responses(landing, RAW_TABLES), "endpoint")
    fields = posexplode_outer(from_json("element", "map<string, variant>"))
    return (
        records.select("endpoint", fields.alias("place", "field_name", "value"))
        .withColumn("value_schema", schema_of_variant(col("value")))
        .groupBy(
            "endpoint", "field_name", json_type(col("value_schema")).alias("found")
        )
        .agg(
            *alias_columns(
                seen=count("*"), opened=count_if(coalesce_zero("place") == 0)
            )
        )
    )
