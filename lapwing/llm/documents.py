"""Shared Spark helpers for document keys, word tokenization and staging intermediate results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    octet_length,
    split,
    struct,
    transform,
)

from lapwing.functions.columns import (
    ColumnOrName,
    to_column,
    alias_columns,
    coalesce_zero,
)
from lapwing.sources.scratch import materialize

# A document is identified by its id and text. `variant` distinguishes texts that share an id.
DOCUMENT_KEY = ["doc_id", "variant"]

WHITESPACE_CHARS = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Return `DOCUMENT_KEY` and the input columns, nested in a `row` struct to avoid name clashes."""
    return docs.select(
        *alias_columns(
            doc_id=col("doc_id").cast("bigint"), variant=F.hash("text"), row=struct("*")
        )
    )


def unwrap_rows(df: DataFrame, **updates: ColumnOrName) -> DataFrame:
    """Restore the columns nested by `wrap_with_key`, replacing or appending those in `updates`."""
    row = col("row")
    for name in updates:
        row = row.withField(name, col(name))
    return (
        df.select("row", *alias_columns(**updates))
        .select(row.alias("row"))
        .select("row.*")
    )


def with_struct_fields(df: DataFrame, results: Column) -> DataFrame:
    """Append the fields of the `results` struct to `df`, replacing columns with the same name."""
    nested = df.select(*alias_columns(row=struct("*"), results=results))
    field_names = nested.schema["results"].dataType.names
    return unwrap_rows(nested, **{name: col("results")[name] for name in field_names})


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select the key and `text` of rows with a non-null id, since only those can be compared."""
    return (
        wrap_with_key(docs)
        .where("doc_id IS NOT NULL")
        .select(*DOCUMENT_KEY, "row.text")
    )


def deduplicate_by_document_key(df: DataFrame) -> DataFrame:
    """Keep one row per `DOCUMENT_KEY`. Spark drops most duplicates before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("variant")
    )
    return df.withColumn("_repeat", row_number).where("_repeat = 1").drop("_repeat")


def count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(coalesce_zero(F.sum(octet_length("text")))).first()[0]


def coalesce_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def words(text: ColumnOrName) -> Column:
    """Split `text` into words on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(coalesce_empty(text), f"[{WHITESPACE_CHARS}]+"), "")


def has_word(text: ColumnOrName) -> Column:
    return to_column(text).rlike(f"[^{WHITESPACE_CHARS}]")


def bind(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def stage_to_storage(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and immediately delete its upstream shuffle files.

    If left to the garbage collector, shuffle files from successive steps accumulate on local disks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
