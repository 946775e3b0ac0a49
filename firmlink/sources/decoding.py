"""Decode JSON arrays into typed records, for both files and messages.

The input must have `topic` and `payload` columns; all other columns are passed through. Files are
parsed in `strict` mode, while messages may contain unescaped control characters in strings.
"""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.functions import json_text
from firmlink.functions.dates import is_invalid_date
from firmlink.model import Entity, TopicMapping
from firmlink.operators.rows import with_column_once


def split_arrays(df: DataFrame, strict: bool = False) -> DataFrame:
    """Split the payload into JSON strings in `elements`; null if it is not a single array."""
    return with_column_once(_with_text(df), "elements", _parse_elements(strict)).drop(
        "text"
    )


def parse_arrays(
    df: DataFrame, mapping: TopicMapping, strict: bool = False
) -> DataFrame:
    """Parse each payload using its topic's schema, without exploding it.

    Adds `text`; `arrays`, with a record array per label and only the topic's array populated;
    `element_count`; and `problem`, which is unknown_topic, invalid_json, not_array or null.
    """
    topic = F.col("topic")
    arrays = (
        F.when(topic == e.topic, _records(e, strict)).alias(e.label) for e in mapping
    )
    element_count = F.coalesce(
        *(F.array_size(entity_array(entity)) for entity in mapping)
    )
    parse_error = (
        F.when(element_count.isNotNull(), None)
        .when(~topic.isin(mapping.topics), "unknown_topic")
        .when(json_text.is_json(F.col("text"), strict), "not_array")
        .otherwise("invalid_json")
    )
    parsed_df = with_column_once(_with_text(df), "arrays", F.struct(*arrays))
    return parsed_df.withColumns(
        {"element_count": element_count, "problem": parse_error}
    )


def entity_array(entity: Entity) -> Column:
    """Return the entity's record array from `parse_arrays` output; null for other topics."""
    return F.col(f"arrays.`{entity.label}`")


def decode(
    df: DataFrame,
    mapping: TopicMapping,
    strict: bool = False,
    refuse_empty: bool = False,
    keep_raw: bool = False,
) -> DataFrame:
    """Decode every topic with its own schema in a single pass, retaining rejected rows.

    Returns one row per array element, or a single row with `element_no` -1 if the whole payload is
    rejected. `record` has a struct per label, with only the topic's struct populated. Rejected rows
    have a `reason` and, with `keep_raw`, their bytes in `raw`. An empty array produces no rows,
    unless `refuse_empty` is set, in which case the payload is rejected.
    """
    passthrough = [name for name in df.columns if name != "payload"]
    parse_error = F.col("problem")
    if refuse_empty:
        parse_error = F.when(F.col("element_count") == 0, "empty").otherwise(
            parse_error
        )
    arrays = {entity.label: entity_array(entity) for entity in mapping}
    data_columns = ["record"]
    if keep_raw:
        arrays["_raw"] = F.when(
            reduce(or_, map(_has_reject, mapping)), _parse_elements(strict)
        )
        raw = F.expr(
            "if(reason IS NULL, NULL, coalesce(payload, binary(record._raw))) AS raw"
        )
        data_columns = [F.col("record").dropFields("_raw").alias("record"), raw]

    records = F.arrays_zip(
        *(F.coalesce(a, F.array()).alias(name) for name, a in arrays.items())
    )
    failed_payload = F.when(parse_error.isNotNull(), F.col("payload").cast("binary"))
    errors = (
        F.when(has_record(e), reject_reason(e, F.col("record")[e.label]))
        for e in mapping
    )
    reason = F.coalesce("problem", F.when(~has_record(*mapping), "not_object"), *errors)
    return (
        parse_arrays(df, mapping, strict)
        .withColumns(
            {"problem": parse_error, "payload": failed_payload, "records": records}
        )
        .select(
            *passthrough,
            "problem",
            "payload",
            F.posexplode_outer("records").alias("at", "record"),
        )
        .where("problem IS NOT NULL OR at IS NOT NULL")
        .withColumn("reason", reason)
        .select(
            *passthrough,
            F.expr("coalesce(at, -1) AS element_no"),
            "reason",
            *data_columns,
        )
    )


def reject_reason(entity: Entity, record: Column | None = None) -> Column:
    """Return a typed record's rejection reason: null_key, bad_<date field>, or null if valid.

    Fields are read from the `record` struct if given, otherwise from top-level columns.
    """
    get_field = F.col if record is None else record.getField
    null_checks = [get_field(name).isNull() for name in (*entity.key, *entity.required)]
    reason = F.when(reduce(or_, null_checks), "null_key")
    for name in entity.checked_dates:
        reason = reason.when(is_invalid_date(get_field(name)), f"bad_{name}")
    return reason


def record_columns(*entities: Entity) -> list[Column]:
    """Flatten the records from `decode` into columns; fields of other entities are null."""
    columns_by_field: dict[str, list[Column]] = {}
    for entity in entities:
        for name in entity.fields:
            columns_by_field.setdefault(name, []).append(
                F.col(f"record.`{entity.label}`.`{name}`")
            )
    return [
        F.coalesce(*columns).alias(name) for name, columns in columns_by_field.items()
    ]


def has_record(*entities: Entity) -> Column:
    """Check whether a row from `decode` has a record, valid or not, for any of the entities."""
    return reduce(or_, (F.isnotnull(f"record.`{entity.label}`") for entity in entities))


def _has_reject(entity: Entity) -> Column:
    return F.exists(
        entity_array(entity), lambda record: reject_reason(entity, record).isNotNull()
    )


# Cache these two large parsing expressions to avoid rebuilding them for every micro-batch.
@cache
def _parse_elements(strict: bool) -> Column:
    return json_text.parse_array_elements(F.col("text"), strict)


@cache
def _records(entity: Entity, strict: bool) -> Column:
    records = json_text.parse_array_records(F.col("text"), entity.schema, strict)
    if entity.open_properties:
        return F.zip_with(records, _parse_elements(strict), _with_properties)
    return records


def _with_properties(record: Column, element: Column) -> Column:
    non_null_fields = F.filter(
        json_text.parse_object_fields(element), lambda field: field["value"].isNotNull()
    )
    entries = F.transform(non_null_fields, lambda field: field.dropFields("json_type"))
    return record.withField("properties", F.map_from_entries(entries))


def _with_text(df: DataFrame) -> DataFrame:
    return with_column_once(df, "text", json_text.decode_utf8("payload"))
