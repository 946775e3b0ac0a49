"""Readers for files that each contain one JSON array of records.

A JSON array is not splittable, so each file is parsed by one task. For parallelism, use many files
or JSON Lines. Functions that take `files_df` expect one row per file with `topic` (the record
type), `payload` (the file content, null if missing) and any identifying columns.
"""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.filesystem import Location, list_input_files
from firmlink.model import STANDARD_TOPICS, Entity, InputError, TopicMapping
from firmlink.operators.joins import skew_join
from firmlink.operators.ordered import row_number, scan_groups
from firmlink.operators.rows import union_all
from firmlink.scratch import Snapshot, materialize, snapshot
from firmlink.sources.decoding import (
    entity_array,
    decode,
    has_record,
    parse_arrays,
    record_columns,
)

# Column that holds the rejection reason and raw JSON of an invalid record.
REJECT_COLUMN = "_reject"

FILES_PER_TASK = 2_048

# Underscore-prefixed names that are writer marker files, or that Spark does not treat as hidden.
_METADATA_PATH_PATTERN = re.compile(
    r"/_(SUCCESS|(common_|spark_)?metadata|temporary|(started|committed)_[^/]*|[^/]*=[^/]*)$"
)


def read_files(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Read the files at a path, directory or glob, regardless of extension.

    Returns file_id (the rank of the path, which defines arrival order), path, topic and payload.
    Spark skips names that start with an underscore, so those entries have a null payload.
    Gzip files named *.gz are decompressed; corrupt ones have an empty payload.
    """
    scan_df, listing = _scan_files(spark, path, "binaryFile")
    contents_df = scan_df.selectExpr(
        "_metadata.file_path AS path", "content AS payload"
    )
    if listing.totals["gzipped"]:
        contents_df = _decompress_gzip(contents_df, path, listing.count)
    else:
        contents_df = _coalesce_small_files(contents_df, listing.count)
    listing_df = listing.rows
    # Spark lists zero-byte files but does not scan them. Add them back so they can be reported.
    default_payload = F.when(~F.col("hidden"), F.lit(b""))
    unscanned_df = listing_df.join(contents_df, "path", "left_anti").withColumn(
        "payload", default_payload
    )
    files_df = contents_df.join(listing_df, "path").unionByName(unscanned_df)
    return files_df.select("file_id", "path", F.lit(topic).alias("topic"), "payload")


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read a delivery directory with one subdirectory per topic, using `read_files`."""
    topics = [
        name for name in Location(spark, folder).children() if name[0] not in "._"
    ]
    if not topics:
        raise InputError(f"{folder} is missing or empty")
    return union_all(
        read_files(spark, f"{folder}/{topic}", topic) for topic in sorted(topics)
    )


def import_delivery(
    spark: SparkSession,
    folder: str,
    report_folder: str,
    mapping: TopicMapping = STANDARD_TOPICS,
) -> DataFrame:
    """Decode a delivery like `decode_file_records`, reporting files that yield no rows and why."""
    decoded_df = materialize(_decode_files(read_delivery(spark, folder), mapping))
    id_columns = ("file_id", "path", "topic")
    decoded_df.where("element_no < 0").select(*id_columns, "reason").write.parquet(
        report_folder
    )
    records_df = decoded_df.where(has_record(*mapping))
    return records_df.select(*id_columns, "element_no", *record_columns(*mapping))


def read_records(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Read every array element at `path` as a typed record with its `seq`, ready for loading.

    Raises InputError if the path is missing, or any file is hidden or not a non-empty JSON array.
    """
    files_df = read_files(spark, path, entity.topic)
    decoded_df = _decode_files(
        files_df, TopicMapping(entity), refuse_empty=True, keep_raw=True
    )
    error_reason = F.when(F.col("element_no") < 0, F.col("reason"))
    return _require_valid_records(
        decoded_df.withColumn("fault", error_reason), entity, path
    )


def read_json_lines(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Read JSON Lines files, which can be split across tasks, in the format of `read_records`."""
    scan_df, listing = _scan_files(spark, path, "text")
    listing_df = listing.rows
    lines_df = scan_df.selectExpr(
        "value",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "int(monotonically_increasing_id() % 2147483648) AS line_no",
    )
    lines_df = skew_join(
        lines_df.where(F.col("value").rlike(r"\S")), listing_df, "path"
    )
    # Treat each split as a separate file, ordered by source file and then by byte offset.
    splits_df = union_all([lines_df, listing_df.where("hidden")]).select(
        "path",
        "line_no",
        F.expr("shiftleft(file_id, 40) + split_start AS file_id"),
        F.lit(entity.topic).alias("topic"),
        F.expr("concat('[', value, ']') AS payload"),
    )
    error_reason = F.expr(
        "CASE sign(element_no) WHEN -1 THEN reason WHEN 1 THEN 'invalid_json' END"
    )
    decoded_df = _decode_files(
        splits_df, TopicMapping(entity), keep_raw=True
    ).withColumns({"fault": error_reason, "element_no": F.col("line_no")})
    return _require_valid_records(decoded_df, entity, path)


def file_record_seq() -> Column:
    """Build the `seq` ordering column for records read from files."""
    return F.struct("file_id", "element_no").alias("seq")


def decode_file_records(
    files_df: DataFrame, mapping: TopicMapping = STANDARD_TOPICS
) -> DataFrame:
    """Return a typed row with `element_no` for each object in the readable files, valid or not."""
    id_columns = [name for name in files_df.columns if name != "payload"]
    decoded_df = decode(files_df, mapping, strict=True).where(has_record(*mapping))
    return decoded_df.select(*id_columns, "element_no", *record_columns(*mapping))


def validate_files(
    files_df: DataFrame, mapping: TopicMapping = STANDARD_TOPICS
) -> DataFrame:
    """Add each file's `status`, `element_count` and `keyless_count`.

    The status is the first match among unknown_entity, missing, invalid_json, not_array, empty
    and ok. `keyless_count` counts elements with a missing id. Counts are null for unusable files.
    """
    status = (
        F.when(F.col("problem") == "unknown_topic", "unknown_entity")
        .when(F.isnull("payload"), "missing")
        .when(F.isnotnull("problem"), F.col("problem"))
        .when(F.col("element_count") == 0, "empty")
        .otherwise("ok")
    )
    return parse_arrays(files_df, mapping, strict=True).select(
        *files_df.columns,
        status.alias("status"),
        F.col("element_count").cast("long"),
        F.coalesce(*map(_count_null_keys, mapping)).cast("long").alias("keyless_count"),
    )


def is_readable() -> Column:
    """Check whether a `validate_files` row is a single JSON array of a known entity type."""
    return F.col("status").isin("ok", "empty")


def _scan_files(
    spark: SparkSession, path: str, file_format: str
) -> tuple[DataFrame, Snapshot]:
    """Return a scan of the files in `file_format` and their listing as (path, hidden, file_id)."""
    try:
        scan_df = (
            spark.read.format(file_format)
            .option("recursiveFileLookup", True)
            .load(path)
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise InputError(f"{path} does not exist") from error
        raise
    paths_df = list_input_files(scan_df).withColumn("hidden", F.lit(False))
    if hidden_paths := [
        p
        for p in Location(spark, path).find("_*")
        if not _METADATA_PATH_PATTERN.search(p)
    ]:
        paths_df = paths_df.union(
            spark.range(1).select(F.explode(F.lit(hidden_paths)), F.lit(True))
        )
    ranked_df = scan_groups(
        paths_df.withColumn("all", F.lit(0)), ["all"], ["path"], number=row_number()
    )
    listing_df = ranked_df.selectExpr("path", "hidden", "number - 1 AS file_id")
    return scan_df, snapshot(
        listing_df, gzipped=F.count_if(F.col("path").endswith(".gz"))
    )


def _coalesce_small_files(contents_df: DataFrame, file_count: int) -> DataFrame:
    """Coalesce to about FILES_PER_TASK files per task, unless that would underuse the cluster.

    Spark starts a task for every 32 files regardless of how small they are, and each task adds
    metrics-reporting overhead.
    """
    spark = contents_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return contents_df.coalesce(max(min_partitions, file_count // FILES_PER_TASK))


def _decompress_gzip(contents_df: DataFrame, path: str, file_count: int) -> DataFrame:
    """Replace each gzip payload with its decompressed text, dropping corrupt files."""
    reader = contents_df.sparkSession.read.option("ignoreCorruptFiles", True)
    text_df = reader.text(
        path, wholetext=True, pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    decompressed_df = text_df.selectExpr(
        "_metadata.file_path AS path", "binary(value) AS payload"
    )
    plain_df = contents_df.where(
        "NOT (endswith(path, '.gz') AND startswith(payload, X'1F8B'))"
    )
    return union_all(
        _coalesce_small_files(df, file_count) for df in (plain_df, decompressed_df)
    )


def _decode_files(
    files_df: DataFrame, mapping: TopicMapping, **options: bool
) -> DataFrame:
    flagged_df = files_df.withColumn("hidden", F.isnull("payload"))
    reason = F.expr("if(hidden, 'hidden_name', reason)")
    return decode(flagged_df, mapping, strict=True, **options).withColumn(
        "reason", reason
    )


def _require_valid_records(
    decoded_df: DataFrame, entity: Entity, path: str
) -> DataFrame:
    """Materialize the decoded records so they are parsed only once.

    Raises InputError if there are no records or any row has a non-null `fault`.
    """
    error_message = F.concat("path", F.lit(": "), "fault").alias("fault")
    reject_details = F.when(F.isnotnull("reason"), F.struct("reason", "raw")).alias(
        REJECT_COLUMN
    )
    records = snapshot(
        decoded_df.select(
            *record_columns(entity), file_record_seq(), reject_details, error_message
        ),
        faults=F.count("fault"),
        first_fault=F.min("fault"),
    )
    if records.totals["faults"]:
        raise InputError(
            "{faults} fault(s), such as {first_fault}".format(**records.totals)
        )
    if not records.count:
        raise InputError(f"{path} holds no records")
    return records.rows.drop("fault")


def _count_null_keys(entity: Entity) -> Column:
    def has_null_key(record: Column) -> Column:
        null_checks = [
            record[name].isNull() for name in (*entity.key, *entity.required)
        ]
        return F.array_contains(F.array(*null_checks), True)

    return F.array_size(F.filter(entity_array(entity), has_null_key))
