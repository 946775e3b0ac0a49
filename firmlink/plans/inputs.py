"""Input table readers and fixed run timestamps for the built-in jobs."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from firmlink.graph import RecordGraph
from firmlink.loading.batch import Records
from firmlink.model import ACQUISITION, COMPANY, EMPLOYMENT, STANDARD_TOPICS, Entity
from firmlink.scratch import new_output_path
from firmlink.sources.messages import MessageLog
from firmlink.sources.store import Store

LOG_END = datetime(2024, 2, 1, tzinfo=UTC)
FIRST_LOAD_TIME = datetime(2024, 2, 1, 6, tzinfo=UTC)
SECOND_LOAD_TIME = datetime(2024, 2, 1, 18, tzinfo=UTC)
SIX_MONTHS_LATER = datetime(2024, 8, 1, tzinfo=UTC)
TODAY = FIRST_LOAD_TIME.date()

_FIRST_LOAD_TABLES = {
    COMPANY: "companies",
    ACQUISITION: "acquisitions",
    EMPLOYMENT: "employments",
}
_SECOND_LOAD_TABLES = {
    COMPANY: "company_updates",
    ACQUISITION: "acquisition_updates",
    EMPLOYMENT: "employment_updates",
}
_FILE_SCHEMA = "file_id bigint, file_name string, entity string, file_text string"
_QUESTION_SCHEMA = (
    "question_id bigint, kind string, company_id bigint, company_name string,"
    " former_name string, is_partial boolean"
)


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory of `<name>.parquet` tables with explicit schemas."""

    spark: SparkSession
    folder: str

    def first_load(self, *entities: Entity) -> Records:
        """Read the initial records for the given entities (all three by default)."""
        return {
            e: self._records(_FIRST_LOAD_TABLES[e], e)
            for e in entities or STANDARD_TOPICS
        }

    def second_load(self, *entities: Entity) -> Records:
        """Read the incremental updates for the given entities (all three by default)."""
        return {
            e: self._records(_SECOND_LOAD_TABLES[e], e)
            for e in entities or STANDARD_TOPICS
        }

    def records(self, entity: Entity) -> DataFrame:
        """Read the initial records for one entity."""
        return self._records(_FIRST_LOAD_TABLES[entity], entity)

    def graph(self) -> RecordGraph:
        """Build a graph from the first load."""
        return RecordGraph(*self.first_load().values(), TODAY)

    def log(self) -> MessageLog:
        return MessageLog(self.spark, self._path("topic_messages"))

    def files(self) -> DataFrame:
        """Read the change files as (file_id, file_name, topic, payload)."""
        files_df = self._read("change_files", _FILE_SCHEMA)
        return files_df.withColumnsRenamed({"entity": "topic", "file_text": "payload"})

    def questions(self, kind: str) -> DataFrame:
        questions_df = self._read("questions", _QUESTION_SCHEMA)
        return questions_df.where(questions_df.kind == kind)

    def _records(self, table_name: str, entity: Entity) -> DataFrame:
        return self._read(
            table_name, StructType([StructField("seq", LongType()), *entity.schema])
        )

    def _read(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared checkpoint directory."""
    return Store(spark, new_output_path(spark, "graph"))
