"""Entity definitions for the graph and their mapping to topics."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

from pyspark.sql.types import BooleanType, LongType, StringType, StructType

ACQUIRED = "ACQUIRED"
WORKS_AT = "WORKS_AT"
EX_EMPLOYEE_OF = "EX_EMPLOYEE_OF"
STANDARD_EDGES = (ACQUIRED, WORKS_AT, EX_EMPLOYEE_OF)

ACQUISITION_KEY = ("parent_company_id", "acquired_company_id")
JOB_KEY = ("person_id", "company_id")
STINT_KEY = (*JOB_KEY, "start_day")
MESSAGE_KEY = ("topic", "partition_no", "offset_no")


class InputError(ValueError):
    """An input is missing, empty or unreadable, so the job cannot start."""


@dataclass(frozen=True)
class Link:
    """An edge type from a record's node to the organization whose id is in its `field`.

    Like any edge, it stays pending until the company is loaded. It is never deleted.
    """

    edge_type: str
    field: str

    def __post_init__(self) -> None:
        if not self.edge_type or self.edge_type in STANDARD_EDGES:
            raise ValueError(
                f"a link needs an edge type of its own, not {self.edge_type!r}"
            )


@dataclass(frozen=True)
class Entity:
    """A record type, with all the configuration that the batch and stream loaders need.

    Attributes:
        topic: The topic, which also identifies the record type in file deliveries.
        label: The label of its nodes.
        key: The fields that identify a node.
        schema: The fields to read from JSON.
        required: Additional fields without which a record is rejected.
        checked_dates: Fields that must be null or a valid date string.
        open_properties: Also keep every field of the JSON object, in a map named `properties`.
        links: The edges derived from its records when they are loaded into a graph.
    """

    topic: str
    label: str
    key: tuple[str, ...]
    schema: StructType
    required: tuple[str, ...] = ()
    checked_dates: tuple[str, ...] = ()
    open_properties: bool = False
    links: tuple[Link, ...] = ()

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError(f"{self.label} needs a key")
        referenced = {
            *self.key,
            *self.required,
            *self.checked_dates,
            *(link.field for link in self.links),
        }
        if undeclared := referenced - set(self.schema.names):
            raise ValueError(
                f"{self.label} has no field {', '.join(sorted(undeclared))}"
            )

    @property
    def fields(self) -> list[str]:
        """The columns of a decoded record."""
        return [*self.schema.names, *(["properties"] if self.open_properties else [])]

    def narrowed_to(self, columns: Collection[str]) -> "Entity":
        """Return a copy of this entity restricted to `columns`, which must include the key."""
        return replace(
            self,
            schema=StructType(
                [field for field in self.schema if field.name in columns]
            ),
            required=tuple(name for name in self.required if name in columns),
            checked_dates=tuple(name for name in self.checked_dates if name in columns),
            links=tuple(link for link in self.links if link.field in columns),
        )


class TopicMapping:
    """The entities that a job reads, keyed by topic."""

    def __init__(self, *entities: Entity) -> None:
        if not entities:
            raise ValueError("a topic mapping needs at least one entity")
        self._by_topic = {entity.topic: entity for entity in entities}
        labels = {entity.label.lower() for entity in entities}
        if not len(entities) == len(self._by_topic) == len(labels):
            raise ValueError("each topic and each label can be mapped only once")

    def __getitem__(self, topic: str) -> Entity:
        if topic not in self._by_topic:
            raise ValueError(
                f"topic {topic!r} is not mapped; known are {', '.join(self.topics)}"
            )
        return self._by_topic[topic]

    def __iter__(self) -> Iterator[Entity]:
        return iter(self._by_topic.values())

    @property
    def topics(self) -> list[str]:
        return list(self._by_topic)

    def only(self, *topics: str) -> "TopicMapping":
        """Return a mapping restricted to the given topics."""
        return TopicMapping(*(self[topic] for topic in topics))


COMPANY = Entity(
    topic="companies",
    label="Organization",
    key=("company_id",),
    schema=StructType()
    .add("company_id", LongType())
    .add("company_name", StringType())
    .add("headcount", LongType()),
)

ACQUISITION = Entity(
    topic="acq_companies",
    label="Subsidiary",
    key=("acquired_company_id",),
    schema=StructType()
    .add("parent_company_id", LongType())
    .add("acquired_company_id", LongType())
    .add("merged_into_parent_company", BooleanType()),
    required=("parent_company_id",),
)

EMPLOYMENT = Entity(
    topic="persons",
    label="Person",
    key=("person_id",),
    schema=StructType()
    .add("company_id", LongType())
    .add("person_id", LongType())
    .add("employment_title", StringType())
    .add("start_date", StringType())
    .add("end_date", StringType()),
    required=("company_id",),
    checked_dates=("end_date",),
)

STANDARD_TOPICS = TopicMapping(COMPANY, ACQUISITION, EMPLOYMENT)
