"""A knowledge graph of companies, acquisitions and employments on Apache Spark."""

from firmlink.graph import Graph, RecordGraph, StoredGraph
from firmlink.loading.batch import build_graph, update_graph
from firmlink.model import (
    ACQUISITION,
    COMPANY,
    EMPLOYMENT,
    STANDARD_TOPICS,
    Entity,
    InputError,
    Link,
    TopicMapping,
)
from firmlink.sources.messages import KafkaTopics, MessageLog
from firmlink.sources.store import Store

__all__ = [
    "ACQUISITION",
    "COMPANY",
    "EMPLOYMENT",
    "STANDARD_TOPICS",
    "Entity",
    "Graph",
    "InputError",
    "KafkaTopics",
    "Link",
    "MessageLog",
    "RecordGraph",
    "Store",
    "StoredGraph",
    "TopicMapping",
    "build_graph",
    "update_graph",
]
