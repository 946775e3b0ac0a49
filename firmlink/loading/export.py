"""Export the graph as JSON Lines, one object per node or edge.

A node is {"kind": "node", "label", "id", "properties"}; a non-numeric key is hashed to an id.
An edge is {"kind": "relationship", "label", "source", "target", "properties"}, and each endpoint
is {"label", "id"}. Properties include nulls and the audit timestamps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.functions.json_text import encode
from firmlink.graph import StoredGraph, node_id
from firmlink.model import ACQUIRED, ACQUISITION, COMPANY, EMPLOYMENT
from firmlink.operators.rows import union_all
from firmlink.sources.store import Table

LINES_PER_FILE = 1_000_000


def export_json(graph: StoredGraph, path: str, compression: str | None = None) -> None:
    """Write every node, custom labels included, and every edge to a new directory of UTF-8 files.

    Field names and timestamps repeat on every line, so a `compression` such as "gzip" saves most of
    the space. Compressed files are not splittable, so each file is capped at LINES_PER_FILE.
    """
    store = graph.store
    nodes = [
        _serialize_nodes(table, store.read(table))
        for table in store.tables()
        if table.label
    ]
    edges = _serialize_edges(graph.edges, store.properties.get("link_sources", {}))
    writer = union_all([*nodes, edges]).write.option(
        "maxRecordsPerFile", LINES_PER_FILE
    )
    writer.text(path, compression=compression)


def _serialize_nodes(table: Table, nodes: DataFrame) -> DataFrame:
    label = F.lit(table.label)
    properties = F.struct(*nodes.drop("seq", "record_count").columns)
    line = _to_json_line(
        "node", label=label, id=node_id(nodes, table.key), properties=properties
    )
    return nodes.select(line)


def _serialize_edges(edges: DataFrame, link_sources: dict[str, str]) -> DataFrame:
    def build_endpoint(
        id_col: str, labels: dict[str, str], default_label: str
    ) -> Column:
        label_by_type = F.create_map(
            *(F.lit(name) for pair in labels.items() for name in pair)
        )
        label = F.coalesce(label_by_type[F.col("edge_type")], F.lit(default_label))
        return F.struct(label.alias("label"), F.col(id_col).alias("id"))

    return edges.select(
        _to_json_line(
            "relationship",
            label=F.col("edge_type"),
            source=build_endpoint(
                "src_id", {ACQUIRED: COMPANY.label} | link_sources, EMPLOYMENT.label
            ),
            target=build_endpoint(
                "dst_id", {ACQUIRED: ACQUISITION.label}, COMPANY.label
            ),
            properties=F.struct("created", "updated"),
        )
    )


def _to_json_line(kind: str, **fields: Column) -> Column:
    aliased_cols = (value.alias(name) for name, value in fields.items())
    return encode(F.struct(F.lit(kind).alias("kind"), *aliased_cols)).alias("value")
