"""Table definitions for a stored graph.

Node and record tables hold the latest record per key, along with `seq` (arrival order: load,
partition, offset, element), `record_count` (number of records received for the key), `created` and
`updated`. `updated` is null until a key is seen a second time or is written by a stream.
"""

from firmlink.model import (
    ACQUISITION,
    COMPANY,
    ACQUISITION_KEY,
    EMPLOYMENT,
    STINT_KEY,
    Entity,
)
from firmlink.sources.store import Table

EDGE_KEY = ("edge_type", "src_id", "dst_id")

_AUDIT_MERGE_RULES = {
    "created": "min(created)",
    "updated": "if(count(created) > 1, max(coalesce(updated, created)), max(updated))",
}
_RECORD_MERGE_RULES = {**_AUDIT_MERGE_RULES, "record_count": "sum(record_count)"}


def node_table(entity: Entity) -> Table:
    """Return the node table definition for an entity."""
    name = f"{entity.label.lower()}_nodes"
    return Table(
        name, entity.key, _RECORD_MERGE_RULES, entity.label, looked_up_by=entity.key[0]
    )


ORGANIZATIONS = node_table(COMPANY)
SUBSIDIARIES = node_table(ACQUISITION)
PERSONS = node_table(EMPLOYMENT)

# Source records for edges, including those that reference an unknown company.
ACQUISITIONS = Table("acquisitions", ACQUISITION_KEY, _RECORD_MERGE_RULES)
STINTS = Table("stints", STINT_KEY, _RECORD_MERGE_RULES, looked_up_by="person_id")

# An edge is pending (`held`) until the organization it references, `company_id`, arrives. Removed
# edges and obsolete pending rows are soft-deleted (`live` is false). `seq` is the commit that
# produced the change and `commit_no` the one that applied it, which is later if it was pending.
EDGES = Table(
    "edges",
    (*EDGE_KEY, "company_id", "held"),
    {**_AUDIT_MERGE_RULES, "commit_no": "max(commit_no)"},
    partitioned_by=("held", "edge_type"),
    looked_up_by="company_id",
)

# Input rejected by batch loads and by streams, respectively, with the rejection reason.
REJECTS = Table("rejects")
QUARANTINE = Table("quarantine")
