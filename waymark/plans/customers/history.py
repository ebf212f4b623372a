"""Project and contract history derived from the billing log. All timestamps are UTC."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from waymark.operators.graphs import find_tree_roots
from waymark.operators.running import (
    max_before,
    min_after,
    running,
    sum_after,
    sum_before,
)
from waymark.operators.temporal import asof_join_backward
from waymark.sources.scratch import materialize


def build_project_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each project's contract and size, without gaps or overlaps."""
    max_terms = F.max(struct("contract_id", "attributes")).alias("terms")
    deduplicated = history.groupBy("project_id", "created_at").agg(max_terms)
    entries_with_previous = running(
        deduplicated,
        ["project_id"],
        ["created_at"],
        history,
        previous=max_before(struct("created_at", "terms")),
        entries_left=sum_after(lit(1)),
    )
    version_starts = running(
        entries_with_previous.filter("NOT previous.terms <=> terms").drop("previous"),
        ["project_id"],
        ["created_at"],
        history,
        versions_before=sum_before(lit(1)),
        next=min_after(struct("created_at", "entries_left")),
    )
    return version_starts.selectExpr(
        "project_id",
        "versions_before + 1 AS version",
        "terms.*",
        "created_at AS valid_from",
        "next.created_at AS valid_to",
        "entries_left - coalesce(next.entries_left, -1) AS entries",
    )


def build_contract_lineage(history: DataFrame) -> DataFrame:
    """Return each contract's parent, root contract and depth from the root.

    The parent is the contract in effect on the same project just before the child's first log entry.
    """
    entries = history.filter("contract_id IS NOT NULL")
    first_entries = entries.groupBy("contract_id").agg(
        F.min(struct("created_at", "project_id")).alias("debut")
    )
    effective_contracts = entries.groupBy("project_id", "created_at").agg(
        F.max("contract_id").alias("parent_contract_id")
    )
    parents = asof_join_backward(
        first_entries.selectExpr(
            "contract_id", "debut.project_id", "debut.created_at AS debut_at"
        ),
        effective_contracts,
        ["project_id"],
        "debut_at",
        "created_at",
        profile=entries,
    )
    parents = materialize(parents.drop("created_at"))
    roots = find_tree_roots(
        parents,
        "contract_id",
        "parent_contract_id",
        locality=["project_id", "debut_at"],
    )
    return parents.join(roots, "contract_id").selectExpr(
        "contract_id", "parent_contract_id", "root AS root_contract_id", "depth"
    )
