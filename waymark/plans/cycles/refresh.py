"""Incremental refresh of the stored cycle table, rebuilding only the customers that a load can affect.

Stages, documents and events have a ``loaded_at`` column. Each table has its own watermark, and its last load is
reread if it has grown, so a table may lag behind the others and a load may land in parts. The other six sources are
compared with a stored digest per customer, account, project or proposal, which detects changes however they were made.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, struct, when, xxhash64
from pyspark.sql.types import StructType

from waymark.concurrency import run_concurrently
from waymark.functions.times import timestamp_literal
from waymark.operators.skew import lookup_join, semi_join
from waymark.plans.cycles import attributes, milestones
from waymark.plans.cycles.model import CYCLE_SCHEMA, Cycles
from waymark.plans.cycles.rules import (
    APPROVAL,
    CYCLE_DOCUMENTS,
    DEFAULT_RULES,
    REQUEST_DOCUMENT,
    CycleRules,
)
from waymark.sources.catalog import CRM_TABLES, LOADED_TABLES, SCHEMAS, Sources
from waymark.sources.scratch import materialize, scratch_scope
from waymark.sources.tables import AppendLog, Journal, KeyedTable, resolve_location

# One entry per digest: the source table, the kind of key that links its rows to a cycle, and the key expression.
_DIGEST_SPECS = (
    ("crm_macros", "customer", "macro_id"),
    ("crm_contracts", "customer", "macro_id"),
    ("crm_main", "account holder", "macro_id"),
    ("crm_main", "project", "project_id"),
    ("crm_project_history", "project", "project_id"),
    ("crm_deliveries", "account", "main_id"),
    ("crm_proposals", "proposal", "xxhash64(proposal_id)"),
)
_ONE_MICROSECOND = timedelta(microseconds=1)

# Changed rows by source table, with ``sign`` 1 for inserts and -1 for deletes. Omitted tables are unchanged.
SourceChanges = Mapping[str, DataFrame]


class AppliedLoad(NamedTuple):
    """An applied load: its commit number, end time and per-table watermarks (latest ``loaded_at`` and its row count)."""

    number: int
    end: datetime
    marks: dict[str, list]


def refresh_cycle_table(
    sources: Sources,
    target: str,
    loaded_before: datetime | None = None,
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge changes from all sources into the stored cycle table, up to ``loaded_before`` if given."""
    store = CycleStore(sources.spark, target, rules)
    store.refresh(sources, loaded_before)
    return store.read()


class CycleStore:
    """The cycle table at ``target/cycles`` and its change-tracking state at ``target/state``.

    A load is committed once it is recorded in the journal, which is written last. If a run stops before that, the
    next run rebuilds its customers again, regardless of how the sources have changed in between.
    """

    def __init__(
        self, spark: SparkSession, target: str, rules: CycleRules = DEFAULT_RULES
    ):
        self.rules = rules
        self.cycles = KeyedTable(
            spark,
            f"{target}/cycles",
            CYCLE_SCHEMA,
            ["sales_stage_id"],
            sort_by="sales_stage_id",
        )
        state_path = resolve_location(spark, f"{target}/state")
        self._journal = Journal(spark, f"{state_path}/loads")
        self._rebuilt = AppendLog(spark, f"{state_path}/rebuilt", "macro_id bigint")
        self._digests = AppendLog(
            spark, f"{state_path}/digests", "kind string, key bigint, digest bigint"
        )
        self._dependencies = AppendLog(
            spark,
            f"{state_path}/dependencies",
            "kind string, key bigint, macro_id bigint",
        )
        self._newest_leads = KeyedTable(
            spark,
            f"{state_path}/leads",
            "macro_id bigint, sales_creation_date timestamp_ntz",
            ["macro_id"],
        )

    def load_numbers(self) -> list[int]:
        """Return the commit numbers of the applied loads, oldest first."""
        return [commit.number for commit in self._journal.commits()]

    def loaded_before(self) -> datetime | None:
        """Return the end time of the last applied load, if any."""
        last_load = self._last_load()
        return last_load and last_load.end

    def read(self, loaded_before: datetime | None = None) -> DataFrame:
        """Read the current table, or its version after the last load that ended by ``loaded_before``."""
        if loaded_before is None:
            return self.cycles.read()
        load = self._last_load(loaded_before)
        return self.cycles.read(load.number if load else -1)

    def changes_since(self, loaded_before: datetime) -> DataFrame:
        """Return the table with ``change_kind``: ``inserted``, ``updated`` or ``unchanged`` since an earlier load."""
        current = self.read()
        content = struct(*(name for name in current.columns if name != "crm_url"))
        previous = self.read(loaded_before).select(
            "sales_stage_id", content.alias("earlier")
        )
        change_kind = when(col("earlier").isNull(), "inserted").when(
            col("earlier") == content, "unchanged"
        )
        joined = current.join(previous, "sales_stage_id", "left")
        return joined.select(
            *current.columns, change_kind.otherwise("updated").alias("change_kind")
        )

    def refresh(
        self,
        sources: Sources,
        *load_ends: datetime | None,
        edits: SourceChanges | None = None,
    ) -> None:
        """Merge the rows loaded before each of ``load_ends``, in order; None means all rows.

        The initial load builds the table. End times before that of the last load are skipped. The six sources without
        ``loaded_at`` are hashed once per call, either in full or from ``edits`` alone. If given, ``edits`` must contain
        every change since the last load.
        """
        sources.check(*CRM_TABLES)
        for end in load_ends:
            last_load = self._last_load()
            if last_load is None or end is None or end >= last_load.end:
                with scratch_scope(sources.spark):
                    self._apply(
                        sources.loaded_before(end) if end else sources,
                        end,
                        last_load,
                        edits if last_load else None,
                    )
                edits = {}

    def _last_load(self, cutoff: datetime = datetime.max) -> AppliedLoad | None:
        for commit_number in reversed(self.load_numbers()):
            entry = self._journal.entry(commit_number)
            if (end := datetime.fromisoformat(entry["end"])) <= cutoff:
                return AppliedLoad(commit_number, end, entry["marks"])
        return None

    def _apply(
        self,
        sources: Sources,
        end: datetime | None,
        last_load: AppliedLoad | None,
        edits: SourceChanges | None,
    ) -> None:
        # Capture watermarks and digests before building any cycle, so the next run picks up data that lands meanwhile.
        (increment, watermarks), digest_deltas = run_concurrently(
            sources.spark,
            lambda: _read_since_watermarks(
                sources, last_load.marks if last_load else {}
            ),
            lambda: materialize(
                _compute_digest_deltas(sources, self._digests.read(), edits)
            ),
        )

        commit_number = max(
            table.next_number() for table in (self._journal, self._rebuilt)
        )
        incomplete_commits = range(
            last_load.number + 1 if last_load else 0, commit_number
        )
        if (
            last_load is None
            or incomplete_commits
            or watermarks != last_load.marks
            or not digest_deltas.isEmpty()
        ):
            if last_load is None and not incomplete_commits:
                self._build(sources, commit_number)
            else:
                customers = self._affected(sources, increment, digest_deltas).union(
                    self._rebuilt.added(incomplete_commits)
                )
                self._rebuild(
                    sources,
                    self._rebuilt.append(customers.dropna().distinct(), commit_number),
                    commit_number,
                )
            self._digests.append(digest_deltas, commit_number)
        elif end is None or end == last_load.end:
            return
        if end is None:
            watermark_times = (
                datetime.fromisoformat(loaded_at)
                for loaded_at, _ in watermarks.values()
            )
            end = (
                max([*watermark_times, last_load.end if last_load else datetime.min])
                + _ONE_MICROSECOND
            )
        self._journal.record(
            commit_number, {"end": end.isoformat(), "marks": watermarks}
        )

    def _build(self, sources: Sources, commit_number: int) -> None:
        self._rebuilt.append(self._rebuilt.read(), commit_number)
        model = Cycles(sources, self.rules)
        table = model.table
        run_concurrently(
            sources.spark,
            lambda: self.cycles.upsert(table, commit_number),
            lambda: self._newest_leads.upsert(
                _newest_leads(model.leads), commit_number
            ),
            lambda: self._dependencies.append(_dependencies(model), commit_number),
        )

    def _rebuild(
        self, sources: Sources, customers: DataFrame, commit_number: int
    ) -> None:
        model = _CustomerCycles(sources, self.rules, customers, self._newest_leads)
        self._newest_leads.upsert(
            _newest_leads(model.leads), commit_number, withdrawn=customers
        )
        table = model.table
        # A stage stops being a lead only when its customer has no accounts left.
        stages = model.sources["crm_stages"]
        account_holders = model.sources["crm_main"].select("macro_id").distinct()
        orphaned_stages = lookup_join(
            stages,
            account_holders,
            ["macro_id"],
            "left_anti",
            model.hot("macro_id", "crm_stages"),
        )
        run_concurrently(
            sources.spark,
            lambda: self.cycles.upsert(
                table,
                commit_number,
                withdrawn=orphaned_stages.selectExpr("stage_id AS sales_stage_id"),
            ),
            lambda: self._dependencies.append(_dependencies(model), commit_number),
        )

    def _affected(
        self, sources: Sources, increment: Sources, digest_deltas: DataFrame
    ) -> DataFrame:
        """Return the ``macro_id`` of every customer whose cycles may be affected by new rows or changed digests."""

        def get_changed_keys(alias: str, *kinds: str) -> DataFrame:
            return digest_deltas.filter(col("kind").isin(*kinds)).select(
                col("key").alias(alias)
            )

        sources = _filter_cycle_sources(sources, self.rules)
        increment = _filter_cycle_sources(increment, self.rules)
        stages = sources["crm_stages"].select("stage_id", "macro_id")
        accounts = sources["crm_main"]
        new_docs = materialize(increment["crm_docs"].select("stage_id", "doc_type"))
        # Only a new stage, a new request or an account change can alter which leads a customer has.
        request_stages = semi_join(
            stages, new_docs.filter(col("doc_type") == REQUEST_DOCUMENT), "stage_id"
        )
        lead_customers = materialize(
            request_stages.select("macro_id")
            .union(increment["crm_stages"].select("macro_id"))
            .distinct()
        )
        account_holders = get_changed_keys("macro_id", "account holder")

        # An approval counts while the customer it is logged under has a lead, even for another customer's document.
        new_or_changed_customers = lead_customers.join(
            self._newest_leads.read(), "macro_id", "left_anti"
        ).union(account_holders)
        approvals = (
            sources["crm_status"]
            .filter(col("type") == APPROVAL)
            .select("doc_id", "macro_id")
        )
        events = semi_join(approvals, new_or_changed_customers, "macro_id").union(
            increment["crm_status"].select(approvals.columns)
        )
        docs = semi_join(
            sources["crm_docs"].select("doc_id", "stage_id"), events, "doc_id"
        )
        # A project's previous size depends on the latest lead across all of its customers.
        projects = semi_join(accounts, lead_customers, "macro_id").select("project_id")
        projects = projects.union(get_changed_keys("project_id", "project"))
        indirectly_affected = run_concurrently(
            sources.spark,
            lambda: semi_join(
                stages,
                docs.select("stage_id").union(new_docs.select("stage_id")),
                "stage_id",
            ),
            lambda: semi_join(accounts, projects, "project_id"),
            lambda: semi_join(
                accounts, get_changed_keys("main_id", "account"), "main_id"
            ),
            lambda: semi_join(
                self._dependencies.read(), get_changed_keys("key", "proposal"), "key"
            ),
        )
        affected = (
            lead_customers,
            account_holders,
            get_changed_keys("macro_id", "customer"),
            *indirectly_affected,
        )
        return reduce(DataFrame.union, (df.select("macro_id") for df in affected))


class _CustomerCycles(Cycles):
    """Cycles for a subset of customers, computed with one scan of each source.

    Approvals and project history also depend on other customers' leads, which are read from ``latest_leads``.
    """

    def __init__(
        self,
        sources: Sources,
        rules: CycleRules,
        customers: DataFrame,
        latest_leads: KeyedTable,
    ):
        sources = _filter_cycle_sources(sources, rules)
        tables = {name: sources[name] for name in CRM_TABLES}
        tables["crm_status"] = tables["crm_status"].filter(col("type") == APPROVAL)

        def filter_table(name: str, keys_df: DataFrame, join_key: str) -> DataFrame:
            tables[name] = materialize(semi_join(tables[name], keys_df, join_key))
            return tables[name]

        def filter_stage_tables() -> None:
            docs = filter_table(
                "crm_docs",
                filter_table("crm_stages", customers, "macro_id"),
                "stage_id",
            )
            filter_table("crm_status", docs, "doc_id")

        def filter_account_tables() -> None:
            accounts = filter_table("crm_main", customers, "macro_id")
            filter_table("crm_deliveries", accounts, "main_id")
            filter_table("crm_project_history", accounts, "project_id")

        run_concurrently(sources.spark, filter_stage_tables, filter_account_tables)
        for name in ("crm_macros", "crm_contracts"):
            tables[name] = semi_join(tables[name], customers, "macro_id")
        super().__init__(sources.with_tables(**tables), rules)
        self._newest_leads = latest_leads
        self._all_accounts = sources["crm_main"]

    @cached_property
    def approvals(self) -> DataFrame:
        status = self.sources["crm_status"]
        leads = semi_join(self._newest_leads.read(), status, "macro_id")
        return milestones.get_first_approvals(
            status, leads, self.rules, self.hot("macro_id", "crm_status")
        )

    @cached_property
    def previous_attributes(self) -> DataFrame:
        accounts = materialize(
            semi_join(self._all_accounts, self.sources["crm_main"], "project_id")
        )
        leads = semi_join(self._newest_leads.read(), accounts, "macro_id")
        history = self.sources["crm_project_history"]
        hot_projects = self.hot("project_id", "crm_project_history")
        return attributes.get_previous_contract_per_project(
            history, leads, accounts, self.rules, hot_projects=hot_projects
        )


def _filter_cycle_sources(sources: Sources, rules: CycleRules) -> Sources:
    """Filter the CRM sources to the stage and document types used by cycles."""
    tables = {name: sources[name] for name in CRM_TABLES}
    return sources.with_tables(**tables).with_tables(
        crm_stages=tables["crm_stages"].filter(
            col("type").isin(rules.sales_stage_type, rules.delivery_stage_type)
        ),
        crm_docs=tables["crm_docs"].filter(col("doc_type").isin(*CYCLE_DOCUMENTS)),
    )


def _read_since_watermarks(
    sources: Sources, watermarks: dict[str, list]
) -> tuple[Sources, dict[str, list]]:
    """Return the sources filtered to rows that may have arrived since ``watermarks``, and the updated watermarks."""
    since = {
        name: (
            datetime.fromisoformat(watermarks[name][0])
            if name in watermarks
            else datetime.min
        )
        for name in LOADED_TABLES
    }

    def read_increment(name: str) -> DataFrame:
        return sources[name].filter(col("loaded_at") >= timestamp_literal(since[name]))

    loads = reduce(
        DataFrame.union,
        (
            read_increment(name).select(lit(name).alias("table"), "loaded_at")
            for name in since
        ),
    )
    load_counts = (
        loads.groupBy("table", "loaded_at")
        .count()
        .select("table", struct("loaded_at", "count").alias("load"))
    )
    new_watermarks = dict(watermarks)
    for name, *boundary_loads in (
        load_counts.groupBy("table").agg(F.min("load"), F.max("load")).collect()
    ):
        oldest_load, new_watermarks[name] = (
            [loaded_at.isoformat(), row_count]
            for loaded_at, row_count in boundary_loads
        )
        if oldest_load == watermarks.get(name):
            since[name] += _ONE_MICROSECOND
    return (
        sources.with_tables(**{name: read_increment(name) for name in since}),
        new_watermarks,
    )


def _compute_digest_deltas(
    sources: Sources, stored_digests: DataFrame, edits: SourceChanges | None
) -> DataFrame:
    """Return the nonzero differences between each key's current and stored sums of row hashes.

    Unchanged rows cancel out, so ``edits`` alone yield the same deltas as comparing all rows with all stored sums.
    """

    def hash_row(table: str) -> Column:
        # Hash each column separately to preserve null positions. Keep 36 bits so that per-key sums do not overflow.
        return shiftright(
            xxhash64(*map(xxhash64, StructType.fromDDL(SCHEMAS[table]).names)), 28
        )

    if edits is None:
        edits = {
            table: sources[table].withColumn("sign", lit(1))
            for table, _, _ in _DIGEST_SPECS
        }
    else:
        stored_digests = stored_digests.limit(0)
    signed_hashes = (
        edits[table].select(lit(kind), expr(key_expr), col("sign") * hash_row(table))
        for table, kind, key_expr in _DIGEST_SPECS
        if table in edits
    )
    combined = reduce(
        DataFrame.union,
        signed_hashes,
        stored_digests.withColumn("digest", -col("digest")),
    ).dropna()
    return (
        combined.groupBy("kind", "key")
        .agg(F.sum("digest").alias("digest"))
        .filter("digest != 0")
    )


def _newest_leads(leads: DataFrame) -> DataFrame:
    return leads.groupBy("macro_id").agg(
        F.max("sales_creation_date").alias("sales_creation_date")
    )


def _dependencies(model: Cycles) -> DataFrame:
    """Return the proposals referenced by each customer's documents."""
    proposal_docs = model.documents.dropna(subset="proposal_id")
    return proposal_docs.selectExpr(
        "'proposal' AS kind", "xxhash64(proposal_id) AS key", "macro_id"
    ).distinct()
