"""The cycle model: transformations from the CRM sources to a table with one row per product cycle."""

from functools import cached_property, reduce
from operator import or_
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from waymark.functions.text import fill_template
from waymark.operators.skew import KeyProfile, find_hot_keys, lookup_join
from waymark.plans.cycles import attributes, leads, milestones, timeline
from waymark.plans.cycles.rules import DEFAULT_RULES, MILESTONE_DOCUMENTS, CycleRules
from waymark.sources.catalog import Sources
from waymark.sources.scratch import materialize

LEAD_TABLES = ("crm_stages", "crm_main", "crm_docs")
TIMELINE_TABLES = (*LEAD_TABLES, "crm_status", "crm_deliveries")
CYCLE_SCHEMA = """
    main_id bigint, project_id bigint, sales_stage_id bigint, delivery_stage_id bigint, crm_url string,
    customer_id bigint, sales_owner_id bigint, sales_creation_date timestamp_ntz, new_creport_date timestamp_ntz,
    new_signing_date timestamp_ntz, new_schedule_date timestamp_ntz, new_delivery_date date,
    new_validation_date timestamp_ntz, new_completion_date timestamp_ntz, new_not_interested_date timestamp_ntz,
    new_termination_date timestamp_ntz, new_proposal_id string, original_attributes decimal(18,2),
    new_proposal_attributes decimal(18,2), new_design_attributes decimal(18,2), incremental_needs decimal(19,2),
    previous_contract_id bigint, new_contract_id bigint, new_contract_active boolean,
    new_creport_current_status string, new_has_interest boolean, termination_requested boolean
"""


class Cycles:
    """The cycle model, with each step exposed as a lazily planned, cached property.

    ``leads`` and ``documents`` feed several downstream steps, so they are materialized on first use; assign a
    materialized copy to any other step to have downstream steps use it. The ``with_`` methods add groups of columns
    to timeline rows, which lets a report read only the sources it needs. Each key column is profiled for hot keys
    once, and ``timeline`` and ``table`` profile their key columns in batches.
    """

    def __init__(self, sources: Sources, rules: CycleRules = DEFAULT_RULES):
        self.sources = sources
        self.rules = rules
        self._profiles: dict[tuple[str, str], KeyProfile] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
    ) -> Self:
        """Create the model from the source tables in ``data_dir``."""
        return cls(Sources.in_folder(spark, data_dir), rules)

    def hot(self, column: str, *tables: str) -> KeyProfile:
        """Return the combined hot key profile of ``column`` across the given source tables."""
        for table in tables:
            if (table, column) not in self._profiles:
                self._profiles[table, column] = KeyProfile(
                    self.sources[table].select(column)
                )
        return reduce(or_, (self._profiles[table, column] for table in tables))

    @cached_property
    def leads(self) -> DataFrame:
        """One row per sales stage that starts a cycle."""
        stages = self.sources["crm_stages"]
        accounts = self.sources["crm_main"]
        docs = self.sources["crm_docs"]
        return materialize(
            leads.find_leads(
                stages, accounts, docs, self.rules, self.hot("macro_id", "crm_stages")
            )
        )

    @cached_property
    def delivery_stages(self) -> DataFrame:
        """One row per delivery stage."""
        return leads.find_delivery_stages(self.sources["crm_stages"], self.rules)

    @cached_property
    def links(self) -> DataFrame:
        """Every delivery stage with its latest preceding lead, if any."""
        return leads.link_to_latest_lead(
            self.delivery_stages, self.leads, self.hot("macro_id", "crm_stages")
        )

    @cached_property
    def approvals(self) -> DataFrame:
        """The first approval of each document."""
        status = self.sources["crm_status"]
        return milestones.get_first_approvals(
            status, self.leads, self.rules, self.hot("macro_id", "crm_status")
        )

    @cached_property
    def documents(self) -> DataFrame:
        """The approved milestone documents of leads and delivery stages."""
        stages = self.leads.selectExpr(
            "sales_stage_id AS stage_id", "macro_id", "true AS is_lead"
        ).union(
            self.delivery_stages.selectExpr("delivery_stage_id", "macro_id", "false")
        )
        docs = self.sources["crm_docs"]
        hot_stages = self.hot("stage_id", "crm_docs")
        return materialize(
            milestones.get_approved_documents(
                docs, stages, self.approvals, self.rules, hot_stages
            )
        )

    @cached_property
    def sales_groups(self) -> DataFrame:
        """Each lead's milestone timestamps, with one row per ``new_has_interest`` value in its approved documents."""
        return self.leads.join(
            milestones.aggregate_sales_milestones(self.documents), "sales_stage_id"
        )

    @cached_property
    def sales_milestones(self) -> DataFrame:
        """The sales groups with their proposals."""
        return self.with_proposal_size(self.with_paperwork(self.sales_groups)).select(
            *milestones.SALES_GROUP_KEYS,
            "new_proposal_id",
            "new_proposal_attributes",
            "new_creport_current_status",
            *MILESTONE_DOCUMENTS.values(),
        )

    @cached_property
    def delivery_milestones(self) -> DataFrame:
        """The linked delivery stages that have an approved document, with their milestone timestamps."""
        linked = self.links.dropna(subset="sales_stage_id").drop("macro_id")
        return linked.join(
            milestones.aggregate_delivery_milestones(self.documents),
            "delivery_stage_id",
        )

    @cached_property
    def visits(self) -> DataFrame:
        """The crew visits that deliver a product."""
        return timeline.get_product_visits(self.sources["crm_deliveries"], self.rules)

    @cached_property
    def sales(self) -> DataFrame:
        """Each lead joined to its sales groups, if any, and to the customer's first visit after signing."""
        accounts = self.sources["crm_main"].select("main_id", "macro_id")
        visits = lookup_join(
            self.visits,
            accounts,
            ["main_id"],
            "inner",
            self.hot("main_id", "crm_deliveries"),
        )
        hot_customers = self.hot("macro_id", "crm_stages") | self._visited_customers
        return timeline.join_sales_with_first_visit(
            self.leads,
            milestones.aggregate_sales_milestones(self.documents),
            visits,
            hot_customers,
        )

    @cached_property
    def timeline(self) -> DataFrame:
        """One row per cycle with its six milestones."""
        find_hot_keys(*self._timeline_profiles())
        return timeline.build_timeline(
            self.leads, self.sales, self.delivery_milestones, self._linked_leads
        )

    @property
    def likely_accounts(self) -> KeyProfile:
        """The account keys that may be hot in the timeline, estimated without computing it."""
        return self.hot("main_id", "crm_deliveries") | self._first_accounts

    @cached_property
    def previous_attributes(self) -> DataFrame:
        """Each project's contract and size before the new product."""
        history = self.sources["crm_project_history"]
        accounts = self.sources["crm_main"]
        return attributes.get_previous_contract_per_project(
            history, self.leads, accounts, self.rules, *self._history_profiles()
        )

    @cached_property
    def table(self) -> DataFrame:
        """The cycle table, with the columns of ``CYCLE_SCHEMA``."""
        find_hot_keys(
            *self._timeline_profiles(),
            *self._history_profiles(),
            self.hot("project_id", "crm_main"),
        )
        find_hot_keys(
            self._linked_leads,
            self._first_accounts,
            self._named_proposals,
            self._contract_keys,
        )
        # Run the joins on sales_stage_id first, while the rows are still partitioned by that key.
        cycles = self.with_proposal_size(
            self.with_paperwork(self.timeline).drop("proposals")
        )
        cycles = self.with_contract(self.with_sizes(cycles))
        cycles = self.with_traits(cycles, "sales_owner_id").withColumns(
            {
                "crm_url": fill_template(self.rules.link_template),
                "new_delivery_date": to_date("delivery_start"),
                "new_not_interested_date": when(
                    ~col("new_has_interest"), col("new_creport_date")
                ),
                "termination_requested": col("new_termination_date").isNotNull(),
            }
        )
        return cycles.select(StructType.fromDDL(CYCLE_SCHEMA).names)

    def with_traits(self, cycles: DataFrame, *attribute_names: str) -> DataFrame:
        """Add any of the customer's ``sales_owner_id``, ``segment``, ``channel`` and ``territory``."""
        hot_customers = self.hot("macro_id", "crm_stages")
        return attributes.with_customer_attributes(
            cycles, self.sources["crm_macros"], *attribute_names, profile=hot_customers
        )

    def with_paperwork(self, cycles: DataFrame) -> DataFrame:
        """Add the referenced ``proposals``, the concatenated ``new_proposal_id`` and ``new_creport_current_status``."""
        return milestones.with_paperwork(cycles, self.documents)

    def with_contracted_proposal(self, cycles: DataFrame) -> DataFrame:
        """Add ``new_proposal_id`` only where it could match a contract. Intended solely for ``with_contract``."""
        candidate_docs = milestones.find_contract_candidates(
            self.leads, self.documents, self.sources["crm_contracts"]
        )
        return milestones.with_paperwork(cycles, candidate_docs).select(
            *cycles.columns, "new_proposal_id"
        )

    def with_proposal_size(self, cycles: DataFrame) -> DataFrame:
        """Add ``new_proposal_attributes``, the minimum proposal size."""
        proposals = self.sources["crm_proposals"]
        return milestones.with_proposal_size(
            cycles, self.documents, proposals, self._named_proposals
        )

    def with_design_size(self, cycles: DataFrame) -> DataFrame:
        """Add ``new_design_attributes``, the minimum design size."""
        designs = attributes.extract_design_sizes(self.sources["crm_docs"], self.rules)
        min_sizes = designs.groupBy("sales_stage_id").agg(
            F.min("new_design_attributes").alias("new_design_attributes")
        )
        return cycles.join(min_sizes, "sales_stage_id", "left")

    def with_sizes(self, cycles: DataFrame) -> DataFrame:
        """Add the account's project and payer, the previous and new sizes, and their difference.

        ``incremental_needs`` uses the design rather than the proposal, since that is what gets delivered.
        """
        accounts = self.sources["crm_main"].select(
            "main_id", "project_id", "customer_id"
        )
        hot_projects = self.hot("project_id", "crm_main")
        accounts = lookup_join(
            accounts, self.previous_attributes, ["project_id"], profile=hot_projects
        )
        enriched = lookup_join(
            self.with_design_size(cycles),
            accounts,
            ["main_id"],
            profile=self.likely_accounts,
        )
        return enriched.withColumn(
            "incremental_needs",
            col("new_design_attributes") - col("original_attributes"),
        )

    def with_contract(self, cycles: DataFrame) -> DataFrame:
        """Add the customer's first contract that exactly matches ``new_proposal_id``, and whether it is active."""
        # Cycles without a proposal never match. Key them by sales_stage_id instead of customer to avoid skew.
        holder_key = expr("if(new_proposal_id IS NULL, sales_stage_id, macro_id)")
        first_contracts = (
            self.sources["crm_contracts"]
            .groupBy(
                col("macro_id").alias("holder"),
                col("proposal_id").alias("new_proposal_id"),
            )
            .agg(
                F.min("contract_id").alias("new_contract_id"),
                min_by("active", "contract_id").alias("active"),
            )
        )
        join_keys = ["holder", "new_proposal_id"]
        joined = lookup_join(
            cycles.withColumn("holder", holder_key),
            first_contracts,
            join_keys,
            profile=self._contract_keys,
        )
        return joined.withColumn(
            "new_contract_active", coalesce("active", lit(False))
        ).drop("holder", "active")

    def _timeline_profiles(self) -> list[KeyProfile]:
        hot_customers = (
            self.hot("macro_id", "crm_stages", "crm_status") | self._visited_customers
        )
        return [
            hot_customers,
            self.hot("stage_id", "crm_docs"),
            self.hot("main_id", "crm_deliveries"),
        ]

    def _history_profiles(self) -> list[KeyProfile]:
        return [
            self.hot("macro_id", "crm_main"),
            self.hot("project_id", "crm_project_history"),
        ]

    @cached_property
    def _visited_customers(self) -> KeyProfile:
        visit_account_ids = self.sources["crm_deliveries"].select("main_id")
        accounts = self.sources["crm_main"]
        return KeyProfile(
            visit_account_ids,
            lambda sample: sample.join(accounts, "main_id").select("macro_id"),
        )

    @cached_property
    def _linked_leads(self) -> KeyProfile:
        return KeyProfile(self.links.select("sales_stage_id").dropna())

    @cached_property
    def _first_accounts(self) -> KeyProfile:
        return KeyProfile(self.leads.select("first_main_id"))

    @cached_property
    def _named_proposals(self) -> KeyProfile:
        return KeyProfile(self.documents.select("proposal_id").dropna())

    @cached_property
    def _contract_keys(self) -> KeyProfile:
        def build_join_keys(sample: DataFrame) -> DataFrame:
            groups = sample.withColumn("new_has_interest", explode(lit([True, False])))
            sample_docs = self.documents.join(
                sample.selectExpr("sales_stage_id AS stage_id"), "stage_id", "left_semi"
            )
            return (
                milestones.with_paperwork(groups, sample_docs)
                .select("macro_id", "new_proposal_id")
                .dropna()
            )

        return KeyProfile(self.leads, build_join_keys)
