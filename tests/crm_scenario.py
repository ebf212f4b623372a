"""Builder for small CRM test scenarios."""

import json
from collections import defaultdict
from datetime import datetime
from itertools import count
from pathlib import Path

from tests.builders import day, write_tables


class CrmBuilder:
    """Accumulates synthetic CRM rows. Stages, documents and events are stamped with the current ``loaded_at``."""

    def __init__(self):
        self.tables = defaultdict(list)
        self.loaded_at = day(0)
        self._doc_ids = count(1)
        self._customer_of = {}

    def add(self, table: str, *rows: tuple) -> None:
        self.tables[f"crm_{table}"] += rows

    def account(
        self, customer: int, main_id: int | None = None, project: int | None = None
    ) -> None:
        self.add("main", (main_id or customer, customer, project or customer, customer))

    def stage(
        self,
        stage_id: int,
        customer: int,
        created_at: datetime,
        stage_type: str = "deliveryStage",
    ) -> None:
        self._customer_of[stage_id] = customer
        self.add("stages", (stage_id, customer, stage_type, created_at, self.loaded_at))

    def lead(self, stage_id: int, customer: int, created_at: datetime = day(0)) -> None:
        self.stage(stage_id, customer, created_at, "postSales")
        self.document(stage_id, "documentation", type="newProduct")

    def customer_with_lead(self, customer_id: int) -> None:
        """Add a customer, account, project and lead that all share the same ID."""
        self.account(customer_id)
        self.lead(customer_id, customer_id)

    def document(
        self,
        stage_id: int,
        doc_type: str,
        *approval_times: datetime,
        name: str = "Form",
        **data,
    ) -> int:
        doc_id = next(self._doc_ids)
        self.add(
            "docs",
            (
                doc_id,
                stage_id,
                doc_type,
                name,
                "approved",
                json.dumps(data),
                self.loaded_at,
            ),
        )
        for approved_at in approval_times:
            self.event(doc_id, self._customer_of[stage_id], approved_at)
        return doc_id

    def event(
        self,
        doc_id: int,
        customer: int | None,
        event_time: datetime,
        event_type: str = "approval",
    ) -> None:
        self.add(
            "status",
            (doc_id, customer, f"document_{event_type}", event_time, self.loaded_at),
        )

    def visit(
        self,
        main_id: int,
        *start_times: datetime,
        services: str = "field.project.install",
    ) -> None:
        self.add(
            "deliveries",
            *((main_id, services, start_time) for start_time in start_times),
        )

    def write(self, data_dir: Path) -> str:
        return write_tables(data_dir, **self.tables)
