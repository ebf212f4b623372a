"""Per-installation business rules and fixed CRM constants."""

from dataclasses import dataclass

# Event types in the status log.
SUBMISSION = "document_submission"
REVIEW = "document_review"
REJECTION = "document_rejection"
APPROVAL = "document_approval"
# Valid document statuses by latest event type. For simultaneous events, the first type listed takes precedence.
STATUSES_BY_EVENT_TYPE = {
    APPROVAL: ("approved",),
    REJECTION: ("rejected",),
    SUBMISSION: ("submitted", "resubmitted"),
}

# Milestone document types, in process order, mapped to their timestamp columns.
MILESTONE_DOCUMENTS = {
    "callReport": "new_creport_date",
    "signing": "new_signing_date",
    "schedule": "new_schedule_date",
    "validation": "new_validation_date",
    "completion": "new_completion_date",
}
# Milestones whose document may be filed in the sales stage, the delivery stage or both.
SHARED_MILESTONES = ("schedule", "validation", "completion")
# Termination requests have no dedicated type and are mostly filed as custom documents.
DELIVERY_DOCUMENTS = (*SHARED_MILESTONES, "custom")
# Document types that need no approval: the customer request and the product design.
REQUEST_DOCUMENT = "documentation"
DESIGN_DOCUMENT = "designAttributes"
# All document types used to build a cycle.
CYCLE_DOCUMENTS = tuple(
    dict.fromkeys(
        (*MILESTONE_DOCUMENTS, *DELIVERY_DOCUMENTS, REQUEST_DOCUMENT, DESIGN_DOCUMENT)
    )
)

# Document JSON keys, and the only interest value that means the customer declined.
REQUEST_KEY = "type"
PROPOSAL_KEY = "ProposalId"
DESIGN_SIZE_KEY = "someAttributes"
INTEREST_KEY = "customerInterested"
NOT_INTERESTED_VALUE = "no"

# Customer JSON keys: the sales owner and the labels that define the customer type.
OWNER_KEY = "salesOwner"
CUSTOMER_TYPE_KEYS = ("segment", "channel", "territory")


@dataclass(frozen=True)
class CycleRules:
    """Configuration for which stages belong to a cycle and how the cycle is presented.

    ``link_template`` may use any of the cycle's id columns as a placeholder in braces. A visit is a product
    delivery if its services contain ``delivery_service_marker``. Design sizes are multiplied by
    ``10 ** design_unit_power_of_ten`` to convert them to the unit used by proposals and project history.
    """

    time_zone: str = "America/Mexico_City"
    link_template: str = (
        "https://crm.example.com/customers/{macro_id}/stages/{sales_stage_id}"
    )
    sales_stage_type: str = "postSales"
    delivery_stage_type: str = "deliveryStage"
    product_request: str = "newProduct"
    termination_name: str = "Termination"
    delivery_service_marker: str = ".project."
    design_unit_power_of_ten: int = 4


DEFAULT_RULES = CycleRules()
