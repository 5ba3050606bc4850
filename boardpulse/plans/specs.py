"""Column specifications of the two clean tables.

Each clean column is ``(name, rule, aliases)``: the ordered alias titles
whose first usable cell feeds the column, and the rule that converts the
picked text.  Rules:

``name``     clean text of the item's own name (not aliased)
``text``     clean text
``status``   canonical status label, never NULL
``sector``   canonical sector label
``amount``   parsed money value
``date``     parsed date (NULL where it cannot be read)
``quarter``  calendar quarter label of a parsed date
``deal_value`` parsed money value, imputed by priority when missing

Specs are plain tuples so callers can pass their own (for example a board
whose software-platform question is worded differently).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A clean table: its display name and ordered column specs."""

    table_name: str
    columns: tuple
    # For deal-style tables: aliases of the priority that drives imputation.
    priority_aliases: tuple = ()

    @property
    def data_columns(self) -> list[str]:
        return [c[0] for c in self.columns]

    def rule(self, column: str) -> str:
        return next(r for n, r, _ in self.columns if n == column)

    def aliases(self, column: str) -> tuple:
        return next(a for n, _, a in self.columns if n == column)

    def columns_with(self, *rules: str) -> list[str]:
        return [n for n, r, _ in self.columns if r in rules]


# Work orders: 25 columns in report order, aliases in priority order.
WORK_ORDER_COLUMNS = (
    ("name", "name", ()),
    ("serial", "text", ("Serial #", "Serial", "serial")),
    ("customer", "text", ("Customer Name Code", "Customer Name", "Customer", "customer_name", "Client", "Account")),
    ("status", "status", ("Execution Status", "Status", "status", "Stage")),
    ("sector", "sector", ("Sector", "Industry", "sector", "industry")),
    ("nature_of_work", "text", ("Nature of Work", "nature_of_work")),
    ("type_of_work", "text", ("Type of Work", "type_of_work")),
    ("value", "amount", (
        "Amount in Rupees (Excl of GST) (Masked)", "Amount in Rupees (Incl of GST) (Masked)",
        "Value", "Deal Value", "Revenue", "Amount", "value", "Contract Value",
    )),
    ("billed_value", "amount", (
        "Billed Value in Rupees (Excl of GST.) (Masked)", "Billed Value in Rupees (Incl of GST.) (Masked)",
    )),
    ("collected_amount", "amount", ("Collected Amount in Rupees (Incl of GST.) (Masked)",)),
    ("amount_to_bill", "amount", (
        "Amount to be billed in Rs. (Exl. of GST) (Masked)", "Amount to be billed in Rs. (Incl. of GST) (Masked)",
    )),
    ("amount_receivable", "amount", ("Amount Receivable (Masked)",)),
    ("start_date", "date", ("Probable Start Date", "Start Date", "start_date", "Date")),
    ("end_date", "date", ("Probable End Date", "End Date", "end_date", "Due Date")),
    ("delivery_date", "date", ("Data Delivery Date",)),
    ("po_date", "date", ("Date of PO/LOI",)),
    ("last_invoice_date", "date", ("Last invoice date",)),
    ("assigned_to", "text", ("BD/KAM Personnel code", "Assigned To", "Owner", "Person", "assigned_to")),
    ("document_type", "text", ("Document Type",)),
    ("billing_status", "text", ("Billing Status", "Invoice Status")),
    ("collection_status", "text", ("Collection status",)),
    ("quantity_po", "text", ("Quantities as per PO",)),
    ("software_platform", "text", ("Is any in-house software platform part of the client deliverables in this deal?",)),
    ("priority", "text", ("Priority", "priority", "AR Priority account")),
    ("quarter", "quarter", ("Probable Start Date", "Start Date", "Date of PO/LOI")),
)

# Deals: 11 columns.  The deals board was imported with a data row as its
# header, so the first alias of most columns looks like a value.
DEAL_COLUMNS = (
    ("name", "name", ()),
    ("company", "text", ("COMPANY094", "Company", "company", "Account", "Customer", "Customer Name Code")),
    ("owner", "text", ("OWNER_001", "Owner", "owner", "Sales Rep", "Person", "Assigned To", "BD/KAM Personnel code")),
    ("status", "status", ("Open", "Status", "status", "Stage", "Deal Stage")),
    ("sector", "sector", ("Renewables", "Sector", "Industry", "sector", "Vertical")),
    ("stage", "text", ("M. Projects On Hold", "Deal Stage", "Stage")),
    ("value", "deal_value", ("numeric", "Value", "Deal Value", "Amount", "Revenue", "ARR", "MRR", "value")),
    ("close_date", "date", ("2025-06-12", "Close Date", "close_date", "Expected Close", "Date")),
    ("created_date", "date", ("2024-11-17", "date", "Created Date")),
    ("priority", "text", ("Medium", "Priority", "priority", "Urgency")),
    ("quarter", "quarter", ("2025-06-12", "Close Date", "close_date", "Date")),
)

DEAL_PRIORITY_ALIASES = ("Medium", "Priority", "priority", "Urgency")

WORK_ORDERS = TableSpec("Work Orders", WORK_ORDER_COLUMNS)
DEALS = TableSpec("Deals", DEAL_COLUMNS, DEAL_PRIORITY_ALIASES)

# Lineage columns carried by the snapshots ahead of the data columns.
SNAPSHOT_LINEAGE = ("board_id", "export_id", "page_id", "item_id")


def all_date_titles(*specs: TableSpec) -> list[str]:
    """Every alias title that feeds a date or quarter column, in first-seen order."""
    seen: list[str] = []
    for spec in specs:
        for _, rule, aliases in spec.columns:
            if rule in ("date", "quarter"):
                seen.extend(a for a in aliases if a not in seen)
    return seen
