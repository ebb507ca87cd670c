"""The eight monthly management reports."""

from duebook.reports.approvals import slo_breach_breakdown, slo_compliance
from duebook.reports.invoices import (
    cumulative_spend,
    invoice_aging,
    monthly_volume_change,
    platform_exception_rate,
)
from duebook.reports.vendors import payment_behaviour, vendor_spend_concentration

__all__ = [
    "cumulative_spend",
    "invoice_aging",
    "monthly_volume_change",
    "payment_behaviour",
    "platform_exception_rate",
    "slo_breach_breakdown",
    "slo_compliance",
    "vendor_spend_concentration",
]
