"""Statistical models of payments, approvals and vendors."""
