"""Detail rows and subtotals for tracing monthly report figures to their source.

These jobs share the reports' definitions, so their results always reconcile with the reports.
"""
