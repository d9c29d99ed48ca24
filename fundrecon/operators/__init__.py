"""Composable DataFrame operators of the reconciliation."""
