"""Spark operators that reconcile private-fund commitments.

The package turns a platform transaction feed, holdings responses, a hand-kept
commitment ledger and a sheet of transfer adjustments into deduplicated
transaction history, per-position activity, funding metrics and the daily
Open and Closed lists.  Every operator takes and returns a lazy ``DataFrame``
so steps compose with ``DataFrame.transform`` and Catalyst plans the whole
job at once.
"""

__all__ = ["functions", "operators", "plans", "schemas", "sources", "streaming"]
