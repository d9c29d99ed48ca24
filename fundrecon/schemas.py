"""Declared schemas of the inputs, so nothing is inferred at read time."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

TRANSACTIONS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("batch_seq", T.LongType()),
        T.StructField("row_seq", T.LongType()),
        T.StructField("posted_date", T.TimestampNTZType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("direct_owner", T.StringType()),
        T.StructField("security_name", T.StringType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("value", MONEY),
        T.StructField("return_of_capital", MONEY),
    ]
)
TRANSACTION_COLUMNS = TRANSACTIONS.fieldNames()

HOLDING_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

_LEDGER_TEXT = [
    "owner_id",
    "entity_id",
    "owner_name",
    "owner_code",
    "legal_entity",
    "advisor",
    "account",
    "instrument",
    "investment",
    "txn_type",
    "instruction_date",
    "last_trade_date",
    "approval_date",
    "original_commitment",
    "trade_executed",
    "received",
    "fully_funded",
    "completed",
    "notes",
]

# The current sheet carries every column; the historical sheet lacks the
# subscription target, the completion flag and the notes.
LEDGER_CURRENT = T.StructType(
    [T.StructField("row_seq", T.LongType())] + [T.StructField(c, T.StringType()) for c in _LEDGER_TEXT]
)
LEDGER_HISTORICAL = T.StructType(
    [T.StructField("row_seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in _LEDGER_TEXT if c not in ("investment", "completed", "notes")]
)
LEDGER_SOURCE_COLUMNS = _LEDGER_TEXT

TRANSFER_ADJUSTMENTS = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("prior_calls", MONEY),
        T.StructField("prior_returns", MONEY),
    ]
)

# Types whose cancellations are netted; each also occurs as "(Cancellation) <type>".
NETTED_TYPES = ["Buy", "Contribution", "Distribution", "Sell", "Corporate Action", "Transfer In"]
CANCELLATION_PREFIX = "(Cancellation) "

# Types that call capital (paid in) and that return it.
CALL_TYPES = ["Contribution", "Buy", "(Cancellation) Contribution", "(Cancellation) Buy"]
RETURN_TYPES = ["Distribution", "Sell", "(Cancellation) Distribution", "(Cancellation) Sell"]


def netted_column(txn_type: str) -> str:
    """Column name of a netted type: ``Corporate Action`` -> ``corporate_action``."""
    return txn_type.lower().replace(" ", "_")
