"""SQL fragments shared by the reference statements (DuckDB dialect).

They restate the operators' rules in plain SQL over the input tables so each
job can be checked against an independent formulation.
"""

# Unicode white space at either end of a text (RE2 class).
WS = r"[\t\n\x0B\f\r\x{85}\pZ]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def id_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT) END)"
    )


def date_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)"
    )


def money_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({t} AS DECIMAL(18,2)) END)"
    )


def is_false_sql(expr: str) -> str:
    return f"coalesce(lower({trim_sql(expr)}) IN ('false', '0', '0.0', 'no', 'n'), false)"


# Current history: per txn_id the latest posted date (null latest), then the
# larger batch_seq and row_seq.
HISTORY_CTE = """
all_rows AS (SELECT * FROM txn_history UNION ALL SELECT * FROM txn_feed),
history AS (
  SELECT * FROM all_rows
  QUALIFY row_number() OVER (PARTITION BY txn_id
    ORDER BY (posted_date IS NULL) DESC, posted_date DESC, batch_seq DESC, row_seq DESC) = 1
)"""


def activity_cte(source: str = "history", name: str = "activity") -> str:
    """Position activity over ``source`` as a CTE named ``name``."""
    cols = []
    for t, c in [
        ("Buy", "buy"),
        ("Contribution", "contribution"),
        ("Distribution", "distribution"),
        ("Sell", "sell"),
        ("Corporate Action", "corporate_action"),
        ("Transfer In", "transfer_in"),
    ]:
        cols.append(
            f"CAST(greatest(abs(coalesce(sum(CASE WHEN txn_type = '{t}' THEN value END), 0)) - "
            f"abs(coalesce(sum(CASE WHEN txn_type = '(Cancellation) {t}' THEN value END), 0)), 0) "
            f"AS DECIMAL(18,2)) AS {c}"
        )
    body = ",\n    ".join(cols)
    return f"""
{name} AS (
  SELECT owner_id, entity_id,
    {body},
    max(CASE WHEN txn_type IN ('Buy', 'Contribution') THEN trade_date END) AS last_buy_date,
    max(CASE WHEN txn_type IN ('Sell', 'Distribution') THEN trade_date END) AS last_sell_date,
    CAST(nullif(max(CASE WHEN txn_type = 'Corporate Action' THEN 1 ELSE 0 END)
      + max(CASE WHEN txn_type = 'Transfer In' THEN 1 ELSE 0 END), 0) AS INTEGER) AS transfer_marker
  FROM {source}
  WHERE NOT (txn_type IS NOT DISTINCT FROM 'Distribution' AND return_of_capital IS NOT DISTINCT FROM 0)
    AND owner_id IS NOT NULL AND entity_id IS NOT NULL AND txn_type IS NOT NULL
  GROUP BY owner_id, entity_id
)"""


LEDGER_CTE = f"""
ledger_raw AS (
  SELECT 0 AS sheet, row_seq, owner_id, entity_id, owner_name, owner_code, legal_entity, advisor, account,
         instrument, investment, txn_type, instruction_date, last_trade_date, approval_date,
         original_commitment, trade_executed, received, fully_funded, completed
  FROM ledger_current
  WHERE coalesce(owner_id, entity_id, owner_name, owner_code, legal_entity, advisor, account, instrument,
        investment, txn_type, instruction_date, last_trade_date, approval_date, original_commitment,
        trade_executed, received, fully_funded, completed, notes) IS NOT NULL
  UNION ALL
  SELECT 1, row_seq, owner_id, entity_id, owner_name, owner_code, legal_entity, advisor, account,
         instrument, NULL, txn_type, instruction_date, last_trade_date, approval_date,
         original_commitment, trade_executed, received, fully_funded, NULL
  FROM ledger_historical
  WHERE coalesce(owner_id, entity_id, owner_name, owner_code, legal_entity, advisor, account, instrument,
        txn_type, instruction_date, last_trade_date, approval_date, original_commitment,
        trade_executed, received, fully_funded) IS NOT NULL
),
ledger AS (
  SELECT sheet, row_seq,
    {id_sql('owner_id')} AS owner_id,
    {id_sql('entity_id')} AS entity_id,
    owner_name, owner_code, legal_entity, advisor,
    {trim_sql('account')} AS account,
    {trim_sql('instrument')} AS instrument,
    {trim_sql('investment')} AS investment,
    txn_type,
    {date_sql('instruction_date')} AS instruction_date,
    {date_sql('last_trade_date')} AS last_trade_date,
    {date_sql('approval_date')} AS approval_date,
    {money_sql('original_commitment')} AS original_commitment,
    trade_executed,
    {trim_sql('received')} AS received,
    fully_funded,
    coalesce(lower({trim_sql('received')}) = 'false', false) AS pending,
    CASE WHEN coalesce(lower({trim_sql('received')}) = 'false', false)
         THEN {trim_sql('investment')} ELSE {trim_sql('instrument')} END AS instrument_match,
    completed
  FROM ledger_raw
)"""


def _money_field(key: str) -> str:
    return (
        f"CASE WHEN json_exists(child, '$.columns.{key}') "
        f"THEN TRY_CAST(json_extract_string(child, '$.columns.{key}') AS DECIMAL(18,2)) "
        f"ELSE CAST(0 AS DECIMAL(18,2)) END"
    )


def _text_field(path: str) -> str:
    return f"CASE WHEN json_exists(child, '{path}') THEN json_extract_string(child, '{path}') ELSE '' END"


# Children of every result document, typed, last child of each document excluded.
CHILDREN_CTE = f"""
results AS (
  SELECT doc_id, snapshot_date, CAST(body AS JSON) AS j
  FROM holding_docs
  WHERE json_valid(body) AND json_exists(body, '$.meta')
    AND json_type(body, '$.data.attributes.total') = 'OBJECT'
),
raw_children AS (
  SELECT doc_id, snapshot_date,
         CAST(coalesce(json_array_length(j, '$.data.attributes.total.children'), 0) AS INTEGER) AS n_children,
         CAST(generate_subscripts(CAST(json_extract(j, '$.data.attributes.total.children') AS JSON[]), 1) - 1 AS INTEGER) AS pos,
         unnest(CAST(json_extract(j, '$.data.attributes.total.children') AS JSON[])) AS child
  FROM results
),
children AS (
  SELECT doc_id, snapshot_date, pos,
    {_text_field('$.name')} AS security_name,
    {_text_field('$.columns.position')} AS position_owner,
    {_text_field('$.columns.ownership_type')} AS ownership_type,
    {_money_field('cost_basis')} AS cost_value,
    {_money_field('value')} AS market_value,
    {_money_field('unfunded_commitment')} AS reported_unfunded,
    {_money_field('total_commitments')} AS total_commitments,
    {_money_field('fund_contributions')} AS total_contributions,
    {_money_field('fund_distributions')} AS capital_returned,
    {id_sql("json_extract_string(child, '$.columns.direct_owner_id')")} AS owner_id,
    {id_sql("json_extract_string(child, '$.columns.node_id')")} AS entity_id
  FROM raw_children
  WHERE pos < n_children - 1
)"""


def latest_children_cte(as_of: str = "2026-12-31", days: int = 7) -> str:
    """``holdings``: children of the newest snapshot within the look-back window."""
    return f"""
newest AS (
  SELECT max(snapshot_date) AS d FROM results
  WHERE snapshot_date BETWEEN DATE '{as_of}' - INTERVAL {days} DAY AND DATE '{as_of}'
),
holdings AS (
  SELECT c.* FROM children c, newest WHERE c.snapshot_date = newest.d
)"""
