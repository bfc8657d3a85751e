"""Ledger queries over an accounts table and a requests table, and the batch job that writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeflow.operators import ledger
from storeflow.plans.workspace import fresh_dir
from storeflow.sources.tables import read_table


def _replay(spark: SparkSession, root: str) -> DataFrame:
    return ledger.replay(read_table(spark, root, "bank_accounts"), read_table(spark, root, "account_ops"))


def _zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def ledger_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Accepted deposits with the balance after each."""
    return ledger.deposits(_replay(spark, root))


def ledger_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """Accepted withdrawals with the balance after each."""
    return ledger.withdrawals(_replay(spark, root))


def ledger_balances(spark: SparkSession, root: str) -> DataFrame:
    """Closing balance and request counts per account."""
    return ledger.balances(_replay(spark, root))


def ledger_history(spark: SparkSession, root: str) -> DataFrame:
    """Statement lines of accepted requests."""
    return ledger.history(_replay(spark, root), _zone(spark))


def ledger_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Refused requests with their reasons."""
    return ledger.rejections(_replay(spark, root))


def ledger_statement_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement of every account with requests."""
    return ledger.monthly_statement(_replay(spark, root))


def ledger_batch_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replays every account once, writes balances, statement and refusals, returns the balances.

    The replay is written once as a table, cutting its lineage; the three
    outputs are cut from that table instead of replaying three times.
    """
    target = out_dir or fresh_dir(spark, "ledger")
    _replay(spark, root).write.mode("overwrite").parquet(f"{target}/replay")
    replayed = spark.read.parquet(f"{target}/replay")
    ledger.balances(replayed).write.mode("overwrite").parquet(f"{target}/balances")
    ledger.history(replayed, _zone(spark)).write.mode("overwrite").parquet(f"{target}/statement")
    ledger.rejections(replayed).write.mode("overwrite").parquet(f"{target}/refusals")
    return spark.read.parquet(f"{target}/balances")


# Reference SQL (DuckDB over the tables registered as views under their
# names): the replay as a recursive walk over each account's requests.

_WALK = """
WITH RECURSIVE requests AS (
  SELECT DISTINCT op_id, account_id, seq, ts, kind, amount FROM account_ops),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq, op_id) AS rn FROM requests),
accounts AS (
  SELECT account_id FROM bank_accounts UNION SELECT account_id FROM account_ops),
start AS (
  SELECT a.account_id, b.holder_name, CAST(coalesce(b.opening_balance, 0) AS DECIMAL(18,2)) AS opening_balance
  FROM accounts a LEFT JOIN bank_accounts b ON a.account_id = b.account_id),
walk(account_id, rn, balance, op_id, seq, ts, kind, amount, accepted, reason, before) AS (
  SELECT account_id, CAST(0 AS BIGINT), CAST(opening_balance AS DECIMAL(28,2)), CAST(NULL AS BIGINT),
         CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS VARCHAR), CAST(NULL AS DECIMAL(18,2)),
         CAST(NULL AS BOOLEAN), CAST(NULL AS VARCHAR), CAST(NULL AS DECIMAL(28,2))
  FROM start
  UNION ALL
  SELECT w.account_id, o.rn,
         CASE WHEN o.kind = 'deposit' AND o.amount > 0 THEN w.balance + o.amount
              WHEN o.kind = 'withdraw' AND o.amount > 0 AND o.amount <= w.balance THEN w.balance - o.amount
              ELSE w.balance END,
         o.op_id, o.seq, o.ts, o.kind, o.amount,
         coalesce((o.kind = 'deposit' AND o.amount > 0)
                  OR (o.kind = 'withdraw' AND o.amount > 0 AND o.amount <= w.balance), false),
         CASE WHEN o.kind NOT IN ('deposit', 'withdraw') THEN 'invalid_kind'
              WHEN o.amount IS NULL OR o.amount <= 0 THEN 'invalid_amount'
              WHEN o.kind = 'withdraw' AND o.amount > w.balance THEN 'insufficient_funds' END,
         w.balance
  FROM walk w JOIN ordered o ON o.account_id = w.account_id AND o.rn = w.rn + 1)
"""

LEDGER_BALANCES_SQL = _WALK + """
SELECT s.account_id, s.holder_name, s.opening_balance,
       CAST(arg_max(w.balance, w.rn) AS DECIMAL(28,2)) AS closing_balance,
       CAST(count(*) FILTER (WHERE w.accepted) AS BIGINT) AS accepted_ops,
       CAST(count(*) FILTER (WHERE NOT w.accepted) AS BIGINT) AS refused_ops
FROM start s JOIN walk w ON w.account_id = s.account_id
GROUP BY s.account_id, s.holder_name, s.opening_balance
"""

LEDGER_STREAM_SQL = _WALK + """
SELECT account_id, CAST(arg_max(balance, rn) AS DECIMAL(28,2)) AS closing_balance,
       CAST(count(*) FILTER (WHERE accepted) AS BIGINT) AS accepted_ops,
       CAST(count(*) FILTER (WHERE NOT accepted) AS BIGINT) AS refused_ops
FROM walk WHERE account_id IN (SELECT account_id FROM account_ops)
GROUP BY account_id
"""

LEDGER_DEPOSITS_SQL = _WALK + """
SELECT account_id, op_id, seq, ts, amount, balance AS balance_after
FROM walk WHERE accepted AND kind = 'deposit'
"""

LEDGER_WITHDRAWALS_SQL = _WALK + """
SELECT account_id, op_id, seq, ts, amount, balance AS balance_after
FROM walk WHERE accepted AND kind = 'withdraw'
"""

LEDGER_REJECTIONS_SQL = _WALK + """
SELECT account_id, op_id, seq, kind, amount, before AS balance, reason
FROM walk WHERE rn > 0 AND NOT accepted
"""

LEDGER_HISTORY_SQL = _WALK + """
SELECT w.account_id, w.seq, w.op_id, w.kind, w.ts, w.amount, w.balance AS balance_after,
       CASE WHEN w.kind = 'deposit'
            THEN 'Deposit: ' || strftime(w.ts, '%Y/%m/%d %H:%M:%S') || ' - ' || CAST(w.amount AS VARCHAR)
                 || ' added to account ' || coalesce(s.holder_name, '') || '. Balance: ' || CAST(w.balance AS VARCHAR)
            ELSE 'Withdrawal: ' || strftime(w.ts, '%Y/%m/%d %H:%M:%S') || ' - ' || CAST(w.amount AS VARCHAR)
                 || ' withdrawn from account ' || coalesce(s.holder_name, '') || '. Balance: ' || CAST(w.balance AS VARCHAR)
       END AS line
FROM walk w JOIN start s ON s.account_id = w.account_id
WHERE w.accepted
"""

LEDGER_STATEMENT_BY_MONTH_SQL = _WALK + """
, sums AS (
  SELECT account_id, strftime(ts, '%Y-%m') AS month,
         coalesce(sum(amount) FILTER (accepted AND kind = 'deposit'), 0) AS deposits,
         coalesce(sum(amount) FILTER (accepted AND kind = 'withdraw'), 0) AS withdrawals,
         count(*) FILTER (NOT accepted) AS refusals
  FROM walk WHERE rn > 0 GROUP BY 1, 2),
carried AS (
  SELECT *, opening_balance + sum(deposits - withdrawals) OVER (PARTITION BY account_id ORDER BY month) AS closing
  FROM sums JOIN start USING (account_id))
SELECT account_id, month, CAST(closing - deposits + withdrawals AS DECIMAL(28,2)) AS opening_balance,
       CAST(deposits AS DECIMAL(28,2)) AS deposits, CAST(withdrawals AS DECIMAL(28,2)) AS withdrawals,
       refusals, CAST(closing AS DECIMAL(28,2)) AS closing_balance
FROM carried
"""
