"""Account queries for fills, P&L and trading costs."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import accounts, replies, risk
from tapehouse.sources.tables import read_table


def order_fill_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's reported fills against the trades received for it."""
    return accounts.reconcile_fills(read_table(spark, data_dir, "account_events"))


def position_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each broker-reported position against the sum of the trades received for it."""
    return accounts.reconcile_positions(read_table(spark, data_dir, "account_events"))


def fifo_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FIFO realized P&L and open position per account and symbol."""
    return accounts.fifo_pnl(read_table(spark, data_dir, "account_events"))


def trade_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account trade's slippage against the captured order book as of the trade time."""
    events = read_table(spark, data_dir, "account_events")
    return accounts.slippage(events, read_table(spark, data_dir, "captured_ticks"))


def account_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market value, historical VaR and expected shortfall of each account's open positions."""
    events = read_table(spark, data_dir, "account_events")
    ticks = read_table(spark, data_dir, "captured_ticks")
    futures_daily_bars = replies.extract_latest_bars(
        read_table(spark, data_dir, "history_responses"), resolution="D"
    )
    returns = risk.daily_returns(
        read_table(spark, data_dir, "stored_candles"), futures_daily_bars
    )
    return risk.value_at_risk(risk.mark_positions_to_market(events, ticks), returns)
