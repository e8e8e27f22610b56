"""Message codes, status symbols and session timeouts for the accounting log."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

# Values of syslog_message_code.
START = 3000
STOP = 3001
INTERIM = 3002
DEVICE_ON = 3003
DEVICE_OFF = 3004

# The symbol that reports display for each code.
STATUS_SYMBOLS = {START: "▷", STOP: "□", INTERIM: "⧖", DEVICE_ON: "⏻", DEVICE_OFF: "⏼"}

# A session without a Stop is ghosted (stale) after one day of inactivity, and releases its license after five.
GHOST_AFTER = timedelta(days=1)
EXPIRE_AFTER = timedelta(days=5)


def get_status_symbol(
    code_col: str, symbols: Mapping[int, str] = STATUS_SYMBOLS
) -> Column:
    """Map a column of message codes to status symbols. Unmapped codes become null."""
    return coalesce(
        *[when(col(code_col) == code, symbol) for code, symbol in symbols.items()]
    )


def filter_session_messages(accounting_df: DataFrame) -> DataFrame:
    """Return the Start, Stop and interim update messages that have a session id."""
    is_session_code = col("syslog_message_code").isin(START, STOP, INTERIM)
    return accounting_df.where(is_session_code & col("acct_session_id").isNotNull())
