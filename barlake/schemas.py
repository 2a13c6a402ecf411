"""Column names and schemas shared by every module.

A *series* is ``(ticker, exchange)``; a *month key* adds the UTC ``year`` and ``month`` of the bar,
and is also the partition layout of the bar store.
"""

from __future__ import annotations

SERIES = ["ticker", "exchange"]
MONTH_KEY = ["ticker", "exchange", "year", "month"]
BAR_KEY = ["ticker", "exchange", "timestamp"]

MEASURES = ["open", "high", "low", "close", "volume", "volumeNotional"]
BAR_VALUES = ["timestamp", *MEASURES, "tradesDone"]

# Provenance kept next to every stored bar: the request, landing time and body position that wrote
# it. Rows imported from an older store have NULLs here and lose to any delivery.
PROVENANCE = ["request_id", "landed_at", "pos"]

# Columns of a stored bar as users see them.
STORED_BAR_COLUMNS = [*MONTH_KEY, *BAR_VALUES]

# Data columns of the store files; the month key lives in the partition folders.
STORE_SCHEMA = (
    "timestamp timestamp, open double, high double, low double, close double, volume double, "
    "volumeNotional double, tradesDone bigint, request_id bigint, landed_at timestamp, pos int, "
    "ticker string, exchange string, year int, month int"
)

LANDED_SCHEMA = (
    "request_id bigint, ticker string, exchange string, body string, landed_at timestamp"
)

TICK_SCHEMA = (
    "tick_id bigint, ticker string, exchange string, ts timestamp, price double, size double, "
    "side string, recv_at timestamp"
)

PROGRESS_COLUMNS = [
    *MONTH_KEY,
    "last_date_collected",
    "is_month_complete",
    "records_count",
    "file_size_bytes",
    "local_file_path",
    "archive_key",
    "archived",
    "archive_attempts",
    "last_attempt_at",
    "archive_error",
    "created_at",
    "updated_at",
]

PROGRESS_SCHEMA = (
    "ticker string, exchange string, year int, month int, last_date_collected date, "
    "is_month_complete boolean, records_count bigint, file_size_bytes bigint, "
    "local_file_path string, archive_key string, archived boolean, archive_attempts int, "
    "last_attempt_at timestamp, archive_error string, created_at timestamp, updated_at timestamp"
)

ATTEMPT_SCHEMA = (
    "ticker string, exchange string, year int, month int, attempt_no int, success boolean, error string, "
    "attempted_at timestamp"
)

# What the archive knows of each month: rows and content of both sides, and the files they were read from.
DIGEST_SCHEMA = (
    "ticker string, exchange string, year int, month int, store_rows bigint, store_digest string, "
    "store_stamp string, archive_rows bigint, archive_digest string, archive_stamp string"
)

RUN_COLUMNS = [
    "request_id",
    "ticker",
    "exchange",
    "start_date",
    "end_date",
    "status",
    "records_fetched",
    "error_message",
    "started_at",
    "completed_at",
    "created_at",
]

RUN_SCHEMA = (
    "request_id bigint, ticker string, exchange string, start_date date, end_date date, "
    "status string, records_fetched bigint, error_message string, started_at timestamp, "
    "completed_at timestamp, created_at timestamp"
)

ASSET_COLUMNS = [
    "ticker",
    "exchange",
    "is_active",
    "fetch_frequency_hours",
    "created_at",
    "updated_at",
]

ASSET_SCHEMA = (
    "ticker string, exchange string, is_active boolean, fetch_frequency_hours int, "
    "created_at timestamp, updated_at timestamp"
)

# A state of a series in the registry and the time it held: from valid_from until before valid_to.
HISTORY_SCHEMA = "ticker string, exchange string, is_active boolean, valid_from timestamp, valid_to timestamp"

REQUEST_COLUMNS = [
    "request_id",
    "ticker",
    "exchange",
    "start_date",
    "end_date",
    "specific_date",
]

RUN_STATUSES = ["pending", "running", "completed", "failed"]
FINISHED_STATUSES = ["completed", "failed"]
