"""Default settings for the tracked sites and market. Operators accept overrides as arguments."""

from datetime import UTC, date, datetime

# Jobs never read the wall clock, so runs are reproducible. These timestamps are the defaults
# when the caller does not provide one.
RUN_TIME = datetime(2021, 12, 15, 20, tzinfo=UTC)
LAST_FULL_BUILD = datetime(2021, 12, 1, tzinfo=UTC)

# Start of the holdout periods for ticker-days and message texts.
PRICE_TEST_START = date(2021, 9, 1)
TEXT_TEST_START = datetime(2021, 10, 1, tzinfo=UTC)

# Stored codes for the over-the-counter (OTC) market and for active messages. Both are case-sensitive.
OTC_EXCHANGE = "usotc"
ACTIVE_MESSAGE_STATUS = "Active"

# URL prefix of board pages, and the HTML element ID of their stock quote link.
BOARD_URL_PREFIX = "https://boards.example/"
QUOTE_LINK_ID = "ctl00_CP1_bq_fqt_hldq"

# URL prefix of watched pages, the CSS class of their notice, and the text shown when there is no update.
WATCHED_URL_PREFIX = "https://venues.example/"
NOTICE_CLASS = "p-alert__text"
EXPECTED_NOTICE = "Please check back for 2022 information."
