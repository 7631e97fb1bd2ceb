"""Schemas of the raw tables.

The source enforces no constraints: any column may be null and any key may be duplicated.
"""

# The columns of each raw table, in order. Trade time is in epoch microseconds, with no time zone.
CUSTOMERS_SCHEMA = """
    customer_id bigint, first_name string, last_name string, date_of_birth date, email string,
    address_line string, city string, postcode string, country string, joined_date date
"""
CUSTOMER_HISTORY_SCHEMA = """
    customer_history_id bigint, customer_id bigint, email string, address_line string,
    city string, postcode string, valid_from date
"""
ACCOUNTS_SCHEMA = """
    account_id bigint, customer_id bigint, account_type string, account_status string,
    opened_date date
"""
SECURITIES_SCHEMA = """
    security_id bigint, ticker string, security_name string, asset_class string, sector string,
    currency string
"""
TRADES_SCHEMA = """
    trade_id bigint, account_id bigint, security_id bigint, trade_type string, quantity int,
    price double, trade_timestamp bigint
"""
TRADE_BATCHES_SCHEMA = f"{TRADES_SCHEMA}, batch_no int"

# The first five tables make up a full extract, the next four feed incremental runs, and the last
# is the archive of all account extracts.
SCHEMAS = {
    "customers": CUSTOMERS_SCHEMA,
    "customer_history": CUSTOMER_HISTORY_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "securities": SECURITIES_SCHEMA,
    "trades": TRADES_SCHEMA,
    "customer_history_delta": CUSTOMER_HISTORY_SCHEMA,
    "accounts_next": ACCOUNTS_SCHEMA,
    "securities_next": SECURITIES_SCHEMA,
    "trades_delta": TRADE_BATCHES_SCHEMA,
    "account_extracts": f"{ACCOUNTS_SCHEMA}, extract_date date",
}
SOURCE_TABLES = ("customers", "customer_history", "accounts", "securities", "trades")

# Customer attributes tracked by the change feed.
CONTACT_COLUMNS = ("email", "address_line", "city", "postcode")

# Personally identifiable attributes, removed on customer erasure.
PII_COLUMNS = ("first_name", "last_name", "date_of_birth", *CONTACT_COLUMNS)

# Accepted values for the categorical columns.
ACCOUNT_TYPES = ("ISA", "Pension", "Dealing")
ACCOUNT_STATUSES = ("Active", "Closed")
ASSET_CLASSES = ("Equity", "ETF", "Fund", "Bond")
TRADE_TYPES = ("BUY", "SELL")
