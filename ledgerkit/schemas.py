"""Types, schemas and keys of the detail tables and marts."""

from __future__ import annotations

from pyspark.sql import types as T

# Money in account currency, exchange rates, and money converted to roubles.
# A rouble amount holds amount x rate exactly: (20,2) x (14,8) needs scale 10.
AMOUNT = T.DecimalType(20, 2)
RATE = T.DecimalType(14, 8)
RUB = T.DecimalType(30, 10)

# Account side markers: Cyrillic A (active) and Cyrillic Pe (passive).
ACTIVE = "А"
PASSIVE = "П"

# Currency codes of the rouble (the old and the current ISO code).
ROUBLE_CODES = ("810", "643")

DETAIL_TABLES = ("ft_balance_f", "ft_posting_f", "md_account_d",
                 "md_currency_d", "md_exchange_rate_d", "md_ledger_account_s")

# Primary keys of the keyed detail tables; postings have none.
TABLE_KEYS = {
    "ft_balance_f": ("on_date", "account_rk"),
    "md_account_d": ("data_actual_date", "account_rk"),
    "md_currency_d": ("currency_rk", "data_actual_date"),
    "md_exchange_rate_d": ("data_actual_date", "currency_rk"),
    "md_ledger_account_s": ("ledger_account", "start_date"),
}

# Stored schemas of the detail tables, as (column, type) in column order.
DETAIL_SCHEMAS = {
    "ft_balance_f": [("on_date", T.DateType()), ("account_rk", T.LongType()),
                     ("currency_rk", T.LongType()), ("balance_out", AMOUNT)],
    "ft_posting_f": [("oper_date", T.DateType()), ("credit_account_rk", T.LongType()),
                     ("credit_amount", AMOUNT), ("debet_account_rk", T.LongType()),
                     ("debet_amount", AMOUNT)],
    "md_account_d": [("data_actual_date", T.DateType()), ("data_actual_end_date", T.DateType()),
                     ("account_rk", T.LongType()), ("account_number", T.StringType()),
                     ("char_type", T.StringType()), ("currency_rk", T.LongType()),
                     ("currency_code", T.StringType())],
    "md_currency_d": [("currency_rk", T.LongType()), ("data_actual_date", T.DateType()),
                      ("data_actual_end_date", T.DateType()), ("currency_code", T.StringType()),
                      ("code_iso_char", T.StringType())],
    "md_exchange_rate_d": [("data_actual_date", T.DateType()), ("data_actual_end_date", T.DateType()),
                           ("currency_rk", T.LongType()), ("reduced_cource", RATE),
                           ("code_iso_num", T.StringType())],
    "md_ledger_account_s": [("chapter", T.StringType()), ("chapter_name", T.StringType()),
                            ("section_number", T.IntegerType()), ("section_name", T.StringType()),
                            ("subsection_name", T.StringType()), ("ledger1_account", T.StringType()),
                            ("ledger1_account_name", T.StringType()), ("ledger_account", T.StringType()),
                            ("ledger_account_name", T.StringType()), ("characteristic", T.StringType()),
                            ("start_date", T.DateType()), ("end_date", T.DateType())],
}

# The marts.
TURNOVER_TABLE = "dm_account_turnover_f"
BALANCE_TABLE = "dm_account_balance_f"
F101_TABLE = "dm_f101_round_f"

TURNOVER_COLUMNS = ("on_date", "account_rk", "credit_amount", "credit_amount_rub",
                    "debet_amount", "debet_amount_rub")
BALANCE_COLUMNS = ("on_date", "account_rk", "balance_out", "balance_out_rub")

F101_MEASURES = tuple(f"{m}_{x}" for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
                      for x in ("rub", "val", "total"))
F101_COLUMNS = ("from_date", "to_date", "chapter", "ledger_account", "characteristic") + F101_MEASURES
F101_SCHEMA = T.StructType(
    [T.StructField("from_date", T.DateType()), T.StructField("to_date", T.DateType()),
     T.StructField("chapter", T.StringType()), T.StructField("ledger_account", T.StringType()),
     T.StructField("characteristic", T.StringType())]
    + [T.StructField(m, RUB) for m in F101_MEASURES])


def struct_of(table: str) -> T.StructType:
    """The stored StructType of a detail table."""
    return T.StructType([T.StructField(n, t) for n, t in DETAIL_SCHEMAS[table]])
