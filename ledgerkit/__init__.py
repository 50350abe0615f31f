"""ledgerkit: ledger analytics for a bank's detail layer, built on Spark DataFrames.

Loads messy CSV extracts into keyed detail tables, derives the daily account
turnover and balance marts with point-in-time account versions and exchange
rates, rolls them up into the monthly Form 101 trial balance, and exchanges
that report as CSV. Every step is a Spark job over whole tables; money stays
in exact decimals throughout.
"""

__version__ = "0.1.0"
