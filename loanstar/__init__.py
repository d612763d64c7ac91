"""loanstar: a Spark-native warehouse for sovereign lending data.

It lands monthly loan snapshots of two lenders (IBRD-style loans and
IDA-style credits) and daily USD exchange-rate documents as JSON, types and
upserts them into staging tables, conforms both lenders into one loan history
with validity intervals, publishes a star schema (borrowers, loans,
countries, dates, balances, rates) and runs exposure, currency and
data-quality reports over it.  Everything is expressed with DataFrame,
Spark SQL and Structured Streaming primitives.
"""

__version__ = "0.1.0"
