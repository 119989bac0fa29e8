"""cardwatch: a Spark-native card warehouse and fraud-alert engine.

The package keeps type-2 dimension history for cards, accounts, card holders
and terminals, appends transaction and passport-blacklist facts past per-table
high-water marks, and flags suspicious card operations with point-in-time
joins and per-card sequences.  Every job is a composition of DataFrame
operations so that Catalyst plans it and the cluster runs it.

Sub-packages:

* ``functions``  column expressions (key trimming, full names, parsing, change tests)
* ``operators``  reusable DataFrame operators (as-of joins, skew-safe sequences, SCD2)
* ``sources``    readers and writers (delimited deliveries, spreadsheets, JDBC, staging)
* ``plans``      the warehouse jobs and the fraud report built from the operators
* ``streaming``  Structured Streaming versions of the loads and alerts
"""

__version__ = "0.1.0"
