"""eventide: event analytics on Spark DataFrames.

The library turns click streams, logins, orders, payments, gifts, phone
presence, change records and wide-column mutations into analytic results:
time windows and top-N, running (keyed, ordered) aggregates, window and
interval joins, payment reconciliation, sequence detection, timers, late-data
tagging, change-record routing and file / table / topic connectors.

Every operator is a plain function from DataFrames to a DataFrame, built from
Spark's own relational operators so that Catalyst plans, prunes and pushes it
down, and so that it runs the same way on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
