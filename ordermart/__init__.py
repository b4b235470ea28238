"""ordermart: a Spark-native data mart for marketplace order data.

The library loads raw order feeds into typed, validated source tables,
builds a star schema (five dimensions, two facts) from them, reconciles the
star against its sources, and answers business questions on revenue,
freight, delivery, cancellations, payments and reviews from either layer.

Everything is expressed with the DataFrame API so Catalyst plans the joins,
aggregations and scans; per-row Python is limited to small text helpers.
"""

__version__ = "0.1.0"
