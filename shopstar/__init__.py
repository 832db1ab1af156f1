"""shopstar: a Spark-native warehouse and analytics library for retail order data.

It validates a normalized order-entry source, builds a star schema at
order-line grain, reconciles it with its sources, answers business reports,
and ingests full and incremental CSV drops with watermarks, quarantine,
quality logs, history tables and streaming loads.
"""

__version__ = "0.1.0"
