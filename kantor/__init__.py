"""kantor: a Spark-native market-data warehouse.

Loads exchange rates, daily price bars and quarterly indicators into a star
schema, keeps a type-2 slowly changing stock dimension, converts amounts to
Polish zloty (PLN) in exact decimals, sets malformed and unmatched rows aside,
and reports on the result.  Every job is a composition of DataFrame
operations; nothing passes whole through the Spark driver.
"""

__all__ = ["session", "schemas"]
