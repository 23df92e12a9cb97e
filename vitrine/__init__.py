"""vitrine: an e-commerce click-event lakehouse on Apache Spark.

Raw tracker exports land as bronze tables, are cleaned into silver (time
parsing, quote repair, deduplication, JSON flattening), joined to the product
dimension as gold, profiled, versioned and finally used to train a purchase
propensity model. Every step is a DataFrame transformation, so Spark plans,
distributes and optimises the work.
"""

__version__ = "0.1.0"
