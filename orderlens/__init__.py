"""orderlens: order-fulfilment analytics and data hygiene on Apache Spark.

Finds late deliveries on local or UTC calendar days, labels them by season,
checks, summarizes and exports them, and protects and repairs the text columns
around them, as DataFrame jobs that Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
