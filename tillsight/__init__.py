"""tillsight: retail demand and pricing analytics on Apache Spark.

The library turns raw invoice-line exports into cleaned sales, a per-product
daily modelling panel, demand-forecast backtests and per-product price
elasticity with revenue-maximising price recommendations. Every operator is a
function from DataFrame to DataFrame, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
