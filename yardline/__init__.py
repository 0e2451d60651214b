"""yardline: ingest and analytics for a used-car export shop, built on Spark.

The package turns the shop's relational extracts (buyers, cars, orders,
shipments, carts, page views, reviews and a raw auction listing feed) into
clean tables and dashboard figures.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans each job as a whole and the work
spreads over the cluster.

Layout:

* ``sources``   - reading the stored tables and CSV feeds, writing CSV exports
* ``functions`` - column expressions shared by the operators
* ``operators`` - validation, keys, sales, funnel, inventory, customers,
  shipping, maintenance and approximate summaries
* ``plans``     - whole jobs that read tables from a folder and run operators
* ``streaming`` - Structured Streaming versions of the page-view jobs
"""

from yardline.functions.dates import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
