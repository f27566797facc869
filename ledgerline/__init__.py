"""Retail sales analytics on Spark.

The package cleans raw retail exports (a sales feed, a returns feed, a customer file, a
product catalog and small lookups) into a star schema and answers business questions over
it.  Every operator is a plain function from DataFrames to DataFrames: nothing is collected
to the driver and no session is created inside an operator.

Layout:

* ``functions``  column expressions (date parsing, name cleaning, bands, rounding, money)
* ``sources``    readers for the raw tables and CSV exports, writers for cleaned tables
* ``operators``  reusable relational building blocks (global ordering, tiles, statistics,
                 quality audits, growth, baskets)
* ``plans``      the cleaning jobs, the star joins and the business reports
* ``streaming``  incremental ingestion of the sales feed and a live monthly revenue table
"""

__version__ = "0.1.0"
