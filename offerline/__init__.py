"""offerline: retail-offer analytics on Spark.

The library turns stored retailer listing pages into offers, shapes offers
into deal messages and snapshot records, ingests the deal topic into a keyed
table with Structured Streaming, and answers the catalogue, search,
monitoring and recommendation questions asked of that data.  Every job is a
DataFrame transformation that Spark plans, partitions and shuffles; Python
runs inside tasks only where HTML has to be parsed.

Layout:

* ``functions`` - column expressions (price parsing, discounts, labels, JSON).
* ``sources``   - table, topic and snapshot readers and writers.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``streaming`` - Structured Streaming jobs over the deal topic.
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
