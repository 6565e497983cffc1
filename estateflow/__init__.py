"""estateflow: property-listing ETL on Spark.

Scraped listing documents (nested JSON) become bronze tables, cleaned silver
tables and a gold star schema; a side chain cleans historical advert exports.
Everything is a DataFrame-to-DataFrame function built from native Spark
expressions, so the work is planned by Catalyst and runs on the executors.
"""

__version__ = "0.1.0"
