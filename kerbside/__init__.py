"""kerbside: distributed cleaning, enrichment, profiling and price modelling
for scraped marketplace listings on Apache Spark."""

__version__ = "0.1.0"
