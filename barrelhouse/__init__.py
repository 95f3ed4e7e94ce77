"""barrelhouse: a Spark-native retail liquor-sales warehouse.

Loads raw invoice lines, county census and crime figures and city temperatures into
typed staging tables, builds a star schema of one fact and five dimensions, gates each
load on quality checks, and answers consumption questions (by place, category, vendor,
month, weather and demographics). Every operator is a function from DataFrames to a
DataFrame, so Catalyst plans the whole job and the work runs on the executors.
"""

__version__ = "0.1.0"
