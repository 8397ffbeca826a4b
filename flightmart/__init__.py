"""flightmart: a Spark-native flight operations warehouse.

Loads landed flight, weather, airport and airline data, builds a
date-partitioned star schema with delay marts, audits it, keeps it current
from daily files or streams, and serves search and analytics queries. Every
operation is a function from DataFrames to DataFrames; ``flightmart.plans``
holds runnable jobs that read a folder of landed tables.
"""

__version__ = "0.1.0"
