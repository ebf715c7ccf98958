"""stationlab: weather-station observation analytics on Spark.

Acquire station files (listings, sampling, downloads, zip archives), read them in
batch or as a stream, and compute per-station series, monthly means and map layers.
Every job is a DataFrame plan; see the README for the list of jobs.
"""

__version__ = "0.1.0"
