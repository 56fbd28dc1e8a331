"""flightlens: Spark jobs for studying scheduled flights together with hourly weather.

The library turns raw monthly on-time flight files, airport weather feeds and a few
lookup files into staged tables, a weather-enriched fact table, a reporting table with
its summaries, a delay classifier, and predictions for planned flights.  Every job is a
Spark DataFrame plan; see the README for the list of jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
