"""Jobs and queries over an input folder of landed tables.

Each query takes a Spark session and a folder holding ``series_catalog``,
``api_responses`` and ``raw_observations`` as Parquet, and returns a
DataFrame.  Jobs that write tables put them in a fresh folder under the
session's checkpoint folder and return what they wrote, read back.
"""
