"""Jobs over a dataset folder.

Each public job takes (spark, folder), where `folder` holds the raw tables
(detector_readings, detector_locations, county_boundaries as Parquet), and
returns a DataFrame.  Jobs whose purpose is a table write it under the output
folder (see `lanewise.plans_support.output_dir`) and return the written table
read back.  SQL constants next to the jobs state, in DuckDB's dialect over the
raw tables, what several of the jobs return; the tests compare the two.
"""
