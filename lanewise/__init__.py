"""lanewise: Spark jobs for roadside traffic-detector readings.

The package turns raw per-lane detector exports into a clean readings table
and derives data-quality audits, traffic trends, distributions, location and
county roll-ups, failure analyses, regression models and streaming views from
it.  Every operator is a function from DataFrame to DataFrame built on Spark's
DataFrame API and MLlib, so Catalyst plans it and the work scales out with the
cluster.

Layout:
    sources     explicit-schema readers for the raw tables (Parquet, CSV, GeoJSON)
    functions   column expressions (clock decoding, dates, site keys, split hashes)
    operators   DataFrame -> DataFrame building blocks, grouped by subject
    plans       jobs over a folder of tables: each takes (spark, folder)
    streaming   incremental merge of the raw feed and views kept up to date
    cli         `python -m lanewise JOB FOLDER` runs any job of `plans`
"""

__version__ = "0.2.0"
