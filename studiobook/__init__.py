"""studiobook: booking analytics for a photo studio, written as Spark jobs.

The library turns a studio's booking records into the tables a small business
runs on: a clean booking table loaded from messy spreadsheet exports and an
app change feed, monthly popularity artifacts, a package recommender and a
renewal model, and dashboard reports.  Every function takes and returns Spark
DataFrames; nothing collects data to the driver beyond bounded catalogues and
scalar statistics.

Subpackages:

* ``sources``   - reading and writing tables, CSV exports and workbooks.
* ``functions`` - column expressions: text cleaning, parsing, hashing, dates.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - whole jobs that compose operators and store their results.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
