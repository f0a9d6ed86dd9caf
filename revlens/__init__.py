"""revlens: product catalogue and customer review analytics on Spark.

Sub-packages:

- ``functions``: column expressions that parse and standardize raw text;
- ``sources``: table readers, Parquet and CSV sinks, the raw CSV review parser;
- ``operators``: DataFrame-to-DataFrame cleaning, joins, metrics, rankings;
- ``plans``: reports and stored jobs over a folder of tables;
- ``streaming``: jobs that keep stored tables current from the change feed.
"""
