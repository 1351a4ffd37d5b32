"""Jobs: the cleaners, quality reports, business metrics, exchange rates,
indicators, country/currency dimension, loads and models.

Every job function takes DataFrames (or a SparkSession and folders) and returns
a DataFrame; ``*_job`` functions also write tables through a
:class:`quintet.sources.TableStore`.
"""
