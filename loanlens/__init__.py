"""loanlens: Spark-native analysis of how relief loans spread over places,
industries and kinds of borrower.

The library is organised in layers:

* ``loanlens.sources``   - read raw loan files and lookups under declared
  schemas; write result tables to the shared output folder.
* ``loanlens.functions`` - column expressions (code prefixes, NumPy-style
  rounding, normal density and distribution function, label helpers).
* ``loanlens.operators`` - ``DataFrame -> DataFrame`` building blocks:
  cleaning, hierarchy labelling, group totals, scorecards, rankings,
  profiles, histograms and normal-fit outlier reports.
* ``loanlens.plans``     - named jobs of the form ``job(spark, data_dir)``
  that read the tables of a data folder and return one result.
* ``loanlens.streaming`` - the cleaning and running totals as Structured
  Streaming jobs with durable progress.
"""

__version__ = "0.1.0"
