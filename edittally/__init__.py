"""edittally: Spark-native counting and ranking over edit logs and text corpora.

The package turns raw whitespace-delimited edit-log lines, corpus text lines and
``key<TAB>count`` tally lines into typed tables, counts edits per user, article,
weekday and date, counts words, ranks any of those counts and writes them back as
tab-separated text.  Every operator is a lazy ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and aggregates partially before each shuffle.

Layout:

* ``functions``  column expressions (field splitting, words, strict integers, weekdays)
* ``sources``    text scans, count-line parsing and the tab-separated sink
* ``operators``  table-level operators (parse, count, rank, words, feeds, graphs...)
* ``plans``      runnable jobs and named queries over a directory of tables
* ``streaming``  Structured Streaming versions of the counting jobs
"""

__version__ = "0.1.0"
