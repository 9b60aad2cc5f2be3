"""tallyweave: batch and streaming analytics over event logs, tagged CSV extracts and text.

Three kinds of work, each a set of DataFrame functions built from Spark's own expressions:

* event statistics - week and month event and unique-user counts per city, subject and
  action, nested per city and written as Avro, plus a readable per-city report;
* record preparation - CSV lines that mix several record layouts are parsed, validated,
  merged by account and typed into nested Avro targets, all driven by a profile;
* word index - words of a text grouped under their lower-cased first letter in three
  alphabet ranges.

Sub-packages: ``sources`` (readers, parsers, writers), ``functions`` (column expressions),
``operators`` (DataFrame -> DataFrame steps), ``plans`` (whole jobs and table-level queries)
and ``streaming`` (incremental versions of the jobs).
"""

__all__ = ["config"]
