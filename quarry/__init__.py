"""quarry: Spark-native jobs over document collections, text lines and labelled records.

The package is a set of plain ``DataFrame -> DataFrame`` operators grouped by concern:

* ``quarry.functions``  column expressions (tokenizing, UTF-16 length, record parsing, distances)
* ``quarry.sources``    collection, text, JDBC and literal readers
* ``quarry.sinks``      collection and text writers with save-mode rules
* ``quarry.operators``  filters, frequencies, word counts, feature statistics, clustering
* ``quarry.streaming``  running word and label counts over line streams
* ``quarry.plans``      whole jobs that read named tables and compose the operators
"""

__version__ = "0.1.0"
