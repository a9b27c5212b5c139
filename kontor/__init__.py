"""kontor: a general ledger and its analytics jobs, written as Spark DataFrame plans.

The package turns journal lines or streams of journal vouchers into monthly opening,
movement, closing and year-to-date balances for every company and every level of the
account hierarchy, and carries the file, JDBC, Kafka, relational, text, streaming,
graph and machine-learning jobs that surround that ledger.

Layout:

* ``functions``  - ``Column -> Column`` helpers (periods, tokens, line parsers).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (ledger, relational,
  aggregates, graph, machine learning, message codecs).
* ``sources``    - readers and writers at the edges (files, catalog, JDBC, Kafka).
* ``streaming``  - Structured Streaming jobs (ledger stages, word counts, click streams).
* ``plans``      - whole jobs over a folder of tables, one function per job.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
