"""ledgerlens: subscription-business finance analytics on Apache Spark.

The library turns one transaction ledger into the numbers a SaaS finance team
reports every month: recurring revenue, recognition and deferral, margins,
retention and churn, acquisition cost and lifetime value, segment breakdowns,
payment anomalies and data-quality findings.  Every public operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans it and the work runs on the executors.

Packages:

* ``functions``  - column expressions shared by the operators (UTC months,
  rounding, label predicates).
* ``operators``  - the metrics, quality rules, model scoring and ledger
  maintenance operators.
* ``sources``    - reading, parsing, loading, storing and exporting ledgers.
* ``plans``      - ready-made jobs of ``(spark, tables_dir)`` that read the
  stored tables and run one operator with its documented parameters.
* ``streaming``  - Structured Streaming versions of the load, scoring,
  monthly-metric and status-merge jobs.
"""

__version__ = "0.1.0"
