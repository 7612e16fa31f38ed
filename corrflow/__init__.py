"""corrflow: a credit-profile service over message logs, as Spark batch and streaming jobs.

Subpackages: ``functions`` (column expressions for keys and the wire format),
``sources`` (log tables), ``operators`` (domain-free joins, folds and graph
labelling), ``plans`` (the service's jobs and reports), ``streaming``
(Structured Streaming versions). ``catalog`` runs each report over a folder
of tables.
"""
