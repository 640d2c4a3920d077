"""fxlake: daily foreign-exchange rates as Spark jobs.

Raw rate documents are validated and flattened into a typed staging table,
merged by key (incremental path) or rebuilt from one run (snapshot path),
published as a mart of 1- and 7-observation changes per currency pair, and
checked by data-quality rules.  Every step is a DataFrame transformation, so
Catalyst plans and Spark distributes the work.
"""

__all__ = ["schemas"]
