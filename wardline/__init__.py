"""wardline: multi-tenant admission feeds turned into validated, analysis-ready tables on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions (``sources``, ``functions``,
``operators``) composed into the admission feed pipeline and its jobs (``plans``) and into
continuous ingestion (``streaming``).  Every step is a declarative Spark plan: parsing,
de-duplication, validation, metrics and masking all run as built-in Spark SQL expressions.
"""

__version__ = "0.1.0"
