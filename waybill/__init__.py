"""Parcel logistics analytics and data governance on PySpark.

Packages, in dependency order:

- ``functions``: column expressions.
- ``sources``: table definitions, readers and the warehouse that jobs publish to.
- ``operators``: DataFrame transformations that implement all business rules.
- ``plans``: batch jobs that read tables, apply operators and publish the results.
- ``streaming``: jobs that can also run as streaming queries.
"""

__version__ = "0.1.0"
