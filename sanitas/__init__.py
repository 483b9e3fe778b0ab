"""Spark jobs that turn a health-facility registry into a regional warehouse.

The package cleans neighbourhood names with ordered rule tables, builds the
dimensions and facts of a star schema for one reporting month, checks keys and
required columns, decodes region map documents, and reports population, income,
beds and facility counts per region and provider type.

Subpackages:

* ``sources``   -- typed readers for the raw tables and table writers.
* ``functions`` -- column expressions: stable keys, flags, periods, text folding.
* ``operators`` -- reusable DataFrame operators (scope, rules, joins, checks, maps).
* ``plans``     -- the warehouse jobs and reports composed from the operators.
* ``streaming`` -- Structured Streaming versions of the bed and registry feeds.
"""

DEFAULT_PERIOD = "2024/03"
DEFAULT_GRACE_DAYS = 30
