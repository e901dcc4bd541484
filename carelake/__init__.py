"""carelake: a Spark-native claims warehouse for a children's care program.

The package turns monthly fixed-width claim deliveries into staged, priced
and categorized claims, derives per-patient diagnosis cohorts and utilisation
risk tiers, and builds one analysis-ready claims table.  Every step is a
function from DataFrames to DataFrames, so Catalyst sees each job as one plan.

Layout:

* ``carelake.sources``   fixed-width feeds, archives, lookups, JDBC, table store
* ``carelake.functions`` column helpers and distributed stable numbering
* ``carelake.operators`` staging, categorization, cohorts, risk, snapshot, final table
* ``carelake.plans``     named jobs over a folder of tables and the monthly release run
* ``carelake.streaming`` continuous ingest of header feeds and adjustments
"""

from carelake.schema import KEY4, KEY5

__all__ = ["KEY4", "KEY5"]
