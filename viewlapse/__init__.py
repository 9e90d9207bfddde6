"""viewlapse: viewer-churn analytics on Spark.

From a viewing-session log, a content catalog and subscriber profiles the
library cleans and deduplicates the records, builds per-user recency,
frequency, engagement, regularity and preference features at a cutoff,
labels churn as inactivity over a horizon, trains and evaluates churn
classifiers, and returns cohort and data-quality reports as DataFrames.

Subpackages:

- ``sources``: declared schemas, table readers and writers.
- ``functions``: column expressions (flag parsing, day arithmetic, entropy).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: the end-to-end pipelines composed from the operators.
- ``streaming``: incremental merges and streaming deduplication.
- ``jobs``: ready-made reports that read the three tables from a folder.
"""

__version__ = "0.1.0"
