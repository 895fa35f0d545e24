"""clickwise: click prediction with sparse logistic regression on Spark.

The library turns impression logs into labelled sparse samples, trains
L1/L2-regularised logistic regression with FTRL-Proximal (sharded local
learners whose states are averaged per feature), scores rows and reports
exact AUC, observed/expected ratio and mean absolute error. Samples, models
and metrics are all DataFrames; none of them is gathered on the driver.

Subpackages:

* ``sources``   - readers and writers of the text formats and the log table.
* ``functions`` - column expressions: JSON features, the position hash, labels.
* ``operators`` - DataFrame operators: sample building, lookups, training,
  scoring, metrics and reports.
* ``plans``     - whole jobs that chain the operators over a folder of tables.
* ``streaming`` - Structured Streaming versions of training, scoring and
  sample building.
"""

from clickwise.params import FtrlParams

__all__ = ["FtrlParams"]
