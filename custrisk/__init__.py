"""Customer risk scoring on Spark.

Raw payment transactions are cleaned, summarised per customer as recency,
frequency and monetary (RFM) measures, segmented with k-means into a proxy
high-risk label, turned into a per-transaction feature matrix, and used to
train, compare and apply classifiers. Every step is a DataFrame job, so the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
