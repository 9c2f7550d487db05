"""feedpulse: product analytics and experiment analysis for feed and messenger logs on Spark.

Every public function takes and returns Spark DataFrames and stays lazy; the heavy work
(scans, aggregations, joins, resampling) runs on the cluster, never on the driver.

Subpackages:

* ``sources``   – declared schemas, log readers and partitioned table writers
* ``functions`` – column expressions: day keys, safe ratios, percent change, hashing, p-values
* ``operators`` – reusable distributed operators: histograms, prefix sums and ranks,
  Welch and Mann–Whitney tests, Poisson bootstrap, subsampling, descriptive statistics
* ``plans``     – the analytics jobs: KPIs and reports, daily slices ETL, experiment analysis,
  audience and retention analyses, ingestion and deduplication
* ``streaming`` – Structured Streaming versions of the daily KPI, intraday, messenger and slice jobs
"""

__version__ = "0.1.0"
