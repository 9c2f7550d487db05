"""The analytics jobs, each a lazy DataFrame plan over the feed and message logs.

``kpis`` and ``reports`` (daily figures and report rows), ``slices`` and ``rerun`` (the daily
ETL and its late-data rerun), ``ingest`` (validation and de-duplication), ``audience``
(dashboard datasets and retention), ``experiments`` and ``aa`` (A/B and A/A analysis), and
``catalog`` (ready-to-run jobs taking ``(spark, data_dir)``).
"""
