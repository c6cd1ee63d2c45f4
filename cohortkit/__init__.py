"""cohortkit: cohort building and country reporting on Spark.

The library turns a names file and a locations file into a sampled cohort of
(location, person) pairs with repeatable pseudo-random health attributes, counts
that cohort into per-country reports, and loads published reports into a
country-keyed store, in batch or as files land through Structured Streaming.

Everything is expressed with DataFrame operations so that Catalyst plans the
work: every random draw is a keyed hash of
the row's own values (so results never depend on partitioning), and only
tables with a checked size bound are ever broadcast.

Sub-packages:

- ``functions``  column expressions: the keyed hash, categorical draws, labels
- ``operators``  DataFrame -> DataFrame building blocks (dedup, sample, pivot...)
- ``sources``    table access, CSV import/export and the versioned keyed store
- ``plans``      the jobs themselves, each a function of (spark, tables_dir)
- ``streaming``  file-arrival ingestion, notice manifest, first-seen names, triggered upserts
- ``llm``        preparation of training text; nothing else here imports it
- ``session``    size checks that guard broadcasts, the shared work folder, cluster settings
- ``cli``        run one batch job with ``spark-submit`` and save its result as Parquet
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
