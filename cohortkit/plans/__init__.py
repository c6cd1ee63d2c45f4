"""The jobs: each a function of (spark, tables_dir) returning a DataFrame.

- ``cohort``     the sampled cohort and every report counted from it
- ``names``      cleaning, deduplication and diagnostics of the names table
- ``locations``  cleaning, quarantine and checks of the locations list
- ``people``     the person list without personal columns, dose labels
- ``reports``    checks on report drops and their keyed upsert
- ``notices``    landing notices: manifest, readiness, marker matching
- ``exports``    CSV export and the published report's reload
- ``run``        the gated end-to-end run
"""
