"""DataFrame -> DataFrame building blocks used by the jobs.

- ``relational``  keyed dedup, checked crossing, top-k slices, NULL-aware distinct counts
- ``crosstab``    per-group counts with one column per category
- ``sampling``    repeatable Bernoulli sampling by keyed hash
- ``ordered``     per-key look-back split by time segment
- ``intervals``   values that were valid at a row's time, joined by key and time bin
"""
