"""cohortframe: Spark DataFrame building blocks and jobs for clinical and genomic study tables.

The package turns the stored form of an oncology study's records (coded lookups, text ids,
text dates, arrival order) into decoded, cleaned and reshaped tables: per-visit receptor
subtypes, wide patient summaries, sample-to-receptor linkage, audits, quarantines and
incrementally maintained "latest" tables. Every function is a lazy DataFrame transformation
that Spark plans and distributes; nothing collects table data on the driver.
"""

__version__ = "0.1.0"
