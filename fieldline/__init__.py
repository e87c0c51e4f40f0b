"""fieldline: batch and streaming record pipelines written as Spark DataFrame transforms.

The package is organised by kind of building block:

- ``fieldline.sources``   readers: Parquet tables, text and JSON lines, CSV with a header skip, schema files
- ``fieldline.sinks``     writers: table append, JSON lines, single-file output, dead-letter folders
- ``fieldline.functions`` ``Column -> Column`` helpers: cleaning, number parsing and rounding,
                          e-mail checks, tokenising, strict JSON decoding, array leaders
- ``fieldline.operators`` ``DataFrame -> DataFrame`` operators: rule routing, co-group,
                          lookups, HTTP enrichment, ordered-pattern counts, sessions, merges
- ``fieldline.plans``     the jobs themselves (customers, teams, sheets, words, keyed values, events)
- ``fieldline.streaming`` the same jobs over Structured Streaming sources
"""

__all__ = ["session"]
