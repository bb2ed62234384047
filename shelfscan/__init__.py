"""shelfscan: Spark batch and streaming jobs for retail point-of-sale scan submissions.

Retail chains ("submitters") send weekly scan lines per store. The jobs in this
package turn those lines into two reporting tables (who submitted which week,
and whether each store reported own-brand and other-brand products per
category) and maintain a type-2 history of each store's scan-data status.

Layout:
    sources/    table readers with declared schemas, settings, XML shredding, sinks
    functions/  column expressions (code normalisation, ISO parsing, time shifts)
    operators/  reusable DataFrame operators (anti joins, flag rollups, range joins, SCD2)
    plans/      the business jobs built from the operators
    streaming/  the loads run as Structured Streaming queries
"""

__version__ = "0.1.0"
