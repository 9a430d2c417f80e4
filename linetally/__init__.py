"""linetally: filtered running word counts over message topics, on Spark.

Messages are read from a topic (Kafka, or a folder of records with the broker's
record schema), kept when a key-value dimension holds a non-empty string under the
whole message line, split into words at ASCII white space, and counted per word.
Every count update is published as a record ``(word,count)``.  The same
DataFrame operators serve batch jobs and Structured Streaming queries.

Layout:

- ``functions``: column expressions (UTF-8 repair, tokenizer, count rendering).
- ``sources``: topic records, the dimension store, versioned tables, run folders.
- ``operators``: DataFrame -> DataFrame transforms (filter, tokenize, counts,
  dimension history, offsets, sketches).
- ``plans``: whole batch jobs over a folder of tables.
- ``streaming``: the same jobs as Structured Streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
