"""friendgraph: mutual-friend analytics over friend-list and profile text, on Spark.

Raw friend-list lines (``user<TAB>friend,friend,...``) and profile lines
(``id,name,...,birth_date``) are parsed into typed DataFrames, merged into a
clean directed graph, and analysed with Spark built-ins: mutual friends of
every friendship, the most connected pairs, friend details, oldest-friend
ages, triangles, input-quality reports, incremental upserts and streaming
maintenance.

Layout:

* ``functions`` - column expressions (field splitting, strict id parsing,
  lenient dates, text layouts).
* ``sources`` - readers for line tables and text files, the text sink.
* ``operators`` - DataFrame -> DataFrame graph and profile operators.
* ``plans`` - end-to-end jobs over a folder of input tables.
* ``streaming`` - Structured Streaming jobs that keep stored tables current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
