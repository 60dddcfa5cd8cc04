"""wharf: build and maintain a Parquet data warehouse with Spark.

The package discovers the tables of a relational source from its column
catalog, routes them by their binary columns, copies them into catalog
tables (binary values stored as hexadecimal text), and keeps dimensions
current with Type 1 slowly changing dimension updates that are published
through a staged, recoverable table replacement.

Layout:
    sources/    reading source tables (Parquet extracts, JDBC) and the
                warehouse tables (load, create-as-select, insert, replace)
    functions/  column expressions: binary-to-text, time stamps and zones,
                exact money arithmetic
    plans/      catalog analysis: routes, binary columns, type plans,
                split planning for parallel reads
    operators/  data operations: change-set hygiene, SCD1 updates,
                profiling, warehouse reports, ingestion
    streaming/  continuous Type 1 upsert of a change feed
    jobs/       ready-made jobs of (spark, folder) over a folder of tables

``python -m wharf build|verify`` runs a warehouse build and its checks from
the command line.
"""

__version__ = "0.1.0"
