"""Command line: build a warehouse from a source schema, then check it.

    python -m wharf build  --extracts /data/extracts --schema shop --database shop
    python -m wharf build  --jdbc-url jdbc:mysql://host/shop --jdbc-properties creds.properties \\
                           --schema shop --database shop --read-partitions 4 --source-timezone UTC
    python -m wharf verify --extracts /data/extracts --schema shop --database shop

The JDBC properties file holds ``key=value`` lines (user, password, driver);
its content is passed to the JDBC reader and never printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wharf.operators import verify
from wharf.operators.ingest import ingest_schema
from wharf.sources.jdbc import JdbcSource
from wharf.sources.parquet import ParquetSource


def _read_properties(path: str) -> dict[str, str]:
    props = {}
    with open(path, encoding="utf-8") as fh:
        for line in fh:
            line = line.strip()
            if line and not line.startswith("#") and "=" in line:
                key, value = line.split("=", 1)
                props[key.strip()] = value.strip()
    return props


def _source(args):
    if args.extracts:
        return ParquetSource(args.extracts)
    return JdbcSource(args.jdbc_url, _read_properties(args.jdbc_properties) if args.jdbc_properties else {})


def _catalog(spark, source, args):
    if isinstance(source, ParquetSource):
        return source.columns(spark)
    return source.columns(spark, args.schema)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wharf", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["build", "verify"])
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--extracts", help="folder with one <table>.parquet per table and column_catalog.parquet")
    where.add_argument("--jdbc-url", help="JDBC URL of the source database")
    parser.add_argument("--jdbc-properties", help="file of key=value JDBC properties (user, password, driver)")
    parser.add_argument("--schema", required=True, help="source schema, matched exactly")
    parser.add_argument("--database", required=True, help="warehouse database")
    parser.add_argument("--routes", nargs="*", choices=["plain", "varbinary", "blob"], help="only these routes")
    parser.add_argument("--read-partitions", type=int, default=1, help="key ranges per integer-keyed JDBC table")
    parser.add_argument("--source-timezone", help="zone of the source's wall-clock timestamps; stored as UTC")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wharf-{args.command}").getOrCreate()
    source = _source(args)
    catalog = _catalog(spark, source, args)
    if args.command == "build":
        result = ingest_schema(
            spark, source, catalog, args.schema, args.database, routes=args.routes,
            read_partitions=args.read_partitions, source_timezone=args.source_timezone,
        )
        result.show(truncate=False)
        return 0
    checks = verify.ingest_reconciliation(spark, source, catalog, args.schema, args.database)
    checks.show(truncate=False)
    failed = checks.filter("NOT matches").count()
    conformance = verify.schema_conformance_check(spark, catalog, args.schema, args.database)
    bad_columns = conformance.filter("status <> 'ok'")
    bad_columns.show(truncate=False)
    return 1 if failed or bad_columns.count() else 0


if __name__ == "__main__":
    sys.exit(main())
