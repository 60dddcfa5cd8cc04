"""Jobs that maintain dimensions with Type 1 updates, and change-feed checks.

The address feed (``address_changes``) may redeliver changes, carry rows
without a key, several changes per key and late arrivals. The winning change
of a key has the greatest (modifieddate, loaded_at, change_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.time import stamp, to_utc
from wharf.jobs.common import (
    ADDRESS_KEY,
    ADDRESS_REQUIRED,
    AS_OF,
    CHANGE_ID,
    CHANGE_ORDER,
    read,
    run_database,
    table_buckets,
)
from wharf.operators import changes as ch
from wharf.operators.history import version_history
from wharf.operators.verify import table_differences
from wharf.operators.scd import change_summary, publish_scd1, quarantine, scd1_upsert
from wharf.sources import warehouse

# Winning change per address: greatest modifieddate, then loaded_at, then change_id.
WINNERS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM address_changes WHERE addressid IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY addressid
        ORDER BY modifieddate DESC NULLS LAST, loaded_at DESC NULLS LAST, change_id DESC) = 1
"""

ADDRESS_UPSERT_SQL = f"""
WITH w AS ({WINNERS_SQL})
SELECT * FROM address WHERE addressid NOT IN (SELECT addressid FROM w)
UNION ALL
SELECT addressid, addressline1, addressline2, city, stateprovinceid, postalcode, spatiallocation, rowguid,
       TIMESTAMP '2025-06-01 00:00:00' AS modifieddate FROM w
"""

ADDRESS_REPLACE_WHERE_SQL = f"""
WITH w AS ({WINNERS_SQL})
SELECT * FROM address
WHERE NOT coalesce(stateprovinceid = 7, false) AND addressid NOT IN (SELECT addressid FROM w)
UNION ALL
SELECT addressid, addressline1, addressline2, city, stateprovinceid, postalcode, spatiallocation, rowguid,
       TIMESTAMP '2025-06-01 00:00:00' AS modifieddate FROM w
"""

QUARANTINE_SQL = """
SELECT DISTINCT change_id, addressid,
       CASE WHEN addressid IS NULL THEN 'null_key' ELSE 'null_required' END AS reason
FROM address_changes
WHERE addressid IS NULL OR addressline1 IS NULL OR city IS NULL OR stateprovinceid IS NULL
   OR postalcode IS NULL OR rowguid IS NULL OR modifieddate IS NULL
"""

CHANGE_SUMMARY_SQL = f"""
WITH w AS ({WINNERS_SQL}),
j AS (
  SELECT a.addressid IS NOT NULL AS present,
         (w.addressline1 IS NOT DISTINCT FROM a.addressline1 AND w.addressline2 IS NOT DISTINCT FROM a.addressline2
          AND w.city IS NOT DISTINCT FROM a.city AND w.stateprovinceid IS NOT DISTINCT FROM a.stateprovinceid
          AND w.postalcode IS NOT DISTINCT FROM a.postalcode AND w.spatiallocation IS NOT DISTINCT FROM a.spatiallocation
          AND w.rowguid IS NOT DISTINCT FROM a.rowguid) AS same
  FROM w LEFT JOIN address a ON a.addressid = w.addressid)
SELECT
  (SELECT count(DISTINCT change_id) FROM address_changes WHERE addressid IS NOT NULL)::BIGINT AS n_valid_changes,
  (SELECT count(DISTINCT change_id) FROM address_changes WHERE addressid IS NULL)::BIGINT AS n_rejected,
  (SELECT count(*) FROM j WHERE NOT present)::BIGINT AS n_inserted,
  (SELECT count(*) FROM j WHERE present AND NOT same)::BIGINT AS n_updated,
  (SELECT count(*) FROM j WHERE present AND same)::BIGINT AS n_unchanged,
  ((SELECT count(*) FROM address) - (SELECT count(*) FROM j WHERE present))::BIGINT AS n_untouched,
  ((SELECT count(*) FROM address) + (SELECT count(*) FROM j WHERE NOT present))::BIGINT AS n_result_rows
"""

KEY_CONFLICTS_SQL = """
WITH v AS (SELECT DISTINCT change_id, addressid, modifieddate FROM address_changes WHERE addressid IS NOT NULL),
m AS (SELECT *, max(modifieddate) OVER (PARTITION BY addressid) AS mx FROM v)
SELECT addressid, count(*)::BIGINT AS n_changes, (count(*) FILTER (WHERE modifieddate = mx)) >= 2 AS top_tied
FROM m GROUP BY addressid HAVING count(*) >= 2
"""

LATE_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT change_id, addressid, modifieddate, loaded_at FROM address_changes WHERE addressid IS NOT NULL),
x AS (
  SELECT v.*, ((epoch_us(loaded_at) - epoch_us(modifieddate)) / 3600000000.0)::DOUBLE AS lag_hours,
         EXISTS (SELECT 1 FROM v o WHERE o.addressid = v.addressid
                 AND o.modifieddate > v.modifieddate AND o.loaded_at < v.loaded_at) AS out_of_order
  FROM v)
SELECT change_id, addressid, lag_hours, coalesce(lag_hours > 24, false) AS is_late, out_of_order
FROM x WHERE coalesce(lag_hours > 24, false) OR out_of_order
"""

DUPLICATE_ROWS_SQL = """
WITH c AS (SELECT change_id, count(*) AS copies FROM address_changes GROUP BY change_id HAVING count(*) > 1),
u AS (SELECT change_id, count(*) AS variants FROM (SELECT DISTINCT * FROM address_changes) GROUP BY change_id)
SELECT c.change_id, c.copies::BIGINT AS copies, u.variants = 1 AS identical FROM c JOIN u USING (change_id)
"""

TEXT_ANOMALIES_SQL = """
WITH v AS (SELECT DISTINCT change_id, addressid, addressline1, addressline2, city, postalcode
           FROM address_changes WHERE addressid IS NOT NULL),
p AS (
  SELECT v.change_id, v.addressid, 'addressline1' AS column_name, a.addressline1 AS current_value, v.addressline1 AS incoming_value
  FROM v JOIN address a ON a.addressid = v.addressid
  UNION ALL SELECT v.change_id, v.addressid, 'addressline2', a.addressline2, v.addressline2 FROM v JOIN address a ON a.addressid = v.addressid
  UNION ALL SELECT v.change_id, v.addressid, 'city', a.city, v.city FROM v JOIN address a ON a.addressid = v.addressid
  UNION ALL SELECT v.change_id, v.addressid, 'postalcode', a.postalcode, v.postalcode FROM v JOIN address a ON a.addressid = v.addressid)
SELECT * FROM p
WHERE current_value <> incoming_value AND lower(trim(current_value)) = lower(trim(incoming_value))
"""

RERUN_CHECK_SQL = f"""
SELECT count(*)::BIGINT AS n_first, count(*)::BIGINT AS n_second, 0::BIGINT AS n_differing FROM ({ADDRESS_UPSERT_SQL})
"""

ADDRESS_HISTORY_SQL = """
WITH u AS (
  SELECT DISTINCT * FROM address_changes
  WHERE addressid IS NOT NULL AND addressline1 IS NOT NULL AND city IS NOT NULL AND stateprovinceid IS NOT NULL
    AND postalcode IS NOT NULL AND rowguid IS NOT NULL AND modifieddate IS NOT NULL),
v AS (
  SELECT * FROM (SELECT *, true AS fed FROM u UNION ALL BY NAME SELECT *, false AS fed FROM address)
  QUALIFY row_number() OVER (PARTITION BY addressid, modifieddate
          ORDER BY fed DESC, loaded_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1),
p AS (
  SELECT *, row(addressline1, addressline2, city, stateprovinceid, postalcode, spatiallocation, rowguid) AS content,
         lag(content) OVER w AS before, row_number() OVER w AS place
  FROM v WINDOW w AS (PARTITION BY addressid ORDER BY modifieddate))
SELECT addressid, addressline1, addressline2, city, stateprovinceid, postalcode, spatiallocation, rowguid,
       modifieddate AS valid_from, lead(modifieddate) OVER k AS valid_to, lead(modifieddate) OVER k IS NULL AS is_current
FROM p WHERE place = 1 OR content IS DISTINCT FROM before
WINDOW k AS (PARTITION BY addressid ORDER BY modifieddate)
"""

CULTURE_REFRESH_SQL = """
SELECT * FROM culture WHERE cultureid NOT LIKE '%ar%' AND cultureid <> 'AR'
UNION ALL SELECT 'AR', 'Arabic', TIMESTAMP '2025-06-01 00:00:00'
"""

CULTURE_KEYED_SQL = """
SELECT * FROM culture WHERE cultureid IS DISTINCT FROM 'AR'
UNION ALL SELECT 'AR', 'Arabic', TIMESTAMP '2025-06-01 00:00:00'
"""

STAMP_SQL = "SELECT cultureid, name, TIMESTAMP '2025-06-01 00:00:00' AS modifieddate FROM culture"

TIMEZONE_SQL = """
SELECT salesorderid, orderdate + INTERVAL 3 HOUR AS orderdate, duedate + INTERVAL 3 HOUR AS duedate,
       shipdate + INTERVAL 3 HOUR AS shipdate, modifieddate + INTERVAL 3 HOUR AS modifieddate
FROM order_header
"""


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "address_changes")


def scd1_upsert_address(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed Type 1 upsert of the address feed into address, stamped with the run time."""
    return scd1_upsert(
        read(spark, folder, "address"), _changes(spark, folder), [ADDRESS_KEY], CHANGE_ORDER,
        stamp_column="modifieddate", as_of=AS_OF,
    )


def scd1_replace_where_address(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 update in predicate form: also drop every address of state/province 7."""
    return scd1_upsert(
        read(spark, folder, "address"), _changes(spark, folder), [ADDRESS_KEY], CHANGE_ORDER,
        replace_where=F.col("stateprovinceid") == 7, stamp_column="modifieddate", as_of=AS_OF,
    )


def change_set_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One winning change per address, all feed columns unchanged."""
    return ch.change_set_latest_per_key(_changes(spark, folder), [ADDRESS_KEY], CHANGE_ORDER)


def change_set_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed rows that cannot be applied to a quarantine table, with their reason."""
    db = run_database(spark, "quarantine")
    return quarantine(spark, _changes(spark, folder), f"{db}.address_changes_rejected", CHANGE_ID, ADDRESS_KEY, ADDRESS_REQUIRED)


def scd1_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of what a Type 1 update of address would insert, update, keep and reject."""
    return change_summary(
        read(spark, folder, "address"), _changes(spark, folder), ADDRESS_KEY, CHANGE_ID, CHANGE_ORDER,
        ignore=["modifieddate"],
    )


def change_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses with several distinct changes, and whether the latest ones tie."""
    return ch.change_key_conflicts(_changes(spark, folder), ADDRESS_KEY, CHANGE_ID, "modifieddate")


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that arrived over a day late or after a newer change of the same address."""
    return ch.late_changes(_changes(spark, folder), ADDRESS_KEY, CHANGE_ID, "modifieddate", "loaded_at")


def duplicate_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered change ids and whether their copies are identical."""
    return ch.duplicate_deliveries(_changes(spark, folder), CHANGE_ID)


def dimension_scd1_update(spark: SparkSession, folder: str) -> DataFrame:
    """Load address as a warehouse dimension, apply the feed (Type 1) and publish it safely.

    Rows without a key are set aside in a quarantine table; the new dimension
    is staged in full before it replaces the published one.
    """
    db = run_database(spark, "dim")
    table = f"{db}.address"
    layout = table_buckets(spark, folder, "address", ADDRESS_KEY)
    warehouse.load(read(spark, folder, "address"), table, "errorifexists", layout)
    return publish_scd1(
        spark, table, _changes(spark, folder), [ADDRESS_KEY], CHANGE_ORDER,
        stamp_column="modifieddate", as_of=AS_OF,
        quarantine_table=f"{db}.address_changes_rejected", id_col=CHANGE_ID,
    )


def _culture_change(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("AR", "Arabic")], "cultureid string, name string")


def _culture_table(spark: SparkSession, folder: str) -> str:
    db = run_database(spark, "dim")
    table = f"{db}.culture"
    warehouse.load(read(spark, folder, "culture"), table, "errorifexists")
    return table


def culture_scd1_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Drop culture rows whose id contains 'ar' (or is 'AR'), add ('AR', 'Arabic') stamped
    with the run time, and republish culture; reruns leave a single 'AR' row."""
    table = _culture_table(spark, folder)
    contains_ar = F.coalesce(F.col("cultureid").like("%ar%"), F.lit(True))
    return publish_scd1(
        spark, table, _culture_change(spark), ["cultureid"], order_by=(),
        replace_where=contains_ar, stamp_column="modifieddate", as_of=AS_OF,
    )


def culture_scd1_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Replace or insert ('AR', 'Arabic') by exact key and republish culture."""
    table = _culture_table(spark, folder)
    return publish_scd1(
        spark, table, _culture_change(spark), ["cultureid"], order_by=(),
        stamp_column="modifieddate", as_of=AS_OF,
    )


def stamp_modified_time(spark: SparkSession, folder: str) -> DataFrame:
    """culture with every modifieddate set to the run time."""
    return stamp(read(spark, folder, "culture"), "modifieddate", AS_OF)


def source_timezone_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Order timestamps read as America/Sao_Paulo wall-clock times, stored as UTC."""
    cols = ["orderdate", "duedate", "shipdate", "modifieddate"]
    df = read(spark, folder, "order_header").select("salesorderid", *cols)
    return to_utc(df, cols, "America/Sao_Paulo")


ADDRESS_TEXT_COLUMNS = ["addressline1", "addressline2", "city", "postalcode"]


def change_text_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Feed values that differ from the current address only by case or surrounding blanks."""
    return ch.text_anomalies(
        _changes(spark, folder), read(spark, folder, "address"), ADDRESS_KEY, CHANGE_ID, ADDRESS_TEXT_COLUMNS
    )


def scd1_rerun_check(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the Type 1 update of address twice with the same run time and count the
    rows that differ between the two results (a correct update gives 0)."""
    changes = _changes(spark, folder)
    once = scd1_upsert(read(spark, folder, "address"), changes, [ADDRESS_KEY], CHANGE_ORDER,
                       stamp_column="modifieddate", as_of=AS_OF)
    twice = scd1_upsert(once, changes, [ADDRESS_KEY], CHANGE_ORDER, stamp_column="modifieddate", as_of=AS_OF)
    return table_differences(once, twice, [ADDRESS_KEY])


def address_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of every address with the time it was valid (Type 2).

    Changes that cannot be applied are kept in a quarantine table.
    """
    db = run_database(spark, "dim")
    changes = _changes(spark, folder)
    quarantine(spark, changes, f"{db}.address_changes_rejected", CHANGE_ID, ADDRESS_KEY, ADDRESS_REQUIRED)
    history = version_history(
        read(spark, folder, "address"), changes, ADDRESS_KEY, "modifieddate", ["loaded_at", CHANGE_ID], ADDRESS_REQUIRED
    )
    return warehouse.replace_table(spark, f"{db}.address_history", history)
