"""Queries of the order-reservation job and the keyed writes it performs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stocksense.operators import merge as M
from stocksense.operators import orders as O
from stocksense.plans.common import tables

# Clock and user of the audit columns written by the registered merge query.
AUDIT_CLOCK = dt.datetime(2026, 3, 16, 6, 0, 0)
AUDIT_USER = "atp_batch"


def _decoded(spark, data_dir) -> DataFrame:
    (events,) = tables(spark, data_dir, "order_events")
    return O.decode(events)


def _checked(spark, data_dir) -> DataFrame:
    articles, stores = tables(spark, data_dir, "article_master", "stores")
    flat = O.flatten_orders(_decoded(spark, data_dir))
    return O.check_lines(flat, O.article_code_dictionary(articles), O.store_code_dictionary(stores))


def _acted(spark, data_dir) -> DataFrame:
    return O.line_actions(_checked(spark, data_dir), O.reservation_actions(spark))


def _upserts(spark, data_dir) -> DataFrame:
    return O.reservation_upserts(_acted(spark, data_dir))


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order header fields per message, flagging non-object JSON."""
    (events,) = tables(spark, data_dir, "order_events")
    return O.decode_orders(events)


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order item matched to its shipping group."""
    return O.flatten_orders(_decoded(spark, data_dir)).drop("creation_text")


def article_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy to master article codes."""
    (articles,) = tables(spark, data_dir, "article_master")
    return O.article_code_dictionary(articles)


def store_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy to master store codes, without channel 40."""
    (stores,) = tables(spark, data_dir, "stores")
    return O.store_code_dictionary(stores)


def order_line_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flattened order line, accepted or with its first failing check."""
    return O.order_line_checks(_checked(spark, data_dir))


def order_line_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALTA or BAJA per accepted line from site and folded state."""
    return O.order_line_actions(_acted(spark, data_dir))


def reservation_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservation rows that ALTA lines write."""
    return _upserts(spark, data_dir)


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest decoded version of each order."""
    return O.latest_order_versions(_decoded(spark, data_dir))


def order_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per site and current folded state."""
    return O.order_state_counts(O.latest_order_versions(_decoded(spark, data_dir)))


def order_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected order lines per site and reason."""
    return O.order_reject_counts(_checked(spark, data_dir))


def order_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered again in the same partition."""
    (events,) = tables(spark, data_dir, "order_events")
    return O.order_redeliveries(events)


def _target(spark, data_dir) -> DataFrame:
    (res,) = tables(spark, data_dir, "customer_reservations")
    return res


def order_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservation table after the whole order stream is applied."""
    acted = _acted(spark, data_dir)
    cand = O.reservation_candidates(acted)
    return O.apply_reservations(_target(spark, data_dir), cand)


def reopened_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations that a late message brought back after their release; they block stock that nobody collects."""
    (events,) = tables(spark, data_dir, "order_events")
    return O.reopened_reservations(_acted(spark, data_dir), events)


def _changes(spark, data_dir) -> DataFrame:
    return O.latest_changes(_upserts(spark, data_dir))


def _cols():
    return O.RESERVATION_KEY + O.RESERVATION_VALUES


def keyed_insert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reservations a strict insert of the stream's rows collides on."""
    return M.insert_conflicts(_target(spark, data_dir).select(*_cols()), _changes(spark, data_dir), O.RESERVATION_KEY)


def keyed_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reservations plus the stream's rows with new keys."""
    return M.keyed_insert_ignore(_target(spark, data_dir).select(*_cols()), _changes(spark, data_dir), O.RESERVATION_KEY)


def keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reservations overwritten by the stream's values."""
    return M.keyed_update(_target(spark, data_dir).select(*_cols()), _changes(spark, data_dir), O.RESERVATION_KEY)


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations inserted or replaced by the stream's rows."""
    return M.keyed_upsert(_target(spark, data_dir).select(*_cols()), _changes(spark, data_dir), O.RESERVATION_KEY)


def keyed_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations left after the stream's releases."""
    from pyspark.sql import functions as F

    deletes = _acted(spark, data_dir).filter(F.col("action") == F.lit("BAJA")).select(*O.RESERVATION_KEY)
    return M.keyed_delete(_target(spark, data_dir).select(*_cols()), deletes, O.RESERVATION_KEY)


def upsert_keep_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert keeping the insert audit of stored reservations."""
    target = _target(spark, data_dir)
    out = M.upsert_keep_created(target, _changes(spark, data_dir), O.RESERVATION_KEY, AUDIT_CLOCK, AUDIT_USER)
    return out.select(*O.RESERVATION_KEY, "ts_insert_dlk", "user_insert_dlk", "ts_update_dlk", "user_update_dlk")


def vanished_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reservations absent from the snapshot the stream produces."""
    old = _target(spark, data_dir).select(*_cols())
    return M.vanished_keys(old, order_reservations(spark, data_dir), O.RESERVATION_KEY)


def refresh_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three lookups the order stream loads (and reloads every six hours), with their sizes."""
    from pyspark.sql import functions as F

    from stocksense.sources.tables import table_path
    from stocksense.streaming.orders import LookupCache, table_lookups

    cache = LookupCache(table_lookups(table_path(data_dir, "article_master"), table_path(data_dir, "stores")))
    articles, stores, actions = cache.get(spark)
    names = ("article_codes", "store_codes", "actions")
    parts = [df.agg(F.count(F.lit(1)).alias("entries")).select(F.lit(n).alias("lookup"), "entries")
             for n, df in zip(names, (articles, stores, actions))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
