"""E-commerce order messages turned into stock reservations.

Messages are JSON order documents read from a topic.  Each is parsed once
into a Variant; header fields and the item and shipping-group arrays are
read from it.  Items are matched to the shipping group of the same message
with a per-row ``filter`` over the message's own groups, so flattening
needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksense.config import EXCLUDED_ORDER_TYPES, FOOD_SITES, ORDER_TEXT_ZONE, RESERVATION_ACTIONS
from stocksense.functions.dates import parse_order_timestamp
from stocksense.functions.plan import computed_once
from stocksense.functions.text import fold_status
from stocksense.operators.merge import latest_per_key

MESSAGE_ID = ["topic", "partition", "offset"]
RESERVATION_KEY = ["matnr", "werks", "order_id", "site_id"]
RESERVATION_VALUES = ["order_date", "order_preparation_date", "order_delivery_date", "unit_measure", "amount",
                      "sherpa_order_status"]

ITEMS_TYPE = ("array<struct<smsSizeColor:string,smsId:string,locationId:string,variableWeight:boolean,"
              "quantity:int,grossWeight:double,shippingGroupId:string>>")
GROUPS_TYPE = "array<struct<shippingGroupId:string,pickingDate:string,deliveryInformation:struct<deliveryDate:string>>>"

ACTIONS_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("sherpa_order_status", T.StringType()),
])


def decode(events: DataFrame) -> DataFrame:
    """Parse each message; keeps the item and group arrays for flattening."""
    v = F.try_parse_json("value")
    d = events.select(*MESSAGE_ID, "timestamp", v.alias("_v"))
    ok = F.try_variant_get("_v", "$", "map<string,variant>").isNotNull()
    d = d.withColumn("malformed", ~ok)

    def get(path, t):
        return F.when(ok, F.try_variant_get("_v", path, t))

    return computed_once(d.select(
        *MESSAGE_ID, "timestamp", "malformed",
        get("$.omsOrderId", "string").alias("order_id"),
        get("$.siteId", "string").alias("site_id"),
        get("$.orderType", "string").alias("order_type"),
        get("$.state", "string").alias("state"),
        get("$.creationDate", "string").alias("creation_text"),
        get("$.commerceItems", ITEMS_TYPE).alias("items"),
        get("$.shippingGroups", GROUPS_TYPE).alias("groups"),
        F.size(get("$.commerceItems", "array<variant>")).alias("_ni"),
        F.size(get("$.shippingGroups", "array<variant>")).alias("_ng"),
    ).withColumns({
        "n_items": F.when(F.col("_ni") >= 0, F.col("_ni")),
        "n_groups": F.when(F.col("_ng") >= 0, F.col("_ng")),
    }).drop("_ni", "_ng"))


def decode_orders(events: DataFrame) -> DataFrame:
    """Order header fields per message, with a flag for non-object JSON."""
    return decode(events).select(*MESSAGE_ID, "malformed", "order_id", "site_id", "order_type", "state",
                                 "creation_text", "n_items", "n_groups")


def flatten_orders(decoded: DataFrame) -> DataFrame:
    """One row per item matched to its shipping group in the same message."""
    d = decoded.filter(~F.col("malformed"))
    x = d.select(*MESSAGE_ID, "order_id", "site_id", "order_type", "state", "creation_text", "groups",
                 F.posexplode("items").alias("item_pos", "it"))
    same = F.filter("groups", lambda g: g.shippingGroupId == F.col("it.shippingGroupId"))
    x = x.select("*", F.explode(same).alias("g"))
    it, g = F.col("it"), F.col("g")
    return x.select(
        *MESSAGE_ID, "item_pos", "order_id", "site_id", "order_type", "state",
        it.smsSizeColor.alias("sms_size_color"), it.smsId.alias("sms_id"), it.locationId.alias("location_id"),
        it.variableWeight.alias("variable_weight"), it.quantity.alias("quantity"),
        it.grossWeight.alias("gross_weight"), it.shippingGroupId.alias("shipping_group_id"),
        g.pickingDate.alias("picking_text"), g.deliveryInformation.deliveryDate.alias("delivery_text"),
        "creation_text",
    )


def article_code_dictionary(articles: DataFrame) -> DataFrame:
    """Legacy article code to master article (greatest code when shared)."""
    return articles.filter(F.col("code_legacy").isNotNull()).groupBy("code_legacy").agg(F.max("matnr").alias("matnr"))


def store_code_dictionary(stores: DataFrame) -> DataFrame:
    """Legacy store code to master store, leaving out sales channel 40."""
    keep = F.col("zsiteatica").isNotNull() & F.col("vtweg").isNotNull() & (F.col("vtweg") != F.lit("40"))
    return stores.filter(keep).groupBy("zsiteatica").agg(F.max("werks").alias("werks"))


def reservation_actions(spark: SparkSession, rows=RESERVATION_ACTIONS) -> DataFrame:
    """The action table: (site, folded state) to ALTA/BAJA and written status."""
    return spark.createDataFrame(list(rows), ACTIONS_SCHEMA)


def check_lines(flat: DataFrame, articles_dict: DataFrame, stores_dict: DataFrame) -> DataFrame:
    """Transcode article and store codes and give each line its first failing check."""
    code = F.when(F.col("site_id").isin(*FOOD_SITES), F.concat(F.col("sms_id"), F.lit("0000"))).otherwise(F.col("sms_size_color"))
    x = flat.withColumn("article_code", code)
    x = x.join(articles_dict.withColumnRenamed("code_legacy", "article_code"), "article_code", "left")
    x = x.join(stores_dict.withColumnRenamed("zsiteatica", "location_id"), "location_id", "left")
    ot = F.col("order_type")
    reason = (
        F.when(F.col("location_id").isNull(), F.lit("null_store"))
        .when(F.col("article_code").isNull(), F.lit("null_article"))
        .when(F.col("picking_text").isNull(), F.lit("null_picking_date"))
        .when(ot.isNull() | ot.isin(*EXCLUDED_ORDER_TYPES), F.lit("order_type"))
        .when(F.col("matnr").isNull(), F.lit("unknown_article"))
        .when(F.col("werks").isNull(), F.lit("unknown_store"))
    )
    return x.withColumn("reason", reason)


def order_line_checks(checked: DataFrame) -> DataFrame:
    return checked.select(*MESSAGE_ID, "item_pos", "article_code", "matnr", "werks", "reason")


def line_actions(checked: DataFrame, actions: DataFrame) -> DataFrame:
    """Accepted lines with the action their site and folded state call for.

    The action table is a fixed, bounded lookup and is broadcast.
    """
    ok = checked.filter(F.col("reason").isNull()).withColumn("_folded", fold_status(F.col("state")))
    acts = F.broadcast(actions.select("site_id", fold_status(F.col("order_status")).alias("_folded"),
                                      "action", "sherpa_order_status"))
    return ok.join(acts, ["site_id", "_folded"], "inner").drop("_folded")


def order_line_actions(acted: DataFrame) -> DataFrame:
    return acted.select(*MESSAGE_ID, "item_pos", "order_id", "site_id", "matnr", "werks", "action", "sherpa_order_status")


def with_reservation_values(acted: DataFrame, zone: str = ORDER_TEXT_ZONE) -> DataFrame:
    """Acted lines with the reservation values an ALTA writes: amount, unit and local times.

    Variable weight: gross weight / 1000 in KG (not multiplied by quantity);
    otherwise the quantity in EA.
    """
    vw = F.coalesce(F.col("variable_weight"), F.lit(False))
    amount = F.when(vw, F.col("gross_weight") / F.lit(1000.0)).otherwise(F.col("quantity").cast("double"))
    unit = F.when(vw, F.lit("KG")).otherwise(F.lit("EA"))
    return acted.select(
        *MESSAGE_ID, "item_pos", "matnr", "werks", "order_id", "site_id", "action",
        parse_order_timestamp("picking_text", zone).alias("order_date"),
        parse_order_timestamp("creation_text", zone).alias("order_preparation_date"),
        parse_order_timestamp("delivery_text", zone).alias("order_delivery_date"),
        unit.alias("unit_measure"), amount.alias("amount"), "sherpa_order_status",
    )


def reservation_upserts(acted: DataFrame, zone: str = ORDER_TEXT_ZONE) -> DataFrame:
    """Reservation rows that ALTA lines write; rows without an amount drop."""
    v = with_reservation_values(acted.filter(F.col("action") == F.lit("ALTA")), zone)
    return v.filter(F.col("amount").isNotNull()).drop("action")


def latest_changes(upserts: DataFrame) -> DataFrame:
    """One upsert per reservation key: greatest (partition, offset, item_pos)."""
    u = upserts.select("partition", "offset", "item_pos", *RESERVATION_KEY, *RESERVATION_VALUES)
    return latest_per_key(u, RESERVATION_KEY, ["partition", "offset", "item_pos"]).select(*RESERVATION_KEY, *RESERVATION_VALUES)


def reservation_candidates(acted: DataFrame, zone: str = ORDER_TEXT_ZONE) -> DataFrame:
    """ALTA upserts (with an amount) and BAJA releases, reduced to the latest per key.

    Both come from one pass over the acted lines; a BAJA carries no values.
    """
    v = with_reservation_values(acted, zone)
    alta = F.col("action") == F.lit("ALTA")
    v = v.filter(~alta | F.col("amount").isNotNull())
    v = v.select("partition", "offset", "item_pos", *RESERVATION_KEY, "action",
                 *[F.when(alta, F.col(c)).alias(c) for c in RESERVATION_VALUES])
    return latest_per_key(v, RESERVATION_KEY, ["partition", "offset", "item_pos"])


def reopened_reservations(acted: DataFrame, events: DataFrame, zone: str = ORDER_TEXT_ZONE) -> DataFrame:
    """Reservations whose last message creates them again after an earlier one had released them.

    ``released`` and ``returned`` are the times of the last release and of the
    first creation after it.  A key belongs to one order, so its lines are few.
    """
    alta, at = F.col("action") == F.lit("ALTA"), F.struct("partition", "offset", "item_pos", "topic")
    lines = with_reservation_values(acted, zone).filter(~alta | F.col("amount").isNotNull()).withColumn("at", at)
    key = Window.partitionBy(*RESERVATION_KEY)
    lines = lines.withColumn("gone", F.max(F.when(~alta, F.col("at"))).over(key)).filter(F.col("at") > F.col("gone"))
    back = lines.groupBy(*RESERVATION_KEY).agg(
        F.first("gone").alias("gone"), F.min("at").alias("back"), F.max(F.struct("at", "order_date", "unit_measure", "amount")).alias("last"))
    times = lambda name: events.select(*[F.col(c).alias(f"_{name}_{c}") for c in MESSAGE_ID], F.col("timestamp").alias(name))
    sent_at = lambda name, place: [F.col(f"_{name}_{c}") == F.col(f"{place}.{c}") for c in MESSAGE_ID]
    timed = back.join(times("released"), sent_at("released", "gone")).join(times("returned"), sent_at("returned", "back"))
    return timed.select(*RESERVATION_KEY, "released", "returned", "last.order_date", "last.unit_measure", "last.amount")


def apply_reservations(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Apply the latest candidate per key: ALTA sets the row, BAJA removes it."""
    from stocksense.operators.merge import keyed_delete

    cols = RESERVATION_KEY + RESERVATION_VALUES
    kept = keyed_delete(current.select(*cols), candidates, RESERVATION_KEY)
    return kept.unionByName(candidates.filter(F.col("action") == F.lit("ALTA")).select(*cols))


def latest_order_versions(decoded: DataFrame) -> DataFrame:
    """Latest version of each order by arrival, with the number of versions seen."""
    d = decoded.filter(~F.col("malformed") & F.col("order_id").isNotNull())
    best = F.max(F.struct("offset", "partition", "site_id", "state")).alias("_b")
    return d.groupBy("order_id").agg(best, F.count(F.lit(1)).alias("versions")).select(
        "order_id", "_b.site_id", "_b.state", "_b.offset", "versions")


def order_state_counts(latest: DataFrame) -> DataFrame:
    """Orders per site and folded current state."""
    return latest.groupBy("site_id", fold_status(F.col("state")).alias("folded")).agg(F.count(F.lit(1)).alias("orders"))


def order_reject_counts(checked: DataFrame) -> DataFrame:
    """Rejected lines per site and reason."""
    return checked.filter(F.col("reason").isNotNull()).groupBy("site_id", "reason").agg(F.count(F.lit(1)).alias("lines"))


def order_redeliveries(events: DataFrame) -> DataFrame:
    """Messages whose value repeats an earlier offset of the same partition.

    Values are compared through their SHA-256 digest, so the shuffle carries
    32-byte digests instead of whole documents; the least offset per digest
    is combined map-side and joined back.
    """
    e = events.select("topic", "partition", "offset", F.sha2("value", 256).alias("_h"))
    first = e.groupBy("topic", "partition", "_h").agg(F.min("offset").alias("first_offset"))
    j = e.join(first, ["topic", "partition", "_h"])
    return j.filter(F.col("offset") > F.col("first_offset")).select("topic", "partition", "offset", "first_offset")
