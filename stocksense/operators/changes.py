"""ERP change events replicated into keyed tables, with history.

A message is ``{"table": T, "event": E, "data": {...}}``.  It is parsed once
into a Variant, routed to a target table by topic and table name, strictly
typed against the target's columns, and applied in offset order per key.

Applying changes per key is a fold over the key's events.  Rather than
gathering every event of a key (a hot key could hold a third of a topic),
the fold is reduced to bounded aggregates: the last upsert-or-delete, the
last update and the first insert after that point fully decide the final
row.  Each is a max or min over a struct, combined map-side.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from stocksense.config import ORDER_TEXT_ZONE
from stocksense.functions.plan import computed_once

MESSAGE_ID = ["topic", "partition", "offset"]

# Columns that typed changes have besides those of their table.
RESERVED = {*MESSAGE_ID, "timestamp", "operation", "target", "reason"}

# Operation letters (any case) and their names.
OPERATIONS = {"i": "insert", "u": "upsert", "x": "update", "d": "delete"}
# Database schema of each change topic.
TOPIC_SCHEMAS = {"erp.masterdata": "mdata", "erp.assortment": "assortment", "erp.purchasing": "supply"}
# Payloads with more keys than this go to both halves of a wide table.
WIDE_COLUMN_LIMIT = 296
# Offsets whose changes to one key are followed one by one.
OFFSET_RANGE = 100_000
# Lookups by time compare changes and moments within stretches of this many seconds (30 days).
STRETCH = 30 * 86_400


@dataclass(frozen=True)
class TargetTable:
    """A replicated table: name, typed columns in order, key columns, other columns that must not be null."""

    name: str
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]
    history: bool = False
    stamp_event_time: bool = False
    required: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def values(self) -> list[str]:
        return [c for c in self.names if c not in self.keys]


MARA = TargetTable(
    "mdata.mara",
    (("matnr", "string"), ("meins", "string"), ("mtart", "string"), ("brgew", "double"), ("ntgew", "double"),
     ("stk_units", "bigint"), ("xchpf", "boolean"), ("laeda", "timestamp"), ("bic_zseason", "string")),
    ("matnr",), history=True)
MARC = TargetTable(
    "assortment.marc",
    (("matnr", "string"), ("werks", "string"), ("mmsta", "string"), ("maabc", "string"), ("eisbe", "double"),
     ("plifz", "int"), ("xchar", "boolean")),
    ("matnr", "werks"), stamp_event_time=True)
EKPO = TargetTable(
    "supply.ekpo",
    (("ebeln", "string"), ("ebelp", "int"), ("matnr", "string"), ("werks", "string"), ("menge", "double"),
     ("loekz", "string"), ("elikz", "string"), ("aedat", "timestamp")),
    ("ebeln", "ebelp"), history=True)
# The wide article-attribute table is split in two halves of string columns.
ZART_ATTR = TargetTable("mdata.zart_attr", (("matnr", "string"),) + tuple((f"a{i:03d}", "string") for i in range(1, 151)), ("matnr",))
ZART_ATTR_T002 = TargetTable("mdata.zart_attr_t002", (("matnr", "string"),) + tuple((f"a{i:03d}", "string") for i in range(151, 311)), ("matnr",))

TARGETS = {t.name: t for t in (MARA, MARC, EKPO, ZART_ATTR)}
WIDE_HALVES = {ZART_ATTR.name: (ZART_ATTR, ZART_ATTR_T002)}
WIDE_TABLES = {ZART_ATTR.name, ZART_ATTR_T002.name}


def defined_tables(settings: DataFrame) -> tuple[dict[str, str], dict[str, TargetTable]]:
    """Topics and target tables that stored settings define, to be passed on to ``route`` and ``typed_targets``.

    A row of job ``replication`` holds ``{"topic", "table", "columns": [{"name",
    "type", "key", "nullable"}]}``.  A table is named after its topic and
    itself; of several definitions the last updated counts.  Columns can't
    have the names of message fields (RESERVED).
    """
    rows = settings.filter("job = 'replication' and value is not null").orderBy("ts_update_dlk", "id").select("value").collect()
    topics, targets = {}, {}
    for row in rows:
        found = json.loads(row["value"])
        columns, name = found["columns"], f"{found['topic']}.{found['table'].lower()}"
        if taken := RESERVED & {c["name"] for c in columns}:
            raise ValueError(f"{name} can't have columns named {sorted(taken)}")
        topics[found["topic"]] = found["topic"]
        targets[name] = TargetTable(
            name, tuple((c["name"], c["type"]) for c in columns), tuple(c["name"] for c in columns if c["key"]),
            required=tuple(c["name"] for c in columns if not c["key"] and not c["nullable"]))
    return topics, targets


def applied_form(table: TargetTable) -> TargetTable:
    """The table as changes are applied: wide tables keep one ``attrs`` array."""
    if table.name not in WIDE_TABLES:
        return table
    return TargetTable(table.name, ((table.keys[0], "string"), ("attrs", "array<string>")), table.keys)


def _lit_map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def parse(messages: DataFrame) -> DataFrame:
    """Split each message into table, operation and payload, or a reject reason."""
    v = F.try_parse_json("value")
    m = messages.select(*MESSAGE_ID, "timestamp", v.alias("_v"))
    is_obj = F.try_variant_get("_v", "$", "map<string,variant>").isNotNull()
    table_v = F.variant_get("_v", "$.table", "variant")
    event_v = F.variant_get("_v", "$.event", "variant")
    data = F.try_variant_get("_v", "$.data", "map<string,variant>")
    table_is_str = F.coalesce(F.schema_of_variant(table_v) == F.lit("STRING"), F.lit(False))
    event_missing = event_v.isNull() | F.is_variant_null(event_v)
    letter = F.lower(F.try_variant_get(event_v, "$", "string"))
    op = F.when(F.schema_of_variant(event_v) == F.lit("STRING"), F.try_element_at(_lit_map(OPERATIONS), letter))
    reason = (
        F.when(~is_obj, F.lit("not_json"))
        .when(~table_is_str, F.lit("no_table"))
        .when(event_missing, F.lit("no_event"))
        .when(op.isNull(), F.lit("bad_event"))
        .when(data.isNull(), F.lit("no_data"))
    )
    m = m.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return computed_once(m.select(
        *MESSAGE_ID, "timestamp",
        F.when(ok, F.try_variant_get(table_v, "$", "string")).alias("table_name"),
        F.when(ok, op).alias("operation"),
        F.when(ok, data).alias("data"),
        F.when(ok, F.size(data)).alias("n_keys"),
        "reason",
    ))


def parse_changes(parsed: DataFrame) -> DataFrame:
    return parsed.select(*MESSAGE_ID, "table_name", "operation", "n_keys", "reason")


def route(parsed: DataFrame, schemas: Mapping[str, str] = TOPIC_SCHEMAS, targets: Mapping[str, TargetTable] = TARGETS) -> DataFrame:
    """Name the target of each valid message: topic schema + lower-cased table."""
    return _with_target(parsed.filter(F.col("reason").isNull()), schemas, targets)


def _with_target(parsed: DataFrame, schemas: Mapping[str, str], targets: Mapping[str, TargetTable]) -> DataFrame:
    schema = F.try_element_at(_lit_map(schemas), F.col("topic"))
    name = F.concat(schema, F.lit("."), F.lower("table_name"))
    known = name.isin(*targets.keys())
    return parsed.withColumns({
        "target": F.when(known, name),
        "reason": F.coalesce("reason", F.when(~known | name.isNull(), F.lit("unknown_table"))),
    })


def route_changes(routed: DataFrame) -> DataFrame:
    return routed.select(*MESSAGE_ID, "target", "reason")


def normalize_key(k: Column) -> Column:
    """Lower-case; a leading '/' is dropped and the other '/' become '_'."""
    low = F.lower(k)
    return F.when(low.startswith("/"), F.regexp_replace(F.regexp_replace(low, "^/", ""), "/", "_")).otherwise(low)


def normalized_payload(data: Column) -> tuple[Column, Column]:
    """(payload with normalised keys, whether two keys collide once normalised)."""
    keys = F.transform(F.map_keys(data), normalize_key)
    collide = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(~collide, F.map_from_arrays(keys, F.map_values(data))), collide


INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _is_whole(s: Column) -> Column:
    return s.isin(*INT_TYPES) | s.rlike(r"^DECIMAL\([0-9]+,0\)$")


# Epoch milliseconds beyond this don't fit a timestamp.
MOST_MS = (2**63 - 1) // 1000
TS_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TS_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def change_timestamp(v: Column, zone: str = ORDER_TEXT_ZONE) -> tuple[Column, Column]:
    """(instant, ok) of a payload timestamp value.

    A JSON integer is epoch milliseconds; ``yyyy-MM-dd HH:mm:ss`` and
    ``yyyy-MM-dd`` strings are wall time in ``zone``; JSON null is a valid
    null.  Anything else, impossible dates included, is not ok.
    """
    s = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    ms = F.try_variant_get(v, "$", "bigint")
    from_ms = F.when(ms.between(-MOST_MS, MOST_MS), F.timestamp_millis(ms))
    wall = (F.when(text.rlike(TS_SECONDS), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
            .when(text.rlike(TS_DAY), F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))))
    ts = F.when(_is_whole(s), from_ms).when(s == F.lit("STRING"), F.to_utc_timestamp(wall, zone))
    ok = (s == F.lit("VOID")) | ts.isNotNull()
    return ts, ok


def typed_value(v: Column, t: str) -> tuple[Column, Column]:
    """(typed value, type is right) of one payload value; JSON null is right."""
    s = F.schema_of_variant(v)
    is_null = s == F.lit("VOID")
    if t == "string":
        good = s == F.lit("STRING")
        val = F.try_variant_get(v, "$", "string")
    elif t == "double":
        good = s.isin(*INT_TYPES, "DOUBLE", "FLOAT") | s.startswith("DECIMAL")
        val = F.try_variant_get(v, "$", "double")
    elif t in ("tinyint", "smallint", "int", "bigint"):
        val = F.try_variant_get(v, "$", t)
        good = _is_whole(s) & val.isNotNull()
    elif t == "boolean":
        good = s == F.lit("BOOLEAN")
        val = F.try_variant_get(v, "$", "boolean")
    elif t == "timestamp":
        val, good = change_timestamp(v)
    else:
        raise ValueError(t)
    return F.when(good & ~is_null, val), is_null | good


def type_payload(routed: DataFrame, table: TargetTable, as_upsert: bool = False) -> DataFrame:
    """Rows routed to ``table`` with a reject reason and typed columns.

    Insert, upsert and update need every column; delete only the keys
    (``as_upsert`` validates every message as an upsert, for history).  The
    first failing column in table order gives the reason.  Work is staged in
    projections so each payload value is looked up and typed once.
    """
    if table.name in WIDE_TABLES:
        return type_wide_payload(routed, table, as_upsert)
    nm, collide = normalized_payload(F.col("data"))
    base = [*MESSAGE_ID, "timestamp", "operation"]
    r = routed.select(*base, nm.alias("_nm"), collide.alias("_collide"))
    r = r.select(*base, "_collide", F.map_keys("_nm").alias("_keys"),
                 *[F.try_element_at(F.col("_nm"), F.lit(c)).alias("_v_" + c) for c in table.names])
    r = computed_once(r.select(*base, "_collide",
                 *[F.array_contains("_keys", F.lit(c)).alias("_p_" + c) for c in table.names],
                 *[F.col("_v_" + c) for c in table.names]))
    need_all = F.lit(True) if as_upsert else (F.col("operation") != F.lit("delete"))
    missing = None
    for c in table.names:
        miss = ~F.col("_p_" + c) if c in table.keys else (need_all & ~F.col("_p_" + c))
        missing = miss if missing is None else missing | miss
    typed, goods = {}, {}
    for c, t in table.columns:
        val, good = typed_value(F.col("_v_" + c), t)
        typed[c], goods[c] = val, good
    r = r.select(*base, "_collide", missing.alias("_missing"),
                 *[F.is_variant_null(F.col("_v_" + c)).alias("_n_" + c) for c in (*table.keys, *table.required)],
                 *[(F.col("_p_" + c) & ~goods[c]).alias("_bad_" + c) for c in table.names],
                 *[typed[c].alias(c) for c in table.names])
    checks = []
    for c in table.names:
        if c in table.keys:
            checks.append(F.when(F.col("_n_" + c), F.lit("null_key")).when(F.col("_bad_" + c), F.lit("bad_type")))
        else:
            if c in table.required:
                checks.append(F.when(need_all & F.col("_n_" + c), F.lit("null_value")))
            checks.append(F.when(need_all & F.col("_bad_" + c), F.lit("bad_type")))
    reason = (F.when(F.col("_collide"), F.lit("bad_type"))
              .when(F.col("_missing"), F.lit("missing_column"))
              .otherwise(F.coalesce(*checks)))
    return r.select(*base, F.lit(table.name).alias("target"), reason.alias("reason"), *table.names)


def type_wide_payload(routed: DataFrame, table: TargetTable, as_upsert: bool = False) -> DataFrame:
    """Typing of an all-string wide table, with array functions.

    The value columns travel as one ``attrs`` array in column order, so the
    expressions stay the same size however many columns the table has.
    """
    key = table.keys[0]
    names = F.array(*[F.lit(c) for c in table.values])
    nm, collide = normalized_payload(F.col("data"))
    base = [*MESSAGE_ID, "timestamp", "operation"]
    r = computed_once(routed.select(*base, nm.alias("_nm"), collide.alias("_collide")))
    r = computed_once(r.select(*base, "_collide", F.try_element_at(F.col("_nm"), F.lit(key)).alias("_k"),
                 F.transform(names, lambda c: F.try_element_at(F.col("_nm"), c)).alias("_vs")))
    need_all = F.lit(True) if as_upsert else (F.col("operation") != F.lit("delete"))
    missing = F.col("_k").isNull() | (need_all & F.exists("_vs", lambda v: v.isNull()))
    key_ok = F.coalesce(F.schema_of_variant("_k").isin("STRING", "VOID"), F.lit(False))
    bad_vals = F.exists("_vs", lambda v: ~F.schema_of_variant(v).isin("STRING", "VOID"))
    reason = (F.when(F.col("_collide"), F.lit("bad_type"))
              .when(missing, F.lit("missing_column"))
              .when(F.is_variant_null("_k"), F.lit("null_key"))
              .when(~key_ok, F.lit("bad_type"))
              .when(need_all & bad_vals, F.lit("bad_type")))
    return r.select(*base, F.lit(table.name).alias("target"), reason.alias("reason"),
                    F.try_variant_get("_k", "$", "string").alias(key),
                    F.transform("_vs", lambda v: F.try_variant_get(v, "$", "string")).alias("attrs"))


def wide_half_routes(routed: DataFrame, wide: str, limit: int = WIDE_COLUMN_LIMIT) -> list[tuple[TargetTable, DataFrame]]:
    """Rows of each half of a wide table: the first always, the second past the limit."""
    first, second = WIDE_HALVES[wide]
    rows = routed.filter(F.col("target") == F.lit(wide))
    return [(first, rows), (second, rows.filter(F.col("n_keys") > F.lit(limit)))]


def typed_targets(routed: DataFrame, targets: Mapping[str, TargetTable] = TARGETS) -> list[tuple[TargetTable, DataFrame]]:
    """(table, typed rows) for every known target, wide tables per half."""
    valid = routed.filter(F.col("reason").isNull())
    out = []
    for name, table in targets.items():
        if name in WIDE_HALVES:
            for half, rows in wide_half_routes(valid, name):
                out.append((half, type_payload(rows, half)))
        else:
            out.append((table, type_payload(valid.filter(F.col("target") == F.lit(name)), table)))
    return out


DEFINITIONS = ("target string, half string, least_keys int, history boolean, "
               "columns array<struct<name: string, kind: string, key: boolean, required: boolean>>")


def column_definitions(spark: SparkSession, targets: Mapping[str, TargetTable] = TARGETS) -> DataFrame:
    """The columns of every target as rows; a wide table has one row for each half, the second for payloads past the limit."""
    rows = []
    for name, table in targets.items():
        for n, half in enumerate(WIDE_HALVES.get(name, (table,))):
            columns = [(c, t, c in half.keys, c in half.required) for c, t in half.columns]
            rows.append((name, half.name, WIDE_COLUMN_LIMIT if n else -1, half.history, columns))
    return spark.createDataFrame(rows, DEFINITIONS)


def judge_changes(parsed: DataFrame, schemas: Mapping[str, str] = TOPIC_SCHEMAS, targets: Mapping[str, TargetTable] = TARGETS) -> DataFrame:
    """The first reason to reject each message, null for valid ones, in one pass for all targets.

    One row per message, or per half of a wide table, with ``routed`` (it has
    a known target), ``row_key`` (its key values as text), ``history`` (the
    target keeps one) and ``upsert_reason``, which takes every message for an
    upsert.
    """
    # As many rows as there are tables, so few enough to send everywhere.
    defined = F.broadcast(column_definitions(parsed.sparkSession, targets).withColumnRenamed("target", "_name"))
    named = _with_target(parsed, schemas, targets)
    found = named.join(defined, (F.col("target") == F.col("_name")) & (F.col("n_keys") > F.col("least_keys")), "left")
    payload, collide = normalized_payload(F.col("data"))
    base = [*MESSAGE_ID, "operation", "reason", "half", "history"]
    rows = computed_once(found.select(*base, "columns", payload.alias("_nm"), collide.alias("_collide")))
    values = F.transform("columns", lambda c: F.struct(c["kind"], c["key"], c["required"], F.try_element_at(F.col("_nm"), c["name"]).alias("v")))
    rows = computed_once(rows.select(*base, "_collide", values.alias("_values")))

    def good(c: Column) -> Column:
        first, *kinds = sorted({t for table in targets.values() for _, t in table.columns}, key="string".__ne__)
        right = F.when(c["kind"] == F.lit(first), typed_value(c["v"], first)[1])
        for kind in kinds:
            right = right.when(c["kind"] == F.lit(kind), typed_value(c["v"], kind)[1])
        return right

    def judged(needs_all: Column) -> Column:
        null = lambda c: F.is_variant_null(c["v"])
        fault = lambda c: (
            F.when(c["key"] & null(c), F.lit("null_key"))
            .when(needs_all & c["required"] & null(c), F.lit("null_value"))
            .when((c["key"] | needs_all) & ~good(c), F.lit("bad_type")))
        missing = F.exists("_values", lambda c: c["v"].isNull() & (c["key"] | needs_all))
        first = F.try_element_at(F.filter(F.transform("_values", fault), lambda r: r.isNotNull()), F.lit(1))
        return F.when(F.col("_collide"), F.lit("bad_type")).when(missing, F.lit("missing_column")).otherwise(first)

    routed = F.col("reason").isNull()
    keys = F.transform(F.filter("_values", lambda c: c["key"]), lambda c: F.try_variant_get(c["v"], "$", "string"))
    return rows.select(
        *MESSAGE_ID, F.col("half").alias("target"), "operation", routed.alias("routed"), "history",
        F.when(routed, judged(F.col("operation") != F.lit("delete"))).otherwise(F.col("reason")).alias("reason"),
        F.when(routed & F.col("history"), judged(F.lit(True))).alias("upsert_reason"), F.when(routed, keys).alias("row_key"))


def typed_changes(judged: DataFrame) -> DataFrame:
    """Validation outcome per message with a known target and per half of a wide table."""
    return judged.filter("routed").select(*MESSAGE_ID, "target", "operation", "reason")


def replication_summary(judged: DataFrame) -> DataFrame:
    """Per target: rows that its table ends with, rows of its history, and rejected messages.

    A key is there in the end if its last upsert or delete is an upsert, or an
    insert follows.
    """
    valid, op = F.col("reason").isNull(), F.col("operation")
    state = judged.filter("routed").groupBy("target", "row_key").agg(
        F.max(F.when(valid & op.isin("upsert", "delete"), F.struct(_position().alias("at"), op.alias("op")))).alias("last"),
        F.max(F.when(valid & (op == F.lit("insert")), _position())).alias("inserted"),
        F.count_if(F.col("history") & F.col("upsert_reason").isNull()).alias("history_rows"), F.count_if(~valid).alias("rejected"))
    there = (F.col("last.op") == F.lit("upsert")) | (F.col("inserted") > F.col("last.at")) | (F.col("last").isNull() & F.col("inserted").isNotNull())
    return state.groupBy("target").agg(
        F.count_if(there).alias("rows"), F.sum("history_rows").alias("history_rows"), F.sum("rejected").alias("rejected"))


def change_timestamps(parsed: DataFrame) -> DataFrame:
    """Timestamp values (LAEDA or AEDAT, any key case) of valid messages."""
    keys = F.map_keys("data")
    hit = F.filter(keys, lambda k: F.lower(k).isin("laeda", "aedat"))
    p = parsed.filter(F.col("reason").isNull()).withColumn("_k", F.try_element_at(hit, F.lit(1)))
    p = p.filter(F.col("_k").isNotNull())
    v = F.try_element_at(F.col("data"), F.col("_k"))
    ts, ok = change_timestamp(v)
    return p.select(*MESSAGE_ID, F.to_json(v).alias("raw"), ts.alias("ts"), ok.alias("ok"))


def _position() -> Column:
    return F.struct("topic", "partition", "offset")


def apply_changes(typed: DataFrame, table: TargetTable, current: DataFrame | None = None,
                  audit: tuple | None = None) -> DataFrame:
    """Final table after applying valid changes in offset order per key.

    insert creates an absent key; upsert creates or replaces; update
    replaces every non-key column of a present key; delete removes a present
    key.  ``current`` is the stored table (empty when None).  With
    ``stamp_event_time`` the row carries the message time of the event that
    last created or replaced it as ``date_write_event``.  With ``audit`` =
    (clock, user), insert and upsert set all four audit columns and update
    only the update pair; ``current`` must then hold them too.
    """
    table = applied_form(table)
    keys = list(table.keys)
    op = F.col("operation")
    extra = []
    if audit is not None:
        clock, user = F.lit(audit[0]).cast("timestamp"), F.lit(audit[1])
        creates = op.isin("insert", "upsert")
        extra = [F.when(creates, clock).alias("_ti"), F.when(creates, user).alias("_ui"),
                 clock.alias("_tu"), user.alias("_uu")]
    ev = typed.filter(F.col("reason").isNull()).select(
        *keys, _position().alias("pos"), "operation",
        F.struct(*table.values, F.col("timestamp").alias("_ts"), *extra).alias("vals"))
    last = ev.groupBy(*keys).agg(
        F.max(F.when(op.isin("upsert", "delete"), F.struct("pos", op.alias("op"), "vals"))).alias("L"),
        F.max(F.when(op == F.lit("update"), F.struct("pos", "vals"))).alias("X"),
    )
    ins = ev.filter(op == F.lit("insert")).join(last.select(*keys, F.col("L.pos").alias("_lpos")), keys)
    ins = ins.filter(F.col("_lpos").isNull() | (F.col("pos") > F.col("_lpos")))
    first_ins = ins.groupBy(*keys).agg(F.min(F.struct("pos", "vals")).alias("I"))
    st = last.join(first_ins, keys, "left")
    out_cols = table.values + (["date_write_event"] if table.stamp_event_time else [])
    if current is not None:
        stored = [F.col(c) for c in table.values]
        stored.append((F.col("date_write_event") if table.stamp_event_time else F.lit(None).cast("timestamp")).alias("_ts"))
        if audit is not None:
            stored += [F.col("ts_insert_dlk").alias("_ti"), F.col("user_insert_dlk").alias("_ui"),
                       F.col("ts_update_dlk").alias("_tu"), F.col("user_update_dlk").alias("_uu")]
        cur = current.select(*keys, F.struct(*stored).alias("S"))
        st = st.join(cur, keys, "full")
    else:
        st = st.withColumn("S", F.lit(None).cast(ev.schema["vals"].dataType))
    L, X, I, S = F.col("L"), F.col("X"), F.col("I"), F.col("S")
    # State right after the last upsert/delete (or the stored row when none).
    after_l = F.when(L.isNull(), S).when(L.op == F.lit("upsert"), L.vals)
    x_after = X.isNotNull() & (L.isNull() | (X.pos > L.pos))
    present_path = F.when(x_after, X.vals).otherwise(after_l)
    absent_path = F.when(I.isNotNull(), F.when(X.isNotNull() & (X.pos > I.pos), X.vals).otherwise(I.vals))
    final = F.when(after_l.isNotNull(), present_path).otherwise(absent_path)
    created = F.when(after_l.isNotNull(), after_l).otherwise(I.vals)
    out = st.select(*keys, final.alias("_f"), created.alias("_c")).filter(F.col("_f").isNotNull())
    cols = [F.col("_f." + c).alias(c) for c in table.values]
    if table.stamp_event_time:
        cols.append(F.col("_f._ts").alias("date_write_event"))
    if audit is not None:
        cols += [F.col("_c._ti").alias("ts_insert_dlk"), F.col("_c._ui").alias("user_insert_dlk"),
                 F.col("_f._tu").alias("ts_update_dlk"), F.col("_f._uu").alias("user_update_dlk")]
        out_cols = out_cols + ["ts_insert_dlk", "user_insert_dlk", "ts_update_dlk", "user_update_dlk"]
    return out.select(*keys, *cols).select(*keys, *out_cols)


def deciding_changes(events: DataFrame, table: TargetTable) -> DataFrame:
    """The valid changes that can still decide a row, whatever earlier or later ones are yet to come.

    These are each key's last upsert or delete, and after it the last update
    and all inserts, as a delete may still come between any two of them.
    """
    keys, op = list(applied_form(table).keys), F.col("operation")
    last = events.groupBy(*keys).agg(
        F.max(F.when(op.isin("upsert", "delete"), _position())).alias("_set"), F.max(F.when(op == F.lit("update"), _position())).alias("_update"))
    after = F.col("_set").isNull() | (_position() >= F.col("_set"))
    kept = after & ((op != F.lit("update")) | (_position() == F.col("_update")))
    return events.join(last, keys).filter(kept).select(*events.columns)


def _lines(keys: list[str], later: bool) -> tuple[list[str], WindowSpec, WindowSpec]:
    """Columns that name a range of a key's changes, and windows over all before: ranges of the key, and changes of the range."""
    piece, order = [*keys, "topic", "partition", "range"], F.desc if later else F.asc
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = before(Window.partitionBy(*keys).orderBy(*[order(c) for c in ("topic", "partition", "range")]))
    return piece, ranges, before(Window.partitionBy(*piece).orderBy(order("offset")))


def _neighbour(events: DataFrame, keys: list[str], value: Column, name: str, later: bool = False) -> DataFrame:
    """Add ``name``: the last ``value`` that isn't null among a key's earlier changes, or the next among its later ones.

    A key's changes are cut into ranges of offsets: one aggregate tells how
    each range leaves the key, so no key's changes have to stand in one line.
    """
    piece, ranges, within = _lines(keys, later)
    events = events.withColumns({"range": F.floor(F.col("offset") / F.lit(OFFSET_RANGE)), "_value": value}).repartition(*piece)
    edge = F.min if later else F.max
    known = F.when(F.col("_value").isNotNull(), F.struct("offset", F.col("_value").alias("v")))
    left = events.groupBy(*piece).agg(edge(known)["v"].alias("_left"))
    others = left.select(*piece, F.last("_left", ignorenulls=True).over(ranges).alias("_other"))
    found = events.join(others, piece).withColumn(name, F.coalesce(F.last("_value", ignorenulls=True).over(within), F.col("_other")))
    return found.drop("range", "_value", "_other")


def _earliest(events: DataFrame, keys: list[str], times: dict[str, Column], later: bool = False) -> DataFrame:
    """Add under each name the least of its ``times`` among a key's earlier changes, or its later ones, in ranges as above."""
    piece, ranges, within = _lines(keys, later)
    own, other = {n: f"_own_{n}" for n in times}, {n: f"_other_{n}" for n in times}
    events = events.withColumns({"range": F.floor(F.col("offset") / F.lit(OFFSET_RANGE)), **{own[n]: t for n, t in times.items()}}).repartition(*piece)
    left = events.groupBy(*piece).agg(*[F.min(own[n]).alias(n) for n in times])
    others = left.select(*piece, *[F.min(n).over(ranges).alias(other[n]) for n in times])
    found = events.join(others, piece).withColumns({n: F.least(F.min(own[n]).over(within), F.col(other[n])) for n in times})
    return found.drop("range", *own.values(), *other.values())


def _with_presence(typed: DataFrame, keys: list[str]) -> DataFrame:
    """The valid changes with ``there``: whether their key was in the table before them."""
    # A key is there after an insert or upsert, and gone after a delete.
    there = F.when(F.col("operation") != "update", F.col("operation") != "delete")
    found = _neighbour(typed.filter(F.col("reason").isNull()), keys, there, "there")
    return found.withColumn("there", F.coalesce("there", F.lit(False)))


def without_effect(typed: DataFrame, table: TargetTable) -> DataFrame:
    """Valid changes that changed nothing: inserts of a key that was there, updates and deletes of one that wasn't."""
    keys = list(applied_form(table).keys)
    reason = (F.when((F.col("operation") == "insert") & F.col("there"), F.lit("already_present"))
              .when(F.col("operation").isin("update", "delete") & ~F.col("there"), F.lit("not_found")))
    judged = _with_presence(typed.select(*keys, *MESSAGE_ID, "operation", "reason"), keys).withColumn("reason", reason)
    return judged.filter(F.col("reason").isNotNull()).select(*MESSAGE_ID, F.lit(table.name).alias("target"), "operation", "reason")


def versions(typed: DataFrame, table: TargetTable) -> DataFrame:
    """Every version of the table's rows with its period: ``valid_from`` and ``valid_to`` are times of messages.

    A version begins when its key is created or a value changes.  It ends with
    the next one or when the key is deleted, and has no end if the table still
    holds it.
    """
    keys, op = list(table.keys), F.col("operation")
    acts = (op == "upsert") | ((op == "insert") != F.col("there"))
    effective = _with_presence(typed, keys).filter(acts)
    values = F.struct(*[F.when(op != "delete", F.col(c)).alias(c) for c in table.values])
    told = _neighbour(effective, keys, values, "_old")
    begins = (op != "delete") & (~F.col("there") | ~values.eqNullSafe(F.col("_old")))
    edges = told.withColumn("_begins", begins).filter(F.col("_begins") | (op == "delete"))
    timed = _neighbour(edges, keys, F.col("timestamp"), "valid_to", later=True).filter("_begins")
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*MESSAGE_ID))
    return timed.select(*keys, number.alias("version"), *table.values, F.col("timestamp").alias("valid_from"), "valid_to")


def values_as_of(rows: DataFrame, moment: str, typed: DataFrame, table: TargetTable, names: list[str]) -> DataFrame:
    """Add to ``rows`` the values ``names`` that the table held for their key at the time in column ``moment``.

    Only changes sent by then count, applied in offset order, so the answer
    stays the same however late it is asked for.  The values are null where
    the table had no such row, also for a null key.  ``rows`` must be distinct.

    Each change can decide its row only from its own time until that of a
    change with a later offset that overrules it.  These periods hardly
    overlap, so each moment meets at most one upsert or delete, one update and
    the inserts that may have created the row.
    """
    keys, op, sent = list(table.keys), F.col("operation"), F.col("timestamp")
    sets, endless, always = op.isin("upsert", "delete"), F.lit("9999-12-31").cast("timestamp"), F.lit(-(2**62))
    events = typed.filter(F.col("reason").isNull()).select(*keys, *MESSAGE_ID, "operation", "timestamp", *names)
    events = _earliest(events, keys, {"_set": F.when(sets, sent), "_update": F.when(op == "update", sent)}, later=True)
    until = F.when(op == "update", F.least("_set", "_update")).otherwise(F.col("_set"))
    events = events.withColumn("_until", F.coalesce(until, endless)).filter(sent < F.col("_until"))
    # Of inserts that end together, only the first by offset can create the row once it is sent.
    events = _earliest(events, [*keys, "_until"], {"_insert": F.when(op == "insert", sent)})
    until = F.when(op == "insert", F.least("_until", "_insert")).otherwise(F.col("_until"))
    stretch = lambda time: F.floor(F.unix_seconds(time) / F.lit(STRETCH))
    change = F.struct(_position().alias("at"), op.alias("op"), F.struct(*names).alias("values"))
    periods = events.select(*keys, sent.alias("_from"), until.alias("_to"), change.alias("_change")).filter("_from < _to")
    places = F.when(F.col("_to") == endless, F.array(always)).otherwise(F.sequence(stretch(F.col("_from")), stretch(F.col("_to"))))
    periods = periods.withColumn("_stretch", F.explode(places)).alias("p")
    asked = rows.withColumn("_stretch", F.explode(F.array(always, stretch(F.col(moment))))).alias("r")
    same = [F.col(f"r.{c}") == F.col(f"p.{c}") for c in (*keys, "_stretch")]
    met = asked.join(periods, [*same, F.col(f"r.{moment}") >= F.col("_from"), F.col(f"r.{moment}") < F.col("_to")], "left")
    of = lambda *ops: F.when(F.col("_change.op").isin(*ops), F.col("_change"))
    found = met.groupBy(*[F.col(f"r.{c}") for c in rows.columns]).agg(
        F.max(of("upsert", "delete")).alias("_last"), F.max(of("update")).alias("_update"), F.min(of("insert")).alias("_insert"))
    updated = F.when(F.col("_update.at") > F.col("_insert.at"), F.col("_update.values")).otherwise(F.col("_insert.values"))
    held = F.when(F.col("_last.op") == "upsert", F.coalesce("_update.values", "_last.values")).otherwise(updated)
    return found.select(*rows.columns, held.alias("_held")).select(*rows.columns, *[F.col(f"_held.{c}").alias(c) for c in names])


def change_history(routed: DataFrame, table: TargetTable) -> DataFrame:
    """One history row per message that is valid as an upsert, whatever its event."""
    t = type_payload(routed.filter(F.col("reason").isNull() & (F.col("target") == F.lit(table.name))), table, as_upsert=True)
    uuid = F.format_string("%s-%d:%d_%d", F.col("topic"), F.col("partition"), F.col("offset"),
                           F.unix_millis(F.col("timestamp")))
    return t.filter(F.col("reason").isNull()).select(uuid.alias("uuid"), F.col("operation").alias("event"), *table.names)


def change_rejects(judged: DataFrame) -> DataFrame:
    """Every message that changed no table for being malformed, unroutable or ill-typed."""
    return judged.filter(F.col("reason").isNotNull()).select(*MESSAGE_ID, "target", "reason")


def wide_halves(routed: DataFrame, wide: str = ZART_ATTR.name) -> DataFrame:
    """Final rows of both halves of a wide table: (half, key, values array)."""
    out = None
    for n, (half, rows) in enumerate(wide_half_routes(routed.filter(F.col("reason").isNull()), wide), start=1):
        final = apply_changes(type_payload(rows, half), half)
        part = final.select(F.lit(n).alias("half"), "matnr", "attrs")
        out = part if out is None else out.unionByName(part)
    return out


def stream_offsets(messages: DataFrame) -> DataFrame:
    """Messages per topic partition, first offset and the offset to resume from."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
        (F.max("offset") + F.lit(1)).alias("next_offset"))
