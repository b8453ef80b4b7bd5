"""Declared schemas of the stored tables and of the JSON payloads inside them.

Tables are always read with these schemas (no inference), so a malformed or
missing file fails loudly at the scan instead of changing column types.
"""

from pyspark.sql import types as T

_s = T.StringType()
_l = T.LongType()
_i = T.IntegerType()
_d = T.DateType()
_ts = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WATCHES = _struct(
    ("watch_id", _l), ("owner_id", _l), ("kind", _s), ("target_date", _d),
    ("url", _s), ("name", _s), ("color", _s), ("size", _s), ("phrase", _s),
    ("kinds", T.ArrayType(_s)), ("weekdays", T.ArrayType(_i)),
    ("hours", T.ArrayType(_s)), ("banned", T.ArrayType(_s)),
)
CAPTURES = _struct(
    ("watch_id", _l), ("poll_ts", _ts), ("scope", _d), ("source", _s),
    ("seq", _i), ("course", _i), ("url", _s), ("status", _i), ("body", _s),
    ("landed_ts", _ts),
)
COURSES = _struct(("course", _i), ("course_name", _s))
BASELINES = _struct(("watch_id", _l), ("scope", _d), ("item", _s))
COMMANDS = _struct(("owner_id", _l), ("update_id", _l), ("text", _s), ("sent_ts", _ts))
OFFSETS = _struct(("owner_id", _l), ("last_id", _l))
PARAMS = _struct(("owner_id", _l), ("key", _s), ("value", _s))
CARDS = _struct(("owner_id", _l), ("card_id", _s), ("name", _s), ("target", _l), ("note", _s))
SCHEDULED = _struct(
    ("owner_id", _l), ("card_id", _s), ("payment_id", _s), ("label", _s), ("amount", _l),
)
CARD_EVENTS = _struct(
    ("owner_id", _l), ("seq", _l), ("op", _s), ("card_id", _s), ("payment_id", _s),
    ("raw_value", _s), ("event_ts", _ts),
)
CARD_SAVES = _struct(("owner_id", _l), ("saved_ts", _ts), ("doc", _s))

TABLES = {
    "watches": WATCHES,
    "captures": CAPTURES,
    "courses": COURSES,
    "baselines": BASELINES,
    "commands": COMMANDS,
    "offsets": OFFSETS,
    "params": PARAMS,
    "cards": CARDS,
    "scheduled": SCHEDULED,
    "card_events": CARD_EVENTS,
    "card_saves": CARD_SAVES,
}

# Derived tables written by the jobs.
POLLS = _struct(
    ("watch_id", _l), ("poll_ts", _ts), ("scope", _d), ("ok", T.BooleanType()), ("reason", _s),
)
ITEMS = _struct(("watch_id", _l), ("poll_ts", _ts), ("scope", _d), ("pos", _i), ("item", _s))
SNAPSHOTS = _struct(
    ("watch_id", _l), ("poll_ts", _ts), ("scope", _d), ("ok", T.BooleanType()),
    ("items", T.ArrayType(_s)),
)
# Distinct responses with the rows extracted from their bodies; see sources.responses.
RESPONSES = _struct(
    ("watch_id", _l), ("poll_ts", _ts), ("scope", _d), ("source", _s), ("seq", _i), ("course", _i), ("status", _i),
    ("ok", T.BooleanType()), ("reason", _s), ("landed_ts", _ts),
    ("cells", T.ArrayType(T.ArrayType(_s))), ("times", T.ArrayType(_s)),
    ("showings", T.ArrayType(_struct(("kind", _s), ("start", _s), ("title", _s)))),
    ("variants", T.ArrayType(_struct(("block_pos", _i), ("var_pos", _i), ("color", _s), ("size", _s), ("availability", _s)))),
    ("options", T.ArrayType(_struct(("attr_pos", _i), ("val_pos", _i), ("size", _s), ("selectable", T.BooleanType())))),
)
STATE = BASELINES
CARD_STATE = _struct(
    ("owner_id", _l), ("card_id", _s), ("used", _l), ("off_ids", T.ArrayType(_s)),
)
ALERTS = _struct(
    ("alert_id", _s), ("owner_id", _l), ("watch_id", _l), ("kind", _s), ("poll_ts", _ts),
    ("scope", _d), ("pos", _i), ("message", _s),
)

# JSON payloads: only the fields the jobs read.
SLOT_FEED = "code int, data array<struct<rtime:string>>"
FEED_A = ("statusCode int, statusMessage string, "
          "data array<struct<tcscnsGradNm:string, scnsrtTm:string>>")
FEED_B = ("megaMap struct<movieFormList:array<struct<theabKindCd:string, "
          "playStartTime:string, movieNm:string>>>")
PRODUCT_GROUP = ("hasVariant array<struct<color:string, size:string, "
                 "offers:struct<availability:string>>>")
VARIATION_FEED = ("product struct<variationAttributes:array<struct<attributeId:string, "
                  "values:array<struct<displayValue:string, selectable:boolean>>>>>")
CARD_DOC = "map<string, struct<used:bigint, offIds:array<string>>>"
