"""The tagged-JSON wire format as column expressions.

Every message value is parsed once into a VARIANT (``try_parse_json``); its
type tag, unknown fields, field types and typed values are then read from the
variant with built-in functions. Nothing here runs Python per row.

Validation follows the message mapper of the service: a value must be a UTF-8
JSON object carrying the expected ``_t`` tag, no field outside the message
schema at any level, and fields of the schema's types. Numbers may be written
as JSON strings; dates as ``[year, month, day]`` or ``"yyyy-mm-dd"`` naming a
real day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrflow.schemas import MESSAGE_FIELDS

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
FLOAT_TYPES = ["FLOAT", "DOUBLE"]
INT_ARRAY_PATTERN = r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT)>$"
# \z ends a text; $ would also match before a last line break.
INTEGER_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Reasons a record is rejected, in the order they are checked.
REASONS = ["bad_key", "null_value", "bad_json", "missing_tag", "wrong_tag",
           "unknown_field", "bad_value", "null_participant"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_json_value(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_v``: the BINARY message value parsed into a VARIANT; null when it is not UTF-8 JSON."""
    # A column of its own, so that each text is parsed once.
    return messages.withColumn("_list", _json_list(value)).withColumn("_v", parse_json_value(value, F.col("_list"))).drop("_list")


def _json_list(value) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), _col(value).cast("string"), F.lit("]")))


def parse_json_value(value, alone: Column | None = None) -> Column:
    """Parse a BINARY message value into a VARIANT; null when it is not UTF-8 JSON."""
    value = _col(value)
    text = value.cast("string")
    # The parser stops after the first JSON value. Inside brackets, anything that follows it is an error or a second element,
    # unless it closes the bracket itself. No text closes a bracket and a brace alike, so texts with a bracket must also parse in braces.
    alone = _json_list(value) if alone is None else alone
    single = F.variant_get(alone, "$[1]", "variant").isNull()
    closed = F.when(text.contains("]"), F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()).otherwise(F.lit(True))
    return F.when(F.is_valid_utf8(value) & single & closed, F.variant_get(alone, "$[0]", "variant"))


def json_type(v, path: str) -> Column:
    """JSON type name at ``path`` ('STRING', 'BIGINT', 'VOID', 'OBJECT<..>', ...); null if absent."""
    return F.schema_of_variant(F.variant_get(_col(v), path, "variant"))


def is_json_null(v) -> Column:
    """True when the parsed value is the JSON literal null."""
    return F.coalesce(F.is_variant_null(_col(v)), F.lit(False))


def is_object(v, path: str = "$") -> Column:
    return F.coalesce(json_type(v, path).startswith("OBJECT"), F.lit(False))


def object_keys(v, path: str = "$") -> Column:
    """Field names of the JSON object at ``path``; null when it is not an object."""
    return F.map_keys(F.try_variant_get(_col(v), path, "map<string,variant>"))


def message_tag(v) -> Column:
    """The ``_t`` text exactly as written, or null when it is missing or not a string."""
    v = _col(v)
    return F.when(json_type(v, "$._t") == "STRING", F.try_variant_get(v, "$._t", "string"))


def value_kind(value, v) -> Column:
    """Classify a raw value: 'null', 'bad_json', 'no_tag' or 'tagged'."""
    value, v = _col(value), _col(v)
    return (F.when(value.isNull() | is_json_null(v), F.lit("null"))
            .when(v.isNull() | ~is_object(v), F.lit("bad_json"))
            .when(message_tag(v).isNull(), F.lit("no_tag"))
            .otherwise(F.lit("tagged")))


def unknown_field_paths(v, tag: str) -> Column:
    """Dotted paths of fields outside the schema of ``tag``; fields below them are not listed."""
    v = _col(v)

    def level(spec: dict, path: str, prefix: str, root: bool) -> list[Column]:
        allowed = (["_t"] if root else []) + list(spec)
        extra = F.array_except(object_keys(v, path), F.array(*[F.lit(k) for k in allowed]))
        named = F.transform(extra, lambda name: F.concat(F.lit(prefix), name)) if prefix else extra
        parts = [F.coalesce(named, F.array().cast("array<string>"))]
        for field, sub in spec.items():
            if isinstance(sub, dict):
                parts.extend(level(sub, f"{path}.{field}", f"{prefix}{field}.", False))
        return parts

    parts = level(MESSAGE_FIELDS[tag], "$", "", True)
    return reduce(F.concat, parts) if len(parts) > 1 else parts[0]


def unknown_field_count(v, tag: str) -> Column:
    """How many fields lie outside the schema of ``tag`` (at any level), without building their paths."""
    v = _col(v)

    def level(spec: dict, path: str, root: bool) -> list[Column]:
        allowed = (["_t"] if root else []) + list(spec)
        extra = F.array_except(object_keys(v, path), F.array(*[F.lit(k) for k in allowed]))
        parts = [F.coalesce(F.size(extra), F.lit(0))]
        for field, sub in spec.items():
            if isinstance(sub, dict):
                parts.extend(level(sub, f"{path}.{field}", False))
        return parts

    return reduce(lambda a, b: a + b, level(MESSAGE_FIELDS[tag], "$", True))


def known_fields_json(v, tag: str) -> Column:
    """The message as JSON text, without any field outside the schema of ``tag``; other values stay as they are."""
    v = _col(v)

    def level(spec: dict, path: str) -> Column:
        fields = []
        for name, kind in spec.items():
            at = f"{path}.{name}"
            value = F.variant_get(v, at, "variant")
            if isinstance(kind, dict):
                value = F.when(is_object(v, at), F.parse_json(level(kind, at))).otherwise(value)
            fields.append(value.alias(name))
        return F.to_json(F.struct(*fields))

    return level({"_t": "string", **MESSAGE_FIELDS[tag]}, "$")


def _shape_pattern(kind) -> str:
    """Regular expression over ``schema_of_variant`` output accepting the JSON types of ``kind``.

    Variant schemas list object fields sorted by name as ``name: TYPE`` joined
    by ``", "``; only field names of the spec are accepted, so the pattern
    also rejects misplaced fields (those are reported earlier as unknown).
    """
    if isinstance(kind, dict):
        return f"(?:VOID|{_object_pattern(kind)})"
    integer = "TINYINT|SMALLINT|INT|BIGINT"
    return {
        "string": "(?:STRING|VOID)",
        "int": f"(?:{integer}|STRING|VOID)",
        "bigint": f"(?:{integer}|STRING|VOID)",
        "double": rf"(?:{integer}|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\)|STRING|VOID)",
        "boolean": "(?:BOOLEAN|VOID)",
        "date": f"(?:STRING|VOID|ARRAY<(?:{integer})>)",
        "pairs": "(?:VOID|ARRAY<(?:VOID|OBJECT<(?:key: (?:STRING|VOID))?(?:, )?(?:value: (?:STRING|VOID))?>)>)",
    }[kind]


def _object_pattern(spec: dict) -> str:
    if not spec:
        return "OBJECT<>"
    fields = "|".join(f"{name}: {_shape_pattern(sub)}" for name, sub in spec.items())
    return f"OBJECT<(?:(?:{fields})(?:, )?)*>"


def message_shape_pattern(tag: str) -> str:
    """Whole-message type pattern for ``tag``; the ``_t`` field is allowed at the root."""
    spec = {"_t": "string", **MESSAGE_FIELDS[tag]}
    return "^" + _object_pattern(spec) + "$"


def _text_value_ok(v, path: str, kind: str) -> Column:
    """Value checks the type pattern cannot make: numbers written as text, integer range, real dates."""
    t = json_type(v, path)
    text = F.try_variant_get(v, path, "string")
    if kind in ("int", "bigint"):
        ok = F.when(t == "STRING", text.rlike(INTEGER_TEXT) & text.try_cast(kind).isNotNull()) \
              .when(t.isin(*INTEGER_TYPES), F.try_variant_get(v, path, kind).isNotNull())
    elif kind == "double":
        ok = F.when(t == "STRING", text.rlike(NUMBER_TEXT))
    elif kind == "date":
        ok = F.when(t.isNull() | (t == "VOID"), F.lit(True)).otherwise(wire_date(v, path).isNotNull())
    else:
        return F.lit(True)
    return F.coalesce(ok, F.lit(True))


def _leaf_kinds(spec: dict, path: str = "$"):
    for name, kind in spec.items():
        if isinstance(kind, dict):
            yield from _leaf_kinds(kind, f"{path}.{name}")
        else:
            yield f"{path}.{name}", kind


def fields_ok(v, tag: str, shape: Column | None = None) -> Column:
    """True when every schema field of ``tag`` present in the object has the schema's type.

    ``shape`` may pass an already computed ``schema_of_variant`` of the value.
    """
    v = _col(v)
    shape = F.schema_of_variant(v) if shape is None else shape
    checks = [shape.rlike(message_shape_pattern(tag))]
    checks += [_text_value_ok(v, path, kind) for path, kind in _leaf_kinds(MESSAGE_FIELDS[tag])
               if kind in ("int", "bigint", "double", "date")]
    return reduce(lambda a, b: a & b, checks)


def wire_date(v, path: str) -> Column:
    """A date written as ``[y,m,d]`` integers or ``"yyyy-mm-dd"``; null when absent or not a real day."""
    v = _col(v)
    t = json_type(v, path)
    text = F.try_variant_get(v, path, "string")
    parts = F.try_variant_get(v, path, "array<bigint>")
    y, m, d = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    from_text = F.when((t == "STRING") & text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    from_parts = F.when(
        t.rlike(INT_ARRAY_PATTERN) & (F.size(parts) == 3)
        & y.between(0, 9999) & m.between(1, 12) & d.between(1, 31),
        F.try_to_date(F.format_string("%04d-%02d-%02d", y, m, d), "yyyy-MM-dd"))
    return F.coalesce(from_text, from_parts)


def date_wire_text(date) -> Column:
    """A date as compact ``[year,month,day]`` text; null stays null."""
    date = _col(date)
    return F.when(date.isNotNull(), F.format_string("[%d,%d,%d]", F.year(date), F.month(date), F.dayofmonth(date)))


def field_value(v, path: str, kind: str) -> Column:
    """Typed value of a validated field; null when absent or JSON null."""
    v = _col(v)
    if kind == "date":
        return wire_date(v, path)
    if kind == "pairs":
        return F.try_variant_get(v, path, "array<struct<key:string,value:string>>")
    spark_type = {"string": "string", "int": "int", "bigint": "bigint", "double": "double",
                  "boolean": "boolean"}[kind]
    return F.try_variant_get(v, path, spark_type)


def _plain_pattern(spec: dict) -> str:
    """Like ``_object_pattern``, but only for types that need no look at the values, and for integers."""
    def shape(kind) -> str:
        if isinstance(kind, dict):
            return f"(?:VOID|{_plain_pattern(kind)})"
        return {"int": "BIGINT", "bigint": "(?:BIGINT|VOID)", "double": r"(?:BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID)",
                "date": "VOID"}.get(kind) or _shape_pattern(kind)
    fields = "|".join(f"{name}: {shape(sub)}" for name, sub in spec.items())
    return f"OBJECT<(?:(?:{fields})(?:, |(?=>)))*+>"


def is_plain(v, shape, tag: str) -> Column:
    """True for messages in the usual form, which are valid; others may be valid too, but need every check.

    ``shape`` is the value's ``schema_of_variant``. It names all fields and
    their types at once, which is much cheaper than to look at them one by one.
    """
    v, shape = _col(v), _col(shape)
    spec = MESSAGE_FIELDS[tag]
    plain = shape.rlike("^" + _plain_pattern({"_t": "string", **spec}) + r"\z") & (F.try_variant_get(v, "$._t", "string") == tag)
    if "participant" in spec:
        plain = plain & shape.contains("participant: OBJECT<")
    for path, kind in _leaf_kinds(spec):
        if kind == "int":
            plain = plain & F.try_variant_get(v, path, "int").isNotNull()
    return F.coalesce(plain, F.lit(False))


def reject_checks(value, v, tag: str, key_ok: Column, plain: Column) -> dict[str, Column]:
    """The separate facts the reject reason is built from, one column each; all but the first only where ``plain`` is false.

    Computing them as columns first lets every check run once per record:
    inside one long CASE expression, checks used by later branches would be
    evaluated again branch by branch.
    """
    value, v = _col(value), _col(v)
    checks = {
        "_key_ok": key_ok,
        "_tombstone": value.isNull() | is_json_null(v),
        "_is_object": object_keys(v).isNotNull(),
        "_tag": message_tag(v),
        "_unknown": unknown_field_count(v, tag),
        "_fields_ok": fields_ok(v, tag),
    }
    if "participant" in MESSAGE_FIELDS[tag]:
        participant = F.variant_get(v, "$.participant", "variant")
        checks["_no_participant"] = participant.isNull() | F.is_variant_null(participant)
    return {name: check if name == "_key_ok" else F.when(~plain, check) for name, check in checks.items()}


def reason_from_checks(tag: str, null_value_rejected: bool) -> Column:
    """First failing reason from the columns of ``reject_checks``, or null when the record passes."""
    reason = F.when(~F.col("_key_ok"), F.lit("bad_key")).when(F.col("_plain"), F.lit(None).cast("string"))
    if null_value_rejected:
        reason = reason.when(F.col("_tombstone"), F.lit("null_value"))
    else:
        reason = reason.when(F.col("_tombstone"), F.lit(None).cast("string"))
    reason = (reason
              .when(~F.col("_is_object"), F.lit("bad_json"))
              .when(F.col("_tag").isNull(), F.lit("missing_tag"))
              .when(F.col("_tag") != F.lit(tag), F.lit("wrong_tag"))
              .when(F.col("_unknown") > 0, F.lit("unknown_field"))
              .when(~F.col("_fields_ok"), F.lit("bad_value")))
    if "participant" in MESSAGE_FIELDS[tag]:
        reason = reason.when(F.col("_no_participant"), F.lit("null_participant"))
    return reason


def with_reject_reason(parsed: DataFrame, tag: str, key_ok: Column, null_value_rejected: bool, name: str = "reason",
                       needed: Column | None = None) -> DataFrame:
    """Add the first reject reason to messages parsed by ``with_json_value``, null when valid or not ``needed``."""
    plain = is_plain("_v", "_shape", tag)
    if needed is not None:
        plain = ~F.coalesce(needed, F.lit(False)) | plain
    parsed = parsed.withColumn("_shape", F.schema_of_variant("_v")).withColumn("_plain", plain)
    checks = reject_checks("value", "_v", tag, key_ok, F.col("_plain"))
    return (parsed.withColumns(checks).withColumn(name, reason_from_checks(tag, null_value_rejected))
                  .drop(*checks, "_shape", "_plain"))


_SPARK_KIND = {"string": "string", "int": "int", "bigint": "bigint", "double": "double",
               "boolean": "boolean", "date": "string", "pairs": "array<struct<key:string,value:string>>"}


def spec_ddl(spec: dict) -> str:
    """Spark struct type holding the fields of a message spec (dates as their raw text)."""
    parts = []
    for name, kind in spec.items():
        inner = spec_ddl(kind) if isinstance(kind, dict) else _SPARK_KIND[kind]
        parts.append(f"{name}:{inner}")
    return "struct<" + ",".join(parts) + ">"


def message_struct(v, tag: str) -> Column:
    """All fields of a validated message in one typed struct (one pass over the variant)."""
    return F.try_variant_get(_col(v), "$", spec_ddl(MESSAGE_FIELDS[tag]))


def encode_message(tag: str, fields: Column | None) -> Column:
    """Compact tagged JSON bytes for a message: ``_t`` first, every field written, nulls kept.

    ``fields`` is a struct whose members follow the wire names and order.
    """
    if fields is None:
        return F.encode(F.lit('{"_t":"%s"}' % tag), "UTF-8")
    body = F.to_json(fields, {"ignoreNullFields": "false"})
    # to_json writes '{...}'; put the tag in front of the first member.
    tagged = F.when(body == F.lit("{}"), F.lit('{"_t":"%s"}' % tag)).otherwise(
        F.concat(F.lit('{"_t":"%s",' % tag), F.substring(body, 2, 1 << 30)))
    return F.when(fields.isNotNull(), F.encode(tagged, "UTF-8"))
