"""Fields read from the JSON text in ``event_value``.

A payload is parsed once per row into Spark's VARIANT type with
``try_parse_json`` (a malformed or NULL payload gives NULL), and every field is
a path lookup on that value. Variant lookups tell an absent key (SQL NULL) from
a JSON ``null`` (variant null) and an object from a JSON-encoded string, which
the field rules below depend on. All of it runs in the JVM.

VARIANT keeps the value of a number, not its spelling, so numbers are put in quotes
before parsing: ids and versions such as ``7.0`` or ``1e3`` come back as written.
Text after the JSON value makes a payload malformed, as does an object that repeats
a key (with ``spark.sql.variant.allowDuplicateKeys`` on, the last value counts).

Path notation, one alternative per list entry:

* ``a.b``      key ``a`` then key ``b``; an intermediate level may be a JSON
               object or a JSON-encoded string holding an object.
* ``a(s).b``   as above, but level ``a`` is followed only when it is a
               non-empty JSON-encoded string (an object there gives nothing).
* alternatives ``[p, q]``: ``q`` is read only when the first key of ``p`` is
               absent; a present key holding ``null`` blocks the fallback.

A missing key, JSON null, unreadable payload or non-object level gives ``''``;
a number renders as its JSON text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field paths by report platform. Any platform not listed uses OTHER_PATHS,
# which are also the web feed's top-level keys.
IOS_PATHS = {
    "user_id": ["user_id"],
    "server_id": ["server_id", "af_server_id"],
    "character_id": ["character_id", "af_character_id"],
    "server_name": ["server_name"],
    "mobile_carrier": ["mobile_carrier"],
    "login_method": ["af_ext(s).login_method"],
}
ANDROID_PATHS = {
    "user_id": ["af_fid", "af_content.user_id"],
    "server_id": ["af_server_id", "af_content.server_id"],
    "character_id": ["af_character_id", "af_content.character_id"],
    "server_name": ["af_content.af_extra_data(s).server_name"],
    "mobile_carrier": ["af_content(s).mobile_carrier"],
    "login_method": ["af_login_method"],
}
OTHER_PATHS = {
    "user_id": ["af_fid"],
    "server_id": ["af_server_id"],
    "character_id": ["af_character_id"],
    "server_name": ["af_server_name"],
    "mobile_carrier": ["af_mobile_carrier"],
    "login_method": ["af_login_method"],
    "package_id": ["af_package_id"],
    "order_id": ["af_order_id"],
    "sign_up_method": ["af_signup_method"],
}
PATHS_BY_PLATFORM = {"ios": IOS_PATHS, "android": ANDROID_PATHS}

PAYLOAD_COLUMN = "_payload"
READ_PAYLOAD = "payload_fields"
IS_OBJECT = "is_object"

# A JSON number after whole strings and other text. Possessive repeats keep Java's matcher
# from recursing, which several KB of text would turn into a stack overflow. A number that
# JSON does not allow, or one in the place of a key, is not matched and stays malformed.
NUMBER_AFTER_OTHER_TEXT = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-]|\s*+:)"
)
END_OF_TEXT = "end of payload"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def parse_payload(text: Column) -> Column:
    """JSON text → VARIANT with numbers as text; NULL when the text is NULL or not exactly one JSON value.

    The parser ignores what follows a value. Parsed as the first of two list items, a
    text with anything after its value breaks the list or moves the second item.
    """
    quoted = F.regexp_replace(text, F.lit(NUMBER_AFTER_OTHER_TEXT), F.lit('$1"$2"'))
    pair = F.try_parse_json(F.concat(F.lit("["), quoted, F.lit(f',"{END_OF_TEXT}"]')))

    def first_item(items: Column) -> Column:
        is_whole = F.try_variant_get(items, "$[1]", "string") == F.lit(END_OF_TEXT)
        return F.when(is_whole, F.try_variant_get(items, "$[0]", "variant"))

    return _once(pair, first_item)


def _key_path(key: str) -> str:
    return '$["' + key.replace("\\", "\\\\").replace('"', '\\"') + '"]'


def _child(node: Column, key: str) -> Column:
    """Value under ``key`` of an object; NULL when absent or ``node`` is no object."""
    return F.try_variant_get(node, _key_path(key), "variant")


def _as_object(node: Column, text_only: bool) -> Column:
    """Follow one level: an object as is, or the object held in JSON text."""

    def followed(value: Column) -> Column:
        # only text converts to binary, which tells it from an object without walking through the object
        is_text = F.try_variant_get(value, "$", "binary").isNotNull()
        from_text = F.when(is_text, parse_payload(F.try_variant_get(value, "$", "string")))
        return from_text if text_only else from_text.otherwise(value)

    return _once(node, followed)


def _steps(path: str) -> list[tuple[str, bool]]:
    steps = []
    for part in path.split("."):
        text_only = part.endswith("(s)")
        steps.append((part[:-3] if text_only else part, text_only))
    return steps


def _resolve(payload: Column, path: str, levels: dict[str, Column] | None = None) -> Column:
    """The value at ``path``; ``levels`` holds objects on the way that are known already, by their path."""
    above, _, last = path.rpartition(".")
    return _child(_level(payload, above, levels) if above else payload, _steps(last)[0][0])


def _level(payload: Column, path: str, levels: dict[str, Column] | None = None) -> Column:
    """The object at ``path``, for a path that goes on below it."""
    if levels and path in levels:
        return levels[path]
    return _as_object(_resolve(payload, path, levels), _steps(path)[-1][1])


def _field_node(payload: Column, alternatives: list[str], levels: dict[str, Column] | None = None) -> Column:
    node = _resolve(payload, alternatives[-1], levels)
    for path in reversed(alternatives[:-1]):
        first_key = _steps(path)[0][0]
        node = F.when(_child(payload, first_key).isNotNull(), _resolve(payload, path, levels)).otherwise(node)
    return node


def as_text(node: Column) -> Column:
    """Render a parsed value as text: strings and numbers as written, null/absent as ''."""
    return F.coalesce(F.try_variant_get(node, "$", "string"), F.lit(""))


def top_level_field(payload: Column, key: str) -> Column:
    """A top-level key of the payload as text."""
    return as_text(_child(payload, key))


def payload_field(payload: Column, field: str, platform: Column | str) -> Column:
    """``field`` read by the row's platform (a column or a fixed platform name)."""
    if isinstance(platform, str):
        paths = PATHS_BY_PLATFORM.get(platform, OTHER_PATHS)
        return as_text(_field_node(payload, paths[field]))
    expr = None
    for name, paths in PATHS_BY_PLATFORM.items():
        branch = as_text(_field_node(payload, paths[field]))
        expr = (F.when(platform == name, branch) if expr is None else expr.when(platform == name, branch))
    return expr.otherwise(as_text(_field_node(payload, OTHER_PATHS[field])))


def with_payload_fields(
    df: DataFrame,
    fields: list[str] | tuple[str, ...],
    platform: Column | str,
    payload_text: str = "event_value",
    top_level: dict[str, str] | None = None,
) -> DataFrame:
    """Add payload fields as text columns, parsing the payload once per row.

    ``fields`` are read by platform; ``top_level`` maps output names to
    top-level keys read the same way on every platform. Rows that went through
    ``read_payload`` give the values found there.

    Spark moves a later filter on a field below a plain projection, where each use of
    the payload would parse the text again. It does not move one below ``explode``.
    """
    if READ_PAYLOAD in df.columns:
        names = {name: name for name in fields} | (top_level or {})
        return df.withColumns({name: F.col(READ_PAYLOAD)[source] for name, source in names.items()})
    payload = F.col(PAYLOAD_COLUMN)
    out = df.select("*", F.explode(F.array(parse_payload(F.col(payload_text)))).alias(PAYLOAD_COLUMN))
    columns = {name: payload_field(payload, name, platform) for name in fields}
    for name, key in (top_level or {}).items():
        columns[name] = top_level_field(payload, key)
    return out.withColumns(columns).drop(PAYLOAD_COLUMN)


def read_payload(
    df: DataFrame,
    fields: Sequence[str],
    platform: Column,
    top_level: Sequence[str] = (),
    payload_text: str = "event_value",
) -> DataFrame:
    """Add the struct ``payload_fields``: fields by platform, top-level keys, and ``is_object``.

    Parsing is most of the work on an event row. Steps that each need some fields can share
    rows read here, stored if need be, instead of parsing the text again. Rows that have the
    struct already stay as they are. Nested objects are parsed once for all fields in them.
    """
    if READ_PAYLOAD in df.columns:
        return df
    opened = F.ltrim(F.col(payload_text), F.lit(" \t\r\n")).startswith("{")

    def values(payload: Column) -> Column:
        by_platform = [(platform == name, _platform_values(payload, fields, paths)) for name, paths in PATHS_BY_PLATFORM.items()]
        chosen = _platform_values(payload, fields, OTHER_PATHS)
        for is_platform, found in reversed(by_platform):
            chosen = F.when(is_platform, found).otherwise(chosen)
        is_object = F.when(payload.isNotNull(), opened).otherwise(False).alias(IS_OBJECT)
        top = [top_level_field(payload, key).alias(key) for key in top_level]
        return _once(chosen, lambda found: F.struct(*[found[field].alias(field) for field in fields], *top, is_object))

    parsed = F.transform(F.array(parse_payload(F.col(payload_text))), values)
    return df.select("*", F.explode(parsed).alias(READ_PAYLOAD))


def _platform_values(payload: Column, fields: Sequence[str], paths: dict[str, list[str]]) -> Column:
    """Struct of all ``fields`` by one platform's paths; each nested object on the way is read once."""
    nested = {path.rpartition(".")[0] for field in fields for path in paths[field]} - {""}

    def read(waiting: list[str], levels: dict[str, Column]) -> Column:
        if not waiting:
            return F.struct(*[as_text(_field_node(payload, paths[field], levels)).alias(field) for field in fields])
        path, *later = waiting
        return _once(_level(payload, path, levels), lambda found: read(later, {**levels, path: found}))

    return read(sorted(nested, key=lambda path: (path.count("."), path)), {})
