"""Feed schema checks.

A feed schema is a small JSON Schema (2020-12) using only ``type``,
``properties``, ``required``, ``enum``, ``items`` and ``format``.  Instead of
validating documents one by one, the schema is compiled once on the driver
into a single Column expression over the parsed VARIANT document, so a whole
landing table is checked in one vectorised pass.  The expression yields every
violation as a ``path:rule`` string; a document is valid when there is none.

Rules: ``not_json`` (not exactly one JSON value, or a repeated key),
``not_object``, ``missing``, ``wrong_type`` (includes JSON null and a
fraction where an integer is required), ``out_of_range`` (integers must fit
32 bits, as they are stored as INT), ``enum`` (exact text), ``timestamp``
(``format: date-time`` must be a real RFC 3339 date-time) and
``duplicate_<item>`` (a key that repeats an earlier one inside an array, e.g. one
product listed twice in one event).  Paths give an array element's position from
0.  Nothing below a missing or mistyped object or array is checked.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.feeds import Feed
from waybill.functions import json as J
from waybill.functions.timestamps import is_rfc3339

# Keywords a feed schema may use; anything else rejects the schema.
SUPPORTED_KEYWORDS = ("$schema", "$id", "title", "description", "type", "properties", "required", "enum", "items", "format")
# JSON Schema type names.
TYPE_NAMES = ("object", "array", "string", "integer", "number", "boolean", "null")

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _empty() -> Column:
    return F.array().cast(T.ArrayType(T.StringType()))


class SchemaError(ValueError):
    """A feed schema that is malformed or uses unsupported assertions."""


# ---------------------------------------------------------------- schemas


def _reject_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise SchemaError("repeated key in schema object")
    return dict(pairs)


def _reject_constant(name):
    raise SchemaError(f"non-standard JSON constant {name}")


def schema_problems(schema_text: str | None) -> list[str]:
    """Reasons why ``schema_text`` is not an acceptable feed schema (empty if fine)."""
    if schema_text is None:
        return ["schema text is missing"]
    try:
        doc = json.loads(schema_text, object_pairs_hook=_reject_duplicates, parse_constant=_reject_constant)
    except (ValueError, SchemaError) as exc:
        return [f"not valid JSON: {exc}"]
    if not isinstance(doc, dict):
        return ["schema is not a JSON object"]
    problems: list[str] = []
    _walk_schema(doc, "$", problems)
    return problems


def _walk_schema(node, where: str, problems: list[str]) -> None:
    if not isinstance(node, dict):
        problems.append(f"{where}: schema is not an object")
        return
    for key in node:
        if key not in SUPPORTED_KEYWORDS:
            problems.append(f"{where}: unsupported keyword {key!r}")
    if "type" in node:
        types = node["type"] if isinstance(node["type"], list) else [node["type"]]
        if not types or not all(isinstance(t, str) and t in TYPE_NAMES for t in types):
            problems.append(f"{where}: invalid type {node['type']!r}")
    if "required" in node:
        req = node["required"]
        if not isinstance(req, list) or not all(isinstance(r, str) for r in req):
            problems.append(f"{where}: required must list strings")
    if "enum" in node and not isinstance(node["enum"], list):
        problems.append(f"{where}: enum must be an array")
    if "format" in node and not isinstance(node["format"], str):
        problems.append(f"{where}: format must be a string")
    if "properties" in node:
        props = node["properties"]
        if not isinstance(props, dict):
            problems.append(f"{where}: properties must be an object")
        else:
            for name, sub in props.items():
                _walk_schema(sub, f"{where}.{name}", problems)
    if "items" in node:
        _walk_schema(node["items"], f"{where}[]", problems)


def check_schema(schema: dict) -> dict:
    problems = schema_problems(json.dumps(schema))
    if problems:
        raise SchemaError("; ".join(problems))
    return schema


def contract_checks(feed_schemas: DataFrame) -> DataFrame:
    """Accept or reject each published schema version.

    The table holds one small row per published version, so the recursive
    keyword walk runs as an Arrow-batched pandas function over it.  The
    checker is shipped to the workers by value, so they need no installed
    copy of this library.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    @F.pandas_udf(T.StringType())
    def reason(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: "; ".join(schema_problems(t)) or None)

    return feed_schemas.select(
        "feed",
        "version",
        reason(F.col("schema_text")).alias("reason"),
    ).select("feed", "version", F.col("reason").isNull().alias("accepted"), "reason")


# -------------------------------------------------------------- documents


def _if(cond: Column, arr: Column) -> Column:
    return F.when(cond, arr).otherwise(_empty())


def _one(message: str) -> Column:
    return F.array(F.lit(message))


def _concat(parts: list[Column]) -> Column:
    if not parts:
        return _empty()
    if len(parts) == 1:
        return F.coalesce(parts[0], _empty())
    return F.concat(*[F.coalesce(p, _empty()) for p in parts])


def _type_ok(kind: Column, declared) -> Column:
    names = declared if isinstance(declared, list) else [declared]
    cond = F.lit(False)
    for name in names:
        if name == "number":
            cond = cond | kind.isin("integer", "number")
        else:
            cond = cond | (kind == name)
    return F.coalesce(cond, F.lit(False))


def _join(path: str, key: str) -> str:
    return key if not path else f"{path}.{key}"


def _element(path: str, position: Column) -> Column:
    return F.concat(F.lit(f"{path}["), position.cast("string"), F.lit("]"))


def _static_paths(schema: dict, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of schema nodes that are not inside an array, root first."""
    out = [prefix]
    for name, sub in schema.get("properties", {}).items():
        out.extend(_static_paths(sub, prefix + (name,)))
    return out


def _slot_name(kind: str, path: tuple[str, ...]) -> str:
    return f"_{kind}_" + "__".join(path) if path else f"_{kind}_"


def _node(schema: dict, path: tuple[str, ...], unique_items: dict[str, str], resolve, label: str) -> Column:
    """Violations of the schema node at ``path``.

    ``resolve(path)`` returns the node's value and its precomputed
    ``schema_of_variant`` text, so no value is parsed or walked twice.
    """
    value, type_text = resolve(path)
    kind = J.kind(value, type_text)
    root = not label
    declared = schema.get("type")
    type_ok = _type_ok(kind, declared) if declared is not None and not root else F.lit(True)
    parts: list[Column] = []
    if declared is not None and not root:
        parts.append(_if(~type_ok, _one(f"{label}:wrong_type")))
    names = declared if isinstance(declared, list) else [declared]
    if "integer" in names and "number" not in names:
        as_long = F.try_variant_get(value, "$", "bigint")
        in_range = F.coalesce(as_long.between(INT32_MIN, INT32_MAX), F.lit(False))
        parts.append(_if(type_ok & (kind == "integer") & ~in_range, _one(f"{label}:out_of_range")))
    if "enum" in schema:
        allowed = schema["enum"]
        if all(isinstance(a, str) for a in allowed):
            ok = (kind == "string") & F.try_variant_get(value, "$", "string").isin(*allowed)
        else:
            texts = [json.dumps(a, separators=(",", ":"), sort_keys=True, ensure_ascii=False) for a in allowed]
            ok = J.canonical(value).isin(*texts)
        parts.append(_if(type_ok & ~F.coalesce(ok, F.lit(False)), _one(f"{label}:enum")))
    if schema.get("format") == "date-time":
        text = F.try_variant_get(value, "$", "string")
        parts.append(_if(type_ok & (kind == "string") & ~F.coalesce(is_rfc3339(text), F.lit(False)), _one(f"{label}:timestamp")))
    if "properties" in schema or "required" in schema:
        props = schema.get("properties", {})
        obj_parts: list[Column] = []
        for name in schema.get("required", []):
            child = resolve(path + (name,))[0] if name in props else J.get(value, name)
            obj_parts.append(_if(child.isNull(), _one(f"{_join(label, name)}:missing")))
        for name, sub in props.items():
            child = resolve(path + (name,))[0]
            obj_parts.append(_if(child.isNotNull(), _node(sub, path + (name,), unique_items, resolve, _join(label, name))))
        parts.append(_if(type_ok & (kind == "object"), _concat(obj_parts)))
    if "items" in schema or label in unique_items:
        elements = F.try_variant_get(value, "$", "array<variant>")
        arr_parts: list[Column] = []
        if "items" in schema:
            item_schema = schema["items"]
            item_paths = _static_paths(item_schema)
            values = F.transform(
                elements, lambda x: F.struct(*[(J.get(x, *p) if p else x).alias(_slot_name("v", p)) for p in item_paths])
            )
            typed = F.transform(
                values,
                lambda s: F.struct(
                    *[s[_slot_name("v", p)].alias(_slot_name("v", p)) for p in item_paths],
                    *[F.schema_of_variant(s[_slot_name("v", p)]).alias(_slot_name("t", p)) for p in item_paths],
                ),
            )
            item_label = f"{label}[]"

            def item_errors(s: Column, i: Column) -> Column:
                found = _node(item_schema, (), unique_items, lambda p: (s[_slot_name("v", p)], s[_slot_name("t", p)]), item_label)
                return F.transform(found, lambda e: F.replace(e, F.lit(item_label), _element(label, i)))

            arr_parts.append(F.flatten(F.transform(typed, item_errors)))
        if label in unique_items:
            key = unique_items[label]
            ids = F.transform(elements, lambda x: J.get_string(x, key))
            named = F.filter(ids, lambda i: i.isNotNull())
            rule = f".{key}:duplicate_{key.removesuffix('_id')}"
            repeats = F.transform(ids, lambda x, i: F.when(F.array_position(ids, x) <= i, F.concat(_element(label, i), F.lit(rule))))
            arr_parts.append(_if(F.size(F.array_distinct(named)) < F.size(named), F.filter(repeats, lambda e: e.isNotNull())))
        parts.append(_if(type_ok & (kind == "array"), _concat(arr_parts)))
    return _concat(parts)


def with_violations(df: DataFrame, doc_col: str, schema: dict, unique_items: dict[str, str] | None = None, out: str = "errors") -> DataFrame:
    """Add ``out``: every violation of the parsed document in ``doc_col`` (NULL if it did not parse).

    Values and type texts of every fixed path are projected once, so large
    objects are walked a bounded number of times per document.
    """
    values, types, errors, helpers = _compiled(df.sparkSession, schema, unique_items or {}, doc_col)
    checked = df.select("*", *values).select("*", *types).withColumn("_found", errors).drop(*helpers)
    # Spark moves filters below a projection and would work out the checks, and the parsing below
    # them, again for every mention of a column in the filter.  It does not move them below a generator.
    return checked.select(*[c for c in df.columns if c != out], F.explode_outer(F.array("_found")).alias(out))


_COMPILED: dict = {}


def _compiled(spark, schema: dict, unique_items: dict[str, str], doc_col: str):
    """Projection lists and the violation expression, built once per session and schema.

    Building the expression costs thousands of JVM calls, while the
    resulting Columns only refer to columns by name and can be reused.
    """
    key = (id(spark), json.dumps(schema, sort_keys=True), tuple(sorted(unique_items.items())), doc_col)
    if key not in _COMPILED:
        check_schema(schema)
        paths = _static_paths(schema)
        doc = F.col(doc_col)
        values = [J.get(doc, *p).alias(_slot_name("v", p)) for p in paths if p] + [doc.alias(_slot_name("v", ()))]
        types = [F.schema_of_variant(F.col(_slot_name("v", p))).alias(_slot_name("t", p)) for p in paths]
        body = _node(
            schema, (), dict(unique_items), lambda p: (F.col(_slot_name("v", p)), F.col(_slot_name("t", p))), ""
        )
        root_kind = J.kind(F.col(_slot_name("v", ())), F.col(_slot_name("t", ())))
        errors = (
            F.when(doc.isNull(), _one("$:not_json"))
            .when(root_kind != "object", _one("$:not_object"))
            .otherwise(F.array_sort(F.array_distinct(body)))
        )
        helpers = [_slot_name(k, p) for p in paths for k in ("v", "t")]
        _COMPILED[key] = (values, types, errors, helpers)
    return _COMPILED[key]


def validate(landing: DataFrame, feed: Feed, content_col: str = "content", schema: dict | None = None) -> DataFrame:
    """Add ``doc`` (parsed VARIANT or NULL), ``errors`` and ``is_valid`` to landing rows."""
    schema = schema if schema is not None else feed.schema()
    # Checks cost far more than moving a document, and input files are of any size.
    parsed = landing.repartition(F.col(content_col)).withColumn("doc", J.strict_parse(F.col(content_col)))
    checked = with_violations(parsed, "doc", schema, dict(feed.unique_items))
    return checked.withColumn("is_valid", F.size("errors") == 0)


def error_kind(violation: Column) -> Column:
    """The rule part of a ``path:rule`` violation."""
    return F.regexp_extract(violation, r":([a-z_]+)$", 1)
