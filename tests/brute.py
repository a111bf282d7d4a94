"""Plain-Python statement of the document rules, for checking the Spark jobs.

Works on lists of dicts collected from small tables.  It shares no code
with the library: records are decoded with the ``json`` module and reduced
with dictionaries, one record at a time.
"""

from __future__ import annotations

import json
import re

import numpy as np

from changeviews import schemas
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StringType, StructType

BLANK_OR_NULL = re.compile(r"\s*(null)?\s*")
INTEGER_TEXT = re.compile(r"[+-]?[0-9]+")


class Reject(Exception):
    pass


def _convert(value, dtype, zero):
    """Check ``value`` against ``dtype`` and return the typed value (or raise Reject)."""
    if isinstance(dtype, StructType):
        if value is None:
            return None
        if not isinstance(value, dict):
            raise Reject("expected object")
        names = {f.name for f in dtype.fields}
        if set(value) - names:
            raise Reject("unknown field")
        out = {}
        for f in dtype.fields:
            v = _convert(value.get(f.name), f.dataType, zero)
            if v is None and f.name in zero:
                v = 0 if not isinstance(f.dataType, FloatType) else 0.0
            out[f.name] = v
        return out
    if isinstance(dtype, ArrayType):
        if value is None:
            return None
        if not isinstance(value, list):
            raise Reject("expected list")
        return [_convert(v, dtype.elementType, zero) for v in value]
    if isinstance(dtype, (IntegerType, LongType, FloatType)):
        if value is None:
            return None
        if isinstance(value, bool) or isinstance(value, (dict, list)):
            raise Reject("expected number")
        if isinstance(value, str):
            if not INTEGER_TEXT.fullmatch(value):
                raise Reject("text is not an integer")
            value = int(value)
        if isinstance(dtype, FloatType):
            return float(np.float32(value))
        return int(value)
    if isinstance(dtype, StringType):
        if value is None:
            return None
        if isinstance(value, (dict, list)):
            raise Reject("expected text")
        if isinstance(value, bool):
            return "true" if value else "false"
        return value if isinstance(value, str) else json.dumps(value)
    raise TypeError(dtype)


def decode(value, schema, required=(), zero=()):
    """Return (status, typed dict or None)."""
    if value is None or BLANK_OR_NULL.fullmatch(value):
        return "tombstone", None
    try:
        parsed = json.loads(value)
    except ValueError:
        return "rejected", None
    if not isinstance(parsed, dict):
        return "rejected", None
    try:
        typed = _convert(parsed, schema, set(zero))
    except Reject:
        return "rejected", None
    for name in required:
        if parsed.get(name) is None:
            return "rejected", None
    return "ok", typed


KINDS = {
    "variant": (schemas.VARIANT, (), ("position", "amount")),
    "package": (schemas.PACKAGE, ("id",), ("unitsPerPackage", "ratio")),
    "quantity": (schemas.QUANTITY, ("groupId",), ("quantity",)),
}


def decoded(rows, kind):
    """Distinct records with non-null keys, decoded: list of dicts."""
    schema, required, zero = KINDS[kind]
    seen = {}
    for r in rows:
        if r["key"] is None:
            continue
        seen[(r["partition"], r["offset"])] = r
    out = []
    for r in seen.values():
        status, typed = decode(r["value"], schema, required, zero)
        out.append({**r, "status": status, "typed": typed})
    return out


def last_accepted(records):
    """key -> last accepted record (by offset, then partition)."""
    best = {}
    for r in records:
        if r["status"] == "rejected":
            continue
        cur = best.get(r["key"])
        if cur is None or (r["offset"], r["partition"]) > (cur["offset"], cur["partition"]):
            best[r["key"]] = r
    return best


def current(records):
    return {k: r["typed"] for k, r in last_accepted(records).items() if r["status"] == "ok"}


def latest_quantities(records):
    """(package key, groupId) -> typed quantity of the last ok record."""
    best = {}
    for r in records:
        if r["status"] != "ok":
            continue
        k = (r["key"], r["typed"]["groupId"])
        cur = best.get(k)
        if cur is None or (r["offset"], r["partition"]) > (cur["offset"], cur["partition"]):
            best[k] = r
    return {k: r["typed"] for k, r in best.items()}


def documents(variant_rows, package_rows, quantity_rows, include_unpackaged=False):
    """key -> document dict, following the document rules."""
    variants = current(decoded(variant_rows, "variant"))
    packages = current(decoded(package_rows, "package"))
    quantities = latest_quantities(decoded(quantity_rows, "quantity"))
    per_package = {}
    for (pkey, group), q in quantities.items():
        per_package.setdefault(pkey, []).append(q)
    for lst in per_package.values():
        lst.sort(key=lambda q: q["groupId"])
    listing = {}
    for pkey in sorted(packages):
        pkg = packages[pkey]
        for m in pkg["variants"] or []:
            vid = m and m["variantId"]
            if vid is None or vid not in variants:
                continue
            listing.setdefault(vid, {}).setdefault(pkg["id"], pkey)
    docs = {}
    for vkey, variant in variants.items():
        pkgs = listing.get(vkey)
        if not pkgs and not include_unpackaged:
            continue
        ids = sorted(pkgs or {})
        docs[vkey] = {
            "key": vkey,
            **variant,
            "packages": [packages[pkgs[i]] for i in ids],
            "quantities": [per_package.get(pkgs[i], []) for i in ids],
        }
    return docs


def rows_of(spark, path, name):
    """All rows of a small table as dicts."""
    return [r.asDict() for r in spark.read.parquet(f"{path}/{name}.parquet").collect()]


def to_plain(row):
    """A Spark Row (or nested value) as plain dicts and lists."""
    if hasattr(row, "asDict"):
        return {k: to_plain(v) for k, v in row.asDict().items()}
    if isinstance(row, list):
        return [to_plain(v) for v in row]
    return row
