"""Framed Avro messages: ``0x00``, a 4-byte big-endian schema id, the record body.

Framing is checked with Spark expressions.  The record body is decoded or
encoded by a vectorised pandas UDF (Arrow batches) with a small codec for the
types the shop's schemas use: records, strings, bytes, booleans, ints,
longs, floats and doubles.  A body must be exactly one record -- bytes left
over are an error -- and every failure keeps the message's bytes and a reason.

The schema catalogue (subject -> id and schema text) is a handful of rows;
it is read once, size-checked, and shipped to the tasks inside the UDF.
"""

from __future__ import annotations

import json
import re
import struct as _struct
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ordertide.sources.tables import read_table


_ARROW = {
    BinaryType: pa.large_binary(),
    BooleanType: pa.bool_(),
    IntegerType: pa.int32(),
    LongType: pa.int64(),
    FloatType: pa.float32(),
    DoubleType: pa.float64(),
}

_SPARK_TYPES = {
    "string": StringType(),
    "bytes": BinaryType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
}


@dataclass(frozen=True)
class Leaf:
    path: str  # dotted Avro field path, e.g. payload.orderId
    kind: str  # Avro primitive type


def leaves(schema_text: str) -> list[Leaf]:
    """Primitive fields of a record schema in encoding order."""
    return list(_walk(json.loads(schema_text), ""))


def _walk(node, prefix):
    if isinstance(node, str):
        if node not in _SPARK_TYPES:
            raise ValueError(f"unsupported Avro type {node!r}")
        yield Leaf(prefix, node)
        return
    if isinstance(node, dict) and node.get("type") == "record":
        for f in node["fields"]:
            name = f"{prefix}.{f['name']}" if prefix else f["name"]
            yield from _walk(f["type"], name)
        return
    if isinstance(node, dict) and isinstance(node.get("type"), (str, dict)):
        yield from _walk(node["type"], prefix)
        return
    raise ValueError(f"unsupported Avro schema node {node!r}")


def column_name(path: str) -> str:
    """snake_case column for a leaf path: ``payload.orderId`` -> ``order_id``."""
    last = path.split(".")[-1]
    return re.sub(r"(?<!^)([A-Z])", r"_\1", last).lower()


# ---- body codec (runs inside tasks) -------------------------------------------------


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise ValueError("body ends inside a number")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise ValueError("number longer than 10 bytes")
    return (acc >> 1) ^ -(acc & 1), pos


def decode_body(buf: bytes, fields: list[Leaf]) -> list:
    """Values of one record; raises ValueError when the body is not exactly one record."""
    pos = 0
    out = []
    n = len(buf)
    for leaf in fields:
        k = leaf.kind
        if k in ("string", "bytes"):
            size, pos = _read_long(buf, pos)
            if size < 0 or pos + size > n:
                raise ValueError(f"{leaf.path}: length {size} runs past the body")
            raw = buf[pos:pos + size]
            pos += size
            out.append(raw.decode("utf-8") if k == "string" else bytes(raw))
        elif k in ("int", "long"):
            v, pos = _read_long(buf, pos)
            if k == "int" and not -(2**31) <= v < 2**31:
                raise ValueError(f"{leaf.path}: int out of range")
            out.append(v)
        elif k == "double":
            if pos + 8 > n:
                raise ValueError(f"{leaf.path}: body ends inside a double")
            out.append(_struct.unpack_from("<d", buf, pos)[0])
            pos += 8
        elif k == "float":
            if pos + 4 > n:
                raise ValueError(f"{leaf.path}: body ends inside a float")
            out.append(_struct.unpack_from("<f", buf, pos)[0])
            pos += 4
        elif k == "boolean":
            if pos >= n or buf[pos] > 1:
                raise ValueError(f"{leaf.path}: bad boolean")
            out.append(bool(buf[pos]))
            pos += 1
    if pos != n:
        raise ValueError(f"{n - pos} bytes left after the record")
    return out


def _write_long(v: int) -> bytes:
    z = (v << 1) ^ (v >> 63)
    out = bytearray()
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def encode_body(values: list, fields: list[Leaf]) -> bytes:
    """Avro binary encoding of one record's leaf values."""
    out = bytearray()
    for v, leaf in zip(values, fields):
        k = leaf.kind
        if k == "string":
            b = v.encode("utf-8")
            out += _write_long(len(b)) + b
        elif k == "bytes":
            out += _write_long(len(v)) + bytes(v)
        elif k in ("int", "long"):
            out += _write_long(int(v))
        elif k == "double":
            out += _struct.pack("<d", float(v))
        elif k == "float":
            out += _struct.pack("<f", float(v))
        elif k == "boolean":
            out += b"\x01" if v else b"\x00"
    return bytes(out)


def frame(schema_id: int, body: bytes) -> bytes:
    """Wire frame: magic byte 0, schema id as 4 bytes big-endian, body."""
    return b"\x00" + _struct.pack(">I", schema_id) + body


# ---- vectorised body decoding (whole Arrow columns at once) -------------------------


def _read_varints(data: np.ndarray, pos: np.ndarray, ends: np.ndarray, live: np.ndarray):
    """Zigzag varints at ``pos`` for the ``live`` rows.

    Returns (values, new positions, rows that ran past their body or past 10 bytes).
    """
    n = len(pos)
    acc = np.zeros(n, dtype=np.uint64)
    cur = pos.copy()
    active = live.copy()
    bad = np.zeros(n, dtype=bool)
    for j in range(10):
        inside = active & (cur < ends)
        bad |= active & ~inside
        active = inside
        if not active.any():
            break
        idx = np.flatnonzero(active)
        b = data[cur[idx]].astype(np.uint64)
        acc[idx] |= (b & np.uint64(0x7F)) << np.uint64(7 * j)
        cur[idx] += 1
        active = np.zeros(n, dtype=bool)
        active[idx[(b & np.uint64(0x80)) != 0]] = True
    bad |= active
    value = (acc >> np.uint64(1)).astype(np.int64) ^ -((acc & np.uint64(1)).astype(np.int64))
    return value, cur, bad


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, valid: np.ndarray, kind: str) -> pa.Array:
    """Binary (or UTF-8 string) array of ``data[start:start+length]`` per row."""
    lengths = np.where(valid, lengths, 0)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    total = int(offsets[-1])
    idx = np.repeat(starts - offsets[:-1], lengths) + np.arange(total, dtype=np.int64)
    values = data[idx] if total else np.zeros(0, dtype=np.uint8)
    validity = None if valid.all() else pa.array(valid).buffers()[1]
    arr = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [validity, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())]
    )
    return arr


def decode_bodies(bodies: pa.Array, fields: list[Leaf]) -> tuple[dict, np.ndarray]:
    """Decode a column of record bodies of one schema.

    Returns ({column name: Arrow array, NULL where the row failed}, reasons)
    with ``reasons[i]`` NULL for rows that are exactly one record.
    """
    bodies = bodies.cast(pa.large_binary())
    n = len(bodies)
    valid_in = ~np.asarray(bodies.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    buf_offsets = np.frombuffer(bodies.buffers()[1], dtype=np.int64)[bodies.offset: bodies.offset + n + 1]
    data = np.frombuffer(bodies.buffers()[2], dtype=np.uint8) if bodies.buffers()[2] is not None else np.zeros(0, np.uint8)
    pos = buf_offsets[:-1].copy()
    ends = buf_offsets[1:].copy()
    ok = valid_in.copy()
    reasons = np.full(n, None, dtype=object)

    def fail(rows: np.ndarray, text: str) -> None:
        newly = rows & ok
        reasons[newly] = text
        ok[newly] = False

    raw: list = []
    for leaf in fields:
        k = leaf.kind
        if k in ("string", "bytes"):
            size, cur, bad = _read_varints(data, pos, ends, ok)
            fail(bad, f"{leaf.path}: body ends inside a length")
            over = ok & ((size < 0) | (size > ends - cur))
            fail(over, f"{leaf.path}: length runs past the body")
            raw.append((leaf, cur.copy(), np.where(ok, size, 0), k))
            pos = np.where(ok, cur + np.where(ok, size, 0), pos)
        elif k in ("int", "long"):
            v, cur, bad = _read_varints(data, pos, ends, ok)
            fail(bad, f"{leaf.path}: body ends inside a number")
            if k == "int":
                fail(ok & ((v < -(2**31)) | (v >= 2**31)), f"{leaf.path}: int out of range")
            raw.append((leaf, v, None, k))
            pos = np.where(ok, cur, pos)
        elif k in ("double", "float"):
            width = 8 if k == "double" else 4
            fail(ok & (pos + width > ends), f"{leaf.path}: body ends inside a {k}")
            take = np.flatnonzero(ok)
            vals = np.zeros(n, dtype=np.float64)
            if len(take):
                grid = data[pos[take][:, None] + np.arange(width)]
                vals[take] = grid.copy().view("<f8" if width == 8 else "<f4").reshape(-1)
            raw.append((leaf, vals, None, k))
            pos = np.where(ok, pos + width, pos)
        elif k == "boolean":
            fail(ok & (pos >= ends), f"{leaf.path}: body ends inside a boolean")
            take = np.flatnonzero(ok)
            vals = np.zeros(n, dtype=np.uint8)
            vals[take] = data[pos[take]]
            fail(ok & (vals > 1), f"{leaf.path}: bad boolean")
            raw.append((leaf, vals.astype(bool), None, k))
            pos = np.where(ok, pos + 1, pos)
    left = ends - pos
    fail(ok & (left != 0), "bytes left after the record")
    for i in np.flatnonzero(~valid_in):
        reasons[i] = None
    cols: dict = {}
    for leaf, a, b, k in raw:
        name = column_name(leaf.path)
        if k in ("string", "bytes"):
            arr = _gather(data, a, b, ok, k)
            if k == "string":
                try:
                    arr = arr.cast(pa.large_string())
                except pa.ArrowInvalid:
                    texts = []
                    for i, v in enumerate(arr.to_pylist()):
                        if v is None:
                            texts.append(None)
                            continue
                        try:
                            texts.append(v.decode("utf-8"))
                        except UnicodeDecodeError:
                            texts.append(None)
                            if ok[i]:
                                reasons[i] = f"{leaf.path}: text is not UTF-8"
                                ok[i] = False
                    arr = pa.array(texts, type=pa.large_string())
            cols[name] = arr
        else:
            cols[name] = pa.array(a, mask=~ok)
    for name, arr in list(cols.items()):
        cols[name] = pc.if_else(pa.array(ok), arr, pa.nulls(n, arr.type))
    return cols, reasons


# ---- catalogue ----------------------------------------------------------------------


@dataclass(frozen=True)
class Catalogue:
    """Current schema per subject: subject -> (schema_id, leaves)."""

    subjects: dict
    texts: dict

    def schema_id(self, subject: str) -> int | None:
        e = self.subjects.get(subject)
        return e[0] if e else None

    def by_id(self) -> dict:
        return {sid: lv for sid, lv in self.subjects.values()}

    def output_fields(self) -> list[StructField]:
        """Union of the decoded columns over all schemas (snake_case, typed).

        A field that is an int in one schema and a double in another is a double.
        """
        seen: dict = {}
        for _, lv in self.subjects.values():
            for leaf in lv:
                name = column_name(leaf.path)
                t = _SPARK_TYPES[leaf.kind]
                if name in seen and seen[name] != t:
                    if {type(seen[name]), type(t)} != {IntegerType, DoubleType}:
                        raise ValueError(f"column {name} has two types in the catalogue")
                    t = DoubleType()
                seen[name] = t
        return [StructField(n, t) for n, t in seen.items()]


def load_catalogue(spark: SparkSession, base: str) -> Catalogue:
    """Read ``schema_subjects``; the highest version of each subject is current."""
    df = read_table(spark, base, "schema_subjects")
    current = df.groupBy("subject").agg(F.max(F.struct("version", "schema_id", "schema_text")).alias("x"))
    return catalogue_from_rows(current.select("subject", "x.*").collect())


def catalogue_from_rows(rows) -> Catalogue:
    """The newest schema of each subject; one with types that cannot be decoded
    leaves its own topic without a schema and no other."""
    best: dict = {}
    for r in rows:
        if r["subject"] not in best or r["version"] > best[r["subject"]][0]:
            best[r["subject"]] = (r["version"], r["schema_id"], r["schema_text"])
    subjects = {}
    for subject, (_, schema_id, text) in best.items():
        try:
            subjects[subject] = (schema_id, leaves(text))
        except ValueError:
            continue
    return Catalogue(subjects, {s: text for s, (_, _, text) in best.items()})


# ---- Spark side ---------------------------------------------------------------------


def expected_schema_id(topic: Column, catalogue: Catalogue, aliases: dict | None = None) -> Column:
    """Schema id a topic's messages must carry.

    The subject of a topic is ``<topic>-value`` unless ``aliases`` maps the
    topic to another subject (the dead-letter topic carries input events).
    """
    subject = F.concat(topic, F.lit("-value"))
    for t, s in (aliases or {}).items():
        subject = F.when(topic == F.lit(t), F.lit(s)).otherwise(subject)
    pairs = []
    for s, (sid, _) in sorted(catalogue.subjects.items()):
        pairs += [F.lit(s), F.lit(sid)]
    if not pairs:
        return F.lit(None).cast("int")
    return F.element_at(F.create_map(*pairs), subject)


def framing_error(value: Column, expected_id: Column) -> Column:
    """Reason a value's frame is invalid, or NULL when the frame is fine."""
    header_id = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    return (
        F.when(expected_id.isNull(), F.lit("no schema subject for topic"))
        .when(value.isNull(), F.lit("value is null"))
        .when(F.octet_length(value) < 5, F.lit("value shorter than 5 bytes"))
        .when(F.hex(F.substring(value, 1, 1)) != F.lit("00"), F.lit("first byte is not 0"))
        .when(
            header_id != expected_id.cast("bigint"),
            F.concat(F.lit("schema id "), header_id.cast("string"), F.lit(" does not match subject id "), expected_id.cast("string")),
        )
    )


def body_decoder(catalogue: Catalogue):
    """A pandas UDF (body, schema_id) -> struct of decoded columns plus ``decode_error``."""
    fields = catalogue.output_fields()
    names = [f.name for f in fields]
    schemas = {sid: [(column_name(leaf.path), leaf) for leaf in lv] for sid, lv in catalogue.by_id().items()}
    out_type = StructType(fields + [StructField("decode_error", StringType())])

    @F.pandas_udf(out_type)
    def decode(body: pd.Series, sid: pd.Series) -> pd.DataFrame:
        n = len(body)
        bodies = pa.array(body, type=pa.large_binary(), from_pandas=True)
        ids = sid.to_numpy(dtype="float64", na_value=np.nan)
        out = {name: pa.nulls(n, pa.large_string() if isinstance(t, StringType) else _ARROW[type(t)]) for name, t in ((f.name, f.dataType) for f in fields)}
        errors = np.full(n, None, dtype=object)
        present = ~np.asarray(bodies.is_null().to_numpy(zero_copy_only=False), dtype=bool) & ~np.isnan(ids)
        for s_id in np.unique(ids[present]):
            rows = np.flatnonzero(present & (ids == s_id))
            spec = schemas.get(int(s_id))
            if spec is None:
                errors[rows] = f"unknown schema id {int(s_id)}"
                continue
            cols, reasons = decode_bodies(bodies.take(pa.array(rows)), [leaf for _, leaf in spec])
            errors[rows] = [None if r is None else f"undecodable body: {r}" for r in reasons]
            for name, arr in cols.items():
                target = out[name]
                scatter = np.full(n, -1, dtype=np.int64)
                scatter[rows] = np.arange(len(rows))
                idx = pa.array(np.where(scatter >= 0, scatter, 0))
                picked = arr.cast(target.type).take(idx)
                out[name] = pc.if_else(pa.array(scatter >= 0), picked, target)
        frame_ = pd.DataFrame({name: out[name].to_pandas() for name in names})
        for f in fields:
            if isinstance(f.dataType, (IntegerType, LongType)):
                frame_[f.name] = frame_[f.name].astype("Int64")
            elif isinstance(f.dataType, (DoubleType, FloatType)):
                frame_[f.name] = frame_[f.name].astype("float64")
        frame_["decode_error"] = errors
        return frame_

    # Non-deterministic for the optimizer only: it then evaluates the decoder
    # once per row instead of inlining it into both filters and projections.
    return decode.asNondeterministic()


def decode_records(messages: DataFrame, catalogue: Catalogue, aliases: dict | None = None) -> DataFrame:
    """Add ``rec`` (decoded fields, NULL on failure) and ``error`` (NULL on success).

    ``value`` and every other input column are kept unchanged.
    """
    expected = expected_schema_id(F.col("topic"), catalogue, aliases)
    d = messages.withColumn("_sid", expected).withColumn("_frame_error", framing_error(F.col("value"), F.col("_sid")))
    body = F.when(F.col("_frame_error").isNull(), F.expr("substring(value, 6)"))
    decoded = d.withColumn("_dec", body_decoder(catalogue)(body, F.col("_sid")))
    error = F.coalesce(F.col("_frame_error"), F.col("_dec.decode_error"))
    rec_fields = [f.name for f in catalogue.output_fields()]
    rec = F.when(error.isNull(), F.struct(*[F.col(f"_dec.{n}").alias(n) for n in rec_fields]))
    return decoded.withColumn("error", error).withColumn("rec", rec).drop("_sid", "_frame_error", "_dec")


def _varints(values: np.ndarray) -> pa.Array:
    """Avro zigzag varints of an int64 array, as a binary array (vectorised)."""
    v = values.astype(np.int64)
    z = ((v << 1) ^ (v >> 63)).astype(np.uint64)
    nbytes = np.ones(len(z), dtype=np.int64)
    rest = z >> np.uint64(7)
    while rest.any():
        nbytes += (rest > 0)
        rest = rest >> np.uint64(7)
    width = int(nbytes.max()) if len(z) else 1
    shifts = (np.arange(width, dtype=np.uint64) * np.uint64(7))
    groups = ((z[:, None] >> shifts[None, :]) & np.uint64(0x7F)).astype(np.uint8)
    cont = np.arange(width)[None, :] < (nbytes[:, None] - 1)
    groups = groups | (cont.astype(np.uint8) << 7)
    mask = np.arange(width)[None, :] < nbytes[:, None]
    data = groups[mask]
    offsets = np.concatenate([[0], np.cumsum(nbytes)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(z), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def _fixed_bytes(values: np.ndarray, dtype: str) -> pa.Array:
    raw = np.ascontiguousarray(values.astype(dtype))
    width = raw.dtype.itemsize
    offsets = (np.arange(len(raw) + 1, dtype=np.int32) * width)
    return pa.BinaryArray.from_buffers(pa.binary(), len(raw), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(raw.tobytes())])


def encode_columns(columns: list[pa.Array], fields: list[Leaf], schema_id: int) -> pa.Array:
    """Framed Avro values for whole columns at once; NULL where any field is NULL."""
    n = len(columns[0]) if columns else 0
    parts: list = [pa.scalar(frame(schema_id, b""), pa.binary())]
    valid = np.ones(n, dtype=bool)
    for col, leaf in zip(columns, fields):
        valid &= ~np.asarray(col.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        k = leaf.kind
        if k in ("string", "bytes"):
            b = col.cast(pa.binary()) if k == "string" else col
            lengths = pc.fill_null(pc.binary_length(b), 0).to_numpy(zero_copy_only=False)
            parts += [_varints(lengths), pc.fill_null(b, b"")]
        elif k in ("int", "long"):
            parts.append(_varints(pc.fill_null(col, 0).to_numpy(zero_copy_only=False)))
        elif k == "double":
            parts.append(_fixed_bytes(pc.fill_null(col.cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False), "<f8"))
        elif k == "float":
            parts.append(_fixed_bytes(pc.fill_null(col.cast(pa.float32()), 0.0).to_numpy(zero_copy_only=False), "<f4"))
        elif k == "boolean":
            parts.append(_fixed_bytes(pc.fill_null(col, False).to_numpy(zero_copy_only=False), "u1"))
    joined = pc.binary_join_element_wise(*parts, b"")
    return pc.if_else(pa.array(valid), joined, pa.nulls(n, pa.binary()))


def body_encoder(fields: list[Leaf], schema_id: int):
    """A pandas UDF over a struct of the leaf values -> framed bytes (NULL if any value is NULL)."""

    @F.pandas_udf(BinaryType())
    def encode(rec: pd.DataFrame) -> pd.Series:
        # pandas writes a missing double as NaN; encode_records leaves missing
        # fields out, so every NaN that counts here is a value
        cols = [
            pa.array(rec[c].to_numpy(), from_pandas=False) if leaf.kind in ("double", "float") else pa.Array.from_pandas(rec[c])
            for c, leaf in zip(rec.columns, fields)
        ]
        return pd.Series(encode_columns(cols, fields, schema_id).to_pylist(), dtype=object)

    return encode.asNondeterministic()


def encode_records(df: DataFrame, schema_text: str, schema_id: int, value_col: str = "value") -> DataFrame:
    """Add framed Avro ``value`` for each row whose record fields are all present.

    Columns are matched to the schema's leaves by path (``payload.orderId``
    reads the nested field).  ``error`` names the first NULL field.
    """
    fields = leaves(schema_text)
    cols = [F.col(leaf.path) for leaf in fields]
    first_null = None
    for leaf in reversed(fields):
        parent = leaf.path.rsplit(".", 1)[0] if "." in leaf.path else None
        is_null = F.col(leaf.path).isNull()
        name = leaf.path
        if parent is not None:
            name_col = F.when(F.col(parent).isNull(), F.lit(parent)).otherwise(F.lit(name))
        else:
            name_col = F.lit(name)
        first_null = F.when(is_null, name_col) if first_null is None else F.when(is_null, name_col).otherwise(first_null)
    rec = F.struct(*[c.alias(f"f{i}") for i, c in enumerate(cols)])
    encoded = body_encoder(fields, schema_id)(rec)
    return df.withColumn("error", first_null).withColumn(value_col, F.when(F.col("error").isNull(), encoded))


def encode_or_keep(df: DataFrame, schema_text: str, schema_id: int) -> DataFrame:
    """As :func:`encode_records`, but a record with a missing field keeps its
    content: ``value`` is then the record as JSON text, and ``error`` names the field."""
    framed = encode_records(df, schema_text, schema_id)
    names = dict.fromkeys(leaf.path.split(".")[0] for leaf in leaves(schema_text))
    return framed.withColumn("value", F.coalesce("value", F.encode(F.to_json(F.struct(*names)), "UTF-8")))
