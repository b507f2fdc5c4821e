"""Record files of serialized examples: framing, checksums and the example message.

A record file is a sequence of records, each framed as

    uint64 length (little endian) | uint32 masked CRC32C of the length bytes |
    payload | uint32 masked CRC32C of the payload

and the whole file is gzip-compressed.  A payload is an ``Example`` protocol-buffer
message: a map from feature name to a feature holding a list of 64-bit integers, 32-bit
floats or byte strings.  Standard example parsers read these files.

Everything here works on batches with NumPy: varints are encoded and decoded for whole
arrays at once, and CRC32C runs over many records in parallel, one byte column at a time.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

INT64, FLOAT, BYTES = "int64", "float", "bytes"
_FEATURE_FIELD = {BYTES: 0x0A, FLOAT: 0x12, INT64: 0x1A}
_KIND_OF_FIELD = {1: BYTES, 2: FLOAT, 3: INT64}
_MASK_DELTA = 0xA282EAD8


def _crc_table() -> np.ndarray:
    """Byte table of CRC32C (Castagnoli polynomial, reflected 0x82F63B78)."""
    table = np.zeros(256, dtype=np.uint32)
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ 0x82F63B78 if c & 1 else c >> 1
        table[i] = c
    return table


_TABLE = _crc_table()


def crc32c_many(chunks: list[bytes]) -> np.ndarray:
    """CRC32C of every chunk, computed for all chunks together, one byte position at a time."""
    n = len(chunks)
    if n == 0:
        return np.zeros(0, dtype=np.uint32)
    lengths = np.fromiter((len(c) for c in chunks), dtype=np.int64, count=n)
    width = int(lengths.max()) if n else 0
    mat = np.zeros((n, max(width, 1)), dtype=np.uint8)
    for i, c in enumerate(chunks):
        mat[i, :len(c)] = np.frombuffer(c, dtype=np.uint8)
    crc = np.full(n, 0xFFFFFFFF, dtype=np.uint32)
    order = np.argsort(-lengths, kind="stable")
    active = n
    sorted_len = lengths[order]
    for j in range(width):
        while active > 0 and sorted_len[active - 1] <= j:
            active -= 1
        rows = order[:active]
        c = crc[rows]
        crc[rows] = _TABLE[(c ^ mat[rows, j]) & 0xFF] ^ (c >> np.uint32(8))
    return crc ^ np.uint32(0xFFFFFFFF)


def masked_crc(crc: np.ndarray) -> np.ndarray:
    """The record-file checksum mask: rotate right by 15 bits and add a constant."""
    c = crc.astype(np.uint64)
    rotated = ((c >> np.uint64(15)) | (c << np.uint64(17))) & np.uint64(0xFFFFFFFF)
    return ((rotated + np.uint64(_MASK_DELTA)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


_THRESHOLDS = np.array([1 << (7 * j) for j in range(1, 10)], dtype=np.uint64)


def varint_bytes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Base-128 varints of int64 values as one uint8 buffer, plus each value's byte count
    (negative values take ten bytes)."""
    v = np.asarray(values).astype(np.int64).view(np.uint64)
    if v.size == 0:
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    nbytes = np.ones(v.size, dtype=np.int64)
    for t in _THRESHOLDS:
        nbytes += v >= t
    starts = np.cumsum(nbytes) - nbytes
    out = np.empty(int(nbytes.sum()), dtype=np.uint8)
    for j in range(int(nbytes.max())):
        sel = np.nonzero(nbytes > j)[0] if j else slice(None)
        part = ((v[sel] >> np.uint64(7 * j)) & np.uint64(0x7F)).astype(np.uint8)
        more = (nbytes[sel] > j + 1).astype(np.uint8) << np.uint8(7)
        out[starts[sel] + j] = part | more
    return out, nbytes


def encode_varints(values: np.ndarray) -> bytes:
    """Base-128 varints of int64 values, concatenated."""
    return varint_bytes(values)[0].tobytes()


def decode_varints(buf: np.ndarray) -> np.ndarray:
    """All varints packed in a uint8 array, as int64."""
    if buf.size == 0:
        return np.zeros(0, dtype=np.int64)
    ends = np.nonzero((buf & 0x80) == 0)[0]
    if ends.size == 0 or ends[-1] != buf.size - 1:
        raise ValueError("truncated varint")
    starts = np.concatenate(([0], ends[:-1] + 1))
    idx = np.arange(buf.size)
    group = np.repeat(np.arange(ends.size), ends - starts + 1)
    k = (idx - starts[group]).astype(np.uint64)
    parts = (buf & 0x7F).astype(np.uint64) << (np.uint64(7) * k)
    return np.add.reduceat(parts, starts).view(np.int64)


def _varint(n: int) -> bytes:
    """Varint of one non-negative length, without NumPy overhead."""
    out = bytearray()
    while n > 0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _field(tag: int, payload: bytes) -> bytes:
    return bytes([tag]) + _varint(len(payload)) + payload


def encode_feature(kind: str, values) -> bytes:
    """One ``Feature`` message holding ``values`` as a packed list of ``kind``."""
    if kind == INT64:
        body = encode_varints(np.asarray(values, dtype=np.int64))
        inner = _field(0x0A, body) if len(body) else b""
    elif kind == FLOAT:
        body = np.asarray(values, dtype="<f4").tobytes()
        inner = _field(0x0A, body) if len(body) else b""
    elif kind == BYTES:
        inner = b"".join(_field(0x0A, bytes(v)) for v in values)
    else:
        raise ValueError(f"unknown feature kind {kind}")
    return _field(_FEATURE_FIELD[kind], inner)


def encode_example(features: list[tuple[str, str, object]]) -> bytes:
    """An ``Example`` message from ``(name, kind, values)`` triples."""
    entries = b"".join(
        _field(0x0A, _field(0x0A, name.encode()) + _field(0x12, encode_feature(kind, values)))
        for name, kind, values in features)
    return _field(0x0A, entries)


def encode_examples(features: list[tuple[str, str, np.ndarray, np.ndarray]]) -> list[bytes]:
    """``Example`` messages for a batch of rows, encoded column by column.

    Each feature is ``(name, kind, flat values, offsets)`` where row ``i`` holds
    ``flat[offsets[i]:offsets[i+1]]``; kind is ``INT64`` or ``FLOAT``.  Values of a whole
    column are encoded in one vectorised pass and only sliced per row.
    """
    n_rows = len(features[0][3]) - 1 if features else 0
    parts: list[list[bytes]] = [[] for _ in range(n_rows)]
    for name, kind, flat, offsets in features:
        key = _field(0x0A, name.encode())
        offsets = np.asarray(offsets, dtype=np.int64)
        if kind == INT64:
            buf, nbytes = varint_bytes(np.asarray(flat, dtype=np.int64))
            cum = np.concatenate([[0], np.cumsum(nbytes)])[offsets]
            raw = buf.tobytes()
        elif kind == FLOAT:
            raw = np.asarray(flat, dtype="<f4").tobytes()
            cum = offsets * 4
        else:
            raise ValueError(f"unsupported kind for batch encoding: {kind}")
        tag = _FEATURE_FIELD[kind]
        for i in range(n_rows):
            body = raw[cum[i]:cum[i + 1]]
            inner = _field(0x0A, body) if body else b""
            parts[i].append(_field(0x0A, key + _field(0x12, _field(tag, inner))))
    return [_field(0x0A, b"".join(p)) for p in parts]


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= len(buf):
            raise ValueError("truncated message")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _fields(buf: bytes):
    """``(field number, wire type, value)`` of a message; value is bytes or int."""
    pos = 0
    while pos < len(buf):
        key, pos = _read_varint(buf, pos)
        field, wire = key >> 3, key & 7
        if wire == 2:
            size, pos = _read_varint(buf, pos)
            if pos + size > len(buf):
                raise ValueError("truncated message")
            yield field, wire, buf[pos:pos + size]
            pos += size
        elif wire == 0:
            value, pos = _read_varint(buf, pos)
            yield field, wire, value
        elif wire == 5:
            yield field, wire, buf[pos:pos + 4]
            pos += 4
        elif wire == 1:
            yield field, wire, buf[pos:pos + 8]
            pos += 8
        else:
            raise ValueError(f"unsupported wire type {wire}")


def _decode_list(kind: str, body: bytes):
    ints: list[np.ndarray] = []
    floats: list[np.ndarray] = []
    items: list[bytes] = []
    for field, wire, value in _fields(body):
        if field != 1:
            continue
        if kind == INT64:
            ints.append(decode_varints(np.frombuffer(value, np.uint8)) if wire == 2
                        else np.array([value], dtype=np.uint64).view(np.int64))
        elif kind == FLOAT:
            floats.append(np.frombuffer(value, dtype="<f4"))
        else:
            items.append(bytes(value))
    if kind == INT64:
        return np.concatenate(ints) if ints else np.zeros(0, np.int64)
    if kind == FLOAT:
        return np.concatenate(floats) if floats else np.zeros(0, np.float32)
    return items


def decode_example(payload: bytes) -> dict[str, tuple[str, object]]:
    """Feature name to ``(kind, values)`` of an ``Example`` message."""
    out: dict[str, tuple[str, object]] = {}
    for field, _, features in _fields(payload):
        if field != 1:
            continue
        for f2, _, entry in _fields(features):
            if f2 != 1:
                continue
            name, feature = None, b""
            for f3, _, v in _fields(entry):
                if f3 == 1:
                    name = bytes(v).decode()
                elif f3 == 2:
                    feature = bytes(v)
            kind, values = BYTES, []
            for f4, _, body in _fields(feature):
                kind = _KIND_OF_FIELD.get(f4, BYTES)
                values = _decode_list(kind, bytes(body))
            out[name] = (kind, values)
    return out


def frame_records(payloads: list[bytes]) -> bytes:
    """Framed records (length, checksums, payloads) ready to be compressed."""
    n = len(payloads)
    if n == 0:
        return b""
    lengths = [np.array([len(p)], dtype="<u8").tobytes() for p in payloads]
    len_crc = masked_crc(crc32c_many(lengths)).astype("<u4")
    data_crc = masked_crc(crc32c_many(payloads)).astype("<u4")
    parts = []
    for i in range(n):
        parts += [lengths[i], len_crc[i].tobytes(), payloads[i], data_crc[i].tobytes()]
    return b"".join(parts)


def record_blocks(stream: BinaryIO, verify: bool = True, size: int = 1 << 23) -> Iterator[list[bytes]]:
    """Payloads of framed records, read from ``stream`` about ``size`` bytes at a time.

    A truncated file or a bad checksum raises ``ValueError``.
    """
    more = True
    while more:
        payloads, len_bytes, len_crcs, data_crcs, held = [], [], [], [], 0
        while held < size and (more := bool(head := stream.read(12))):
            if len(head) < 12:
                raise ValueError("truncated record header")
            length = int.from_bytes(head[:8], "little")
            # A damaged length must not ask for memory, so it is read in bounded parts.
            parts, left = [], length + 4
            while left and (part := stream.read(min(left, size))):
                parts.append(part)
                left -= len(part)
            if left:
                raise ValueError("truncated record")
            body = b"".join(parts)
            len_bytes.append(head[:8])
            len_crcs.append(int.from_bytes(head[8:], "little"))
            payloads.append(body[:-4])
            data_crcs.append(int.from_bytes(body[-4:], "little"))
            held += 16 + length
        if verify and payloads:
            if not np.array_equal(masked_crc(crc32c_many(len_bytes)), np.array(len_crcs, np.uint32)):
                raise ValueError("record length checksum mismatch")
            if not np.array_equal(masked_crc(crc32c_many(payloads)), np.array(data_crcs, np.uint32)):
                raise ValueError("record payload checksum mismatch")
        if payloads:
            yield payloads


def split_records(data: bytes, verify: bool = True) -> list[bytes]:
    """Payloads of all framed records in ``data`` (see ``record_blocks``)."""
    return [payload for block in record_blocks(io.BytesIO(data), verify) for payload in block]
