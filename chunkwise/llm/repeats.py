"""Remove passages that an earlier document already has, byte for byte.

Every 50-byte string that also starts in a document with a smaller id is cut
out. To find them, strings are sorted with the Burrows-Wheeler transform of a
collection, which is built column by column: each round puts one more symbol of
every string into the transform and updates which neighbours share a prefix.

Building one transform of a whole corpus would take as many rounds as the
longest document has bytes. So each document is cut into short stretches: all
consecutive 50-byte strings that contain the same anchor, the 16 bytes with the
smallest hash. Equal strings have equal anchors, so the stretches of an anchor
can be sorted apart from all others, and the number of rounds is bounded.
Stretches whose anchor occurs in one document only are never sent anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.llm.words import joined_parts, mixed, slices

#: Bytes that must be equal.
LENGTH = 50
#: Bytes of an anchor.
GRAM = 16
#: The most strings of a stretch, one for each bit of its verdict.
RUN = 64
#: Bits of a place in a pack that count bytes; the ones above count documents.
BYTE_BITS = 40
#: Bytes of text that are handled together.
PACK_BYTES = 12_000_000
#: Stretches that are sorted in one transform, unless an anchor has more.
SORTED_TOGETHER = 1000
#: Bytes of stretches whose surroundings are compared at a time.
TOLD_APART_BYTES = 1_000_000


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on, as a number."""
    return np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))


def gram_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    grams = words[:-8] * np.uint64(0x9E3779B97F4A7C15) + (words[8:] ^ np.uint64(0x2545F4914F6CDD1D)) * np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    return grams


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, number of 50-byte strings, anchor) of every stretch of the texts, in order."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.astype(np.uint64)
    grams = gram_hashes(_words(data))
    least, width, window = grams, 1, LENGTH - GRAM + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
    place = np.arange(len(least))
    whole = place + LENGTH <= np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (least[1:] != least[:-1])
    first = np.flatnonzero(begins)
    if not len(first):
        return none, none, none.astype(np.uint64)
    size = np.add.reduceat(whole.astype(np.int64), first)
    pieces = -(-size // RUN)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return (np.repeat(first, pieces) + nth * RUN, np.minimum(np.repeat(size, pieces) - nth * RUN, RUN), least[np.repeat(first, pieces)])


def gathered(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> pa.Array:
    """Parts of ``data`` as an Arrow array of bytes."""
    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(joined_parts(data, first, length))])


def sorted_windows(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, offset, group) of every 50-byte window of the strings; equal windows share a group.

    ``transform`` holds the symbol before each suffix in the order of suffixes,
    0 before a whole string. In each round, the rank of a string's last symbol
    in it is the place of that string's next longer suffix.
    """
    n = len(first)
    end = first + length
    symbols = data + np.uint8(1)  # no byte of UTF-8 is 255
    transform = symbols[end - 1]
    suffix = np.arange(n, dtype=np.int32 if n < 1 << 24 else np.int64) << 7  # a string's number, then the suffix's length
    repeated = np.zeros(0, bool)
    at = np.arange(n)
    words = _words(data)
    steps = [*range(0, LENGTH - 7, 8), LENGTH - 8]
    for done in range(1, int(length.max()) + 1):
        active = np.flatnonzero(length >= done)
        order = np.argsort(transform, kind="stable")
        rank = np.empty(len(transform), np.int32)
        rank[order] = np.arange(len(transform), dtype=np.int32)
        new = rank[at[active]] + (n - int(np.searchsorted(transform[order[:n + 1]], 1)))
        old = np.ones(len(transform) + len(active), bool)
        old[new] = False

        def grown(values: np.ndarray, added) -> np.ndarray:
            out = np.empty(len(old), values.dtype)
            out[old] = values
            out[new] = added
            return out

        transform = grown(transform, np.where(length[active] > done, symbols[end[active] - done - 1], np.uint8(0)))
        suffix = grown(suffix, active << 7 | done)
        at[active] = new
        if done >= LENGTH:
            repeated = grown(repeated, False) if len(repeated) else np.zeros(len(old), bool)
            changed = np.concatenate([new, new + 1])
            changed = changed[(changed > 0) & (changed < len(old))]
            own, other = suffix[changed], suffix[changed - 1]
            equal = (own & 127 >= LENGTH) & (other & 127 >= LENGTH)
            a = np.where(equal, end[own >> 7] - (own & 127), 0)
            b = np.where(equal, end[other >> 7] - (other & 127), 0)
            for s in steps:
                equal &= words[a + s] == words[b + s]
            repeated[changed] = equal
    windows = np.flatnonzero(suffix & 127 >= LENGTH)
    string, size = suffix[windows] >> 7, suffix[windows] & 127
    return string, (length[string] - size).astype(np.int64), np.cumsum(~repeated[windows]) - 1


def with_partners(data: np.ndarray, first: np.ndarray, length: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether a stretch can share a 50-byte string with another one of its anchor.

    A 50-byte string around an anchor holds the 17 bytes after it or the 18 bytes
    before it. A stretch that has neither in common with another one shares
    nothing. Common phrases are anchors of very many stretches, nearly all of
    which go on differently.
    """
    owners, keys = [], []
    edges = np.searchsorted(np.cumsum(length), np.arange(0, int(length.sum()), TOLD_APART_BYTES))
    for a, b in zip(edges, np.append(edges[1:], len(first))):
        if a == b:
            continue
        size = length[a:b]
        words = _words(np.append(joined_parts(data, first[a:b], size), np.zeros(GRAM, np.uint8)))
        end = np.cumsum(size)
        at = np.flatnonzero(gram_hashes(words)[:end[-1]] == np.repeat(anchor[a:b], size))
        owner = np.searchsorted(end, at, side="right")
        after, before = at + GRAM + 17 <= end[owner], at - 18 >= (end - size)[owner]
        for side, (x, which, places) in enumerate(((at[after], owner[after], (16, 24, 25)), (at[before], owner[before], (-18, -10, -8)))):
            key = anchor[a:b][which] + np.uint64(side)
            for place in places:
                key = (key ^ words[x + place]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            owners.append(a + which)
            keys.append(key)
    _, which, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    found = np.zeros(len(first), bool)
    found[np.concatenate(owners)[count[which] > 1]] = True
    return found


def verdicts(texts: pa.Array, runs: np.ndarray, anchors: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each stretch, as bits, which of its 50-byte strings a smaller document has too."""
    coded = texts.dictionary_encode()
    which = np.asarray(coded.indices)
    strings = coded.dictionary
    n = len(strings)
    least = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least, which, docs)
    run, anchor = np.zeros(n, np.int64), np.zeros(n, np.uint64)
    run[which], anchor[which] = runs, anchors
    earliest = np.repeat(least[:, None], RUN, axis=1)
    order = np.argsort(anchor, kind="stable")
    same = anchor[order][1:] == anchor[order][:-1]
    order = order[np.append(same, False) | np.insert(same, 0, False)]
    if len(order):
        some = strings.take(pa.array(order)).cast(pa.large_binary())
        at = np.frombuffer(some.buffers()[1], np.int64)[:len(some) + 1]
        order = order[with_partners(np.frombuffer(some.buffers()[2], np.uint8), at[:-1], np.diff(at), anchor[order])]
    edges = np.flatnonzero(np.concatenate([[True], anchor[order][1:] != anchor[order][:-1], [True]])) if len(order) else np.zeros(1, np.int64)
    several = np.flatnonzero(np.diff(edges) > 1)
    group: list[np.ndarray] = []
    for k, g in enumerate(several):
        group.append(order[edges[g]:edges[g + 1]])
        if k == len(several) - 1 or sum(map(len, group)) >= SORTED_TOGETHER:
            members = np.concatenate(group)
            group = []
            some = strings.take(pa.array(members)).cast(pa.large_binary())
            at = np.frombuffer(some.buffers()[1], np.int64)[:len(some) + 1]
            string, offset, window = sorted_windows(np.frombuffer(some.buffers()[2], np.uint8), at[:-1], np.diff(at))
            first = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]]))
            smallest = np.minimum.reduceat(least[members[string]], first)
            earliest[members[string], offset] = smallest[window]
    bits = (earliest[which] < docs[:, None]) & (np.arange(RUN) < run[which][:, None])
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()


def _steps(ascending: np.ndarray) -> bytes:
    """Numbers as the steps between them; small ones take little room in a compressed shuffle."""
    return np.diff(ascending, prepend=0).astype(np.int64).tobytes()


def _from_steps(blob: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(blob, np.int64))


def _blobs(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _in_order(pack: pa.Table) -> pa.Table:
    """A pack's documents by ascending id; only equal texts may change places."""
    return pack.sort_by([("doc", "ascending"), ("digest", "ascending")])


def _pack_stretches(pack: pa.Table):
    """(bytes, first row, offsets, first byte, strings, anchor) of each slice of a pack's documents, in order."""
    body = pack["body"].combine_chunks()
    for row, data, offsets in slices(body):
        yield row, data, offsets, *stretches(data, offsets)


def _by_bucket(keys: np.ndarray, buckets: int) -> list[np.ndarray]:
    """Places of the keys of each bucket."""
    bucket = (keys >> np.uint64(40)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    return np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", other_cols: tuple[str, ...] = (),
                   whole_characters: bool = False) -> DataFrame:
    """``id_col``, n_bytes, the removed spans (start, end) and the kept bytes of every document.

    A byte goes if it lies in a 50-byte string that also starts in a document
    with a smaller id; strings are judged on the input. Null and empty texts
    have no bytes, ids are whole numbers, rows without an id are left out, and
    rows that share an id count as one document for each other. A cut may fall
    inside a character; with ``whole_characters``, what is left of such a
    character goes too, and ``kept`` is text. ``other_cols`` are passed on in a
    struct called ``row``.
    """
    body, others = F.coalesce(F.col(text_col), F.lit("")), F.struct(F.lit(0).alias("_"), *[F.col(c) for c in other_cols])
    source = docs.select(F.col(id_col).cast("long").alias("doc"), body.alias("body"), F.xxhash64(body).alias("digest"), others.alias("row")).where("doc is not null")
    total = source.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    n = int(total // PACK_BYTES) + 1
    packed = source.select(F.pmod(F.xxhash64("doc"), F.lit(n)).cast("int").alias("pack"), "doc", "body", "digest", "row").repartition(n, "pack")

    def list_anchors(pack: pa.Table) -> pa.Table:
        """Each anchor of a pack once, or twice if two of its documents have it."""
        pack = _in_order(pack)
        anchors, docs_of = [], []
        ids = np.asarray(pack["doc"])
        for row, _, offsets, first, _, anchor in _pack_stretches(pack):
            anchors.append(anchor)
            docs_of.append(ids[row + np.searchsorted(offsets, first, side="right") - 1])
        anchor, doc = np.concatenate(anchors), np.concatenate(docs_of)
        order = np.argsort(anchor, kind="stable")  # documents stay in ascending order
        anchor, doc = anchor[order], doc[order]
        new = np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(anchor)]
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(anchor)) - 1
        once = np.concatenate([anchor[at], anchor[at][doc[at] != doc[last]]])
        rows = [(k, int(pack["pack"][0].as_py()), once[p].tobytes()) for k, p in enumerate(_by_bucket(once, n)) if len(p)]
        return _blobs(rows, ["bucket", "pack", "anchors"], [pa.int32(), pa.int32(), pa.binary()])

    def find_shared(bucket: pa.Table) -> pa.Table:
        """The anchors that several documents have, for each pack that has them."""
        lists = [np.frombuffer(b, np.uint64) for b in bucket["anchors"].to_pylist()]
        anchors, counts = np.unique(np.concatenate(lists), return_counts=True)
        shared = anchors[counts > 1]
        rows = [(p, np.intersect1d(x, shared).tobytes()) for p, x in zip(bucket["pack"].to_pylist(), lists)]
        return _blobs([r for r in rows if r[1]], ["pack", "anchors"], [pa.int32(), pa.binary()])

    def send_stretches(pack: pa.Table, shared: pa.Table) -> pa.Table:
        """The stretches with shared anchors; a later copy within the pack goes without its text, as its verdict is known."""
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
        names = ["bucket", "pack", "docs", "first", "runs", "anchors", "texts"]
        if not len(pack) or not len(shared):
            return _blobs([], names, kinds)
        known = np.unique(np.concatenate([np.frombuffer(b, np.uint64) for b in shared["anchors"].to_pylist()]))
        pack = _in_order(pack)
        ids, number = np.asarray(pack["doc"]), int(pack["pack"][0].as_py())
        parts, texts = [], []
        for row, data, offsets, first, run, anchor in _pack_stretches(pack):
            at = np.minimum(np.searchsorted(known, anchor), len(known) - 1)
            use = known[at] == anchor
            first, run, anchor = first[use], run[use], anchor[use]
            owner = np.searchsorted(offsets, first, side="right") - 1
            parts.append((ids[row + owner], row + owner << BYTE_BITS | first - offsets[owner], run, anchor))
            texts.append(gathered(data, first, run + LENGTH - 1))
        doc, first, run, anchor = (np.concatenate(x) for x in zip(*parts))
        text = pa.concat_arrays(texts)
        if not len(doc):
            return _blobs([], names, kinds)
        which = np.asarray(text.dictionary_encode().indices)
        least = np.full(which.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, which, doc)
        later = doc > least[which]
        run = run.astype(np.uint8)
        rows = [(number, number, _steps(doc[later]), _steps(first[later]), run[later].tobytes(), b"", None)] if later.any() else []
        early = np.flatnonzero(~later)
        for k, p in enumerate(_by_bucket(anchor[early], n)):
            if len(p):
                p = early[p]
                own = text.take(pa.array(p))
                at = np.frombuffer(own.buffers()[1], np.int64)
                rows.append((k, number, _steps(doc[p]), _steps(first[p]), run[p].tobytes(), anchor[p].tobytes(),
                             own.buffers()[2].to_pybytes()[:at[len(own)]]))
        return _blobs(rows, names, kinds)

    def judge(bucket: pa.Table) -> pa.Table:
        rows, waiting = [], []
        for r in bucket.to_pylist():
            doc, first, run = _from_steps(r["docs"]), _from_steps(r["first"]), np.frombuffer(r["runs"], np.uint8).astype(np.int64)
            if r["texts"] is None:
                full = np.uint64(2 ** 64 - 1) >> (RUN - run).astype(np.uint64)
                rows.append((r["pack"], r["first"], full.tobytes()))
            else:
                waiting.append((r["pack"], doc, first, run, np.frombuffer(r["anchors"], np.uint64), np.frombuffer(r["texts"], np.uint8)))
        if waiting:
            packs, doc, first, run, anchor, text = zip(*waiting)
            runs = np.concatenate(run)
            length = runs + LENGTH - 1
            bits = verdicts(gathered(np.concatenate(text), np.cumsum(length) - length, length), runs, np.concatenate(anchor), np.concatenate(doc))
            for p, f, b in zip(packs, first, np.split(bits, np.cumsum([len(d) for d in doc])[:-1])):
                rows.append((p, _steps(f[b != 0]), b[b != 0].tobytes()))
        return _blobs(rows, ["pack", "first", "bits"], [pa.int32(), *[pa.binary()] * 2])

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(pack: pa.Table, judged: pa.Table) -> pa.Table:
        pack = _in_order(pack)
        first = np.concatenate([np.zeros(0, np.int64), *map(_from_steps, judged["first"].to_pylist())])
        bits = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(b, np.uint64) for b in judged["bits"].to_pylist())])
        order = np.argsort(first, kind="stable")
        first, bits = first[order], bits[order]
        edges = np.searchsorted(first, np.arange(len(pack) + 1) << BYTE_BITS)
        first = first & (1 << BYTE_BITS) - 1
        spans, kept, sizes = [], [], []
        for a, b, body in zip(edges, edges[1:], pack["body"]):
            text = body.as_py().encode()
            starts = (first[a:b, None] + np.arange(RUN))[np.unpackbits(bits[a:b].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == 1]
            starts = np.unique(starts)
            gap = np.flatnonzero(np.diff(starts) > LENGTH)
            begin = starts[np.concatenate([[0], gap + 1])] if len(starts) else starts
            end = starts[np.append(gap, len(starts) - 1)] + LENGTH if len(starts) else starts
            spans.append([{"start": int(x), "end": int(y)} for x, y in zip(begin, end)])
            left = [text[x:y] for x, y in zip([0, *end], [*begin, len(text)])]
            kept.append("".join(x.decode(errors="ignore") for x in left) if whole_characters else b"".join(left))
            sizes.append(len(text))
        return pa.table([pack["doc"], pa.array(sizes, pa.int64()), pa.array(spans, span),
                         pa.array(kept, pa.string() if whole_characters else pa.binary()), pack["row"]], names=["doc", "n_bytes", "removed", "kept", "row"])

    anchors = packed.groupBy("pack").applyInArrow(list_anchors, "bucket int, pack int, anchors binary")
    shared = anchors.groupBy("bucket").applyInArrow(find_shared, "pack int, anchors binary")
    sent = packed.groupBy("pack").cogroup(shared.groupBy("pack")).applyInArrow(
        send_stretches, "bucket int, pack int, docs binary, first binary, runs binary, anchors binary, texts binary")
    judged = sent.groupBy("bucket").applyInArrow(judge, "pack int, first binary, bits binary")
    done = packed.groupBy("pack").cogroup(judged.groupBy("pack")).applyInArrow(
        cut, T.StructType([*T._parse_datatype_string(f"doc long, n_bytes long, removed array<struct<start:long,end:long>>, "
                                                     f"kept {'string' if whole_characters else 'binary'}").fields, packed.schema["row"]]))
    return done.select(F.col("doc").alias(id_col), "n_bytes", "removed", "kept", *(["row"] if other_cols else []))
