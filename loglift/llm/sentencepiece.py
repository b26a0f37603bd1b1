"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie of pieces.

A text is cut where a run of spaces begins; since no piece reaches across such a place, the best
segmentation of the text is that of its parts.  Many texts are cut together, each distinct part is encoded
once, and all of them walk the trie at the same time.
Characters without a piece are written as bytes, so every text decodes to itself.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Characters of text that are encoded together, so that memory does not grow with a batch.
SLICE_CHARS = 2 << 20


class DoubleArrayTrie:
    """Byte strings with values: the child of state s over byte b is ``base[s] + b + 1`` if ``check`` there is s."""

    def __init__(self, entries: dict[bytes, int]) -> None:
        tree: dict = {}
        for key, value in entries.items():
            node = tree
            for byte in key:
                node = node.setdefault(byte, {})
            node[-1] = value
        self.base, self.check, self.value = array("i", [0] * 512), array("i", [-1] * 512), array("i", [-1] * 512)
        pending, free = [(0, tree)], 1
        self.check[0] = 0
        while pending:
            state, node = pending.pop()
            self.value[state] = node.pop(-1, -1)
            if not node:
                continue
            labels = sorted(node)
            base, tried = max(1, free - labels[0] - 1), 0
            self._grow(base + 257)
            while any(self.check[base + label + 1] != -1 for label in labels):
                base, tried = base + 1, tried + 1
                self._grow(base + 257)
            if tried > 16:  # what lies before is nearly full; its few gaps are not worth the search
                free = base
            self.base[state] = base
            for label in labels:
                self.check[base + label + 1] = state
                pending.append((base + label + 1, node[label]))

    def _grow(self, size: int) -> None:
        if size >= len(self.check):
            more = size + len(self.check)
            self.base.extend([0] * more)
            self.check.extend([-1] * more)
            self.value.extend([-1] * more)

    def prefixes(self, text: bytes, start: int) -> Iterator[tuple[int, int]]:
        """``(end, value)`` of every entry that ``text`` has at ``start``."""
        base, check, value = self.base, self.check, self.value
        state = 0
        for at in range(start, len(text)):
            child = base[state] + text[at] + 1
            if not base[state] or check[child] != state:
                return
            state = child
            if value[state] >= 0:
                yield at + 1, value[state]


@dataclass
class PieceModel:
    """Pieces with log scores, and the ids of the 256 byte pieces."""

    pieces: dict[int, bytes]
    scores: dict[int, float]
    byte_ids: list[int]
    trie: DoubleArrayTrie = field(init=False)

    def __post_init__(self) -> None:
        self.trie = DoubleArrayTrie({piece: i for i, piece in self.pieces.items()})
        self.byte_of = {i: byte for byte, i in enumerate(self.byte_ids)}
        self.byte_score = min(self.scores.values(), default=0.0) - 10
        size = max([*self.pieces, *self.byte_ids]) + 1
        self.weights = np.array([self.scores.get(i, 0.0) for i in range(size)])
        self.written = [bytes([self.byte_of[i]]) if i in self.byte_of else self.pieces.get(i, b"").replace(MARK.encode(), b" ")
                        for i in range(size)]

    def _viterbi(self, part: str) -> list[int]:
        # A marker that the text itself holds stays apart from the markers that stand for spaces.
        text = part.replace(MARK, "\0").replace(" ", MARK).encode()
        best, came, used = array("d", [-math.inf]) * (len(text) + 1), array("q", [0]) * (len(text) + 1), array("i", [-1]) * (len(text) + 1)
        best[0] = 0.0
        for at in range(len(text)):
            score = best[at]
            if score == -math.inf:
                continue
            for end, piece in self.trie.prefixes(text, at):
                if score + self.scores[piece] > best[end]:
                    best[end], came[end], used[end] = score + self.scores[piece], at, piece
            lead = text[at]
            width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            if score + width * self.byte_score > best[at + width]:
                best[at + width], came[at + width], used[at + width] = score + width * self.byte_score, at, -1
        ids: list[int] = []
        end, originals = len(text), None
        while end:
            at, piece = came[end], used[end]
            if piece >= 0:
                ids.append(piece)
            else:
                raw = text[at:end]
                if raw == b"\0":
                    # Markers and NUL characters share a stand-in; the part says which one this was.
                    originals = originals or [c for c in part if c in (MARK, "\0")]
                    raw = originals.pop().encode()
                elif raw == MARK.encode():
                    raw = b" "
                ids += [self.byte_ids[b] for b in reversed(raw)]
            end = at
        return ids[::-1]

    def encode(self, text: str | None) -> list[int]:
        """Piece ids of the whole text; NULL and empty texts have none."""
        return self.encode_all(pa.array([text], pa.string()))[0][0].as_py()

    def encode_all(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Piece ids of each text, and whether they decode to it."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # Each text gets a leading space; a character that no text holds then marks where parts begin.
        mark = next(c for c in map(chr, range(1, 0xD800)) if c != " " and not pc.any(pc.match_substring(texts, c)).as_py())
        space, nothing = pa.scalar(" ", texts.type), pa.scalar("", texts.type)
        spaced = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(space, texts, nothing))
        parts = pc.split_pattern(pc.replace_substring_regex(spaced, "( +)", mark + "\\1"), mark)
        words = parts.flatten().dictionary_encode()
        ids, restored = self._encode_parts(words.dictionary)
        found = ids.take(words.indices)
        ends, edges = found.offsets.to_numpy(), parts.offsets.to_numpy()
        failed = np.r_[0, np.cumsum(~restored[words.indices.to_numpy()])]
        return pa.ListArray.from_arrays(pa.array(ends[edges], pa.int32()), found.values), failed[edges[1:]] == failed[edges[:-1]]

    def _encode_parts(self, parts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Ids of each part, all parts at once, and whether they decode to it."""
        # NUL stands between the parts.  Those that hold it, or the marker for spaces, are encoded one by one.
        special = np.arange(len(parts))
        if MARK.encode() in self.pieces.values():
            special = np.flatnonzero(pc.or_(pc.match_substring(parts, MARK), pc.match_substring(parts, "\0")).to_numpy(zero_copy_only=False))
        plain = parts.to_pylist()
        texts = plain.copy()
        for i in special:
            texts[i] = ""
        values, counts = self._best_paths("\0".join([*texts, ""]).replace(" ", MARK).encode())
        if len(special):
            found = np.split(values, np.cumsum(counts)[:-1])
            for i in special:
                found[i] = np.array(self._viterbi(plain[i]), np.int32)
            values, counts = np.concatenate(found), np.array([len(ids) for ids in found])
        edges, written = np.r_[0, np.cumsum(counts)], [self.written[i] for i in values.tolist()]
        restored = np.ones(len(plain), bool)
        sizes = np.diff(np.r_[0, np.cumsum([len(w) for w in written])][edges])
        if b"".join(written) != "".join(plain).encode() or (sizes != pc.binary_length(parts).to_numpy()).any():
            restored = np.array([b"".join(written[low:high]) == text.encode() for low, high, text in zip(edges, edges[1:], plain)], bool)
        return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, pa.int32())), restored

    def _best_paths(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi over parts that each end with a NUL in ``text``; returns the ids of all and their number for each part.

        All places walk the trie together, then all parts take their next step together.
        """
        base, check, value = (np.frombuffer(a, np.int32) for a in (self.trie.base, self.trie.check, self.trie.value))
        data = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero(data == 0).astype(np.int32)
        firsts = np.r_[0, ends[:-1] + 1].astype(np.int32)
        at, edges, step = np.flatnonzero(data).astype(np.int32), [], 0
        leads = at[(data[at] & 0xC0) != 0x80]
        at, state = leads, np.zeros(len(leads), np.int32)
        while len(at):
            below = base[state]
            child = below + data[at + step] + 1
            alive = (check[child] == state) & (below != 0) & (data[at + step] != 0)
            at, state, step = at[alive], child[alive], step + 1
            pieces = value[state]
            whole = pieces >= 0
            edges.append((at[whole], np.full(np.count_nonzero(whole), step, np.int32), pieces[whole]))
        byte = data[leads]
        widths = (1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)).astype(np.int32)
        edges.append((leads, widths, np.full(len(leads), -1, np.int32)))
        start, width, piece = (np.concatenate(column) for column in zip(*edges))

        # Edges by how far into its part they start; of equal ways the first one found stays.
        depth = 2 * (start - np.repeat(firsts, ends - firsts + 1)[start]) + (piece < 0)
        order = np.argsort(depth.astype(np.uint16) if len(depth) and depth.max() < 1 << 16 else depth, kind="stable")
        start, width, piece, depth = start[order], width[order], piece[order], depth[order]
        cost = np.where(piece < 0, width * self.byte_score, self.weights[piece])
        best = np.full(len(data), -np.inf)
        best[firsts] = 0.0
        came, used = np.zeros(len(data), np.int32), np.full(len(data), -1, np.int32)
        cuts = np.r_[0, np.flatnonzero(np.diff(depth)) + 1, len(depth)].tolist()
        for low, high in zip(cuts, cuts[1:]):
            here = start[low:high]
            score, target = best[here] + cost[low:high], here + width[low:high]
            better = np.flatnonzero(score > best[target])
            target = target[better]
            best[target], came[target], used[target] = score[better], here[better], piece[low:high][better]

        # Back from the ends; the places passed, in order, are the cuts between pieces.
        spot, passed = ends[ends > firsts], np.zeros(len(data), bool)
        first = np.zeros(len(data), bool)
        first[firsts] = True
        while len(spot):
            passed[spot] = True
            spot = came[spot]
            spot = spot[~first[spot]]
        spots = np.flatnonzero(passed)
        ids, begin = used[spots], came[spots]
        repeats = np.where(ids < 0, spots - begin, 1)
        owner = np.repeat(np.searchsorted(ends, spots), repeats)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        spelled = np.asarray(self.byte_ids, np.int32)[data[np.repeat(begin, repeats) + offset]]
        ids = np.repeat(ids, repeats)
        return np.where(ids < 0, spelled, ids), np.bincount(owner, minlength=len(ends))

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(self.written[i] for i in ids).decode(errors="replace")[1:]


def load_model(path: str | None = None) -> PieceModel:
    """Read the pieces of a ``.model`` file, by default the 32k one in the folder ``TOKENIZER_DIR``.

    Files of merge-based models store ranks instead of log probabilities; a rank r then scores
    -log(r + 2), as word frequencies fall with their rank.
    """
    source = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    pieces, scores, byte_ids = {}, {}, [0] * 256
    for i in range(source.get_piece_size()):
        piece = source.id_to_piece(i)
        if source.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
        elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)
                  or MARK in piece.lstrip(MARK) or "\0" in piece):
            pieces[i], scores[i] = piece.encode(), source.get_score(i)
    if scores and all(score == int(score) for score in scores.values()):
        scores = {i: -math.log(2 - score) for i, score in scores.items()}
    return PieceModel(pieces, scores, byte_ids)


def encode_documents(docs: DataFrame, model: PieceModel | None = None) -> DataFrame:
    """``docs`` with ``pieces`` (ids of the whole text), ``n_pieces`` and ``restored`` (decoding gives the text back)."""
    model = model or load_model()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the piece file, whatever the corpus

    @F.arrow_udf("pieces array<int>, restored boolean")
    def encode(texts: pa.Array) -> pa.Array:
        chars = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.unique(np.r_[0, np.flatnonzero(np.diff(chars // SLICE_CHARS)) + 1, len(texts)]).tolist()
        done = [shared.value.encode_all(texts.slice(low, high - low)) for low, high in zip(cuts, cuts[1:])]
        return pa.chunked_array([pa.StructArray.from_arrays([ids, pa.array(restored)], ["pieces", "restored"]) for ids, restored in done],
                                pa.struct([("pieces", pa.list_(pa.int32())), ("restored", pa.bool_())])).combine_chunks()

    return (docs.withColumn("_encoded", encode("text"))
            .withColumns({"pieces": F.col("_encoded.pieces"), "n_pieces": F.size("_encoded.pieces").cast("long"),
                          "restored": F.col("_encoded.restored")}).drop("_encoded"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).drop("text")
