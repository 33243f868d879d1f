"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

Distinct words of equal length form one matrix and advance together, a character at a
time. Hashes of their substrings are looked up among the sorted hashes of all pieces, and
a maximum over the piece lengths stores the way back. Both kinds of model are covered:

* `unigram`: the best segmentation has the largest sum of piece scores;
* `bpe`: pieces may only follow each other if merging pair by pair would have left them
  side by side. Exactly one segmentation of a word passes that test, the one that
  merging gives.

Long words without blanks are first cut where no piece can reach across. Blanks become `▁`, one is put in front of the text, and characters without a piece are
spelled in byte pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: A run of blanks with the characters after it. No piece reaches over its end.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Penalty below the lowest score for a character without a piece.
UNKNOWN_PENALTY = 10.0
#: Words a task remembers before it starts afresh, and texts it encodes at a time.
MEMORY = 1_000_000
TEXTS_PER_STEP = 500
#: Words beyond this length are cut where no piece can reach across. Shorter ones are quick whole.
LONG_WORD = 50
NEVER = np.iinfo(np.int64).max
#: Leading bits of a hash that choose a slot in the tables of keys and of neighbours.
SLOT_BITS = 20
SLOT_SHIFT = np.uint64(64 - SLOT_BITS)


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _hash(text: str) -> int:
    out = 0
    for c in text:
        out = (out * int(HASH_BASE) + ord(c) + 1) & ((1 << 64) - 1)
    return out


class PieceModel:
    """The pieces of a SentencePiece model as arrays. It does not grow with the data."""

    def __init__(self, path: str, kind: str = "bpe") -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        texts = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.kind = kind
        #: Pairs tested so far, by slot; each task fills its own.
        self.met = None
        self.unknown = size
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.score = np.zeros(size + 1)
        self.score[plain] = [model.get_score(i) for i in plain]
        self.score[size] = self.score.min() - UNKNOWN_PENALTY
        self.longest = max(len(texts[i]) for i in plain)
        #: Characters that some piece holds side by side, as one number for both.
        self.adjacent = np.unique([ord(a) << 21 | ord(b) for i in plain for a, b in zip(texts[i], texts[i][1:], strict=False)])
        self._set_decoding(model, texts)
        if kind == "bpe":
            plain = self._set_merges({texts[i]: i for i in plain})
        keys = np.array([_hash(texts[i]) for i in plain], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain, np.int32)[order]
        #: Which leading bits occur among the keys; most other substrings stop here.
        self.leading = np.zeros(1 << SLOT_BITS, bool)
        self.leading[keys >> SLOT_SHIFT] = True

    def _set_decoding(self, model, texts: list[str]) -> None:
        raw = [
            b"" if model.is_control(i) else bytes([int(t[3:5], 16)]) if model.is_byte(i) else t.replace(SPACE, " ").encode()
            for i, t in enumerate(texts)
        ]
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.length = np.array([len(x) for x in raw], np.int64)
        self.start = np.cumsum(self.length) - self.length

    def _set_merges(self, ids: dict[str, int]) -> list[int]:
        """Prepare the test for neighbours; returns the pieces that merging can build."""
        size = self.unknown + 1
        rank = {i: -self.score[i] for i in ids.values()}
        merges = {}
        for text, i in ids.items():
            for k in range(1, len(text)):
                left, right = ids.get(text[:k]), ids.get(text[k:])
                if left is not None and right is not None:
                    merges[left, right] = i
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        built = []
        for text, i in ids.items():
            parts, last = [ids.get(c, -1) for c in text], None
            while len(parts) > 1:
                found = [(rank[merges[p]], k) for k, p in enumerate(zip(parts, parts[1:], strict=False)) if p in merges]
                if not found:
                    break
                k = min(found)[1]
                last = parts[k], parts[k + 1]
                parts[k : k + 2] = [merges[last]]
            if parts == [i]:
                built.append(i)
                if last:
                    self.rank[i] = int(rank[i])
                    self.left[i], self.right[i] = last
        pairs = np.array([a * size + b for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.pair_rank = np.array([int(rank[i]) for i in merges.values()], np.int64)[order]
        return built

    def neighbours(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves each `first` and `second` side by side.

        Merges are undone from the last one back. If at some point the two pieces at the
        border could have been merged before the next merge inside one of them, they
        would not have stayed apart. Of equal merges the one further left comes first.
        """
        codes = first.astype(np.int64) * (self.unknown + 1) + second
        slots = (codes.astype(np.uint64) * HASH_BASE) >> SLOT_SHIFT
        if self.met is None:
            self.met = np.full(1 << SLOT_BITS, -1, np.int64), np.zeros(1 << SLOT_BITS, bool)
        met, apart = self.met
        good = apart[slots]
        new = np.flatnonzero(met[slots] != codes)
        if len(new):
            good[new] = self._stay_apart(codes[new])
            # Of several pairs for a slot one stays, with its own answer.
            met[slots[new]] = codes[new]
            own = new[met[slots[new]] == codes[new]]
            apart[slots[own]] = good[own]
        return good

    def _stay_apart(self, codes: np.ndarray) -> np.ndarray:
        size = self.unknown + 1
        left, right = codes // size, codes % size
        good = np.zeros(len(codes), bool)
        limit = np.full(len(codes), NEVER)
        at = np.arange(len(codes))
        while len(at):
            pair = left * size + right
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            across = np.where(self.pairs[found] == pair, 2 * self.pair_rank[found], NEVER)
            apart = across >= limit
            apart |= across == NEVER
            rank_left, rank_right = self.rank[left], self.rank[right]
            whole = (rank_left < 0) & (rank_right < 0)
            good[at[apart & whole]] = True
            on = apart & ~whole
            at, left, right, rank_left, rank_right = at[on], left[on], right[on], rank_left[on], rank_right[on]
            undo_left = rank_left > rank_right
            limit = np.where(undo_left, 2 * rank_left, 2 * rank_right + 1)
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
        return good

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words that all have the same length, and how many each word has."""
        count, length = len(words), len(words[0])
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(count, length)
        prefix = np.zeros((length + 1, count), np.uint64)
        for e in range(length):
            prefix[e + 1] = prefix[e] * HASH_BASE + chars[:, e] + np.uint64(1)
        powers = np.array([pow(int(HASH_BASE), k, 1 << 64) for k in range(self.longest + 1)], np.uint64)
        piece = np.full((length + 1, count), self.unknown, np.int32)
        step = np.ones((length + 1, count), np.int32)
        total = np.full((length + 1, count), -np.inf)
        total[0] = 0.0
        for e in range(1, length + 1):
            for size in range(1, min(e, self.longest) + 1):
                key = prefix[e] - prefix[e - size] * powers[size]
                rows = np.flatnonzero(self.leading[key >> SLOT_SHIFT])
                found = np.minimum(np.searchsorted(self.keys, key[rows]), len(self.keys) - 1)
                hit = self.keys[found] == key[rows]
                rows, made = rows[hit], self.ids[found[hit]]
                if size == 1:
                    # A character without a piece may stand anywhere.
                    total[e] = total[e - 1] + self.score[self.unknown]
                    total[e, rows] = -np.inf
                if self.kind == "bpe" and e > size and len(rows):
                    good = self.neighbours(piece[e - size, rows], made)
                    rows, made = rows[good], made[good]
                value = total[e - size, rows] + self.score[made]
                better = value > total[e, rows]
                rows = rows[better]
                total[e, rows], piece[e, rows], step[e, rows] = value[better], made[better], size
        # All words step back together; a word that has reached its start yields -1.
        rows = np.arange(count)
        e = np.full(count, length)
        columns = []
        while e.any():
            found = piece[e, rows].astype(np.int64)
            lone = found == self.unknown
            found[lone] += 1 + chars[rows[lone], e[lone] - 1]
            columns.append(np.where(e > 0, found, -1))
            e -= np.where(e > 0, step[e, rows], 0)
        made = np.stack(columns[::-1], axis=1)
        return self._spell(made[made >= 0], (made >= 0).sum(axis=1))

    def _spell(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put byte pieces in place of characters without a piece."""
        lone = np.flatnonzero(ids > self.unknown)
        if len(lone):
            spelled = [chr(c).encode("utf-8", "surrogatepass") for c in ids[lone] - self.unknown - 1]
            times = np.ones(len(ids), np.int64)
            times[lone] = [len(x) for x in spelled]
            word = np.repeat(np.arange(len(counts)), counts)
            counts = np.bincount(word, times, len(counts)).astype(np.int64)
            ids = np.repeat(ids, times)
            ids[ids > self.unknown] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids.astype(np.int32), counts

    def cut(self, word: str) -> list[str]:
        """Cut a word between characters that no piece holds side by side.

        Scripts without blanks then fall into short parts, each with the pieces it has in
        the whole word.
        """
        chars = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        apart = ~np.isin(chars[:-1] << 21 | chars[1:], self.adjacent)
        at = [0, *(np.flatnonzero(apart) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]

    def encode(self, texts: list[str], known: KnownWords | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts in a row, and the offsets where each text begins.

        `known` keeps the words met so far for later calls.
        """
        known = KnownWords() if known is None else known
        split = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = known.missing(split)
        cut = {word: self.cut(word) for word in new if len(word) > LONG_WORD}
        cut = {word: parts for word, parts in cut.items() if len(parts) > 1}
        whole = set(new).difference(cut).union(*cut.values()).difference(known.index)
        groups: dict[int, list[str]] = {}
        for word in whole:
            groups.setdefault(len(word), []).append(word)
        for words in groups.values():
            known.add(words, *self._segment(words))
        if cut:
            ids, at = known.gather(list(cut.values()))
            known.add(list(cut), ids, np.diff(at))
        return known.gather(split)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the blank that encoding puts in front."""
        length = self.length[ids]
        ends = np.cumsum(length)
        if not len(ids) or not ends[-1]:
            return ""
        at = np.repeat(self.start[ids] - ends + length, length) + np.arange(ends[-1])
        return self.bytes[at].tobytes().decode("utf-8", "replace").removeprefix(" ")


class KnownWords:
    """Words met so far and their piece ids, kept in one row of ids."""

    def __init__(self) -> None:
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int32)]
        self.counts = [np.zeros(0, np.int64)]

    def missing(self, split: list[list[str]]) -> list[str]:
        if len(self.index) > MEMORY:
            self._clear()
        return [w for w in set().union(*split) if w not in self.index]

    def add(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        first = len(self.index)
        self.index.update(zip(words, range(first, first + len(words)), strict=True))
        self.ids.append(ids)
        self.counts.append(counts)

    def gather(self, split: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        self.ids, self.counts = [np.concatenate(self.ids)], [np.concatenate(self.counts)]
        ids, counts = self.ids[0], self.counts[0]
        sizes = [len(words) for words in split]
        index = self.index
        at = np.fromiter((index[w] for words in split for w in words), np.int64, sum(sizes))
        length = counts[at]
        ends = np.concatenate([[0], np.cumsum(length)])
        start = (np.cumsum(counts) - counts)[at]
        taken = ids[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]
        return taken, ends[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]


def encode_texts(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, piece_ids, n_pieces and exact (the pieces decode to the very same
    text; false only where a text holds the character `▁` itself). Null and empty texts
    have no pieces; repeated rows are kept; an empty table gives an empty result;
    further columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords()
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_PER_STEP):
                part = batch.slice(first, TEXTS_PER_STEP)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids, at = model.encode(texts, known)
                exact = [model.decode(ids[a:b]) == t for a, b, t in zip(at[:-1], at[1:], texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids)),
                        pa.array(np.diff(at)),
                        pa.array(exact),
                    ],
                    names=["doc_id", "piece_ids", "n_pieces", "exact"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, piece_ids array<int>, n_pieces long, exact boolean"
    )
